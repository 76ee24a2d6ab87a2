"""Tests that change data capture keeps live tables in sync with external writes."""

import os
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    day,
    frame,
    line,
    make_lines_df,
    march_range,
    to_sorted_tuples,
    make_order_version,
)
from tests.stops import stopped_at
from tillbook.cli import main
from tillbook.operators import rollups
from tillbook.plans import refresh
from tillbook.sinks import capture
from tillbook.sinks.feed import ChangeFeed, difference
from tillbook.sinks.journal import Journal
from tillbook.sources.warehouse import LINES_TABLE, Warehouse
from tillbook.streaming.sales import LiveDailySales


def sale(day_of_month, revenue, **overrides):
    return line(f"2026-03-0{day_of_month} 10:00", revenue, **overrides)


def capture_change_rows(warehouse, *first_day):
    return to_sorted_tuples(warehouse.capture_changes(*first_day), "revenue", "weight")


def assert_feed_matches_table(warehouse):
    assert difference(warehouse.lines(), warehouse.line_changes().read()).isEmpty()


def corrupt_data_pages(path):
    """Corrupt a Parquet file so that row reads fail, preserving its size, timestamps and footer."""
    original_stat = path.stat()
    with path.open("r+b") as file:
        file.write(b"PAR1" + b"\xff" * 300)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_live_totals_reflect_external_rewrites_updates_and_deletes(
    spark, catalog, tmp_path
):
    live_sales = LiveDailySales(spark, str(tmp_path / "live"))

    def overwrite_externally(*lines):
        df = make_lines_df(spark.newSession(), lines).drop("online")
        df.write.partitionBy("date").saveAsTable(
            catalog.full_name(LINES_TABLE), mode="overwrite"
        )

    initial_lines = [sale(1, 1), sale(2, 2), sale(2, 2), sale(3, 3), sale(4, 4)]
    overwrite_externally(*initial_lines)
    assert capture_change_rows(catalog, day("2026-03-02")) == [
        (2, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    live_sales.catch_up(catalog.stream(LINES_TABLE))

    overwrite_externally(*reversed(initial_lines))
    with patch.object(
        capture, "difference", side_effect=AssertionError("rows were compared")
    ):
        assert capture_change_rows(catalog) == []

    overwrite_externally(sale(1, 10), sale(2, 2), sale(3, 30), sale(5, 5))
    assert capture_change_rows(catalog) == [(2, -1), (3, -1), (4, -1), (5, 1), (30, 1)]
    totals_df = live_sales.catch_up(catalog.stream(LINES_TABLE))
    assert to_sorted_tuples(totals_df) == to_sorted_tuples(
        rollups.aggregate_daily_sales(catalog.lines(march_range(2, 9)))
    )


def test_reads_only_new_or_overwritten_files(spark, tmp_path):
    export_dir = tmp_path / "100% [their] exports"
    export_dir.mkdir()
    warehouse = Warehouse(
        spark, str(tmp_path / "own place"), sources={LINES_TABLE: [str(export_dir)]}
    )

    def write_export(name, *lines):
        pq.write_table(
            make_arrow_table(LINES_TABLE, lines), export_dir / f"{name}.parquet"
        )

    write_export("none")
    write_export("first", sale(1, 1))
    capture_change_rows(warehouse)
    (first_entry,) = (tmp_path / "own place").rglob("entries/start")
    write_export("second", sale(2, 2, customer_name="Tea", product=None))
    assert capture_change_rows(warehouse) == [(2, 1)]

    for path in (export_dir / "first.parquet", *first_entry.glob("*.parquet")):
        corrupt_data_pages(path)
    with pytest.raises(Exception, match="first.parquet"):
        warehouse.lines().collect()
    write_export("second", sale(2, 2, customer_name=None, product="Tea"))
    assert capture_change_rows(warehouse) == [(2, -1), (2, 1)]
    write_export("second")
    assert capture_change_rows(warehouse) == [(2, -1)]


def test_captures_file_overwritten_during_listing(spark, tmp_path):
    path = tmp_path / "export.parquet"
    original_patterns = capture._patterns
    warehouse = Warehouse(
        spark, str(tmp_path / "own"), sources={LINES_TABLE: [str(path)]}
    )
    pq.write_table(make_arrow_table(LINES_TABLE, []), path)
    assert capture_change_rows(warehouse) == []

    def overwrite_during_listing(uris):
        if not pq.read_metadata(path).num_rows:
            pq.write_table(make_arrow_table(LINES_TABLE, [sale(2, 2)]), path)
        return original_patterns(uris)

    with patch.object(capture, "_patterns", overwrite_during_listing):
        assert capture_change_rows(warehouse) == [(2, 1)]


def test_publishes_changes_exactly_once_across_failures_and_refreshes(spark, catalog):
    table_name = catalog.full_name(LINES_TABLE)
    warehouse = Warehouse(spark, catalog.folder, in_place=True)
    make_lines_df(spark, [sale(1, 1), sale(2, 2)]).write.saveAsTable(table_name)
    warehouse.track_changes()
    make_lines_df(spark.newSession(), [sale(1, 7), sale(2, 8)]).write.insertInto(
        table_name
    )
    # The refresh retracts the row with revenue 8 before the change feed has captured its insert.
    orders_df = frame(spark, "pos_orders", [make_order_version(1, 1, 2, 20.0)])
    refresh.refresh_transactions(warehouse, orders_df, frame(spark, "terminal_map", []))
    for failure in (
        stopped_at(Journal, "_finish"),
        stopped_at(ChangeFeed, "publish", after=True),
    ):
        with failure:
            warehouse.capture_changes()
    assert capture_change_rows(warehouse) == []
    assert_feed_matches_table(warehouse)


def test_captures_row_changes_when_source_files_are_unchanged(spark, catalog, capsys):
    table_name = catalog.full_name("sold")
    view_name = catalog.full_name(LINES_TABLE)
    make_lines_df(spark, [sale(1, 1), sale(2, 2)]).drop("qty").write.saveAsTable(
        table_name
    )
    spark.sql(f"CREATE VIEW {view_name} AS SELECT * FROM {table_name}")
    capture_change_rows(catalog)
    spark.sql(f"ALTER VIEW {view_name} AS SELECT * FROM {table_name} WHERE revenue > 1")
    assert capture_change_rows(catalog) == [(1, -1)]

    cli_args = [
        "capture-changes",
        catalog.folder,
        "--source",
        f"{LINES_TABLE}=table:{table_name}",
    ]
    main(cli_args)
    assert "|2026-03-01|    1|         0|" in capsys.readouterr().out
    main([*cli_args, "--formula", f"{LINES_TABLE}.qty={{revenue}}"])
    assert "|2026-03-02|    1|         1|" in capsys.readouterr().out
