"""Tests for in-place slice replacement: a fetch overwrites only its own sales point and day."""

import json
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.builders import at, daily, day, frame, line, to_sorted_tuples
from tests.stops import stopped_at, stopped_while_inserting
from tillbook.plans import points
from tillbook.plans.pages import replay_fetches
from tillbook.plans.points import POINT_LINES_TABLE, refresh_point_days
from tillbook.scratch import staged
from tillbook.sinks import foreign
from tillbook.sinks.foreign import ConcurrentWriteError, ForeignTable, ReplaceResult
from tillbook.sinks.journal import Journal
from tillbook.sinks.tables import ForeignTableError
from tillbook.sources.warehouse import Warehouse


def make_fetch(point_id, *sales, hour=20, has_more=False):
    """Build a single-page fetch for 2 March with one order per (time, price) pair."""
    orders = [
        {"DateWTZ": time, "SaleNomenclatures": [{"Quantity": 2, "CatalogPrice": price}]}
        for time, price in sales
    ]
    return {
        "point_id": point_id,
        "sales_day": day("2026-03-02"),
        "fetched_at": at(f"2026-03-02 {hour}:00"),
        "page_no": 0,
        "body": json.dumps({"orders": orders, "outcome": {"hasMore": has_more}}),
    }


def test_replaces_only_specified_slices_including_null_keys(spark, catalog):
    table_name = catalog.full_name("theirs")
    existing = [
        daily(f"2026-03-0{n}", n, store=store)
        for n in (1, 2)
        for store in ("A", "B", None)
    ]
    frame(spark, "daily_sales", existing).write.partitionBy("date").saveAsTable(
        table_name
    )
    files_before = set(spark.table(table_name).inputFiles())
    new_rows = [daily("2026-03-02", 20, store=None), daily("2026-03-02", 99, store="B")]
    key_rows = [daily("2026-03-02", 0, store=store) for store in ("A", None, None)]
    keys = frame(spark, "daily_sales", key_rows).select("store", "date")

    table = ForeignTable(spark, table_name, in_place=True)
    assert table.replace_slices(
        frame(spark, "daily_sales", new_rows), keys
    ) == ReplaceResult(3, 2)
    assert to_sorted_tuples(spark.table(table_name), "revenue") == [
        (1,),
        (1,),
        (1,),
        (2,),
        (20,),
    ]
    removed_files = files_before - set(spark.table(table_name).inputFiles())
    assert {path.split("/")[-2] for path in removed_files} == {"date=2026-03-02"}


def test_preserves_concurrent_insert_into_another_slice(spark, catalog):
    table_name = catalog.full_name("theirs")
    old_df, new_df = (
        frame(spark, "daily_sales", [daily("2026-03-02", n)]) for n in (1, 2)
    )
    old_df.write.saveAsTable(table_name)

    @contextmanager
    def stage_with_concurrent_write(*args):
        with staged(*args) as staged_df:
            inserted = [daily("2026-03-02", 70, store="Another")]
            frame(spark.newSession(), "daily_sales", inserted).write.insertInto(
                table_name
            )
            yield staged_df

    table = ForeignTable(spark, table_name, in_place=True)
    with patch.object(foreign, "staged", stage_with_concurrent_write), pytest.raises(
        ConcurrentWriteError
    ):
        table.replace_slices(new_df, new_df.select("date", "store"))
    table.replace_slices(new_df, new_df.select("date", "store"))
    assert to_sorted_tuples(spark.table(table_name), "revenue") == [(2,), (70,)]


def test_recovery_preserves_rows_inserted_into_another_slice_after_crash(
    spark, catalog
):
    table_name = catalog.full_name("theirs")
    other_row = daily("2026-03-02", 70, store="Another")
    existing = frame(spark, "daily_sales", [daily("2026-03-02", 1), other_row])
    existing.write.partitionBy("date").saveAsTable(table_name)
    new_df = frame(spark, "daily_sales", [daily("2026-03-02", 2)])
    table = ForeignTable(spark, table_name, in_place=True)
    with stopped_at(Journal, "_finish"):
        table.replace_slices(new_df, new_df.select("date", "store"))
    inserted = frame(spark, "daily_sales", [other_row, other_row | {"revenue": 80.0}])
    inserted.select(*spark.table(table_name).columns).write.insertInto(table_name)
    assert table.prepare() == {"2026-03-02"}
    assert to_sorted_tuples(spark.table(table_name), "revenue") == [
        (2,),
        (70,),
        (70,),
        (80,),
    ]


def test_point_day_refresh_is_idempotent_and_recovers_from_crash(spark, catalog):
    # All points share a terminal. The foreign table lacks qty and has an extra column.
    existing = [line("2026-03-02 10:00", n) | {"point_id": n} for n in (1, 1, 2, 3, 4)]
    existing.append(line("2026-03-01 10:00", 7) | {"point_id": 1})
    table_name = catalog.full_name(POINT_LINES_TABLE)
    noon = "2026-03-02 12:00:00"
    foreign_df = (
        frame(spark, POINT_LINES_TABLE, existing)
        .drop("qty")
        .withColumn("note", F.lit("theirs"))
    )
    foreign_df.write.saveAsTable(table_name)

    def run_refresh(*fetches, in_place=True):
        target = Warehouse(spark, catalog.folder, in_place=in_place)
        pages = frame(spark, "order_pages", fetches)
        return refresh_point_days(target, pages, frame(spark, "terminal_map", []))

    complete_fetch = make_fetch(1, (noon, 5), ("2026-03-01 23:59:00", 6), ("soon", 8))
    first_batch = (
        complete_fetch,
        make_fetch(2),
        make_fetch(3, (noon, 9), has_more=True),
    )
    with pytest.raises(ForeignTableError, match="in_place"):
        run_refresh(*first_batch, in_place=False)
    # Store the fetches up front so that the first insert targets the foreign table.
    replay_fetches(catalog, frame(spark, "order_pages", first_batch))
    with patch.object(points, "replay_fetches"), stopped_while_inserting():
        run_refresh(*first_batch)
    run = run_refresh(*first_batch, make_fetch(4, (noon, 20), (noon, 20)))
    assert to_sorted_tuples(run.changes.drop("date")) == [(4, 2, 1, 76)]
    assert to_sorted_tuples(run.failed_days) == [(3, day("2026-03-02"))]
    assert to_sorted_tuples(run.stray_lines, "revenue") == [(12,), (16,)]
    assert to_sorted_tuples(spark.table(table_name), "point_id", "revenue", "note") == [
        (1, 7, "theirs"),
        (1, 10, None),
        (3, 3, "theirs"),
        (4, 40, None),
        (4, 40, None),
    ]

    files_before = set(spark.table(table_name).inputFiles())
    assert run_refresh(
        *first_batch, make_fetch(1, (noon, 99), hour=13)
    ).changes.isEmpty()
    assert set(spark.table(table_name).inputFiles()) == files_before
