"""Tests for schema evolution: mixed schemas read as one table, with defaults for missing columns."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_arrow_table,
    day,
    line,
    make_lines_df,
    march_range,
    to_sorted_tuples,
)
from tests.comparing import assert_same_rows
from tests.plans import get_executed_plan
from tests.stops import stopped_while_writing
from tillbook.operators import rollups
from tillbook.plans.monthly_report import MonthlyReport
from tillbook.plans.weekly_report import WeeklyReport
from tillbook.queries import anomalies, streams
from tillbook.schemas import SchemaError
from tillbook.sources.parquet import MissingTableError
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.sales import LiveDailySales

NON_DEFAULT_VALUES = {"is_return": True, "online": True, "qty": 2.0}
DEFAULTS = {"is_return": False, "online": False, "qty": 1.0}


def make_line_for_day(day_of_month, **changes):
    return line(f"2026-03-0{day_of_month} 02:30:00.000001", day_of_month, **changes)


def to_oldest_schema(lines_df):
    string_casts = {name: F.col(name).cast("string") for name in ("date", "datetime")}
    return (
        lines_df.drop(*DEFAULTS)
        .withColumns(string_casts)
        .withColumnRenamed("store_name", "Store")
    )


def make_warehouse(spark, *sources, folder="unused"):
    return Warehouse(
        spark, folder, sources={"pos_transactions": list(map(str, sources))}
    )


def test_reads_each_file_in_directory_with_its_own_schema(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "100% [odd] name"))
    table_dir = warehouse.path("pos_transactions")
    late_legacy_df, early_current_df, nested_df = (
        make_lines_df(spark, [make_line_for_day(n, **NON_DEFAULT_VALUES)])
        for n in (8, 1, 3)
    )
    to_oldest_schema(late_legacy_df).write.parquet(table_dir)
    null_online_df = early_current_df.withColumn("online", F.lit(None).cast("boolean"))
    reordered_df = null_online_df.select(
        F.lit(1).alias("a.b"), *reversed(nested_df.columns)
    )
    reordered_df.write.parquet(table_dir, "append")
    downcast_df = nested_df.drop("online").withColumn(
        "order_number", F.col("order_number").cast("int")
    )
    downcast_df.write.partitionBy("store_name", "date").parquet(f"{table_dir}/archive")

    expected = [
        make_line_for_day(8, **DEFAULTS),
        make_line_for_day(1, **NON_DEFAULT_VALUES | {"online": None}),
        make_line_for_day(3, **NON_DEFAULT_VALUES | {"online": False}),
    ]
    assert_same_rows(warehouse.lines(), make_lines_df(spark, expected))
    assert to_sorted_tuples(warehouse.lines(march_range(3, 8)), "revenue") == [
        (3,),
        (8,),
    ]
    assert warehouse.latest_date() == day("2026-03-08")

    adaptations = warehouse.evolving("pos_transactions").adaptations()
    assert all("pos_transactions.parquet/" in a.source for a in adaptations)
    adaptations.sort(key=lambda a: len(a.defaulted))
    assert [(a.defaulted, a.renamed, a.converted, a.dropped) for a in adaptations] == [
        ({}, {}, {}, ["a.b"]),
        ({"online": False}, {}, {"order_number": "int"}, []),
        (
            DEFAULTS,
            {"store_name": "Store"},
            {"date": "string", "datetime": "string"},
            [],
        ),
    ]


def test_date_filter_prunes_partitions_and_pushes_down_to_string_dates(spark, tmp_path):
    lines_df = make_lines_df(spark, [make_line_for_day(n) for n in range(1, 6)])
    lines_df.drop("online").write.partitionBy("date").parquet(f"{tmp_path}/by_day")
    to_oldest_schema(lines_df).write.parquet(f"{tmp_path}/as_text")
    partitioned_source, string_date_source = (
        make_warehouse(spark, tmp_path / name) for name in ("by_day", "as_text")
    )
    assert len(partitioned_source.lines(march_range(2, 3)).inputFiles()) == 2
    assert to_sorted_tuples(
        partitioned_source.lines(march_range(2, 3))
    ) == to_sorted_tuples(string_date_source.lines(march_range(2, 3)))
    assert partitioned_source.lines(march_range(20, 21)).count() == 0
    assert partitioned_source.latest_date() == day("2026-03-05")
    assert "GreaterThanOrEqual(date,2026-03-02)" in get_executed_plan(
        string_date_source.lines(march_range(2, 3))
    )


def test_unreadable_data_raises_descriptive_error_instead_of_returning_null(
    spark, tmp_path
):
    valid_df = make_lines_df(spark, [make_line_for_day(2)])

    def write_source(name, invalid_df):
        valid_df.write.parquet(f"{tmp_path}/{name}")
        invalid_df.write.parquet(f"{tmp_path}/{name}", "append")
        return make_warehouse(spark, tmp_path / name)

    with pytest.raises(SchemaError, match="lacks store_name, revenue"):
        write_source("short", valid_df.drop("revenue", "store_name", "online")).lines()
    with pytest.raises(SchemaError, match="qty"):
        write_source("nested", valid_df.withColumn("qty", F.array("qty"))).lines()
    day_first_source = write_source(
        "day_first", valid_df.withColumn("date", F.lit("02.03.2026"))
    )
    with pytest.raises(SchemaError, match="date is not written yyyy-MM-dd"):
        day_first_source.lines(march_range(1, 9))
    with pytest.raises(
        Exception, match="date holds a value that is no date: 02.03.2026"
    ):
        day_first_source.lines().collect()
    with pytest.raises(MissingTableError, match="nowhere"):
        make_warehouse(spark, "table:nowhere").lines()


def test_stream_fills_missing_columns_with_defaults(spark, tmp_path):
    table = make_arrow_table("pos_transactions", [make_line_for_day(2)]).drop_columns(
        list(DEFAULTS)
    )
    pq.write_table(table, tmp_path / "pos_transactions.parquet")
    assert to_sorted_tuples(
        streams.stream_trading_spells(spark, str(tmp_path)), "revenue"
    ) == [(2,)]
    assert to_sorted_tuples(
        streams.stream_product_leaders(spark, str(tmp_path)), "qty"
    ) == [(1,)]

    pq.write_table(
        table.rename_columns({"store_name": "store"}), tmp_path / "renamed.parquet"
    )
    with pytest.raises(SchemaError, match="cannot rename"):
        make_warehouse(spark, tmp_path / "renamed.parquet").stream("pos_transactions")


def test_running_stream_handles_new_schemas_and_partition_layouts(spark, tmp_path):
    archive_dir = f"{tmp_path}/100% old"
    landing_dir = f"{tmp_path}/inbox"
    warehouse = make_warehouse(spark, archive_dir, landing_dir)
    job = LiveDailySales(spark, f"{tmp_path}/job")
    legacy_df, current_df, renamed_df, nested_df = (
        make_lines_df(spark, [make_line_for_day(n, **NON_DEFAULT_VALUES)])
        for n in range(1, 5)
    )
    to_oldest_schema(legacy_df).write.parquet(archive_dir)
    current_df.write.parquet(landing_dir)
    query = job.start(warehouse.arriving_lines(), every="100 milliseconds")
    try:
        query.processAllAvailable()
        to_oldest_schema(renamed_df).write.parquet(landing_dir, "append")
        nested_df.drop("online").write.partitionBy("store_name", "date").parquet(
            f"{landing_dir}/by_store"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(job.read(), "revenue") == [(1,), (2,), (3,), (4,)]
    assert to_sorted_tuples(job.read()) == to_sorted_tuples(
        rollups.aggregate_daily_sales(warehouse.lines())
    )


def test_row_stream_resumes_as_file_stream_and_reports_unreadable_file(
    spark, warehouse, tmp_path
):
    table_dir = warehouse.path("pos_transactions")
    job = LiveDailySales(spark, f"{tmp_path}/job")
    make_lines_df(spark, [make_line_for_day(1)]).write.parquet(table_dir)
    job.catch_up(warehouse.stream("pos_transactions"))
    to_oldest_schema(
        make_lines_df(spark, [make_line_for_day(2), make_line_for_day(9)])
    ).write.parquet(table_dir, "append")
    file_stream = warehouse.arriving_lines().filter(march_range(1, 5).covers())
    with stopped_while_writing("totals"):
        job.catch_up(file_stream)
    assert to_sorted_tuples(job.catch_up(file_stream), "revenue") == [(1,), (2,)]

    make_lines_df(spark, [make_line_for_day(3)]).drop("revenue").write.parquet(
        table_dir, "append"
    )
    with pytest.raises(Exception, match="lacks revenue"):
        job.catch_up(file_stream)
    assert to_sorted_tuples(job.read(), "revenue") == [(1,), (2,)]


def test_latest_date_includes_files_outside_date_partitions(spark, warehouse):
    table_dir = warehouse.path("pos_transactions")
    make_lines_df(
        spark, [make_line_for_day(1), make_line_for_day(2)]
    ).write.partitionBy("date").parquet(table_dir)
    assert warehouse.latest_date() == day("2026-03-02")
    to_oldest_schema(make_lines_df(spark, [make_line_for_day(4)])).write.parquet(
        table_dir, "append"
    )
    assert warehouse.latest_date() == day("2026-03-04")


def test_reports_on_mixed_schemas_match_backfilled_data(
    spark, catalog, awkward_dir, tmp_path
):
    lines_df = Warehouse(spark, awkward_dir).lines()
    is_legacy = F.day("date") % 2 == 0
    legacy_df = lines_df.filter(is_legacy)
    newer_df = lines_df.filter(~is_legacy)
    to_oldest_schema(legacy_df).write.saveAsTable(catalog.full_name("any_name"), "orc")
    newer_df.drop("online").write.parquet(f"{tmp_path}/new")
    backfilled_df = legacy_df.withColumns(
        {name: F.lit(value) for name, value in DEFAULTS.items()}
    )
    backfilled_df.union(newer_df.withColumn("online", F.lit(False))).write.parquet(
        f"{tmp_path}/whole"
    )

    legacy_table = f"table:{catalog.full_name('any_name')}"
    mixed_source = make_warehouse(
        spark, legacy_table, tmp_path / "new", folder=awkward_dir
    )
    backfilled_source = make_warehouse(spark, tmp_path / "whole", folder=awkward_dir)
    for build_report in (
        lambda source: WeeklyReport(source).headline(),
        lambda source: MonthlyReport(source).summary(),
        lambda source: anomalies.sales_gaps(spark, source),
    ):
        expected = build_report(backfilled_source).toArrow()
        assert expected.num_rows
        assert_same_rows(build_report(mixed_source), expected)
