"""Tests that order summaries and bucketed lines match the source and stay in sync on refresh."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    day,
    frame,
    line,
    make_lines_df,
    march_range,
    order,
    to_sorted_tuples,
)
from tests.comparing import assert_same_rows
from tests.plans import executed_plans, get_executed_plan, find_table_scans
from tillbook.functions.calendar import DAY, DateRange
from tillbook.functions.lines import has_order_number, is_in_store, is_sale
from tillbook.operators import terminals
from tillbook.plans import refresh
from tillbook.plans.arranged import ArrangedLines
from tillbook.plans.inputs import load_menu
from tillbook.plans.summaries import OrderSummaries
from tillbook.queries import anomalies, baskets
from tillbook.sinks.catalog import describe_table
from tillbook.sources.parquet import MissingTableError
from tillbook.sources.warehouse import Warehouse, scratch_catalog

METRIC_COLUMNS = ("store", "order_count", "number_count", "revenue", "avg_ticket")


def has_shuffle(df):
    return "Exchange" in get_executed_plan(df).replace("BroadcastExchange", "")


def test_counts_distinct_order_numbers_per_store_and_chain_across_int64_range(
    spark, warehouse
):
    order_numbers = [-(2**63), -65, -64, -1, 0, 63, 64, 2**32, 2**63 - 1]
    lines = [
        *(
            line(f"2026-03-0{d} 10:00", 1, order_number=n)
            for n in order_numbers
            for d in (1, 2)
        ),
        *(line("2026-03-03 10:00", 3, order_number=n, store_name="B") for n in (0, 1)),
        line("2026-03-03 10:00", -2, store_name="C", order_number=5, is_return=True),
        line("2026-03-03 10:00", store_name="D", order_number=None),
        line("2026-03-03 10:00", store_name="D", online=True),
    ]
    summaries = OrderSummaries(warehouse)
    with pytest.raises(MissingTableError):
        summaries.order_counts(march_range(1, 3))
    summaries.replace_range(make_lines_df(spark, lines))
    store_totals = [("A", 9, 9, 18, 2), ("B", 2, 2, 6, 3), ("C", 0, 0, -2, 0)]
    assert to_sorted_tuples(
        summaries.order_counts(march_range(1, 3)), *METRIC_COLUMNS
    ) == [*store_totals, (None, 11, 10, 22, 2)]
    filtered_df = summaries.order_counts(march_range(2, 9), ["B", "C"])
    assert to_sorted_tuples(filtered_df, *METRIC_COLUMNS) == [
        *store_totals[1:],
        (None, 2, 2, 4, 2),
    ]


def test_summary_counts_match_source_without_scanning_transactions(
    spark, warehouse, awkward_dir
):
    source = Warehouse(spark, awkward_dir)
    summaries = OrderSummaries(warehouse)
    date_range = DateRange(day("2025-12-20"), day("2026-03-04"))
    renames_df = source.read("store_renames")
    summaries.replace_range(source.lines())
    with executed_plans(spark) as plans:
        counts = to_sorted_tuples(
            summaries.order_counts(date_range), *METRIC_COLUMNS[:3]
        )
        inventory = summaries.terminal_inventory(renames_df, date_range).toArrow()
        summaries.calendar_order_counts().collect()
    assert find_table_scans("order_summaries", *plans) and not find_table_scans(
        "pos_transactions", *plans
    )

    eligible_df = source.lines(date_range).filter(is_in_store() & has_order_number())
    order_number = F.when(is_sale(), F.col("order_number"))
    distinct_counts = (
        F.count_distinct("store_name", order_number),
        F.count_distinct(order_number),
    )
    assert counts == to_sorted_tuples(
        eligible_df.withColumn("s", F.col("store_name"))
        .rollup("s")
        .agg(*distinct_counts)
    )
    assert_same_rows(
        inventory, terminals.terminal_inventory(source.lines(date_range), renames_df)
    )


@pytest.fixture(scope="module")
def arranged(spark, awkward_dir):
    """Yield bucketed edge-case lines, written in two ranges split mid-week, one of them twice."""
    lines_df = Warehouse(spark, awkward_dir).lines()
    later_range = DateRange(first=day("2026-03-04"))
    with scratch_catalog(spark) as catalog:
        table = ArrangedLines(catalog, buckets=8)
        for date_range in (later_range, DateRange(last=day("2026-03-03")), later_range):
            table.replace_range(lines_df, date_range)
        yield table


def test_queries_on_bucketed_lines_do_not_shuffle(spark, arranged, awkward_dir):
    source = Warehouse(spark, awkward_dir)
    for actual_df, expected_df in (
        (arranged.lines().drop("run"), source.lines()),
        (arranged.sales_gaps(), anomalies.sales_gaps(spark, awkward_dir)),
        (arranged.stockout_gaps(), anomalies.stockout_gaps(spark, awkward_dir)),
        (
            arranged.order_profiles(load_menu(source)),
            baskets.order_profiles(spark, awkward_dir),
        ),
    ):
        assert not has_shuffle(actual_df)
        assert_same_rows(actual_df, expected_df)
    assert not has_shuffle(arranged.store_day_profiles(march_range(2, 8)))
    assert has_shuffle(anomalies.sales_gaps(spark, awkward_dir))


def test_store_day_is_time_sorted_in_one_file_and_skewed_store_spans_partitions(
    arranged,
):
    store_days = []
    for path in arranged.lines().inputFiles():
        rows = pq.read_table(
            path.removeprefix("file://"), partitioning=None
        ).to_pylist()
        for prev_row, row in zip([None, *rows], rows):
            if prev_row and store_days[-1] == (row["store_name"], row["date"]):
                assert prev_row["datetime"] <= row["datetime"]
            else:
                store_days.append((row["store_name"], row["date"]))
    assert len(store_days) == len(set(store_days))

    skewed_store_df = arranged.store_day_profiles().filter("store_name = 'МАЯК'")
    task_totals_df = (
        skewed_store_df.select(F.spark_partition_id().alias("task"), "line_count")
        .groupBy("task")
        .sum()
    )
    lines_per_task = [row[-1] for row in task_totals_df.collect()]
    assert len(lines_per_task) >= 4 and max(lines_per_task) < sum(lines_per_task) / 2


def test_bucket_count_scales_with_volume_and_is_fixed_at_table_creation(
    spark, monkeypatch
):
    monkeypatch.setattr("tillbook.session.ROWS_PER_TASK", 182, raising=False)
    num_cores = spark.sparkContext.defaultParallelism
    noon = at("2026-03-02 12:00")
    for num_stores in (num_cores + 1, 2 * num_cores + 2):
        # One line per day is 182 rows in half a year, so each store needs one full bucket.
        initial_lines = [line(noon, store_name=f"S{n}") for n in range(num_stores)]
        next_week_df = make_lines_df(spark, [line(noon + timedelta(days=7))])
        with scratch_catalog(spark) as catalog:
            ArrangedLines(catalog).replace_range(make_lines_df(spark, initial_lines))
            table = ArrangedLines(catalog)
            table.replace_range(next_week_df, march_range(9, 15))
            assert describe_table(spark, table.name)["num_buckets"] == num_stores
            assert not has_shuffle(table.store_day_profiles())
            assert to_sorted_tuples(table.store_day_profiles(), "line_count") == [
                (1,)
            ] * (num_stores + 1)


def test_refresh_updates_derived_tables_without_rewriting_other_partitions(
    spark, catalog
):
    existing_lines = [
        line("2026-03-02 10:00", 1),
        line("2026-03-02 10:00", 1),
        line("2026-03-02 10:20", -1, is_return=True, order_number=9),
        line("2026-03-02 10:45:59", 2, order_number=None),
        line("2026-03-03 10:00", 3),
        line("2026-03-04 10:00", 4),
    ]
    catalog.table("pos_transactions").append(make_lines_df(spark, existing_lines))
    summaries = OrderSummaries(catalog)
    bucketed = ArrangedLines(catalog, DAY, buckets=3)
    for table in (summaries, bucketed):
        table.replace_range(catalog.lines())
    catalog_dir = Path(catalog.location.removeprefix("file:"))
    unaffected_files = set(catalog_dir.glob("*/date=2026-03-02/*.parquet"))

    orders_df = frame(spark, "pos_orders", [order(1, "2026-03-03 12:00:00")])
    terminal_map_df = frame(spark, "terminal_map", [{"rnm": "0001", "store": "A"}])
    result = refresh.refresh_all(catalog, orders_df, terminal_map_df, march_range(3, 4))

    assert {
        "order_summaries": 1,
        "arranged_lines": 1,
    }.items() <= result.rows_written.items()
    assert len(unaffected_files) == 3 and all(
        path.exists() for path in unaffected_files
    )
    assert to_sorted_tuples(
        summaries.order_counts(march_range(1, 9), ["A"]), *METRIC_COLUMNS
    )[0] == ("A", 1, 1, 101, 101)
    noon = at("2026-03-03 12:00")
    assert [row[2:] for row in to_sorted_tuples(bucketed.store_day_profiles())] == [
        (4, 3, at("2026-03-02 10:00"), at("2026-03-02 10:45:59"), 45, 1, 2),
        (1, 100, noon, noon, None, 1, 1),
    ]
    assert describe_table(spark, bucketed.name)["num_buckets"] == 3
    assert not has_shuffle(bucketed.sales_gaps())
