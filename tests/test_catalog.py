"""Tests for reading and writing tables by name in the Spark session catalog."""

import re

import pytest

from tests.builders import (
    daily,
    day,
    frame,
    line,
    make_lines_df,
    to_sorted_tuples,
    make_order_version,
)
from tests.plans import get_executed_plan
from tests.stops import stopped_while_writing
from tillbook.functions.calendar import DateRange
from tillbook.plans import refresh
from tillbook.queries import sales, streams
from tillbook.sinks.tables import ForeignTableError
from tillbook.sources.parquet import MissingTableError

TABLES = ("pos_transactions", "daily_sales", "product_sales")


def test_refresh_deduplicates_orders_and_applies_corrections_to_all_tables(
    spark, catalog
):
    existing_lines = [line(f"2026-03-0{n} 10:00", n) for n in (1, 2, 3, 4)]
    catalog.table("pos_transactions").append(make_lines_df(spark, existing_lines))
    catalog.table("daily_sales").append(frame(spark, "daily_sales", [daily(None, 0)]))
    refresh.refresh_rollups(catalog)

    def ingest_orders(*deliveries):
        orders = frame(spark, "pos_orders", deliveries)
        terminals = frame(spark, "terminal_map", [])
        return refresh.refresh_from_current_orders(catalog, orders, terminals)

    def assert_revenue_in_all_tables(*expected):
        for table_name in TABLES:
            df = spark.table(catalog.full_name(table_name)).filter("revenue <> 0")
            assert to_sorted_tuples(df.selectExpr("day(date)", "revenue")) == list(
                expected
            )

    initial_orders = (
        make_order_version(1, 1, 1, 10.0),
        make_order_version(2, 1, 1, 10.0),
        make_order_version(3, 2, 3, 20.0),
    )
    result = ingest_orders(
        *initial_orders,
        make_order_version(4, 3, 4, 30.0),
        make_order_version(5, 3, 4, deleted=True),
        make_order_version(6, 4, None),
    )
    assert_revenue_in_all_tables((1, 10), (2, 2), (3, 20))
    assert result.rows_written == dict(zip(TABLES, (2, 8, 2)))
    assert to_sorted_tuples(refresh.untimed_orders(catalog).read(), "delivery_id") == [
        (6,)
    ]

    corrections = (
        make_order_version(7, 1, None, deleted=True),
        make_order_version(8, 2, 5, 21.0),
        make_order_version(9, 4, 6, 40.0),
    )
    for failing_table in ("merged_orders", "daily_sales"):
        with stopped_while_writing(failing_table):
            ingest_orders(*corrections)
    ingest_orders(*corrections)
    assert_revenue_in_all_tables((2, 2), (5, 21), (6, 40))
    assert to_sorted_tuples(refresh.untimed_orders(catalog).read()) == []
    assert catalog.latest_date() == day("2026-03-06")


def test_foreign_table_is_read_only(spark, catalog):
    with pytest.raises(MissingTableError):
        catalog.lines()
    table_name = catalog.full_name("pos_transactions")
    lines_df = make_lines_df(spark, [line("2026-03-02 10:00", 70)])
    lines_df.write.saveAsTable(table_name)
    for source_args in ((catalog.folder,), ("unused", table_name)):
        assert to_sorted_tuples(
            sales.weekly_chain_basket(spark, *source_args), "avg_basket"
        ) == [(70,), (70,)]
    assert catalog.latest_date() == day("2026-03-02")
    assert to_sorted_tuples(
        streams.stream_daily_sales(spark, catalog.folder), "revenue"
    ) == [(70,)]
    with pytest.raises(ForeignTableError):
        catalog.table("pos_transactions").append(lines_df)


def test_date_range_prunes_daily_sales_month_partitions(spark, catalog):
    daily_rows = [daily(f"2026-0{month}-15", month) for month in (1, 2, 3, 4)]
    catalog.table("daily_sales").append(frame(spark, "daily_sales", daily_rows))
    df = catalog.read("daily_sales", DateRange(day("2026-02-10"), day("2026-03-10")))
    assert to_sorted_tuples(df, "revenue") == [(2,)]
    assert re.search(
        r"PartitionFilters: \[[^]]*month_start#\d+ >= 2026-02-01", get_executed_plan(df)
    )
    assert len(df.inputFiles()) == 2
