"""Tests for refreshing the transaction and rollup tables from orders, and for maintenance jobs."""

import pytest

from tests.builders import (
    daily,
    day,
    make_shift_row,
    frame,
    item,
    line,
    make_lines_df,
    order,
    to_sorted_tuples,
)
from tests.stops import stopped_while_writing
from tillbook.functions.calendar import DateRange
from tillbook.operators import flatten
from tillbook.plans import maintenance, refresh
from tillbook.plans.inputs import load_schedule
from tillbook.schemas import SchemaError
from tillbook.sources.parquet import MissingTableError

TABLES = ("pos_transactions", "daily_sales", "product_sales")
NOON = "2026-03-02 12:00:00"


@pytest.fixture
def terminal_map(spark):
    return frame(spark, "terminal_map", [{"rnm": "0001", "store": "A"}])


def test_flattens_items_and_modifiers_into_signed_lines(spark, terminal_map):
    positions = [
        item("Pearls", 30.0, is_modifier=True, total_discount=5.0),
        item("Cup", 9.0),
        None,
    ]
    tea = item(
        quantity=2.0, check_discount=20.0, total_discount=99.0, positions=positions
    )
    orders = [
        order(1, NOON, sale_nomenclatures=[tea]),
        order(
            2,
            NOON,
            sale_nomenclatures=[tea],
            is_return=True,
            customer_name="Заказ ОНЛАЙН",
        ),
        order(3, NOON, sale_nomenclatures=[None]),
        order(4, NOON, deleted=True),
        order(5, NOON, sale_nomenclatures=[]),
    ]
    lines = flatten.transactions(frame(spark, "pos_orders", orders), terminal_map)
    assert to_sorted_tuples(
        lines, "order_number", "product", "is_topping", "qty", "revenue"
    ) == [
        (1, "Pearls", True, 1, 25),
        (1, "Tea", False, 2, 180),
        (2, "Pearls", True, -1, -5),
        (2, "Tea", False, -2, -20),
        (3, None, False, 0, 0),
    ]


def test_first_payment_determines_store_and_transaction_type(spark, terminal_map):
    fallback_field_payment = {"kkt_number": "0001", "bank_sum": 0.0, "pay_bank": 1.0}
    cases = [
        ([fallback_field_payment, {"cash_sum": 1.0}], "A", "Card"),
        (
            [{"kkt_number": "990001", "bank_sum": 1.0, "pay_cash": 1.0}],
            "UNKNOWN_0001",
            "Mixed",
        ),
        (
            [{"kkt_number": "7", "cash_sum": 1.0, "nonfiscal": True}],
            "UNKNOWN_7",
            "Cash",
        ),
        ([{"kkt_number": "", "nonfiscal": True}], "UNKNOWN_scal", "Non-Fiscal"),
        (None, "UNKNOWN_scal", "Non-Fiscal"),
        ([None], "UNKNOWN_scal", "Unknown"),
    ]
    orders = [
        order(n, NOON, payments=payments) for n, (payments, _, _) in enumerate(cases)
    ]
    lines = flatten.transactions(frame(spark, "pos_orders", orders), terminal_map)
    expected = [(n, store, txn_type) for n, (_, store, txn_type) in enumerate(cases)]
    assert (
        to_sorted_tuples(lines, "order_number", "store_name", "transaction_type")
        == expected
    )


@pytest.mark.parametrize("stopped_at", TABLES)
def test_refresh_recovers_from_crash_while_writing_any_table(
    spark, warehouse, terminal_map, stopped_at
):
    stale = [line(f"2026-03-0{n} 10:00", n) for n in range(1, 6)]
    warehouse.table("pos_transactions").append(make_lines_df(spark, stale))
    refresh.refresh_rollups(warehouse)
    orders = frame(
        spark,
        "pos_orders",
        [
            order(1, NOON, sale_nomenclatures=[item(price=100.25), item(price=100.25)]),
            order(
                2,
                "2026-03-04 09:00:00",
                payments=[{"kkt_number": "0002", "cash_sum": 1.0}],
            ),
            order(3, "2026-03-05 09:00:00", deleted=True),
            order(4, "yesterday"),
        ],
    )

    with stopped_while_writing(f"{stopped_at}.parquet"):
        refresh.refresh_all(warehouse, orders, terminal_map)
    run = refresh.refresh_all(warehouse, orders, terminal_map)

    assert run.dates == DateRange(day("2026-03-02"), day("2026-03-04"))
    assert run.rows_written == dict(zip(TABLES, (3, 2 * 2 * 4, 2)))
    actual = [
        to_sorted_tuples(warehouse.read(name).filter("revenue <> 0"), "revenue")
        for name in TABLES
    ]
    assert actual[0] == [(1,), (5,), (100,), (100.25,), (100.25,)]
    assert actual[1] == actual[2] == [(1,), (5,), (100,), (200,)]
    assert to_sorted_tuples(
        refresh.untimed_orders(warehouse).read(), "delivery_id"
    ) == [(4,)]


def test_single_day_refresh_creates_tables_and_ignores_other_days(
    spark, warehouse, terminal_map
):
    orders = frame(
        spark, "pos_orders", [order(1, NOON), order(2, "2026-03-03 12:00:00")]
    )
    date_range = DateRange.day(day("2026-03-02"))
    run = refresh.refresh_all(warehouse, orders, terminal_map, date_range)
    assert to_sorted_tuples(refresh.summarise_run(warehouse, DateRange())) == [
        (day("2026-03-02"), "A", 1, 1, 100, 4, 1, 100)
    ]
    refresh.refresh_all(warehouse, orders.limit(0), terminal_map, run.dates)
    assert [warehouse.read(name).count() for name in TABLES] == [0, 0, 0]


def test_line_revenue_is_summed_at_full_precision(spark, warehouse, terminal_map):
    fractional_order = order(
        1, NOON, sale_nomenclatures=[item(price=99.99, quantity=0.5)] * 2
    )
    run = refresh.refresh_all(
        warehouse, frame(spark, "pos_orders", [fractional_order]), terminal_map
    )
    summary = refresh.summarise_run(warehouse, run.dates)
    assert to_sorted_tuples(summary, "revenue", "product_revenue") == [(99.99, 99)]


def test_rejects_orders_with_mismatched_schema(spark, warehouse, terminal_map):
    orders = frame(spark, "pos_orders", [order(1, NOON)])
    invalid_orders = orders.drop("payments").withColumn(
        "number", orders.number.cast("string")
    )
    with pytest.raises(SchemaError, match="number is string.*payments is missing"):
        refresh.refresh_transactions(warehouse, invalid_orders, terminal_map)
    assert not warehouse.has("pos_transactions")


@pytest.mark.parametrize(
    "job", [refresh.refresh_daily_sales, refresh.refresh_product_sales]
)
def test_rollup_requires_transaction_table(warehouse, job):
    with pytest.raises(MissingTableError):
        job(warehouse, DateRange.day(day("2026-03-02")))


def test_backfills_only_days_without_revenue(spark, warehouse):
    existing = [daily("2025-01-01", 50), daily("2025-01-02", 0, channel="online")]
    warehouse.table("daily_sales").append(frame(spark, "daily_sales", existing))
    legacy_rows = [
        {"date": date, "store": "Old A", "cash": "non-cash", "total": 10.9}
        for date in (
            "2025-01-01",
            "2025-01-02",
            "2025-01-03",
            "2025-01-03",
            "2025-01-32",
        )
    ]
    inputs = (
        frame(spark, "legacy_sales", legacy_rows),
        frame(spark, "store_renames", [{"old_name": "Old A", "store": "A"}]),
    )

    first_run = maintenance.backfill_daily_sales(warehouse, *inputs)
    second_run = maintenance.backfill_daily_sales(warehouse, *inputs)

    assert (first_run.inserted, first_run.skipped, first_run.rejected) == (3, 1, 1)
    assert (second_run.inserted, second_run.skipped) == (0, 4)
    assert to_sorted_tuples(
        warehouse.read("daily_sales"), "date", "payment_type", "revenue"
    ) == [
        (day("2025-01-01"), "card", 50),
        (day("2025-01-02"), "card", 10),
        (day("2025-01-02"), "online", 0),
        (day("2025-01-03"), "card", 10),
        (day("2025-01-03"), "card", 10),
        (day("2025-01-03"), "online", 0),
    ]
    rejected = spark.read.csv(first_run.rejected_csv, header=True)
    assert to_sorted_tuples(rejected, "date", "reason") == [("2025-01-32", "bad_date")]


@pytest.mark.parametrize("stopped", [False, True])
def test_reassignment_is_idempotent_and_reports_stale_dates(
    spark, warehouse, terminal_map, stopped
):
    existing = [
        *[line("2026-03-01 10:00", store_name="UNKNOWN_0001")] * 2,
        line("2026-03-01 10:00", store_name="UNKNOWN_0001", rnm="990001"),
        line("2026-03-02 10:00", store_name="B"),
    ]
    warehouse.table("pos_transactions").append(make_lines_df(spark, existing))
    if stopped:
        with stopped_while_writing("pos_transactions.parquet"):
            maintenance.reassign_unknown_terminals(warehouse, terminal_map)
    runs = [
        maintenance.reassign_unknown_terminals(warehouse, terminal_map)
        for _ in range(2)
    ]
    assert [run.stale_dates for run in runs] == [[day("2026-03-01")], []]
    assert to_sorted_tuples(warehouse.lines(), "store_name") == [
        ("A",),
        ("A",),
        ("B",),
        ("UNKNOWN_0001",),
    ]


def make_shift_sheet_row(fetched_on, cell, day_text="02.03.2026"):
    row_key = {"sheet_id": 1, "fetched_on": day(fetched_on), "row_no": 1}
    return {**row_key, "day_text": day_text, "headers": ["A - early"], "cells": [cell]}


def test_snapshot_is_fully_overwritten_even_by_empty_sheet(spark, warehouse):
    existing = [
        make_shift_row(f"2026-0{month}-02", "A", "early", f"Stored {month}")
        for month in (2, 3, 4)
    ]
    warehouse.table("shift_snapshots").append(frame(spark, "shift_snapshots", existing))
    fetches = [("2026-03-01", "Early"), ("2026-03-15", "Late"), ("2026-04-01", " ")]
    sheets = frame(
        spark, "shift_sheets", [make_shift_sheet_row(*fetch) for fetch in fetches]
    )
    for _ in range(2):
        assert maintenance.snapshot_rota(warehouse, sheets) == 1
        assert to_sorted_tuples(warehouse.read("shift_snapshots"), "employee") == [
            ("Late",),
            ("Stored 2",),
        ]


def test_schedule_falls_back_to_live_sheet_without_snapshot_table(spark, warehouse):
    sheets = frame(spark, "shift_sheets", [make_shift_sheet_row("2026-03-01", "Ada")])
    sheets.write.parquet(warehouse.path("shift_sheets"))
    assert to_sorted_tuples(load_schedule(warehouse), "source", "employee") == [
        ("sheet", "Ada")
    ]
