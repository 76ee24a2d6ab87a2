"""Tests for the weekly and monthly reports, using data small enough to verify by hand."""

import re
from datetime import timedelta

import pytest
from pytest import approx

from tests.builders import (
    at,
    day,
    make_shift_row,
    line,
    make_lines_df,
    rule_rows,
    sheet_rows,
    to_sorted_tuples,
    write_tables,
)
from tests.plans import executed_plans, find_table_scans
from tillbook.config import MonthlyThresholds
from tillbook.plans import monthly_report, weekly_report
from tillbook.plans.inputs import load_menu
from tillbook.plans.monthly_report import MonthlyReport
from tillbook.plans.weekly_report import WeeklyReport, last_complete_week
from tillbook.sources.warehouse import Warehouse

MONDAY = day("2026-03-30")
SHEET = sheet_rows(
    ("Star", "Drink", "Tea", 1),
    ("Gem", "Drink", "Tea", 0),
    ("Bore", "Drink", "Tea", 0),
    ("Mochi", "Dessert", "Sweets", 0),
)
RULES = rule_rows(
    ("write_off", "списание"), ("keyword", "тапиок", "Toppings & Modifiers", "Extra")
)


def orders(time, store, product, price, order_numbers, **overrides):
    fields = {"store_name": store, "product": product, **overrides}
    return [
        line(time, price, order_number=number, **fields) for number in order_numbers
    ]


def make_two_weeks_of_sales():
    """Build transaction lines for the report week and the week before it.

    In the report week, both stores sell 50 drinks. Store A attaches a dessert to 20 orders and
    store B to 2. Store A's cash sales drop to zero.
    """
    prior_week = "2026-03-23 10:00"
    this_week = "2026-03-30 10:00"
    return [
        *orders(prior_week, "A", "Star", 100, range(60), transaction_type="Cash"),
        *orders(prior_week, "A", "Gem", 350, range(60, 70)),
        *orders(prior_week, "B", "Bore", 200, range(15)),
        *orders(this_week, "A", "Star", 100, range(25)),
        *orders(this_week, "A", "Gem", 350, range(25, 50)),
        *orders("2026-03-30 10:45", "A", "Mochi", 200, range(20)),
        *orders(this_week, "A", "Тапиока", 50, [0]),
        *orders("2026-03-30 11:30", "A", "Тапиока", 50, [1]),
        *orders(this_week, "A", "Списание", 0, [2]),
        *orders(this_week, "B", "Bore", 20, range(50)),
        *orders("2026-03-30 12:00", "B", "Mochi", 200, range(2)),
        *orders(this_week, "UNKNOWN_0009", "Star", 0, [None]),
        line("2026-04-06 10:00", 99_999),
    ]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    live_sheet = {
        "sheet_id": 1,
        "fetched_on": MONDAY,
        "row_no": 1,
        "day_text": "30.03.2026",
        "headers": ["Kiosk - early", "Kiosk - late", "Mall B - day"],
        "cells": ["Zoe", "Max", "Sam"],
    }
    warehouse_dir = write_tables(
        tmp_path_factory.mktemp("shops"),
        pos_transactions=make_two_weeks_of_sales(),
        product_sheet=SHEET,
        product_rules=RULES,
        shift_snapshots=[make_shift_row("2026-03-23", "A", "early", "Last week's")],
        shift_sheets=[live_sheet],
        store_aliases=[{"store": "A", "alias": "KIOSK"}],
    )
    return Warehouse(spark, warehouse_dir)


@pytest.fixture(scope="module")
def weekly(spark, source, tmp_path_factory):
    """Write the weekly report and return a function that reads columns from one section."""
    output_dir = tmp_path_factory.mktemp("weekly")
    counts = WeeklyReport(source).write(str(output_dir))
    assert counts.keys() == weekly_report.SECTION_ORDER.keys() and all(counts.values())
    sections = {
        name: weekly_report.read_section(spark, output_dir, name, MONDAY)
        for name in counts
    }
    return lambda name, *columns: to_sorted_tuples(sections[name], *columns)


def test_default_week_is_last_complete_week(source):
    assert [last_complete_week(MONDAY + timedelta(days=n)) for n in (7, 13)] == [
        MONDAY,
        MONDAY,
    ]
    with pytest.raises(ValueError, match="Monday"):
        WeeklyReport(source, day("2026-03-31"))


def test_weekly_report_scans_transactions_three_times_with_partition_pruning(
    spark, source, tmp_path
):
    working_copy = source.working_copy(
        "pos_transactions", "product_sheet", "product_rules"
    )
    working_copy.table("pos_transactions").append(
        make_lines_df(spark, [line("2026-03-01 10:00")])
    )
    with executed_plans(spark) as plans:
        report = WeeklyReport(working_copy)
        report.write(str(tmp_path))
        headline = to_sorted_tuples(report.headline().drop("week_start"))
    latest_date_scan, *other_scans = find_table_scans("pos_transactions", *plans)
    assert "(1 paths)" in latest_date_scan and "date=2026-04-06" in latest_date_scan
    scanned_dates = [re.findall("date=(2026-..-..)", scan) for scan in other_scans]
    assert scanned_dates == [["2026-03-23", "2026-03-30"]] * 2
    assert headline == [
        ("channel", "card", 16750, 6500),
        ("channel", "cash", 0, 6000),
        ("orders", "A", 50, 70),
        ("orders", "B", 50, 15),
        ("sales_gaps", "A", 0, 0),
        ("sales_gaps", "B", 1, 0),
        ("sales_gaps", "UNKNOWN_0009", 0, 0),
        ("store", "A", 15350, 9500),
        ("store", "B", 1400, 3000),
        ("store", "UNKNOWN_0009", 0, 0),
    ]


def test_sales_sections(weekly):
    assert weekly(
        "store_matrix", "store", "this_week", "avg_4w", "trend", "net_impact"
    ) == [
        ("A", 15350, 2375, "↑ 61.6%", "+₽5,850"),
        ("B", 1400, 750, "↓ 53.3%", "-₽1,600"),
    ]
    chain_trend = weekly("chain_trend", "this_week", "prior_week", "status")
    assert chain_trend == [(16750, 12500, "Breakout")]
    assert weekly("snapshot", "order_key", "order_count", "ticket") == [
        ("number", 50, 335),
        ("store_number", 100, 167.5),
    ]
    assert weekly("callouts", "callout", "store") == [("top_growth", "A")]
    assert weekly("traffic_ticket", "store", "driver") == [
        ("A", "Ticket"),
        ("B", "Traffic"),
    ]
    assert weekly("channels", "payment_type", "share_pct") == [
        ("card", 100),
        ("cash", 0),
    ]


def test_basket_sections(weekly):
    basket_sizes = weekly("basket_size", "store", "avg_basket", "basket_rank")
    assert basket_sizes == [("A", 307, 1), ("B", 28, 2)]
    assert weekly("chain_basket", "order_key", "avg_basket", "prior_basket") == [
        ("number", 335, approx(12500 / 70)),
        ("store_number", 167.5, approx(12500 / 85)),
    ]
    assert weekly("attach_rates", "food_attach_pct", "topping_attach_pct") == [
        (4, 0),
        (40, 4),
    ]
    assert weekly(
        "upsell_gap", "store", "benchmark_pct", "food_price", "opportunity"
    ) == [
        ("A", 31, 200, "Top Tier"),
        ("B", 31, 200, "+₽2,700 / wk"),
    ]


def test_product_sections(weekly):
    assert weekly("categories", "category", "revenue") == [
        ("Dessert", 4400),
        ("Drink", 12250),
        ("Toppings & Modifiers", 100),
    ]
    assert ("Tea ★", 2500) in weekly("subcategories", "group_label", "revenue")
    assert weekly("menu_signals", "name", "action", "rationale") == [
        ("Bore", "Cut", "8.2% of its category; -67% on the week"),
        ("Gem", "Promote", "Sells well without being featured; +150% on the week"),
        ("Star", "Review", "Featured, yet weak or falling; -58% on the week"),
    ]


def test_anomaly_sections_include_staff_from_live_sheet(weekly):
    assert weekly("cash_drops", "store", "baseline_ratio", "alert", "staff") == [
        ("A", approx(6000 / 9500), "High Alert", "Zoe (early), Max (late)")
    ]
    assert weekly("low_sales", "store", "rolling_avg", "staff") == [
        ("B", 3000, "Sam (day)")
    ]
    assert weekly(
        "sales_gaps", "store", "start_label", "gap_minutes", "match_kind"
    ) == [("B", "10:00", 120, "partial")]
    assert weekly("stockout_gaps", "store", "gap_minutes", "revenue_in_gap") == [
        ("A", 90, 4000)
    ]


def test_invalid_product_sheet_falls_back_to_keywords_in_weekly_report_only(source):
    menu = load_menu(source, source.read("product_sheet").drop("subcategory"))
    weekly_sections = WeeklyReport(source, MONDAY, menu=menu).product_sections()
    monthly_sections = MonthlyReport(source, menu=menu).sections()
    assert to_sorted_tuples(weekly_sections["categories"], "category") == [
        ("Other",),
        ("Toppings & Modifiers",),
    ]
    assert to_sorted_tuples(
        monthly_sections["categories"], "month_start", "category"
    ) == [(day("2026-03-01"), "Uncategorised")]


def test_monthly_rerun_overwrites_only_target_months(spark, tmp_path):
    revenues = {1: (9000, 6000, 2000), 2: (3000, 20000, 1400), 3: (1, 1, 1)}
    lines = [
        line(at(f"2026-0{month}-10 10:00"), revenue, product=product)
        for month, amounts in revenues.items()
        for product, revenue in zip(("Star", "Gem", "Bore"), amounts)
    ]
    tables = {"pos_transactions": lines, "product_sheet": SHEET, "product_rules": RULES}
    warehouse = Warehouse(spark, write_tables(tmp_path, **tables))
    output_dir = str(tmp_path / "report")
    january = day("2026-01-01")
    february = day("2026-02-01")

    def read_section_rows(section, *columns):
        return to_sorted_tuples(
            spark.read.parquet(f"{output_dir}/{section}"),
            "month_start",
            "name",
            *columns,
        )

    MonthlyReport(warehouse, [day("2026-01-20"), february]).write(output_dir)
    assert read_section_rows("promote") == [(january, "Gem"), (february, "Gem")]
    assert read_section_rows("demote", "reason") == [
        (february, "Star", "low revenue + MoM")
    ]
    assert read_section_rows("cut", "trend") == [(february, "Bore", "↓ 30.0%")]

    sections = {
        name: monthly_report.read_section(spark, output_dir, name, february)
        for name in monthly_report.SECTION_ORDER
    }
    assert [row.name for row in sections["products"].collect()] == [
        "Star",
        "Gem",
        "Bore",
    ]

    MonthlyReport(
        warehouse, limits=MonthlyThresholds(promote_min_revenue=50_000)
    ).write(output_dir)
    assert read_section_rows("promote") == [(january, "Gem")]
