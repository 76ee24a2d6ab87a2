"""Tests for reading manually maintained CSV sheets and writing user-facing exports."""

import csv
import json
from collections import Counter
from pathlib import Path

import pytest

from tests.builders import day, line, make_lines_df, to_sorted_tuples, write_tables
from tillbook.config import CookingSettings, Ingredient
from tillbook.functions.calendar import DateRange
from tillbook.operators import cooking, rota
from tillbook.operators.menu import Menu, NameRules
from tillbook.plans import studies
from tillbook.queries.cooking import cooking_backtest_json, cooking_plan_backtest
from tillbook.schemas import SchemaError
from tillbook.session import preferred_setting
from tillbook.sources import sheets
from tillbook.sources.warehouse import Warehouse


@pytest.fixture
def saved(tmp_path):
    def write_sheet(content, encoding="utf-8"):
        path = tmp_path / "sheet.csv"
        path.write_text(content, encoding)
        return str(path)

    return write_sheet


def read_csv_rows(directory):
    rows = []
    for part_file in sorted(Path(directory).glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_product_sheet_allows_missing_status_and_preserves_row_order(
    spark, saved, encoding
):
    path = saved(
        "product_ru,category,subcategory,product,featured\r\n"
        'Чай (no balls),Drink,Tea,"Tea, ""plain""",1.0\r\n'
        "Чай,Drink,,Tea,\r\n",
        encoding,
    )
    menu = Menu(
        sheets.read_product_sheet(spark, path), NameRules(suffixes=("(no balls)",))
    )
    assert to_sorted_tuples(menu.hierarchy()) == [
        (1, "Чай (no balls)", "Drink", "Tea", 'Tea, "plain"', None, 1, "Чай", True),
        (2, "Чай", "Drink", None, "Tea", None, 0, "Чай", False),
    ]


def test_product_sheet_with_status_keeps_only_mapped_rows(spark, saved):
    path = saved(
        "product_ru,category,subcategory,product,status\nА,,,,mapped\nБ,,,,draft\n"
    )
    menu = Menu(sheets.read_product_sheet(spark, path), NameRules())
    assert to_sorted_tuples(menu.hierarchy(), "product", "featured") == [("А", 0)]


def test_missing_required_column_yields_empty_hierarchy(spark, saved):
    sheet_df = sheets.read_product_sheet(
        spark, saved("product_ru,category\nЧай,Drink\n")
    )
    assert Menu(sheet_df, NameRules()).hierarchy().count() == 0


def test_wide_rota_parses_store_and_shift_from_header(spark, saved):
    path = saved(
        "Дата,А - утро,А - утро,Б - СЕВЕР - вечер,,проверка,Склад\n"
        "2.3.2026,Ася,Яна, ,x,ok,Лев\n"
        "Итого,1,1,1,,,\n"
        "03.03.2026,,,Борис,,,\n",
        "utf-8-sig",
    )
    assignments_df = rota.parse_live_assignments(
        sheets.read_rota(spark, [path], day("2026-03-01"))
    )
    assert to_sorted_tuples(
        assignments_df, "row_no", "column_no", "store", "shift", "employee"
    ) == [
        (1, 1, "А", "утро", "Ася"),
        (1, 2, "А", "утро", "Яна"),
        (1, 6, "Склад", None, "Лев"),
        (3, 3, "Б - СЕВЕР", "вечер", "Борис"),
    ]
    with pytest.raises(SchemaError):
        sheets.read_rota(spark, [saved("Day,А - утро\n")], day("2026-03-01"))


def test_sales_sheet_is_read_without_cleaning(spark, saved):
    path = saved(
        "date,store,cash,total\n2025-01-01, Маяк ,cash,many\n,,,1.5\n", "utf-8-sig"
    )
    rows = to_sorted_tuples(sheets.read_legacy_sales(spark, path))
    assert rows == [("2025-01-01", " Маяк ", "cash", None), (None, None, None, 1.5)]


def test_large_sales_sheet_is_split_across_tasks_and_preserves_multiline_cells(
    spark, tmp_path
):
    header = "date,store,cash,total\n"
    plain_row = '2025-01-01,"А, ""Б""",cash,1\n'
    (tmp_path / "plain.csv").write_text(header + plain_row * 2000, "utf-8")
    (tmp_path / "with breaks.csv").write_text(
        f'{header}2025-01-02,"В\nГ",cash,2\n', "utf-8"
    )
    with preferred_setting(spark, "spark.sql.files.maxPartitionBytes", "10k"):
        sales_df = sheets.read_legacy_sales(spark, str(tmp_path))
        rows = sales_df.selectExpr("store", "spark_partition_id() AS task").collect()
    assert Counter(row.store for row in rows) == {'А, "Б"': 2000, "В\nГ": 1}
    assert len({row.task for row in rows}) > 4


def test_sales_sheet_with_mismatched_header_is_rejected(spark, saved):
    with pytest.raises(Exception, match="FAILED_READ_FILE|header does not conform"):
        sheets.read_legacy_sales(
            spark, saved("store,date,cash,total\nА,2025-01-01,,1\n")
        ).collect()


def test_catalogue_export_round_trips_names_in_descending_revenue_order(
    spark, tmp_path
):
    names = [' Чай, "Луна" ', "Чай (большой)", "Back\\slash", "Two\nlines"]
    lines = [
        line("2026-03-02 10:00", 90 - n, product=name) for n, name in enumerate(names)
    ]
    source = Warehouse(spark, write_tables(tmp_path, pos_transactions=lines[::-1]))
    studies.export_catalogue(source, str(tmp_path))
    rows = read_csv_rows(tmp_path / "products_to_map")
    assert [row["product"] for row in rows] == names
    assert [row["likely_subproduct"] for row in rows] == [
        "false",
        "true",
        "false",
        "false",
    ]
    blank_columns = ["category", "subcategory", "product_mapped", "subproduct"]
    assert list(rows[0].items())[:4] == [(name, "") for name in blank_columns]


def test_gap_study_exports_gaps_and_matched_products(spark, tmp_path):
    def make_jelly_line(time):
        return line(time, product="Mango JELLY", is_topping=True)

    lines = [make_jelly_line("2026-03-02 10:00"), line("2026-03-02 11:00", 70.5)]
    lines += [
        make_jelly_line("2026-03-02 11:30:30"),
        make_jelly_line("2026-03-03 10:00"),
        make_jelly_line("2026-03-03 18:00"),
    ]
    source = Warehouse(spark, write_tables(tmp_path, pos_transactions=lines))
    date_range = DateRange(last=day("2026-03-02"))
    study = studies.study_gaps(source, str(tmp_path), Ingredient("jelly"), date_range)
    assert (study.gap_count, study.store_count, study.longest_minutes) == (1, 1, 90)
    assert [list(row.values()) for row in read_csv_rows(tmp_path / "gaps")] == [
        [
            "A",
            "2026-03-02",
            "2026-03-02 10:00:00.000000",
            "2026-03-02 11:30:30.000000",
            "90",
            "70",
        ]
    ]
    assert [row["product"] for row in read_csv_rows(tmp_path / "matched_products")] == [
        "Mango JELLY"
    ]


def test_cooking_plan_from_csv_with_custom_settings(spark, saved, tmp_path):
    demand_by_date = {
        "2026-03-02": 1,
        "2026-03-03": 2,
        "2026-03-04": 3,
        "2026-03-05": 10,
    }
    demand_by_date["2026-02-02"] = 50
    path = saved(
        "datetime,date,store_name,qty,is_return,transaction_type\n"
        + "".join(
            f"{date} 10:00:00,{date},А,{qty},False,Card\n"
            for date, qty in demand_by_date.items()
        )
        + "2026-03-05 11:00:00,2026-03-05,А,99,False,Non-Fiscal\n"
    )
    lines_df = sheets.read_ingredient_lines(spark, path)
    result = studies.plan_cooking(lines_df, str(tmp_path), CookingSettings(30, 40))

    assert result.plan.count() == 30
    assert to_sorted_tuples(
        result.plan.filter("recommended > 0"), "level", "recommended", "grams"
    ) == [
        ("avg", 4, 160),
        ("max", 10, 400),
        ("p75", 5, 200),
        ("p90", 8, 320),
        ("p95", 9, 360),
    ]
    p90_backtest_df = result.backtest.filter("level = 'p90'")
    assert to_sorted_tuples(p90_backtest_df, *cooking.BACKTEST_METRICS) == [
        (8, 5, 2, 40.0, 22, 42)
    ]

    studies.export_documents(cooking.build_plan_documents(result.plan), str(tmp_path))
    json_text = "".join(
        part_file.read_text("utf-8")
        for part_file in (tmp_path / "plan_json").glob("*.json")
    )
    (document,) = map(json.loads, json_text.splitlines())
    assert document["store"] == "А"
    assert document["plan"]["9:30 AM"]["Weekday"]["p90"] == 8
    assert document["plan"]["6:00 PM"]["Weekend"] == dict.fromkeys(cooking.LEVELS, 0)


def test_integer_percentile_is_not_rounded_up(spark):
    # Floating-point error can push values like 0.1 + 0.9 * (1.1 - 0.1) just above the exact result.
    lines = [line("2026-03-02 10:00", qty=0.1), line("2026-03-03 10:00", qty=1.1)]
    plan_df = cooking.build_percentile_plan(
        cooking.aggregate_slot_demand(make_lines_df(spark, lines)), 90
    )
    assert to_sorted_tuples(plan_df, "planned") == [(1,)]


def test_backtest_json_matches_backtest_rows(spark, awkward_dir):
    flattened_rows = [
        (store, slot, day_type, level, *metrics.values())
        for store, document in cooking_backtest_json(spark, awkward_dir).collect()
        for slot, day_types in json.loads(document).items()
        for day_type, levels in day_types.items()
        for level, metrics in levels.items()
    ]
    assert sorted(flattened_rows) == to_sorted_tuples(
        cooking_plan_backtest(spark, awkward_dir).drop("severity")
    )
