"""Tests that importing and aggregating transaction lines avoid shuffling every input row."""

import re

import pytest

from tests.builders import line, make_lines_df, to_sorted_tuples, write_tables
from tests.comparing import assert_same_rows
from tests.plans import executed_plans, get_executed_plan
from tillbook.operators import rollups
from tillbook.sources.warehouse import Warehouse


@pytest.mark.parametrize(("days", "is_shuffled"), [(2, False), (9, True)])
def test_import_shuffles_only_to_avoid_small_files(
    spark, catalog, tmp_path, days, is_shuffled
):
    lines = [line(f"2026-03-0{n % days + 1} 10:00", n % 50) for n in range(18_000)]
    source = Warehouse(spark, write_tables(tmp_path, pos_transactions=lines))
    with executed_plans(spark) as plans:
        assert catalog.import_tables(source, "pos_transactions") == {
            "pos_transactions": len(lines)
        }
    (write_plan,) = (plan for plan in plans if "CollectMetrics" in plan)
    assert ("Exchange" in write_plan) == is_shuffled
    assert len(catalog.lines().inputFiles()) == days
    assert_same_rows(catalog.lines(), source.lines())


def test_distinct_product_count_handles_common_and_rare_names(spark):
    names = [f"Tea {n}" for n in range(1_000)]
    products_by_store = {"A": [*names, *names, None, ""], "B": names[::2], "C": [None]}
    lines_df = make_lines_df(
        spark,
        [
            line("2026-03-02 10:00", 0.1, store_name=s, product=p)
            for s in products_by_store
            for p in products_by_store[s]
        ],
    )
    totals_df = rollups.aggregate_store_days(lines_df)
    assert not re.search(
        r"Exchange hashpartitioning\(date.*product", get_executed_plan(totals_df)
    )
    assert to_sorted_tuples(totals_df.drop("date")) == [
        ("A", 2002, 2002, 200.2, 1001),
        ("B", 500, 500, 50, 500),
        ("C", 1, 1, 0.1, 0),
    ]
