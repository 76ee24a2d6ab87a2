"""Tests that return matching minimizes shuffled data and is consistent across code paths."""

import re

import pytest

from tests.builders import line, make_lines_df, to_sorted_tuples
from tests.plans import executed_plans
from tillbook.operators import returns

RETURN = {"is_return": True, "qty": -1.0}
LINES = [
    *(
        line("2026-03-02 10:00", order_number=1, product=name)
        for name in ("Tea", "Tea", None)
    ),
    line("2026-03-02 11:00", order_number=2),
    *(
        line("2026-03-02 12:00", order_number=3, product=name)
        for name in ("Tea", None, "Mochi")
    ),
    *(
        line("2026-03-03 10:00", -100, order_number=4, product=p, **RETURN)
        for p in (None, "Tea")
    ),
    line("2026-03-03 11:00", -100, order_number=5, product="Mochi", **RETURN),
]
EXPECTED_MATCHES = [(4, 200, 1, "matched"), (5, 100, None, "no_sale")]


def collect_return_matches(spark):
    matches_df = returns.match_returns_to_sales(make_lines_df(spark, LINES))
    return to_sorted_tuples(
        matches_df, "return_number", "refund", "sale_number", "status"
    )


def test_matching_does_not_shuffle_by_product_or_order_number(spark):
    with executed_plans(spark) as plans:
        assert collect_return_matches(spark) == EXPECTED_MATCHES
    shuffle_keys = re.findall(r"Exchange hashpartitioning\(.*", "\n".join(plans))
    assert shuffle_keys and not [
        key for key in shuffle_keys if "product" in key or "order_number" in key
    ]


@pytest.mark.parametrize("limit", ["ROWS_PER_TASK", "_SIEVE_BITS"])
def test_matches_unchanged_by_skewed_store_day_or_saturated_prefilter(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(returns, limit, 1)
    assert collect_return_matches(spark) == EXPECTED_MATCHES
