"""Tests that approximate aggregations stay within their error bounds."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import line, make_lines_df, to_sorted_tuples
from tests.comparing import run_sql
from tillbook.operators.estimates import estimate_product_reach
from tillbook.queries import estimates
from tillbook.queries.shared_sql import DEMAND, LINES

EXACT_REACH_SQL = f"""
WITH {LINES}
SELECT product, period, count(*), count(DISTINCT (store_name, date, order_number)),
    count(DISTINCT store_name)
FROM (SELECT *, unnest([strftime(date, '%Y-%m'), 'all']) AS period FROM lines)
WHERE NOT is_return AND product IS NOT NULL AND order_number IS NOT NULL GROUP BY 1, 2
"""
ORDER_VALUES_SQL = f"""
WITH {LINES}
SELECT month_start, unnest([store_name, NULL]), sum(revenue)::DOUBLE FROM lines
WHERE in_store AND NOT is_return AND order_number IS NOT NULL
GROUP BY month_start, store_name, date, order_number
"""
DEMAND_VALUES_SQL = f"""
WITH {DEMAND} SELECT date_trunc('month', date)::DATE, slot, day_type, demand::DOUBLE FROM demand
"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def sql_rows(folder, statement):
    return list(
        zip(*(column.to_pylist() for column in run_sql(folder, statement).columns))
    )


def test_approx_product_reach_is_close_to_exact_counts(spark, folder):
    approx_rows = to_sorted_tuples(estimates.approx_product_reach(spark, folder))
    exact_rows = sorted(sql_rows(folder, EXACT_REACH_SQL))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert np.allclose(
        [row[3:] for row in approx_rows], [row[3:] for row in exact_rows], rtol=0.04
    )


def test_high_cardinality_reach_is_unaffected_by_duplicates_and_partitioning(spark):
    single_line_df = make_lines_df(spark, [line("2026-03-02 10:00")])
    large_df = single_line_df.withColumn(
        "order_number", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    )
    approx_counts = [
        to_sorted_tuples(estimate_product_reach(lines_df), "approx_orders")
        for lines_df in (
            large_df,
            large_df.union(large_df.limit(30_000)).repartition(5),
        )
    ]
    assert approx_counts[0] == approx_counts[1]
    assert approx_counts[0][0][0] == pytest.approx(100_000, rel=0.04)


@pytest.mark.parametrize(
    ("query", "statement", "fractions"),
    [
        (estimates.approx_ticket_percentiles, ORDER_VALUES_SQL, (0.5, 0.9, 0.99)),
        (
            estimates.approx_slot_demand_percentiles,
            DEMAND_VALUES_SQL,
            (0.75, 0.9, 0.95),
        ),
    ],
    ids=["tickets", "demand"],
)
def test_approx_percentiles_are_observed_values_within_rank_error(
    spark, folder, query, statement, fractions
):
    values_by_key = defaultdict(list)
    for *key, value in sql_rows(folder, statement):
        values_by_key[tuple(key)].append(value)
    approx_rows = query(spark, folder).collect()
    assert len(approx_rows) == len(values_by_key)
    for *key, count, low, middle, high in approx_rows:
        values = np.array(values_by_key[tuple(key)])
        assert count == len(values) and low <= middle <= high
        for fraction, estimate in zip(fractions, (low, middle, high)):
            assert estimate in values
            assert (values < estimate).mean() <= fraction + 0.01
            assert (values <= estimate).mean() >= fraction - 0.01
