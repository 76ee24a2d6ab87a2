"""Tests for operators that distribute large groups across tasks, against brute-force references."""

from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import day, line, make_lines_df, to_sorted_tuples
from tests.comparing import assert_same_rows, run_sql
from tillbook.config import TAPIOCA
from tillbook.functions.calendar import WEEK
from tillbook.operators import affinity, gaps, graph, identity, ranking, staffing
from tillbook.operators.menu import NameRules, with_product_attributes
from tillbook.plans.inputs import load_menu
from tillbook.queries.baskets_sql import PAIR_LIFT
from tillbook.session import preferred_setting
from tillbook.sources.warehouse import Warehouse


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small test data still spans multiple tasks."""
    with preferred_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.fixture
def scores(spark):
    """Return three skewed weeks of scores (400, 30 and 1 rows) in which most values tie."""
    rng = Random(1)
    weeks = [day("2026-03-02")] * 400 + [day("2026-03-09")] * 30 + [day("2026-03-16")]
    rows = [
        (week, n, rng.choice([0.0, 0.0, rng.random()])) for n, week in enumerate(weeks)
    ]
    return spark.createDataFrame(rows, "week_start date, id long, value double")


def test_distributed_rank_matches_window_row_number(scores, many_tasks):
    order_by = [F.desc("value"), "id"]
    window_rank = F.row_number().over(
        Window.partitionBy("week_start").orderBy(*order_by)
    )
    assert_same_rows(
        ranking.with_rank(scores, WEEK, order_by),
        scores.withColumn("rank", window_rank),
    )


def test_percentiles_are_interpolated_across_tasks(scores, many_tasks):
    expected = scores.toPandas().groupby("week_start")["value"].quantile(0.83)
    actual = to_sorted_tuples(
        ranking.percentile_per_period(scores, WEEK, "value", 0.83)
    )
    assert np.allclose([percentile for _, percentile, _ in actual], expected)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = Random(2).sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((299, leaf) for leaf in range(200, 299))]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300), (303, 303)]
    roots_df = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    expected = [
        (node, min(component))
        for node, component in reference_components(range(304), edges).items()
    ]
    assert to_sorted_tuples(roots_df) == [
        (node, root) for node, root in expected if node != root
    ]


def one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_product_name_clusters_match_brute_force_edit_distance(spark):
    rng = Random(3)
    names = {"".join(rng.choices("аб🧋c", k=rng.randint(1, 7))) for _ in range(150)}
    lines_df = make_lines_df(
        spark, [line("2026-03-02 10:00", product=name) for name in names]
    )
    clusters = reference_components(
        names, [pair for pair in combinations(names, 2) if one_edit_apart(*pair)]
    )
    expected = sorted(
        (name, min(cluster), len(cluster), 1) for name, cluster in clusters.items()
    )
    assert (
        to_sorted_tuples(identity.cluster_product_names(lines_df, NameRules()))
        == expected
    )


def test_substring_join_finds_all_matches(spark):
    texts = ["", "а", "аб", "баб", "🧋аб", "ааа", "аа", "абаб", "в" * 50]
    texts_df, substrings_df = (
        spark.createDataFrame(zip(texts), f"{name} string") for name in "wp"
    )
    result_df = staffing.join_on_substring(texts_df, "w", substrings_df, "p").distinct()
    expected = [
        (text, substring)
        for text, substring in product(texts, texts)
        if substring and substring in text
    ]
    assert to_sorted_tuples(result_df, "w", "p") == sorted(expected)


@pytest.mark.parametrize("max_basket_lines", [0, 2])
def test_pair_lift_is_independent_of_basket_size_threshold(
    spark, awkward_dir, max_basket_lines
):
    lines_df = Warehouse(spark, awkward_dir).lines()
    pairs_df = affinity.compute_pair_lift(lines_df, max_basket_lines=max_basket_lines)
    assert_same_rows(pairs_df, run_sql(awkward_dir, PAIR_LIFT))


def test_pair_lift_counts_large_orders_without_quadratic_blowup(spark):
    names = [f"P{n:05}" for n in range(40_000)]
    baskets = [names, names, names[:2]]
    lines = [
        line("2026-03-02 10:00", product=name, order_number=order_number)
        for order_number, basket in enumerate(baskets)
        for name in basket
    ]
    assert to_sorted_tuples(
        affinity.compute_pair_lift(make_lines_df(spark, lines))
    ) == [(*names[:2], 3, 3, 3, 1.0)]


def test_product_attributes_match_with_and_without_broadcast(spark, awkward_dir):
    warehouse = Warehouse(spark, awkward_dir)
    args = (
        warehouse.lines(),
        load_menu(warehouse).describe,
        "is_product",
        "name",
        "category",
    )
    broadcast_df = with_product_attributes(*args)
    direct_df = with_product_attributes(*args, max_broadcast_bytes=0)
    assert len(direct_df.inputFiles()) == 2
    assert_same_rows(direct_df.filter("is_product"), broadcast_df.filter("is_product"))


@pytest.mark.parametrize("minutes", [1, 14, 46, 200])
def test_gaps_of_any_length_are_found_across_buckets(spark, awkward_dir, minutes):
    sales_df = gaps.get_store_sales(Warehouse(spark, awkward_dir).lines())
    events_df = gaps.aggregate_sale_events(sales_df, gaps.indicates_stock(TAPIOCA))
    events_by_store_day = {}
    for event in sorted(events_df.collect()):
        events_by_store_day.setdefault((event.store, event.date), []).append(event)

    def find_long_gaps(times):
        return [
            (a, b)
            for a, b in zip(times, times[1:])
            if (b - a).total_seconds() >= minutes * 60
        ]

    expected_sales_gaps = [
        (*key, *gap)
        for key, rows in events_by_store_day.items()
        for gap in find_long_gaps([e.datetime for e in rows])
    ]
    expected_marker_gaps = [
        (*key, start, end, sum(e.kopecks for e in rows if start < e.datetime < end))
        for key, rows in events_by_store_day.items()
        for start, end in find_long_gaps([e.datetime for e in rows if e.is_marked])
    ]
    assert [
        row[:4] for row in to_sorted_tuples(gaps.sales_gaps(sales_df, minutes))
    ] == expected_sales_gaps
    actual = to_sorted_tuples(gaps.find_marker_gaps(events_df, minutes))
    assert [(*row[:4], row[4] * 100) for row in actual] == expected_marker_gaps
