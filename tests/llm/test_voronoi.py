"""Tests for the Voronoi kNN join against brute-force scoring of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import to_sorted_tuples
from tillbook.llm.voronoi import JoinLayout, deal_out, quantize, find_top_matches

SMALL_TASKS = JoinLayout(max_pivots=16, group_queries=6, slice_rows=100)


def vectors(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, vector array<long>")
    return df.withColumns(
        dict.fromkeys(("group", "slice", "cell", "score"), F.lit("extra"))
    )


def brute_force_knn(queries, data, k):
    for query_id, query in sorted(queries):
        scores = [
            (-sum(map(int.__mul__, query, vector)), i)
            for i, vector in data
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def clustered(random):
    centres = np.vstack((np.eye(3), -np.eye(3))) * 1000
    return centres[random.integers(6, size=600)] + random.normal(0, 15, (600, 3))


VECTOR_GENERATORS = {
    "clustered": clustered,
    "spread": lambda random: random.normal(0, 30, (400, 24))
    * random.uniform(0, 3, (400, 1)),
    "ties and a hot vector": lambda random: random.integers(-1, 2, (400, 2)).clip(0),
    "beyond doubles": lambda random: 2**29 + random.integers(3, size=(200, 4)),
    "of all sizes": lambda random: random.normal(
        0, 8.0 ** random.integers(10, size=(200, 3))
    ),
}


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_top_k_matches_brute_force(spark, shape):
    data = list(
        enumerate(
            VECTOR_GENERATORS[shape](np.random.default_rng(2)).astype(int).tolist()
        )
    )
    result_df = find_top_matches(
        vectors(spark, data[::10]), vectors(spark, data), 5, SMALL_TASKS
    )
    assert to_sorted_tuples(result_df) == list(brute_force_knn(data[::10], data, 5))


def test_clustered_data_is_replicated_only_to_nearby_groups(spark):
    data = list(enumerate(clustered(np.random.default_rng(2)).astype(int).tolist()))
    _, candidates_df, _ = deal_out(
        vectors(spark, data[::10]), vectors(spark, data), 5, SMALL_TASKS
    )
    slice_counts = candidates_df.groupBy("group", "slice").count().collect()
    full_replication_count = len(data) * len({row.group for row in slice_counts})
    assert sum(row["count"] for row in slice_counts) < full_replication_count / 2
    assert max(row["count"] for row in slice_counts) < 1.5 * SMALL_TASKS.slice_rows


def test_default_layout_prunes_most_dot_products_for_clustered_vectors(spark):
    random = np.random.default_rng(3)
    product_count = spark.sparkContext.accumulator(0)
    centres = random.normal(0, 100, (20, 16))
    points = (
        centres[random.integers(20, size=20_000)] + random.normal(0, 5, (20_000, 16))
    ).round()
    data = list(enumerate(points.astype(int).tolist()))
    result_df = find_top_matches(
        vectors(spark, data[::50]), vectors(spark, data), 5, products=product_count
    )

    scores = points[::50] @ points.T
    scores[range(400), range(0, 20_000, 50)] = -np.inf
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert [row[2] for row in to_sorted_tuples(result_df)] == expected.ravel().tolist()
    assert 0 < product_count.value < scores.size / 4


def test_large_components_raise_only_when_returned_score_overflows(spark):
    def find_matches(embeddings, k):
        df = spark.createDataFrame(
            list(embeddings.items()), "vec_id long, x array<float>"
        )
        df = df.withColumn("vector", quantize(F.col("x")))
        return to_sorted_tuples(find_top_matches(df.filter("vec_id % 50 = 0"), df, k))

    assert find_matches(
        {0: [1.0, 0.0], 1: [1e7, 0.0], 2: [0.5, 0.0], 50: [0.0, 1e7]}, 5
    ) == [
        (0, 1, 1, 256 * 256 * 10**7),
        (0, 2, 2, 256 * 128),
        (0, 3, 50, 0),
        *((50, vec_id + 1, vec_id, 0) for vec_id in range(3)),
    ]
    cancelling_vectors = {
        0: [1e30, 1e30, 1.0],
        1: [1e30, -1e30, 1.0],
        2: [-1e30, 0.0, 0.0],
    }
    assert find_matches(cancelling_vectors, 1) == [(0, 1, 1, 256 * 256)]
    with pytest.raises(Exception, match="query 0 with vector 2 is no long"):
        find_matches(cancelling_vectors, 2)


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [0, 0]),
        (5, [-1, 0, 7]),
        (6, [1, 1]),
    ]
    invalid_rows = [(7, None), (8, [1, None]), (None, [9, 9]), (6, [1, 1]), (6, [5, 5])]
    df = vectors(spark, valid_rows + invalid_rows)
    assert to_sorted_tuples(find_top_matches(df, df, 9)) == list(
        brute_force_knn(valid_rows, valid_rows, 9)
    )


def test_empty_input_or_single_row_self_join_returns_no_matches(spark):
    single_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    for queries_df, data_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert find_top_matches(queries_df, data_df, 5).count() == 0


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.001, 1 / 256, 2.0**100, float("nan"), float("-inf"), None]
    df = spark.createDataFrame([(values,)], "embedding array<float>")
    (actual,) = df.select(quantize(F.col("embedding"))).first()
    assert actual == [128, -1, 1, 2**108, *[None] * 3]
