"""Exact top-k search by inner product, implemented as a Voronoi join.

See Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (VLDB 2012). An
extra coordinate lifts all vectors onto the unit sphere, where a higher inner product means a
shorter distance. Queries and data are assigned to their nearest pivot. Per-cell statistics bound
the distance to the k-th neighbour of any query in a cell, and a data vector is replicated only to
the query groups for which it lies within that bound.

Oversized query cells are split into several groups, and each group's data into slices, so a task
holds two blocks of bounded size regardless of skew. Within a task, each query prunes the cells that
cannot beat its current k-th best score; see ``ball_search``. Pruning is most effective on clustered
vectors. Uniformly distributed high-dimensional vectors all fall within the bounds, so the join
degrades to a blocked product of the queries with all rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import inf, isqrt, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillbook.llm.ball_search import search_top_k
from tillbook.llm.batches import (
    to_list_array,
    list_parent_indices,
    ranges,
    struct_array,
)
from tillbook.llm.corpus import checkpoint_and_cleanup

_MATCH_COLUMNS = ("query_id", "vec_id", "score", "overflow")
_LONG_RANGE = (-(2**63), 2**63 - 1)
# Vectors below this squared norm are multiplied exactly in doubles, which are much faster than
# arbitrary-precision integers.
_MAX_SQUARE_FOR_DOUBLES = 2.0**52
# Rounding error in the distances must never exclude a vector tied with the k-th neighbour.
_DISTANCE_TOLERANCE = 1e-5
_SAMPLE_PER_PIVOT = 8
_BATCH_SIZE = 256


@dataclass(frozen=True)
class JoinLayout:
    """Partitioning settings for the join. They do not affect the result."""

    # Pivots are chosen from a collected sample of eight times as many vectors.
    max_pivots: int = 1024
    group_queries: int = 2**15
    slice_rows: int = 2**15


class _QueryGroups(NamedTuple):
    """Assignment of query cells to groups.

    Cell c's queries are distributed over ``parts[c]`` groups starting at ``first[c]``. All their
    candidates lie within ``reach[c]`` of the cell's pivot. Group g has ``slices[g]`` tasks.
    """

    first: np.ndarray
    parts: np.ndarray
    reach: np.ndarray
    slices: np.ndarray


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to floor(``scale`` * x) as a double, or null if it is not finite."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        # Doubles outside the long range are already integers.
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled)).when(
            F.abs(x) < inf, scaled
        )

    return F.transform(vector, quantize_component)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    vector = F.col("vector").cast("array<long>" if is_integral else "array<double>")
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    overflow_error = F.raise_error(
        "A vector is too long for its length to be a double."
    )
    return checkpoint_and_cleanup(
        vectors.select(F.col("vec_id").cast("long"), vector)
        .filter(F.col("vec_id").isNotNull() & squared_norm.isNotNull())
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("square", squared_norm)
        .withColumn(
            "square",
            F.when(F.col("square") < inf, F.col("square")).otherwise(overflow_error),
        )
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(dim, lengths.max(initial=0))), values.dtype)
    matrix[list_parent_indices(vectors), ranges(0, lengths)] = values
    return matrix[:, :dim]


def _lift(vectors: pa.Array, dim: int, max_norm: float | None) -> np.ndarray:
    """Map vectors onto the unit sphere, scaling data by ``max_norm`` and queries by their own norm.

    A zero query stays zero. It ties with all data vectors, and its computed distance to its pivot
    is large enough that the search radius covers all of them.
    """
    matrix = _to_matrix(vectors, dim).astype(float)
    points = matrix / (
        max_norm or np.linalg.norm(matrix, axis=1, keepdims=True).clip(1)
    )
    extra_coord = (
        np.sqrt((1 - (points**2).sum(axis=1)).clip(0))
        if max_norm
        else np.zeros(len(points))
    )
    return np.column_stack((points, extra_coord))


def _compute_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt((2 - 2 * points @ pivots.T).clip(0))


def _choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Sample pivots by squared distance to the nearest one chosen (k-means++) to cover all clusters."""
    rng = np.random.default_rng(0)
    pivots = []
    sq_distances = np.full(len(sample), 4.0)
    while len(pivots) < num_pivots and sq_distances.any():
        pivots.append(rng.choice(sample, p=sq_distances / sq_distances.sum()))
        sq_distances = np.minimum(
            sq_distances, ((sample - pivots[-1]) ** 2).sum(axis=1)
        )
    return np.array(pivots)


def _map_pivot_distances(
    func: Callable[[np.ndarray], pa.Array],
    result_type: str,
    pivots: np.ndarray,
    max_norm: float | None,
) -> Column:
    """Return a column that applies ``func`` to each ``vector``'s distances to the pivots."""

    def map_batches(vectors: pa.Array) -> pa.Array:
        batches = (
            vectors[i : i + _BATCH_SIZE] for i in range(0, len(vectors), _BATCH_SIZE)
        )
        points = (_lift(batch, pivots.shape[1] - 1, max_norm) for batch in batches)
        return pa.concat_arrays(
            [func(_compute_distances(batch, pivots)) for batch in points]
        )

    return F.arrow_udf(map_batches, result_type)("vector")


def _with_cell(
    vectors: DataFrame, pivots: np.ndarray, max_norm: float | None
) -> DataFrame:
    def find_nearest_pivot(distances: np.ndarray) -> pa.Array:
        return struct_array(
            cell=distances.argmin(axis=1), distance=distances.min(axis=1)
        )

    assignment = _map_pivot_distances(
        find_nearest_pivot, "cell long, distance double", pivots, max_norm
    )
    return vectors.withColumn("home", assignment).select(
        "vec_id", "vector", "square", "home.*"
    )


def _summarise_cells(
    cells: DataFrame, num_pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector count and radius of each cell."""
    counts = np.zeros(num_pivots, np.int64)
    radii = np.zeros(num_pivots)
    for cell, count, radius in (
        cells.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _find_nearest_to_pivots(
    cells: DataFrame, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell and distance of the ``count`` vectors in each cell closest to its pivot."""
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = cells.select("cell", "distance", rank.alias("place")).filter(
        F.col("place") <= count
    )
    table = nearest.toArrow()
    return table["cell"].to_numpy(), table["distance"].to_numpy()


def _plan(
    queries: DataFrame,
    data: DataFrame,
    pivots: np.ndarray,
    num_neighbours: int,
    layout: JoinLayout,
) -> _QueryGroups:
    """Compute each cell's search radius from the cell statistics and group neighbouring cells."""
    pivot_distances = _compute_distances(pivots, pivots)
    query_counts, query_radii = _summarise_cells(queries, len(pivots))
    data_counts, data_radii = _summarise_cells(data, len(pivots))
    cells, distances = _find_nearest_to_pivots(data, num_neighbours)
    # num_neighbours vectors lie within this bound of a pivot, and so within the bound plus one
    # radius of any query in its cell. Any match at least as good lies within the bound plus two
    # radii of the pivot.
    knn_bounds = np.array(
        [
            np.sort(row[cells] + distances)[:num_neighbours][-1]
            for row in pivot_distances
        ]
    )
    search_radii = np.where(
        query_counts > 0, knn_bounds + 2 * query_radii + _DISTANCE_TOLERANCE, -np.inf
    )

    group_counts = -(-query_counts // layout.group_queries)
    first_group = np.zeros_like(group_counts)
    is_unassigned = query_counts > 0
    slice_counts = []
    while is_unassigned.any():
        seed = np.where(is_unassigned, query_counts, -1).argmax()
        nearest_cells = [
            cell
            for cell in np.argsort(pivot_distances[seed])
            if is_unassigned[cell] and cell != seed
        ]
        members = np.array([seed, *nearest_cells])
        members = members[
            : max(1, (query_counts[members].cumsum() <= layout.group_queries).sum())
        ]
        first_group[members], is_unassigned[members] = len(slice_counts), False
        is_candidate = (
            pivot_distances[members] - data_radii <= search_radii[members, None]
        ).any(axis=0)
        slice_counts += [
            -(-data_counts[is_candidate].sum() // layout.slice_rows)
        ] * group_counts[seed]
    # With few groups, use more slices than their size requires so that no core is idle.
    cores_per_group = data.sparkSession.sparkContext.defaultParallelism // max(
        1, len(slice_counts)
    )
    return _QueryGroups(
        first_group,
        group_counts,
        search_radii,
        np.array(slice_counts, np.int64).clip(cores_per_group),
    )


def _find_candidate_groups(distances: np.ndarray, groups: _QueryGroups) -> pa.Array:
    rows, cells = (distances <= groups.reach).nonzero()
    _, unique_idx = np.unique(
        rows * len(groups.slices) + groups.first[cells], return_index=True
    )
    rows = rows[unique_idx]
    first_group = groups.first[cells[unique_idx]]
    group_counts = groups.parts[cells[unique_idx]]
    return to_list_array(
        np.repeat(rows, group_counts), ranges(first_group, group_counts), len(distances)
    )


def _top_k_in_slice(
    queries: pa.Table, data: pa.Table, dim: int, k: int, products: Accumulator | None
) -> pa.Table:
    """Return each query's top ``k`` matches in a data slice. Scores are clipped to the long range;
    ``overflow`` is 1 for a score above that range, -1 for one below it, and 0 otherwise.
    """
    queries, data = queries.sort_by("cell"), data.sort_by("vec_id")
    (query_ids, query_matrix, query_fits_double), (
        data_ids,
        data_matrix,
        data_fits_double,
    ) = (
        (
            side["vec_id"].to_numpy(),
            _to_matrix(side["vector"].combine_chunks(), dim),
            side["square"].to_numpy() < _MAX_SQUARE_FOR_DOUBLES,
        )
        for side in (queries, data)
    )
    to_python_int = np.frompyfunc(int, 1, 1)
    results = []
    for query_mask, data_mask, convert in (
        (query_fits_double, data_fits_double, partial(np.asarray, dtype=float)),
        (query_fits_double, ~data_fits_double, to_python_int),
        (~query_fits_double, np.ones_like(data_fits_double), to_python_int),
    ):
        if query_mask.any() and data_mask.any():
            batch_query_ids = query_ids[query_mask]
            candidate_ids = data_ids[data_mask]
            self_rows = np.where(
                np.isin(batch_query_ids, candidate_ids),
                np.searchsorted(candidate_ids, batch_query_ids),
                -1,
            )
            cells = data["cell"].to_numpy()[data_mask]
            top_k = search_top_k(
                convert(query_matrix[query_mask]),
                self_rows,
                convert(data_matrix[data_mask]),
                cells,
                k,
            )
            scores = top_k.scores.clip(*_LONG_RANGE)
            columns = (
                batch_query_ids[top_k.queries],
                candidate_ids[top_k.rows],
                scores,
                np.sign(top_k.scores - scores),
            )
            results.append(np.stack([column.astype(np.int64) for column in columns]))
            if products:
                products.add(top_k.products)
    return pa.table(
        list(np.hstack([np.empty((len(_MATCH_COLUMNS), 0), np.int64), *results])),
        _MATCH_COLUMNS,
    )


def deal_out(
    queries: DataFrame, data: DataFrame, k: int, layout: JoinLayout = JoinLayout()
) -> tuple[DataFrame, DataFrame, int]:
    """Return the queries and candidates keyed by (``group``, ``slice``), and the vector dimension."""
    queries = _clean_vectors(queries)
    data = _clean_vectors(data)
    count, dim, max_squared_norm = data.agg(
        F.count("*"), F.max(F.size("vector")), F.max("square")
    ).first()
    if not count:
        empty_df = data.withColumns(dict.fromkeys(("cell", "group", "slice"), F.lit(0)))
        return empty_df, empty_df.alias("data"), 0
    max_norm = max(1.0, sqrt(max_squared_norm))
    num_pivots = min(layout.max_pivots, isqrt(count))
    sample = (
        data.orderBy(F.xxhash64("vec_id"))
        .limit(num_pivots * _SAMPLE_PER_PIVOT)
        .toArrow()
    )
    pivots = _choose_pivots(
        _lift(sample["vector"].combine_chunks(), dim, max_norm), num_pivots
    )

    queries = checkpoint_and_cleanup(_with_cell(queries, pivots, None))
    data = checkpoint_and_cleanup(_with_cell(data, pivots, max_norm))
    # Plan for k + 1 neighbours because one of them may be a self-match.
    groups = _plan(queries, data, pivots, k + 1, layout)

    def lookup(values: np.ndarray, index_col: str) -> Column:
        return F.get(F.lit(values).cast("array<long>"), F.col(index_col).cast("int"))

    id_hash = F.xxhash64("vec_id")
    num_slices = lookup(groups.slices, "group")
    query_group = lookup(groups.first, "cell") + F.pmod(
        id_hash, lookup(groups.parts, "cell")
    )
    candidate_groups = _map_pivot_distances(
        lambda distances: _find_candidate_groups(distances, groups),
        "array<long>",
        pivots,
        max_norm,
    )
    assigned_queries = queries.drop("distance").withColumn("group", query_group)
    candidates = data.drop("distance").withColumn("group", F.explode(candidate_groups))
    return (
        assigned_queries.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
        ),
        candidates.withColumn("slice", F.pmod(id_hash, num_slices)),
        dim,
    )


def find_top_matches(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    layout: JoinLayout = JoinLayout(),
    products: Accumulator | None = None,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer-valued ``vector``; see ``quantize``. Self-matches
    (same id) are excluded. Ties go to the smaller id, and if there are fewer than ``k`` rows, all
    are returned. ``products`` counts the inner products the tasks compute, including for bounds.

    Scores are exact for components of any size, and the job fails if a returned score would
    overflow a long. Rows with a null id, vector or component are dropped. Shorter vectors are
    zero-padded, so an empty vector always scores 0. Identical vectors with different ids remain
    separate rows; duplicate ids keep the lexicographically smallest vector. Other columns are
    ignored, and the result is empty if either input is.
    """
    if k < 1:
        raise ValueError("At least one match must be asked for.")
    assigned_queries, candidates, dim = deal_out(queries, data, k, layout)
    matches = (
        assigned_queries.groupBy("group", "slice")
        .cogroup(candidates.groupBy("group", "slice"))
        .applyInArrow(
            lambda left, right: _top_k_in_slice(left, right, dim, k, products),
            ", ".join(f"{name} long" for name in _MATCH_COLUMNS),
        )
    )
    sort_order = (F.desc("overflow"), F.desc("score"), "vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*sort_order))
    error_message = F.format_string(
        "Score of query %d with vector %d is no long.", "query_id", "vec_id"
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    ranked = matches.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))
