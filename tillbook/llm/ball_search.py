"""Executor-side step of the Voronoi join: exact top-k inner product search over a slice's cells.

Each cell's vectors are enclosed in a bounding ball. Their inner product with a query is at most
``dot(query, centroid) + norm(query) * radius``. Each query first scans the ball with the
highest-scoring centroid, then prunes balls whose upper bound is below its current k-th best score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAX_BALL_ROWS = 512
_QUERY_BATCH_SIZE = 2048
# Rounding error in a bound must never prune a vector that ties with the k-th best.
_BOUND_TOLERANCE = 1e-9


class TopKResult(NamedTuple):
    """Top-k matches: ``scores[i]`` is the score of query ``queries[i]`` against row ``rows[i]``."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    products: int


def _partition_into_balls(cell_ids: np.ndarray) -> list[np.ndarray]:
    """Group row indices by cell, splitting cells larger than ``_MAX_BALL_ROWS``."""
    order = np.argsort(cell_ids, kind="stable")
    rank_in_cell = np.arange(len(cell_ids)) - np.searchsorted(
        cell_ids[order], cell_ids[order]
    )
    return np.split(order, np.flatnonzero(rank_in_cell % _MAX_BALL_ROWS == 0)[1:])


def _select_top_k(
    scores: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` scores and their rows, breaking ties by lowest row index."""
    query_ids, top_k = np.arange(len(scores)), []
    for _ in range(k):
        is_max = scores == scores.max(axis=1, keepdims=True)
        column = np.where(is_max, rows, np.iinfo(rows.dtype).max).argmin(axis=1)
        top_k.append((scores[query_ids, column], rows[query_ids, column]))
        scores[query_ids, column] = -np.inf
    return tuple(np.column_stack(arrays) for arrays in zip(*top_k))


def search_top_k(
    queries: np.ndarray,
    self_rows: np.ndarray,
    vectors: np.ndarray,
    cell_ids: np.ndarray,
    k: int,
) -> TopKResult:
    """Find the top ``k`` rows of ``vectors`` for each query, excluding self-matches.

    Scores use the dtype of the input matrices; only the bounds are computed in double precision.
    """
    balls = _partition_into_balls(cell_ids)
    vectors_f64 = vectors.astype(float)
    queries_f64 = queries.astype(float)
    centroids = np.array([vectors_f64[ball].mean(axis=0) for ball in balls])
    radii = np.array(
        [
            np.linalg.norm(vectors_f64[b] - c, axis=1).max()
            for b, c in zip(balls, centroids)
        ]
    )
    radii += _BOUND_TOLERANCE * (radii + np.linalg.norm(centroids, axis=1))
    scores = np.full((len(queries), k), -np.inf, queries.dtype)
    rows = np.full((len(queries), k), -1)

    def scan_ball(query_ids: np.ndarray, ball: np.ndarray) -> None:
        ball_scores = queries[query_ids] @ vectors[ball].T
        ball_scores[self_rows[query_ids, None] == ball] = -np.inf
        has_candidate = ball_scores.max(axis=1) >= scores[query_ids, -1]
        query_ids = query_ids[has_candidate]
        ball_scores = ball_scores[has_candidate]
        if len(query_ids):
            candidate_rows = np.hstack(
                (rows[query_ids], np.broadcast_to(ball, ball_scores.shape))
            )
            scores[query_ids], rows[query_ids] = _select_top_k(
                np.hstack((scores[query_ids], ball_scores)), candidate_rows, k
            )

    num_dot_products = len(queries) * len(balls)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        centroid_scores = centroids @ queries_f64[batch].T
        upper_bounds = centroid_scores + np.outer(
            radii, np.linalg.norm(queries_f64[batch], axis=1)
        )
        is_best_ball = centroid_scores.argmax(axis=0) == np.arange(len(balls))[:, None]
        for pass_mask in (is_best_ball, ~is_best_ball):
            for ball, query_mask, bound in zip(balls, pass_mask, upper_bounds):
                if len(
                    query_ids := start
                    + np.flatnonzero(query_mask & (bound >= scores[batch, -1]))
                ):
                    scan_ball(query_ids, ball)
                    num_dot_products += len(query_ids) * len(ball)
    has_match = scores > -np.inf
    return TopKResult(
        has_match.nonzero()[0], rows[has_match], scores[has_match], num_dot_products
    )
