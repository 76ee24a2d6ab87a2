"""Expected daily revenue per store, based on store history and chain-wide effects.

Each store has one row per date, so every list collected here is bounded by the number of dates.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import AnomalyThresholds
from tillbook.functions.amounts import exact_sum
from tillbook.operators.gaps import STORE_DAY_KEY, get_store_sales
from tillbook.scratch import materialize

# The fit has converged when the mean log residual of every date is below this value.
_TOLERANCE = 1e-11


def store_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate sales revenue by store and date."""
    revenue = exact_sum("revenue").cast("double")
    return get_store_sales(lines).groupBy(*STORE_DAY_KEY).agg(revenue.alias("revenue"))


def get_trading_days(
    lines: DataFrame, limits: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Return ``store_revenue`` for the days above the minimum trading revenue."""
    return store_revenue(lines).filter(F.col("revenue") > limits.min_trading_revenue)


def _collect_store_histories(store_days: DataFrame) -> DataFrame:
    sorted_days = F.sort_array(F.collect_list(F.struct("date", "revenue")))
    return store_days.groupBy("store").agg(sorted_days.alias("days"))


def compute_smoothed_baseline(
    store_days: DataFrame, alpha: float = 0.2, max_ratio: float = 2.0
) -> DataFrame:
    """Compute an exponentially smoothed baseline per store that is robust to outliers.

    Each day's revenue is clipped to within a factor of ``max_ratio`` of its baseline, then blended
    into the next day's baseline with smoothing factor ``alpha``.
    """

    def append_baseline(baselines: Column, revenue: Column) -> Column:
        previous = F.element_at(baselines, -1)
        clipped = F.least(
            F.greatest(revenue, previous / max_ratio), previous * max_ratio
        )
        return F.array_append(baselines, (1 - alpha) * previous + alpha * clipped)

    revenues = F.col("days.revenue")
    baselines = F.aggregate(revenues, F.slice(revenues, 1, 1), append_baseline)
    return (
        _collect_store_histories(store_days)
        .withColumn("baseline", F.slice(baselines, 1, F.size("days")))
        .select("store", F.inline(F.arrays_zip("days", "baseline")))
        .select("store", "days.*", "baseline")
        .withColumn("ratio", F.col("revenue") / F.col("baseline"))
    )


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) == rhs`` for a semi-definite operator.

    ``diagonal`` approximates the operator's diagonal and is used as the preconditioner.
    """
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    rho = residual @ direction
    # In exact arithmetic, one iteration per unknown would be enough.
    for _ in range(10 * len(rhs) + 1):
        if np.all(np.abs(residual) < _TOLERANCE * diagonal):
            return solution
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_rho = rho
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / previous_rho * direction
    raise ArithmeticError("The fit of store and day effects did not converge.")


def _centre_by_store(histories: DataFrame, values: Column) -> DataFrame:
    """Explode ``values`` to one row per store day and subtract the store's mean."""
    total = F.aggregate("value", F.lit(0.0), lambda acc, x: acc + x)
    return (
        histories.withColumn("value", values)
        .withColumn("mean", total / F.size("value"))
        .select("store", "mean", F.inline(F.arrays_zip("days", "value")))
        .select("store", "days.*", (F.col("value") - F.col("mean")).alias("centred"))
    )


def fit_day_effects(store_days: DataFrame) -> DataFrame:
    """Fit log revenue as a store effect plus a date effect, by least squares.

    Centring within each store eliminates the store effects and leaves one unknown per date. These
    are solved by conjugate gradients: each iteration is one aggregation over the store days, and
    only per-date aggregates are collected to the driver.
    """
    histories = materialize(_collect_store_histories(store_days))
    log_revenues = F.transform("days.revenue", lambda revenue: F.ln(revenue))

    def collect_sums_by_date(values: Column) -> np.ndarray:
        by_date = _centre_by_store(histories, values).groupBy(F.unix_date("date"))
        rows = by_date.agg(F.sum("centred"), F.count("*")).collect()
        return np.array(sorted(rows), dtype=float).reshape(-1, 3).T

    epoch_days, rhs, store_counts = collect_sums_by_date(log_revenues)
    offsets = (epoch_days - epoch_days[:1]).astype(int)
    first_day = int(epoch_days[0]) if len(epoch_days) else 0

    def lookup_day_effects(effects: np.ndarray) -> Column:
        effects_by_offset = np.bincount(offsets, effects).tolist()
        lookup = F.from_json(F.lit(json.dumps(effects_by_offset)), "array<double>")
        return F.transform(
            "days.date", lambda day: F.get(lookup, F.unix_date(day) - first_day)
        )

    effects = _conjugate_gradient(
        lambda x: collect_sums_by_date(lookup_day_effects(x))[1], rhs, store_counts
    )
    residuals = F.zip_with(
        log_revenues, lookup_day_effects(effects), lambda value, effect: value - effect
    )
    ratio = F.exp("centred")
    return _centre_by_store(histories, residuals).select(
        *STORE_DAY_KEY,
        "revenue",
        (F.col("revenue") / ratio).alias("expected"),
        ratio.alias("ratio"),
    )
