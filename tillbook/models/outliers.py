"""Score store days against each store's baseline to detect outliers that fixed thresholds miss.

A store has one row per date, so window partition sizes are bounded by the number of dates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import SEVERE_CASH_DROPS, AnomalyThresholds
from tillbook.functions.amounts import (
    Ratio,
    from_hundredths,
    to_hundredths,
    sum_where,
    cast_decimals_to_double,
)
from tillbook.functions.calendar import DAY, seconds_between
from tillbook.functions.lines import is_cash, is_sale
from tillbook.operators import anomalies, gaps
from tillbook.operators.gaps import STORE_DAY_KEY
from tillbook.operators.periods import with_period_aggregates
from tillbook.scratch import materialize

# Pauses shorter than this are not measured.
_PAUSE_RESOLUTION_MINUTES = 15

# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
_MAD_TO_STDDEV = 1.4826

# Smooths the chain's daily mean deviation by adding this many stores with zero deviation.
_NEUTRAL_STORES = 5


@dataclass(frozen=True)
class _Signal:
    """A metric transformed to have roughly constant variance.

    ``direction`` is the sign of an anomalous deviation, or 0 for two-sided. ``noise`` is the minimum
    spread expected by chance, so that one unusual order does not make a low-volume day an outlier.
    """

    value: Column
    direction: int
    noise: Column
    by_weekday: bool = False


def _clamp(value: Column | str, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _build_signals() -> dict[str, _Signal]:
    sampling_noise = 1 / F.sqrt(F.greatest("items", F.lit(1)))

    def build_share_signal(name: str, direction: int) -> _Signal:
        return _Signal(
            2 * F.asin(F.sqrt(_clamp(name, 0.0, 1.0))), direction, sampling_noise
        )

    log_pause = F.ln(F.greatest("longest_pause", F.lit(_PAUSE_RESOLUTION_MINUTES)))
    # asinh behaves like a logarithm for typical revenue, but is also defined at zero and below.
    asinh_revenue = F.asinh(F.col("revenue").cast("double"))
    median_items = F.median("items").over(Window.partitionBy("store"))
    return {
        "revenue": _Signal(
            asinh_revenue, 0, 1 / F.sqrt(median_items + 1), by_weekday=True
        ),
        "cash_share": build_share_signal("cash_share", -1),
        "return_share": build_share_signal("return_share", 1),
        "discount_share": build_share_signal("discount_share", 1),
        "longest_pause": _Signal(log_pause, 1, F.lit(0.3)),
    }


def build_day_profiles(lines: DataFrame) -> DataFrame:
    """Compute revenue, the longest pause and the cash, return and discount shares per store day.

    The return and discount shares are each calculated as ``amount / (revenue + amount)``.
    """
    # The discount field of an online line holds its revenue.
    amounts = {
        "revenue": sum_where(is_sale(), to_hundredths("revenue")),
        "cash": sum_where(is_sale() & is_cash(), to_hundredths("revenue")),
        "returned": sum_where(~is_sale(), F.abs(to_hundredths("revenue"))),
        "discounts": sum_where(
            is_sale() & ~F.col("online"), to_hundredths("discount_amount")
        ),
    }
    buckets = gaps.aggregate_activity_buckets(
        lines.withColumnRenamed("store_name", "store"),
        _PAUSE_RESOLUTION_MINUTES,
        F.count_if(~F.col("is_topping")).alias("items"),
        *(amount.alias(name) for name, amount in amounts.items()),
    )
    pause_seconds = seconds_between("paused_since", "first_at").cast("long")
    days = (
        gaps.with_pauses(buckets, _PAUSE_RESOLUTION_MINUTES)
        .groupBy(*STORE_DAY_KEY)
        .agg(
            F.sum("items").alias("items"),
            *(from_hundredths(F.sum(name)).alias(name) for name in amounts),
            F.zeroifnull(F.floor(F.max(pause_seconds) / 60)).alias("longest_pause"),
        )
    )
    revenue = F.col("revenue")
    return days.withColumns(
        {
            "cash_share": Ratio.of("cash", revenue).value,
            "return_share": Ratio.of("returned", revenue + F.col("returned")).value,
            "discount_share": Ratio.of("discounts", revenue + F.col("discounts")).value,
        }
    )


def _with_deviations(days: DataFrame, signals: dict[str, _Signal]) -> DataFrame:
    """Add ``off_<signal>``: the deviation of each signal from the store's median.

    The chain-wide deviation for the day is subtracted from the revenue deviation.
    """
    baseline_windows = {
        False: Window.partitionBy("store"),
        True: Window.partitionBy("store", F.weekday("date")),
    }
    deviations = {
        f"off_{name}": signal.value
        - F.median(signal.value).over(baseline_windows[signal.by_weekday])
        for name, signal in signals.items()
    }
    chain_deviation = F.sum(_clamp("off_revenue", -1.0, 1.0)) / (
        F.count("*") + _NEUTRAL_STORES
    )
    days_with_deviations = with_period_aggregates(
        materialize(days.withColumns(deviations)), DAY, chain_off=chain_deviation
    )
    return days_with_deviations.withColumn(
        "off_revenue", F.col("off_revenue") - F.col("chain_off")
    )


def _robust_z_score(deviation: Column, signal: _Signal) -> Column:
    """Return the MAD-based z-score in the signal's anomalous direction, floored at zero."""
    robust_stddev = (
        F.median(F.abs(deviation)).over(Window.partitionBy("store")) * _MAD_TO_STDDEV
    )
    directional_deviation = (
        deviation * signal.direction if signal.direction else F.abs(deviation)
    )
    return F.greatest(directional_deviation, F.lit(0.0)) / F.greatest(
        robust_stddev, signal.noise
    )


def score_anomalies(
    profiles: DataFrame, limits: AnomalyThresholds = SEVERE_CASH_DROPS
) -> DataFrame:
    """Score every store day from ``build_day_profiles``, with no minimum revenue.

    ``score`` is the L2 norm of the robust z-scores, and ``main_signal`` names the largest one.
    ``caught`` indicates whether a fixed rule flags the day for low sales or a cash drop, and
    ``missed_rank`` ranks each store's unflagged days by descending score.
    """
    signals = _build_signals()
    days = _with_deviations(anomalies.with_anomaly_flags(profiles, limits), signals)
    z_scores = {
        f"z_{name}": _robust_z_score(F.col(f"off_{name}"), signals[name])
        for name in signals
    }
    z_score_structs = [
        F.struct(F.col(f"z_{name}").alias("z"), F.lit(name).alias("name"))
        for name in signals
    ]
    score_columns = {
        "score": F.sqrt(sum(F.pow(z, 2) for z in z_scores)),
        "main_signal": F.greatest(*z_score_structs)["name"],
        "caught": F.col("low_sales") | F.col("cash_drop"),
    }
    rank_window = Window.partitionBy("store").orderBy("caught", F.desc("score"), "date")
    return cast_decimals_to_double(
        days.withColumns(z_scores)
        .withColumns(score_columns)
        .withColumn(
            "missed_rank", F.when(~F.col("caught"), F.row_number().over(rank_window))
        )
        .select(*STORE_DAY_KEY, *signals, *score_columns, "missed_rank")
    )
