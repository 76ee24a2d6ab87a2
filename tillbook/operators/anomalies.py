"""Detect low sales and cash drops by comparing store days with a trailing four-week baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import SEVERE_CASH_DROPS, AnomalyThresholds
from tillbook.functions import text
from tillbook.functions.amounts import (
    Ratio,
    exact_sum,
    from_hundredths,
    to_hundredths,
    percent_of,
    sum_where,
    cast_decimals_to_double,
)
from tillbook.functions.calendar import WEEK
from tillbook.functions.labels import BASELINE_WEEKS
from tillbook.functions.lines import is_cash, is_sale
from tillbook.operators.gaps import (
    STORE_DAY_KEY,
    aggregate_activity_buckets,
    with_pauses,
)
from tillbook.operators.periods import (
    join_period_aggregates,
    explode_lookback_periods,
    trailing_sum,
)

_BASELINE_MEASURES = ("revenue", "cash", "open_days")


def store_days(
    lines: DataFrame, limits: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Build the base aggregate for alerts: sales revenue and cash per trimmed store name and date.

    ``open_days`` is 1, or 0 for a day with only returns. With input from ``preaggregate_lines``, the
    string functions process each name a few times per day instead of once per line.
    """
    is_cash_sale = is_sale() & text.contains_any(
        "transaction_type", limits.cash_markers
    )
    return lines.groupBy(text.trim("store_name").alias("store"), "date").agg(
        exact_sum("revenue", where=is_sale()).alias("revenue"),
        exact_sum("revenue", where=is_cash_sale).alias("cash"),
        F.bool_or(is_sale()).cast("int").alias("open_days"),
    )


def _sum_baseline_weeks(measure: str) -> Column:
    return trailing_sum(measure, WEEK, ["store"], BASELINE_WEEKS)


def _with_baseline(days: DataFrame) -> DataFrame:
    """Add the store's totals over the four weeks before each day's week, as ``usual_`` columns.

    If the whole chain has no history in those weeks, fall back to the current week's totals.
    """
    days = days.select("*", WEEK.of())
    weekly_totals = days.groupBy("store", "week_start").agg(
        *(F.sum(measure).alias(measure) for measure in _BASELINE_MEASURES)
    )
    history_flags = (
        explode_lookback_periods(days.select("week_start"), WEEK, BASELINE_WEEKS)
        .groupBy("week_start")
        .agg((F.max("age") > 0).alias("has_history"))
    )
    baseline_columns = [
        F.when(F.col("has_history"), _sum_baseline_weeks(m))
        .otherwise(F.col(m))
        .alias(f"usual_{m}")
        for m in _BASELINE_MEASURES
    ]
    baselines = join_period_aggregates(weekly_totals, history_flags, WEEK)
    return days.join(
        baselines.select("store", "week_start", *baseline_columns),
        ["store", "week_start"],
    )


def _baseline_daily_revenue() -> Ratio:
    return Ratio.of("usual_revenue", "usual_open_days")


def _baseline_cash_share() -> Ratio:
    return Ratio.of("usual_cash", "usual_revenue", otherwise=0)


def _cash_drop() -> Ratio:
    return _baseline_cash_share() - Ratio.of("cash", "revenue")


def _has_traded(limits: AnomalyThresholds) -> Column:
    return F.col("revenue") > limits.min_trading_revenue


def _has_low_sales(limits: AnomalyThresholds) -> Column:
    return _has_traded(limits) & (
        _baseline_daily_revenue() * limits.low_sales_share > F.col("revenue")
    )


def _has_cash_drop(limits: AnomalyThresholds) -> Column:
    has_cash_baseline = _baseline_cash_share() > limits.min_usual_cash_share
    return _has_traded(limits) & has_cash_baseline & (_cash_drop() >= limits.cash_drop)


def find_low_sales_days(
    days: DataFrame, limits: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Return trading days from ``store_days`` with revenue far below the store's daily baseline."""
    pct_of_avg = percent_of(
        F.col("revenue") * F.col("usual_open_days"), "usual_revenue"
    )
    flagged = _with_baseline(days).filter(_has_low_sales(limits))
    return cast_decimals_to_double(
        flagged.select(
            *STORE_DAY_KEY,
            "revenue",
            _baseline_daily_revenue().value.alias("rolling_avg"),
            pct_of_avg.alias("pct_of_avg"),
        )
    )


def cash_drops(days_with_baseline: DataFrame, limits: AnomalyThresholds) -> DataFrame:
    """Return cash drop alerts from days with ``revenue``, ``cash`` and their ``usual_`` totals."""
    is_severe = (_cash_drop() >= limits.severe_cash_drop) | (F.col("cash") == 0)
    return cast_decimals_to_double(
        days_with_baseline.filter(_has_cash_drop(limits)).select(
            *STORE_DAY_KEY,
            "cash",
            F.col("revenue").alias("total"),
            Ratio.of("cash", "revenue").value.alias("cash_ratio"),
            _baseline_cash_share().value.alias("baseline_ratio"),
            _cash_drop().value.alias("ratio_drop"),
            F.when(is_severe, "High Alert").otherwise("Notice").alias("alert"),
        )
    )


def find_cash_drops(
    days: DataFrame, limits: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Return ``store_days`` rows with a cash share far below baseline, which can indicate theft."""
    return cash_drops(_with_baseline(days), limits)


def aggregate_days_with_pauses(sales: DataFrame, pause_minutes: int) -> DataFrame:
    """Aggregate revenue, cash and the number of pauses per store day in one pass over the sales."""
    buckets = aggregate_activity_buckets(
        sales,
        pause_minutes,
        F.sum(to_hundredths("revenue")).alias("kopecks"),
        sum_where(is_cash(), to_hundredths("revenue")).alias("cash_kopecks"),
    )
    return (
        with_pauses(buckets, pause_minutes)
        .groupBy(*STORE_DAY_KEY)
        .agg(
            from_hundredths(F.sum("kopecks")).alias("revenue"),
            from_hundredths(F.sum("cash_kopecks")).alias("cash"),
            F.count("paused_since").alias("gap_count"),
        )
    )


def with_anomaly_flags(
    days: DataFrame, limits: AnomalyThresholds = SEVERE_CASH_DROPS
) -> DataFrame:
    """Add ``low_sales`` and ``cash_drop`` to open store days; both are false without store history."""
    baseline_columns = {
        f"usual_{measure}": _sum_baseline_weeks(measure)
        for measure in _BASELINE_MEASURES
    }
    flags = {
        "low_sales": _has_low_sales(limits).eqNullSafe(True),
        "cash_drop": _has_cash_drop(limits).eqNullSafe(True),
    }
    days_with_baseline = days.select(
        "*", WEEK.of(), F.lit(1).alias("open_days")
    ).withColumns(baseline_columns)
    return days_with_baseline.withColumns(flags).select(*days.columns, *flags)


def find_anomalous_days(
    sales: DataFrame, limits: AnomalyThresholds = SEVERE_CASH_DROPS
) -> DataFrame:
    """Return the store days with low sales, a cash drop or gaps in sales."""
    days = with_anomaly_flags(
        aggregate_days_with_pauses(sales, limits.sales_gap_minutes), limits
    )
    is_anomalous = F.col("low_sales") | F.col("cash_drop") | (F.col("gap_count") > 0)
    return cast_decimals_to_double(
        days.filter(is_anomalous).select(
            *STORE_DAY_KEY, "revenue", "low_sales", "cash_drop", "gap_count"
        )
    )
