"""Estimate sales lost to tapioca stock-outs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import AnomalyThresholds
from tillbook.functions.amounts import round_to_integer, sum_where
from tillbook.functions.calendar import is_weekend
from tillbook.functions.lines import is_fiscal, mentions_ingredient
from tillbook.operators import gaps
from tillbook.operators.gaps import STORE_DAY_KEY
from tillbook.scratch import materialize, materialize_all

# Prior probability that tapioca runs out after a sale, before the gap length is observed.
STOCKOUT_PRIOR = 0.02

# Hourly baselines are shrunk toward the store's overall rates, weighted as this much revenue.
_PRIOR_REVENUE = 5_000

_BASELINE_MEASURES = ("portions", "portion_revenue", "portion_lines")


def aggregate_hourly_sales(
    sales: DataFrame, limits: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Aggregate tapioca sales and ``other_revenue`` by store, date and hour."""
    is_tapioca_sale = (F.col("qty") > 0) & mentions_ingredient(limits.ingredient)
    is_portion = F.col("is_portion")
    return (
        sales.filter(is_fiscal())
        .withColumn("is_portion", is_tapioca_sale.eqNullSafe(True))
        .groupBy(*STORE_DAY_KEY, F.hour("datetime").alias("hour"))
        .agg(
            sum_where(is_portion, "qty").alias("portions"),
            sum_where(is_portion, F.greatest("revenue", F.lit(0.0))).alias(
                "portion_revenue"
            ),
            F.count_if(is_portion).alias("portion_lines"),
            sum_where(~is_portion, F.greatest("revenue", F.lit(0.0))).alias(
                "other_revenue"
            ),
        )
    )


def compute_hourly_baselines(hourly_sales: DataFrame) -> DataFrame:
    """Compute baseline tapioca sales and matching ``other_revenue`` by store, day type and hour."""
    totals = hourly_sales.groupBy("store", is_weekend().alias("weekend"), "hour").agg(
        *(F.sum(name).alias(name) for name in (*_BASELINE_MEASURES, "other_revenue"))
    )
    store_window = Window.partitionBy("store")
    prior_share = _PRIOR_REVENUE / F.greatest(
        F.sum("other_revenue").over(store_window), F.lit(1.0)
    )
    smoothed = {
        name: F.col(name) + F.sum(name).over(store_window) * prior_share
        for name in _BASELINE_MEASURES
    }
    return totals.withColumns(
        smoothed | {"other_revenue": F.col("other_revenue") + _PRIOR_REVENUE}
    )


def _fractional_hour(time_col: str) -> Column:
    return F.hour(time_col) + F.minute(time_col) / 60 + F.second(time_col) / 3600


def _explode_by_hour(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn(
        "hour", F.explode(F.sequence(F.hour("gap_start"), F.hour("gap_end")))
    )


def _score_stockouts(candidates: DataFrame, baselines: DataFrame) -> DataFrame:
    start = _fractional_hour("gap_start")
    end = _fractional_hour("gap_end")
    overlap = F.least(F.col("hour") + 1, end) - F.greatest("hour", start)

    def sum_baseline(measure: str) -> Column:
        return F.sum(F.col(measure) * F.greatest(overlap, F.lit(0.0)))

    traffic_ratio = F.try_divide("revenue_in_gap", sum_baseline("other_revenue"))
    expected = (
        _explode_by_hour(candidates.withColumn("weekend", is_weekend()))
        .join(baselines, ["store", "weekend", "hour"], "left")
        .groupBy(*candidates.columns)
        .agg(
            *(
                F.zeroifnull(sum_baseline(name) * traffic_ratio).alias(name)
                for name in _BASELINE_MEASURES
            )
        )
    )
    in_stock_gap_probability = (1 - STOCKOUT_PRIOR) * F.exp(-F.col("portion_lines"))
    posterior = STOCKOUT_PRIOR / (STOCKOUT_PRIOR + in_stock_gap_probability)
    return expected.select(
        *candidates.columns,
        F.col("portions").alias("expected_portions"),
        posterior.alias("stockout_probability"),
        (posterior * F.col("portions")).alias("lost_portions"),
        (posterior * F.col("portion_revenue")).alias("lost_revenue"),
    )


def estimate_lost_sales(
    sales: DataFrame, limits: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Estimate the tapioca portions and revenue lost in each suspected stock-out.

    Any long interval with sales but no tapioca is a candidate, including those that start at
    opening, end at closing or span the whole day. ``expected_portions`` is the store's baseline for
    those hours, scaled by the observed traffic. In a low-traffic store an hour without tapioca often
    occurs by chance, so the loss is weighted by ``stockout_probability``. This is computed with
    Bayes' rule, modelling in-stock sales as a Poisson process. Hours with a first-pass stock-out
    probability above 0.5 are excluded from the final baselines.
    """
    sale_events, hourly_sales = materialize_all(
        gaps.aggregate_sale_events(sales, gaps.indicates_stock(limits.ingredient)),
        aggregate_hourly_sales(sales, limits),
    )
    candidates = materialize(
        gaps.find_unmarked_intervals(sale_events, limits.stockout_minutes)
        .filter(F.col("revenue") >= limits.stockout_min_revenue)
        .withColumn("revenue_in_gap", round_to_integer(F.col("revenue")))
        .drop("revenue")
    )
    likely_stockouts = _score_stockouts(
        candidates, compute_hourly_baselines(hourly_sales)
    ).filter(F.col("stockout_probability") > 0.5)
    in_stock_hours = hourly_sales.join(
        _explode_by_hour(likely_stockouts), [*STORE_DAY_KEY, "hour"], "left_anti"
    )
    return _score_stockouts(candidates, compute_hourly_baselines(in_stock_hours))
