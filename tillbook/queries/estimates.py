"""Approximate aggregation, baseline, forecasting, classification and clustering queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.calendar import latest_date
from tillbook.models import (
    baselines,
    categories,
    forecasts,
    lost_sales,
    outliers,
    segments,
    toppings,
)
from tillbook.operators import cooking, estimates, gaps
from tillbook.plans.inputs import load_menu
from tillbook.scratch import materialize
from tillbook.sources.warehouse import Warehouse


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).lines()


def _load_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return cooking.aggregate_slot_demand(
        cooking.filter_ingredient_lines(_lines(spark, data_dir))
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and store counts for each product, per month and overall."""
    return estimates.estimate_product_reach(_lines(spark, data_dir))


def approx_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly median and upper percentiles of order value, per store and chain-wide."""
    return estimates.estimate_ticket_percentiles(_lines(spark, data_dir))


def approx_slot_demand_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate chain-wide percentiles of tapioca demand per month, slot and day type."""
    return estimates.estimate_demand_percentiles(_load_demand(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for at least one percent of a month's lines."""
    return estimates.find_frequent_products(_lines(spark, data_dir))


def smoothed_store_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily revenue baseline per store that is robust to single-day outliers."""
    return baselines.compute_smoothed_baseline(
        baselines.get_trading_days(_lines(spark, data_dir))
    )


def store_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expected revenue per store and day from store size and chain-wide day effects."""
    return baselines.fit_day_effects(
        baselines.get_trading_days(_lines(spark, data_dir))
    )


def store_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's revenue for the last seven days from the preceding history."""
    lines = _lines(spark, data_dir)
    daily_revenue = materialize(baselines.store_revenue(lines))
    return forecasts.forecast_revenue(daily_revenue, latest_date(lines))


def slot_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 90th percentile of tapioca demand for the last two weeks."""
    return forecasts.forecast_demand(materialize(_load_demand(spark, data_dir)))


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product name with a model trained on the mapped names."""
    source = Warehouse(spark, data_dir)
    product_names = categories.get_labelled_names(source.lines(), load_menu(source))
    return categories.predict_categories(product_names)


def topping_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each order in the last four weeks includes a topping."""
    return toppings.predict_topping_propensity(_lines(spark, data_dir))


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by sales profile and timing."""
    return segments.with_segments(
        segments.build_store_profiles(_lines(spark, data_dir))
    )


def store_day_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-store anomaly score and a rule-based flag for each day with transactions."""
    return outliers.score_anomalies(
        outliers.build_day_profiles(_lines(spark, data_dir))
    )


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tapioca portions and revenue lost in each suspected stock-out."""
    return lost_sales.estimate_lost_sales(gaps.get_store_sales(_lines(spark, data_dir)))
