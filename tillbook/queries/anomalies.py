"""Queries that detect daily and intraday sales anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.config import TAPIOCA_PORTION, AnomalyThresholds
from tillbook.operators import anomalies, gaps, rollups
from tillbook.plans.studies import study_gaps
from tillbook.scratch import materialize, new_scratch_path
from tillbook.sources.warehouse import Warehouse


def _load_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = rollups.preaggregate_lines(Warehouse(spark, data_dir).lines())
    return materialize(anomalies.store_days(lines))


def _sales(spark: SparkSession, data_dir: str, trim_names: bool = False) -> DataFrame:
    return gaps.get_store_sales(Warehouse(spark, data_dir).lines(), trim_names)


def low_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a store's revenue was less than half its baseline."""
    return anomalies.find_low_sales_days(_load_store_days(spark, data_dir))


def cash_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a store's cash share fell far below its baseline."""
    return anomalies.find_cash_drops(_load_store_days(spark, data_dir))


def sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of an hour or more between a store's consecutive sales."""
    sales = _sales(spark, data_dir, trim_names=True)
    return gaps.sales_gaps(sales, AnomalyThresholds().sales_gap_minutes)


def stockout_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in tapioca sales during which a store kept selling other products."""
    return gaps.stockout_gaps(_sales(spark, data_dir, trim_names=True))


def tapioca_gap_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the gaps in each store's tapioca topping sales."""
    return study_gaps(
        Warehouse(spark, data_dir), new_scratch_path(spark, "gap_study")
    ).gaps


def tapioca_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the count and duration of gaps in tapioca topping sales per store."""
    return gaps.summarise_gaps(
        gaps.find_portion_gaps(_sales(spark, data_dir), TAPIOCA_PORTION)
    )


def tapioca_matched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POS product names that the gap study matches to the tapioca topping."""
    return gaps.matched_products(_sales(spark, data_dir), TAPIOCA_PORTION)
