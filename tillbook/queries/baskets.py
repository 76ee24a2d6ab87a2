"""Market basket analysis queries."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import affinity, baskets, coffee
from tillbook.plans.inputs import load_menu
from tillbook.scratch import materialize
from tillbook.sources.warehouse import Warehouse

# Stores excluded from the coffee study by default.
COFFEE_STUDY_EXCLUDED_STORES = ("САГОЗЕЛИ", "ДОТАТАТУ")


def order_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the drinks, food and toppings in each in-store order."""
    source = Warehouse(spark, data_dir)
    return baskets.order_profiles(source.lines(), load_menu(source))


def weekly_attach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's weekly food, topping and second-drink attach rates for drink orders."""
    return baskets.attach_rates(baskets.attach_counts(order_profiles(spark, data_dir)))


def weekly_addon_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly share of all orders that combine a drink with food or dessert."""
    return baskets.compute_addon_rates(
        materialize(baskets.attach_counts(order_profiles(spark, data_dir)))
    )


def weekly_upsell_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's weekly revenue uplift at a top-quartile food attach rate."""
    return baskets.estimate_upsell_gaps(
        materialize(baskets.attach_counts(order_profiles(spark, data_dir)))
    )


def _load_coffee_lines(
    source: Warehouse, run_day: date | None, excluded_stores: Collection[str]
) -> DataFrame:
    run_day = run_day or source.latest_date()
    return coffee.flag_coffee_lines(
        source.lines(), load_menu(source), run_day, excluded_stores
    )


def coffee_no_topping(
    spark: SparkSession,
    data_dir: str,
    run_day: date | None = None,
    excluded_stores: Collection[str] = COFFEE_STUDY_EXCLUDED_STORES,
) -> DataFrame:
    """Count coffee orders without a topping per store, up to ``run_day`` (default: latest date)."""
    flagged_lines = _load_coffee_lines(
        Warehouse(spark, data_dir), run_day, excluded_stores
    )
    return coffee.plain_coffee_by_store(flagged_lines)


def coffee_no_topping_monthly(
    spark: SparkSession,
    data_dir: str,
    run_day: date | None = None,
    excluded_stores: Collection[str] = COFFEE_STUDY_EXCLUDED_STORES,
) -> DataFrame:
    """Count coffee orders without a topping per store and month."""
    flagged_lines = _load_coffee_lines(
        Warehouse(spark, data_dir), run_day, excluded_stores
    )
    return coffee.plain_coffee_by_month(flagged_lines)


def product_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for pairs of products that are bought together."""
    return affinity.compute_pair_lift(Warehouse(spark, data_dir).lines())


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products as candidates for set menus."""
    return affinity.find_frequent_itemsets(Warehouse(spark, data_dir).lines())
