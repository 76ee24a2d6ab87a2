"""Compute order profiles, attach rates for drink orders and potential upsell revenue."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import UpsellSettings
from tillbook.functions.amounts import (
    Ratio,
    exact_sum,
    to_hundredths,
    percent_of,
    sum_where,
)
from tillbook.functions.calendar import WEEK
from tillbook.functions.lines import is_basket_line, is_in_store
from tillbook.operators.menu import DRINK, FOODS, TOPPING, Menu, with_product_attributes
from tillbook.operators.periods import (
    join_period_aggregates,
    trailing_sum,
    with_period_aggregates,
)
from tillbook.operators.ranking import percentile_per_period


def _is_in_categories(*categories: str) -> Column:
    return (F.col("is_product") & F.col("category").isin(*categories)).eqNullSafe(True)


def _with_category(
    lines: DataFrame, menu: Menu, products: DataFrame | None = None
) -> DataFrame:
    describe = partial(menu.describe, for_baskets=True)
    return with_product_attributes(
        lines, describe, "is_product", "category", products=products
    )


def _order_profile_aggregates() -> list[Column]:
    is_drink = _is_in_categories(DRINK)
    is_food = _is_in_categories(*FOODS)
    return [
        F.bool_or(is_drink).alias("has_drink"),
        F.bool_or(is_food).alias("has_food"),
        F.bool_or(_is_in_categories(TOPPING)).alias("has_topping"),
        (sum_where(is_drink, to_hundredths("qty")) / 100).alias("drink_qty"),
        (sum_where(is_food, to_hundredths("qty")) / 100).alias("food_qty"),
        (sum_where(is_food, to_hundredths("revenue")) / 100).alias("food_revenue"),
    ]


def order_profiles(
    lines: DataFrame, menu: Menu, bucket_columns: Sequence[str] = ()
) -> DataFrame:
    """Summarise the product categories in each in-store order, keyed by week, store and number.

    ``bucket_columns`` are the columns the lines are bucketed by; they must be constant per order.
    """
    product_lines = _with_category(lines.filter(is_basket_line()), menu).filter(
        "is_product"
    )
    orders = product_lines.groupBy(
        *bucket_columns, WEEK.of(), F.col("store_name").alias("store"), "order_number"
    )
    return orders.agg(*_order_profile_aggregates()).drop(*bucket_columns)


def aggregate_weekly_orders(
    lines: DataFrame, menu: Menu, products: DataFrame
) -> DataFrame:
    """Aggregate lines to one row per in-store order or return per week, with its profile.

    The result can replace the lines in ``traffic``, and ``select_order_profiles`` extracts the
    ``order_profiles`` from it. The payment type is not retained, so all rows are set to ``Mixed``.
    """
    return (
        _with_category(lines.filter(is_in_store()), menu, products)
        .groupBy(
            WEEK.start("date").alias("date"),
            "store_name",
            "order_number",
            "is_return",
            "online",
        )
        .agg(
            (F.sum(to_hundredths("revenue")) / 100).alias("revenue"),
            F.bool_or("is_product").alias("has_product"),
            *_order_profile_aggregates(),
        )
        .withColumn("transaction_type", F.lit("Mixed"))
    )


def select_order_profiles(orders: DataFrame) -> DataFrame:
    product_orders = orders.filter(is_basket_line() & F.col("has_product"))
    return product_orders.withColumnsRenamed(
        {"date": WEEK.column, "store_name": "store"}
    )


def attach_counts(profiles: DataFrame) -> DataFrame:
    """Build the base aggregate for attach rates: order counts and food totals per week and store."""
    has_drink = F.col("has_drink")
    return profiles.groupBy("week_start", "store").agg(
        F.count("*").alias("order_count"),
        F.count_if(has_drink).alias("drink_orders"),
        F.count_if(has_drink & F.col("has_food")).alias("with_food"),
        F.count_if(has_drink & F.col("has_topping")).alias("with_topping"),
        F.count_if(has_drink & (F.col("drink_qty") >= 2)).alias("with_more_drinks"),
        exact_sum("food_qty").alias("food_qty"),
        exact_sum("food_revenue").alias("food_revenue"),
    )


def _compute_attach_rates(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("drink_orders") > 0).select(
        "week_start",
        "store",
        "drink_orders",
        percent_of("with_food", "drink_orders").alias("food_attach_pct"),
        percent_of("with_topping", "drink_orders").alias("topping_attach_pct"),
        percent_of("with_more_drinks", "drink_orders").alias("multi_drink_pct"),
    )


def attach_rates(counts: DataFrame) -> DataFrame:
    """Compute the percentage of a store's drink orders with food, a topping or a second drink."""
    rate_columns = ("food_attach_pct", "topping_attach_pct")
    return _compute_attach_rates(counts).withColumns(
        {f"prior_{rate}": trailing_sum(rate, WEEK, ["store"]) for rate in rate_columns}
    )


def compute_addon_rates(counts: DataFrame) -> DataFrame:
    """Compute the share of all orders with a drink plus food or dessert, per store and chain-wide."""
    store_rates = counts.select(
        "week_start",
        "store",
        "order_count",
        F.col("with_food").alias("addon_orders"),
        percent_of("with_food", "order_count").alias("addon_pct"),
    )
    chain_rate = percent_of(F.sum("addon_orders"), F.sum("order_count"))
    return with_period_aggregates(store_rates, WEEK, chain_addon_pct=chain_rate)


def _compute_benchmarks(counts: DataFrame, settings: UpsellSettings) -> DataFrame:
    """Compute the benchmark food attach rate and the average food item price per week.

    If fewer than two stores reach ``min_drink_orders``, the highest rate across all stores is used
    instead of the quantile.
    """
    eligible_stores = _compute_attach_rates(counts).filter(
        F.col("drink_orders") >= settings.min_drink_orders
    )
    quantiles = percentile_per_period(
        eligible_stores, WEEK, "food_attach_pct", settings.benchmark_quantile
    ).filter(F.col("value_count") >= 2)
    avg_food_price = Ratio.of(F.sum("food_revenue"), F.sum("food_qty")).value
    chain_stats = counts.groupBy("week_start").agg(
        F.max(percent_of("with_food", "drink_orders")).alias("best_pct"),
        F.coalesce(avg_food_price, F.lit(float(settings.default_food_price))).alias(
            "food_price"
        ),
    )
    return join_period_aggregates(chain_stats, quantiles, WEEK, "left").select(
        "week_start",
        F.coalesce("percentile", "best_pct").alias("benchmark_pct"),
        "food_price",
    )


def estimate_upsell_gaps(
    counts: DataFrame, settings: UpsellSettings = UpsellSettings()
) -> DataFrame:
    """Estimate each store's extra weekly revenue if it reached the benchmark food attach rate."""
    rates = _compute_attach_rates(counts).drop("topping_attach_pct", "multi_drink_pct")
    shortfall_pct = F.greatest(
        F.col("benchmark_pct") - F.col("food_attach_pct"), F.lit(0.0)
    )
    upsell_gaps = (
        join_period_aggregates(rates, _compute_benchmarks(counts, settings), WEEK)
        .withColumn(
            "upsell_gap",
            shortfall_pct / 100 * F.col("drink_orders") * F.col("food_price"),
        )
        .withColumn("top_tier", F.round("upsell_gap", 8) <= settings.top_tier_gap)
    )
    return with_period_aggregates(upsell_gaps, WEEK, network_gap=F.sum("upsell_gap"))
