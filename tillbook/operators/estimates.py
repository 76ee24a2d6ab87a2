"""Approximate chain-wide metrics with bounded error, computed from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import Ratio, to_hundredths
from tillbook.functions.calendar import MONTH, format_month
from tillbook.functions.lines import (
    ORDER_KEY,
    has_order_number,
    is_basket_line,
    is_sale,
)
from tillbook.operators.periods import with_period_aggregates

# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000

# A sketch keeps 2 ** 13 hashes: exact up to that cardinality, with about 1.1% error above it.
SKETCH_SIZE_LOG2 = 13


def estimate_product_reach(lines: DataFrame) -> DataFrame:
    """Estimate each product's distinct order and store counts, per month and for ``all`` time.

    Theta sketches keep the smallest hashes, so row order and duplicates do not affect estimates.
    Monthly sketches are merged into the overall row without rescanning the lines.
    """
    sales = lines.filter(is_sale() & has_order_number() & F.col("product").isNotNull())
    monthly_sketches = sales.groupBy("product", MONTH.of()).agg(
        F.count("*").alias("line_count"),
        F.theta_sketch_agg(F.xxhash64(*ORDER_KEY), SKETCH_SIZE_LOG2).alias("orders"),
        F.theta_sketch_agg(F.xxhash64("store_name"), SKETCH_SIZE_LOG2).alias("stores"),
    )

    def estimate_distinct_count(sketch_col: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, SKETCH_SIZE_LOG2))

    periods = F.explode(F.array(format_month("month_start"), F.lit("all")))
    return (
        monthly_sketches.withColumn("period", periods)
        .groupBy("product", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            estimate_distinct_count("orders").alias("approx_orders"),
            estimate_distinct_count("stores").alias("approx_stores"),
        )
    )


def _approx_percentiles(value: Column | str, *percentiles: int) -> list[Column]:
    """Build percentile aggregates (``p50``, ``p90``, etc.) that share one quantile sketch."""
    estimates = F.percentile_approx(
        value, [pct / 100 for pct in percentiles], RANK_ACCURACY
    )
    return [estimates[index].alias(f"p{pct}") for index, pct in enumerate(percentiles)]


def estimate_ticket_percentiles(lines: DataFrame) -> DataFrame:
    """Estimate percentiles of in-store order value per month and store.

    Rows with a null ``store`` cover the whole chain.
    """
    orders = (
        lines.filter(is_basket_line())
        .groupBy(*ORDER_KEY)
        .agg((F.sum(to_hundredths("revenue")) / 100).alias("value"))
        .select(MONTH.of(), F.col("store_name").alias("store"), "value")
    )
    group_cols = ["month_start", "store"]
    return orders.groupingSets([group_cols, ["month_start"]], *group_cols).agg(
        F.count("*").alias("order_count"), *_approx_percentiles("value", 50, 90, 99)
    )


def estimate_demand_percentiles(demand: DataFrame) -> DataFrame:
    """Estimate chain-wide slot demand percentiles as an initial plan for stores with no history."""
    return demand.groupBy(MONTH.of(), "slot", "day_type").agg(
        F.count("*").alias("store_days"), *_approx_percentiles("demand", 75, 90, 95)
    )


def find_frequent_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return products that account for at least ``min_share`` of a month's sales lines.

    Partial aggregation reduces each task's lines to per-product counts before the shuffle. This
    costs no more than building a sketch, so exact counts are used.
    """
    counts = (
        lines.select("*", MONTH.of())
        .filter(
            is_sale() & F.col("product").isNotNull() & F.col("month_start").isNotNull()
        )
        .groupBy("month_start", "product")
        .agg(F.count("*").alias("approx_lines"))
    )
    return (
        with_period_aggregates(counts, MONTH, month_lines=F.sum("approx_lines"))
        .filter(Ratio.of("approx_lines", "month_lines") >= min_share)
        .select("month_start", "product", "month_lines", "approx_lines")
    )
