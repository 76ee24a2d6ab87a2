"""The product sections of the weekly report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import SignalThresholds
from tillbook.functions import display
from tillbook.functions.amounts import Ratio, percent_of, cast_decimals_to_double
from tillbook.functions.calendar import WEEK
from tillbook.functions.lines import is_sale
from tillbook.operators.joins import with_group_aggregates
from tillbook.operators.menu import DRINK, FOODS, OTHER, TOPPING, Menu
from tillbook.operators.product_mix import (
    GROUP_KEY,
    compare_groups,
    compare_products,
    aggregate_by_product_name,
)


def has_earned() -> Column:
    return is_sale() & (F.col("revenue") > 0)


def aggregate_weekly_products(lines: DataFrame, menu: Menu) -> DataFrame:
    """Aggregate sales with positive revenue by week and product name, as input to this module."""
    return aggregate_by_product_name(lines.filter(has_earned()), WEEK, menu.describe)


def category_mix(weekly_totals: DataFrame) -> DataFrame:
    """Compute revenue, quantity and share of the weekly total per category and subcategory."""
    return cast_decimals_to_double(
        compare_groups(weekly_totals, WEEK).select(
            "week_start",
            *GROUP_KEY,
            display.group_label().alias("group_label"),
            "revenue",
            "qty",
            "prior_revenue",
            "share_pct",
        )
    )


def compute_product_changes(weekly_totals: DataFrame) -> DataFrame:
    """Compare each product's weekly totals with the prior week."""
    return compare_products(weekly_totals, WEEK, OTHER)


def compute_product_mix(weekly_totals: DataFrame) -> DataFrame:
    """Extend ``compute_product_changes`` with each product's share of category revenue."""
    products = with_group_aggregates(
        compute_product_changes(weekly_totals),
        ["week_start", "category"],
        total=F.sum("revenue"),
    )
    return cast_decimals_to_double(
        products.select(
            "week_start",
            "product_en",
            "name",
            "category",
            "subcategory",
            "featured",
            "revenue",
            "qty",
            "prior_revenue",
            percent_of("revenue", "total").alias("category_share_pct"),
        )
    )


def menu_signals(
    products: DataFrame, limits: SignalThresholds = SignalThresholds()
) -> DataFrame:
    """Return ``compute_product_changes`` or ``compute_product_mix`` rows needing an ``action``."""
    revenue = F.col("revenue")
    category = F.col("category")
    is_featured = F.col("featured") == 1
    is_not_featured = F.col("featured") == 0
    change = Ratio.change(revenue, "prior_revenue", otherwise=1)
    is_rising = (revenue >= limits.promote_min_revenue) & (
        change >= limits.promote_min_change
    )
    is_falling = change <= limits.falling_change
    is_marginal = (revenue < limits.cut_below_revenue) & category.isin(DRINK, *FOODS)
    action = (
        F.when(is_not_featured & is_rising & ~category.eqNullSafe(TOPPING), "Promote")
        .when(
            is_featured & (is_falling | (revenue < limits.review_below_revenue)),
            "Review",
        )
        .when(is_not_featured & is_falling & is_marginal, "Cut")
    )
    classified = products.withColumns({"action": action, "change": change.value})
    return cast_decimals_to_double(
        classified.filter(F.col("name").isNotNull() & F.col("action").isNotNull())
    )


def rationale() -> Column:
    """Build an explanation for each ``menu_signals`` row derived from ``compute_product_mix``."""
    action = F.col("action")
    change_text = display.signed_percent_text("change")
    reason = (
        F.when(action == "Promote", "Sells well without being featured")
        .when(action == "Review", "Featured, yet weak or falling")
        .otherwise(
            F.concat(
                display.percent_text("category_share_pct"), F.lit(" of its category")
            )
        )
    )
    return F.format_string("%s; %s on the week", reason, change_text)
