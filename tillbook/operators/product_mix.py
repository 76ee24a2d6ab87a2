"""Period-over-period sales by product and category, shared by both product reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.amounts import exact_sum, percent_of, sum_where
from tillbook.functions.calendar import Period
from tillbook.operators.periods import join_period_aggregates, explode_lookback_periods

GROUP_KEY = ("level", "category", "subcategory", "featured")
_PRODUCT_ATTRIBUTES = ("name", "product_en", "category", "subcategory", "featured")


def aggregate_by_product_name(
    lines: DataFrame, period: Period, enrich: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Sum revenue and quantity per period and cleaned name, with attributes and ``is_product``.

    Lines are aggregated by raw name before the name is parsed. Callers should filter on
    ``is_product`` after materialising; otherwise Spark pushes the predicate down to every line.
    """
    raw_name_totals = lines.groupBy(period.of(), "product").agg(
        exact_sum("revenue").alias("revenue"), exact_sum("qty").alias("qty")
    )
    return (
        enrich(raw_name_totals)
        .groupBy(period.column, "is_product", *_PRODUCT_ATTRIBUTES)
        .agg(F.sum("revenue").alias("revenue"), F.sum("qty").alias("qty"))
    )


def _is_current_period() -> Column:
    return F.col("age") == 0


def _has_revenue() -> Column:
    return (F.col("revenue") > 0) | (F.col("prior_revenue") > 0)


def compare_groups(totals: DataFrame, period: Period) -> DataFrame:
    """Compare categories and subcategories (split by ``featured``) with revenue in either period.

    ``share_pct`` is a group's share of the period's revenue across returned groups at its ``level``.
    """
    category_keys = [period.column, "category"]
    subcategory_keys = [*category_keys, "subcategory", "featured"]
    level = F.when(F.grouping("featured") == 1, "category").otherwise("subcategory")
    groups = (
        explode_lookback_periods(totals.filter("is_product"), period)
        .groupingSets([category_keys, subcategory_keys], *subcategory_keys)
        .agg(
            level.alias("level"),
            sum_where(_is_current_period(), "revenue").alias("revenue"),
            sum_where(_is_current_period(), "qty").alias("qty"),
            sum_where(~_is_current_period(), "revenue").alias("prior_revenue"),
            F.bool_or(_is_current_period()).alias("was_sold"),
        )
    )
    # The sheet and the rules define the groups, so this window does not grow with sales or names.
    level_window = Window.partitionBy(period.column, "level")
    level_metrics = {
        "share_pct": percent_of(
            "revenue", sum_where(_has_revenue(), "revenue").over(level_window)
        ),
        "period_has_sales": F.bool_or("was_sold").over(level_window),
    }
    return (
        groups.withColumns(level_metrics)
        .filter(F.col("period_has_sales") & _has_revenue())
        .select(
            period.column, *GROUP_KEY, "revenue", "qty", "prior_revenue", "share_pct"
        )
    )


def compare_products(
    totals: DataFrame, period: Period, unsold_defaults: tuple[str, str]
) -> DataFrame:
    """Return each product sold, with the prior period's total revenue for its English name.

    An English name sold only in the prior period gets a row with a null ``name`` and the category
    and subcategory in ``unsold_defaults``. Products with revenue in neither period are dropped.
    """
    products = totals.filter("is_product")
    exploded = join_period_aggregates(
        explode_lookback_periods(products, period),
        products.select(period.column).distinct(),
        period,
    )
    # Only the sheet can map several names to one English name, which bounds the collected lists.
    product_struct = F.struct(
        "name", "category", "subcategory", "featured", "revenue", "qty"
    )
    by_english_name = exploded.groupBy(period.column, "product_en").agg(
        F.collect_list(F.when(_is_current_period(), product_struct)).alias("names"),
        sum_where(~_is_current_period(), "revenue").alias("prior_revenue"),
    )
    category_fills = {
        column: F.when(F.col("name").isNull(), default).otherwise(F.col(column))
        for column, default in zip(("category", "subcategory"), unsold_defaults)
    }
    zero_fills = {name: F.zeroifnull(name) for name in ("featured", "revenue", "qty")}
    return (
        by_english_name.select(
            period.column, "product_en", F.inline_outer("names"), "prior_revenue"
        )
        .withColumns(category_fills | zero_fills)
        .filter(_has_revenue())
    )
