"""Count orders that contain a coffee but no topping."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import Ratio
from tillbook.functions.calendar import MONTH, DateRange, add_months, format_month
from tillbook.functions.lines import is_basket_line
from tillbook.operators.menu import Menu, with_product_attributes

COFFEE = "Coffee"
FULL_MONTHS = 6


def flag_coffee_lines(
    lines: DataFrame, menu: Menu, run_date: date, excluded_stores: Collection[str] = ()
) -> DataFrame:
    """Return in-store sales for the last six full months and month to date, with ``is_coffee``."""
    coffee_products = (
        menu.entries.filter(F.col("subcategory") == COFFEE)
        .select(F.col("product").alias("name"), F.lit(True).alias("is_coffee"))
        .distinct()
    )

    def with_coffee_flag(df: DataFrame) -> DataFrame:
        with_base_name = df.withColumn("name", menu.rules.base_name("product"))
        return with_base_name.join(coffee_products, "name", "left")

    filtered_lines = lines.filter(
        DateRange(add_months(run_date, -FULL_MONTHS), run_date).covers()
        & is_basket_line()
        & ~F.col("store_name").isin(list(excluded_stores))
    )
    return with_product_attributes(filtered_lines, with_coffee_flag, "is_coffee")


def _count_orders(flagged_lines: DataFrame, *keys: str) -> DataFrame:
    orders = flagged_lines.groupBy(*keys, "order_number").agg(
        F.bool_or("is_coffee").alias("has_coffee"),
        F.bool_or("is_topping").alias("has_topping"),
    )
    return orders.groupBy(*keys).agg(
        F.count("*").alias("total_orders"),
        F.count_if("has_coffee").alias("coffee_orders"),
        F.count_if(F.col("has_coffee") & ~F.col("has_topping")).alias(
            "coffee_no_topping"
        ),
    )


def _plain_coffee_pct(denominator: str) -> Column:
    return (Ratio.of("coffee_no_topping", denominator) * 100).to_one_decimal()


def plain_coffee_by_store(flagged_lines: DataFrame) -> DataFrame:
    """Count coffee orders without a topping per store, keying orders by store and order number."""
    return _count_orders(flagged_lines, "store_name").withColumns(
        {
            "pct_of_orders": _plain_coffee_pct("total_orders"),
            "pct_of_coffee_orders": _plain_coffee_pct("coffee_orders"),
        }
    )


def plain_coffee_by_month(flagged_lines: DataFrame) -> DataFrame:
    """Count coffee orders without a topping per store and month.

    An order number used in two months is counted in both.
    """
    return _count_orders(
        flagged_lines.select("*", MONTH.of()), "store_name", MONTH.column
    ).select(
        "store_name",
        format_month(MONTH.column).alias("month"),
        "total_orders",
        "coffee_no_topping",
        _plain_coffee_pct("total_orders").alias("pct_of_orders"),
    )
