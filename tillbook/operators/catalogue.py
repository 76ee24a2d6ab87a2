"""Summarise sold products and validate the product mapping sheet against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import exact_sum, cast_decimals_to_double
from tillbook.functions.text import contains_any
from tillbook.operators.menu import UNCATEGORISED, Menu, with_product_attributes

# Keywords that indicate a variant of another product, as does any text in parentheses.
VARIANT_HINTS = ("без шариков", "no balls", "без топпинга")
_PARENTHESES_PATTERN = r"\([^\n]*\)"

MANUAL_MAPPING_COLUMNS = ("category", "subcategory", "product_mapped", "subproduct")


def summarise_sold_products(lines: DataFrame) -> DataFrame:
    """Aggregate totals by raw product name and ``is_topping``, and flag likely variants."""
    is_variant = contains_any("product", VARIANT_HINTS) | F.col("product").rlike(
        _PARENTHESES_PATTERN
    )
    return cast_decimals_to_double(
        lines.groupBy("product", "is_topping").agg(
            is_variant.eqNullSafe(True).alias("likely_subproduct"),
            exact_sum("qty").alias("total_qty"),
            exact_sum("revenue").alias("total_revenue"),
            F.count("order_number").alias("times_sold"),
        )
    )


def build_mapping_sheet(products: DataFrame) -> DataFrame:
    """Build a manual mapping sheet from ``summarise_sold_products`` output, highest revenue first."""
    null_columns = [
        F.lit(None).cast("string").alias(name) for name in MANUAL_MAPPING_COLUMNS
    ]
    return products.select(*null_columns, "*").orderBy(
        F.desc("total_revenue"), "product", "is_topping"
    )


def find_mapping_problems(lines: DataFrame, menu: Menu) -> DataFrame:
    """Return sales totals of products with missing, conflicting, uncategorised or duplicate mappings."""
    product_sales = (
        with_product_attributes(lines, menu.describe, "is_product", "name")
        .filter("is_product")
        .groupBy("name")
        .agg(
            F.count("*").alias("line_count"),
            exact_sum("revenue").alias("revenue"),
            F.count_distinct("store_name").alias("store_count"),
            F.min("date").alias("first_sold"),
            F.max("date").alias("last_sold"),
        )
    )
    category_path = F.struct("category", "subcategory")
    mapping_stats = menu.entries.groupBy(F.col("lookup_name").alias("name")).agg(
        F.count("*").alias("sheet_rows"),
        (F.min(category_path) != F.max(category_path)).alias("disagree"),
        F.coalesce(F.max("category"), F.lit(UNCATEGORISED)).alias("category"),
    )
    problem = (
        F.when(F.col("sheet_rows") == 0, "unmapped")
        .when(F.col("disagree"), "conflict")
        .when(F.col("category") == UNCATEGORISED, "no_category")
        .when(F.col("sheet_rows") > 1, "repeated")
    )
    return cast_decimals_to_double(
        product_sales.join(mapping_stats, "name", "left")
        .fillna({"sheet_rows": 0})
        .select(
            "name", problem.alias("problem"), "sheet_rows", *product_sales.columns[1:]
        )
        .filter(F.col("problem").isNotNull())
    )
