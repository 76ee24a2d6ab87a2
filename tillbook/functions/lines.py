"""Column expressions for classifying transaction lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.config import Ingredient
from tillbook.functions.text import contains_any

NON_FISCAL = "Non-Fiscal"
UNKNOWN_PREFIX = "UNKNOWN_"
CHANNELS = ("card", "cash", "online", "other")

# Order numbers are assigned per store and reset occasionally, so orders need a composite key.
ORDER_KEY = ("store_name", "date", "order_number")


def is_sale() -> Column:
    return ~F.col("is_return")


def is_fiscal() -> Column:
    """Return false for lines recorded without a receipt, which are mostly write-offs."""
    return F.col("transaction_type") != NON_FISCAL


def is_cash() -> Column:
    return F.col("transaction_type") == "Cash"


def is_in_store() -> Column:
    """Return true for in-store sales and returns that have a receipt."""
    return ~F.col("online") & is_fiscal()


def has_order_number() -> Column:
    return F.col("order_number").isNotNull()


def is_basket_line() -> Column:
    """Return true for in-store sales that have an order number."""
    return is_sale() & is_in_store() & has_order_number()


def payment_channel() -> Column:
    """Return one of ``CHANNELS``; mixed, non-fiscal and unknown payments map to ``other``."""
    return (
        F.when(F.col("online"), "online")
        .when(is_cash(), "cash")
        .when(F.col("transaction_type") == "Card", "card")
        .otherwise("other")
    )


def mentions_ingredient(ingredient: Ingredient) -> Column:
    has_keyword = contains_any("product", [ingredient.keyword])
    return (
        has_keyword & ~contains_any("product", [ingredient.unless])
        if ingredient.unless
        else has_keyword
    )


def placeholder_store() -> Column:
    """Build the placeholder store name for an unmapped terminal."""
    return F.concat(F.lit(UNKNOWN_PREFIX), F.right("rnm", F.lit(4)))


def is_placeholder(store_col: str = "store") -> Column:
    return F.col(store_col).startswith(UNKNOWN_PREFIX)
