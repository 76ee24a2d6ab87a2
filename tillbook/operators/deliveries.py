"""Validate order deliveries and identify the current version of each order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators import flatten
from tillbook.operators.flatten import (
    VALUE_UNITS,
    to_value_units,
    is_deleted,
    is_set,
    length,
)
from tillbook.operators.joins import join_summary, with_group_aggregates

_UNITS_PER_KOPECK = VALUE_UNITS // 100


def _sum_entries(
    entries: Column | str, get_value: Callable[[Column], Column]
) -> Column:
    zero = F.lit(0).cast("long")
    return F.zeroifnull(
        F.aggregate(entries, zero, lambda acc, entry: acc + get_value(entry))
    )


def gross_total() -> Column:
    """Sum price times quantity over an order's items in ``VALUE_UNITS``, excluding positions."""
    return _sum_entries("sale_nomenclatures", flatten.gross_value)


def _has_incomplete_item() -> Column:
    # Nulls sort first. Sorting instead of using a lambda keeps the whole check in codegen.
    has_null_name, has_null_quantity, has_null_price = (
        F.get(F.sort_array(f"sale_nomenclatures.{field}"), 0).isNull()
        for field in ("name", "quantity", "catalog_price")
    )
    return (length("sale_nomenclatures") > 0) & (
        has_null_name | has_null_quantity | has_null_price
    )


def with_problems(orders: DataFrame, terminal_map: DataFrame) -> DataFrame:
    """Return invalid, non-deleted deliveries with their failed checks listed in ``problems``."""
    duplicate_orders = (
        orders.filter(F.col("number").isNotNull())
        .groupBy("point_id", "number")
        .agg(
            F.min("delivery_id").alias("first_delivery"),
            F.count("*").alias("deliveries"),
        )
        .filter(F.col("deliveries") > 1)
    )
    checks = {
        "bad_time": flatten.order_time().isNull(),
        "no_number": F.col("number").isNull(),
        "no_items": length("sale_nomenclatures") == 0,
        "incomplete_item": _has_incomplete_item(),
        "no_terminal": flatten.terminal_id().isNull(),
        "unknown_terminal": flatten.terminal_id().isNotNull() & F.col("rnm").isNull(),
        "repeated": F.col("first_delivery") < F.col("delivery_id"),
    }
    problems = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    return (
        join_summary(
            orders.filter(~is_deleted()), duplicate_orders, ["point_id", "number"]
        )
        .join(terminal_map.select("rnm"), flatten.terminal_id() == F.col("rnm"), "left")
        .filter(F.greatest(*checks.values()))
        .select(*orders.columns, problems.alias("problems"))
    )


def _value_with_modifiers(item: Column) -> Column:
    return flatten.net_value(item) + _sum_entries(
        flatten.modifiers(item), flatten.net_value
    )


def _amount_paid(payment: Column) -> Column:
    return to_value_units(flatten.bank_amount(payment) + flatten.cash_amount(payment))


def find_payment_mismatches(orders: DataFrame) -> DataFrame:
    """Return in-store deliveries whose payments and item totals differ by at least one kopeck."""
    has_nonfiscal_payment = is_set(F.array_contains("payments.nonfiscal", True))
    order_totals = (
        orders.filter(~is_deleted() & ~flatten.is_online())
        .filter((length("payments") > 0) & ~has_nonfiscal_payment)
        .withColumn("due", _sum_entries("sale_nomenclatures", _value_with_modifiers))
        .withColumn("paid", _sum_entries("payments", _amount_paid))
    )
    difference = F.col("paid") - F.col("due")
    return order_totals.filter(F.abs(difference) >= _UNITS_PER_KOPECK).select(
        "delivery_id",
        "point_id",
        "number",
        (F.col("due") / VALUE_UNITS).alias("due"),
        (F.col("paid") / VALUE_UNITS).alias("paid"),
        (difference / VALUE_UNITS).alias("difference"),
    )


def order_key() -> Column:
    """Build the key shared by an order's versions. Deliveries without a number get unique keys."""
    fallback_id = F.when(F.col("number").isNull(), F.col("delivery_id"))
    return F.struct("point_id", "number", fallback_id.alias("alone"))


def receipts(orders: DataFrame) -> DataFrame:
    """Select the metadata tracked per delivery: order key, arrival time and sale ``date``."""
    date = flatten.order_time().cast("date").alias("date")
    return orders.select("delivery_id", "point_id", "number", "received_at", date)


def get_receipt_days(all_receipts: DataFrame) -> DataFrame:
    """Return distinct pairs of arrival date (``received_at``) and sale ``date``, keeping nulls."""
    return all_receipts.select(F.col("received_at").cast("date"), "date").distinct()


def with_current_flag(all_receipts: DataFrame) -> DataFrame:
    """Flag each order's latest delivery as ``is_current`` and add its ``deliveries`` count."""
    latest_id = F.max(F.struct("received_at", "delivery_id"))["delivery_id"]
    keyed = all_receipts.withColumn("order", order_key())
    return with_group_aggregates(
        keyed, ["order"], newest=latest_id, deliveries=F.count("*")
    ).select(
        *all_receipts.columns,
        "deliveries",
        (F.col("delivery_id") == F.col("newest")).alias("is_current"),
    )


def upsert_orders(
    existing: DataFrame, batch: DataFrame, versions: DataFrame
) -> DataFrame:
    """Upsert a batch into the ``existing`` current orders, given all ``versions`` of its orders.

    Orders unaffected by the batch only go through an anti join against narrow rows.
    """
    unchanged = existing.join(versions, "delivery_id", "left_anti")
    candidates = batch.unionByName(existing.drop("deliveries"))
    current_versions = versions.filter("is_current").select("delivery_id", "deliveries")
    is_first = (
        F.row_number().over(Window.partitionBy("delivery_id").orderBy("delivery_id"))
        == 1
    )
    return unchanged.unionByName(
        candidates.filter(~is_deleted())
        .join(current_versions, "delivery_id")
        .withColumn("only_copy", is_first)
        .filter("only_copy")
        .drop("only_copy")
    )


def summarise_orders(current_orders: DataFrame) -> DataFrame:
    """Return one flat summary row per merged order."""
    return current_orders.select(
        "delivery_id",
        "point_id",
        "number",
        "received_at",
        "deliveries",
        length("sale_nomenclatures").alias("item_count"),
        (gross_total() / VALUE_UNITS).alias("gross"),
    )
