"""Flatten nested order documents into transaction lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import to_hundredths
from tillbook.functions.calendar import DateRange, parse_local_time
from tillbook.functions.lines import NON_FISCAL, placeholder_store
from tillbook.functions.text import contains_any
from tillbook.schemas import ORDER_FIELDS, PRICED_FIELDS, TRANSACTIONS

# Delivery service orders are recorded under a customer whose name contains this word.
ONLINE_MARKER = "онлайн"

# Price times quantity has four decimal places, so line values are computed in ten-thousandths.
VALUE_UNITS = 10_000


def is_set(flag: Column) -> Column:
    """Check whether an order document flag is true, treating null as false."""
    return flag.eqNullSafe(True)


def is_deleted() -> Column:
    return is_set(F.col("deleted"))


def is_online() -> Column:
    return is_set(contains_any("customer_name", [ONLINE_MARKER]))


def order_time() -> Column:
    """Parse the order timestamp, returning null if it is missing or invalid."""
    return parse_local_time("date_wtz")


def may_be_in_date_range(date_range: DateRange) -> Column:
    """Build a coarse filter that matches all orders in an inclusive date range.

    Comparing the raw timestamp string allows whole files to be skipped.
    """
    raw_time = F.col("date_wtz")
    return (raw_time >= f"{date_range.first} 00:00") & (
        raw_time < f"{date_range.last} 24:00"
    )


def length(array_col: Column | str) -> Column:
    return F.zeroifnull(F.array_size(array_col))


def terminal_id() -> Column:
    """Return the first payment's terminal ID, or null if there is none."""
    return F.nullif(F.get("payments", 0)["kkt_number"], F.lit(""))


def booked_terminal() -> Column:
    """Return the ``rnm`` for an order's lines: its terminal ID, or ``NON_FISCAL`` if missing."""
    return F.coalesce(terminal_id(), F.lit(NON_FISCAL))


def modifiers(item: Column) -> Column:
    return F.filter(item["positions"], lambda position: position["is_modifier"])


def _amount_with_fallback(primary: Column, fallback: Column) -> Column:
    """Use ``fallback`` if ``primary`` is null or zero; terminals may populate either or both."""
    return F.when(primary != 0, primary).otherwise(F.zeroifnull(fallback))


def bank_amount(payment: Column) -> Column:
    return _amount_with_fallback(payment["bank_sum"], payment["pay_bank"])


def cash_amount(payment: Column) -> Column:
    return _amount_with_fallback(payment["cash_sum"], payment["pay_cash"])


def discount(entry: Column) -> Column:
    return _amount_with_fallback(entry["check_discount"], entry["total_discount"])


def to_value_units(amount: Column) -> Column:
    return to_hundredths(amount) * (VALUE_UNITS // 100)


def gross_value(entry: Column) -> Column:
    """Return price times quantity for an item or position, in ``VALUE_UNITS``."""
    return F.zeroifnull(
        to_hundredths(entry["catalog_price"]) * to_hundredths(entry["quantity"])
    )


def net_value(entry: Column) -> Column:
    return gross_value(entry) - to_value_units(discount(entry))


def _transaction_type() -> Column:
    payment = F.get("payments", 0)
    paid_by_card = bank_amount(payment) > 0
    paid_in_cash = cash_amount(payment) > 0
    return (
        F.when(F.col("online"), "Online")
        .when(paid_by_card & paid_in_cash, "Mixed")
        .when(paid_by_card, "Card")
        .when(paid_in_cash, "Cash")
        .when(payment["nonfiscal"] | (length("payments") == 0), NON_FISCAL)
        .otherwise("Unknown")
    )


def order_lines(orders: DataFrame) -> DataFrame:
    """Explode non-deleted orders into one line per item and per modifier.

    Each line has the transaction columns except ``store_name``, the non-document columns of
    ``orders``, and the indexes ``item_no`` and ``position_no`` (0 for the item itself). Returns are
    negative. Delivery service payments are recorded in the discount field, so online lines use it
    as revenue. ``datetime`` and ``date`` are null if the order has no valid timestamp.
    """
    metadata_cols = [name for name in orders.columns if name not in ORDER_FIELDS]
    header_cols = {
        "datetime": order_time(),
        "order_number": F.col("number"),
        "rnm": booked_terminal(),
        "customer_name": F.coalesce("customer_name", F.lit("")),
        "online": is_online(),
        "is_return": is_set(F.col("is_return")),
    }
    items = (
        orders.filter(~is_deleted())
        .withColumns(header_cols)
        .withColumn("transaction_type", _transaction_type())
        .select("*", F.posexplode("sale_nomenclatures").alias("item_index", "item"))
    )

    item, entry = F.col("item"), F.col("entry")
    parent = F.struct(
        *(item[f].alias(f) for f in PRICED_FIELDS), F.lit(False).alias("is_modifier")
    )
    item_and_positions = F.concat(
        F.array(parent), F.coalesce(item["positions"], F.array())
    )
    entries = items.select(
        "*", F.posexplode(item_and_positions).alias("position_no", "entry")
    )

    sign = F.when(F.col("is_return"), -1).otherwise(1)
    value = F.when(F.col("online"), to_value_units(discount(entry))).otherwise(
        net_value(entry)
    )
    return entries.filter((F.col("position_no") == 0) | entry["is_modifier"]).select(
        *metadata_cols,
        (F.col("item_index") + 1).alias("item_no"),
        "position_no",
        *header_cols,
        F.col("datetime").cast("date").alias("date"),
        "transaction_type",
        entry["name"].alias("product"),
        (F.col("position_no") > 0).alias("is_topping"),
        (F.zeroifnull(entry["quantity"]) * sign + 0.0).alias("qty"),
        (value * sign / VALUE_UNITS).alias("revenue"),
        discount(entry).alias("discount_amount"),
    )


def with_store_name(lines: DataFrame, terminal_map: DataFrame) -> DataFrame:
    """Look up each line's ``store_name`` by terminal, with a placeholder for unmapped terminals."""
    store_lookup = terminal_map.select("rnm", F.col("store").alias("store_name"))
    return lines.join(store_lookup, "rnm", "left").withColumn(
        "store_name", F.coalesce("store_name", placeholder_store())
    )


def get_sale_dates(orders: DataFrame) -> DataFrame:
    """Return the ``date`` of each order that produces transaction lines."""
    orders_with_items = orders.filter(
        ~is_deleted() & (length("sale_nomenclatures.quantity") > 0)
    )
    return orders_with_items.select(order_time().cast("date").alias("date"))


def transactions(orders: DataFrame, terminal_map: DataFrame) -> DataFrame:
    """Convert orders with a valid timestamp into transaction table rows."""
    lines = order_lines(orders.filter(order_time().isNotNull()))
    return with_store_name(lines, terminal_map).select(*TRANSACTIONS.names)
