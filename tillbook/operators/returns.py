"""Match returns to their original sales.

An unmatched or duplicate refund takes cash from the till without triggering the low-sales and
cash-share checks, which only consider sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.amounts import to_hundredths
from tillbook.functions.bitmaps import bitmap_word_agg, bitmap_word_index
from tillbook.functions.calendar import time_bucket
from tillbook.functions.lines import is_sale
from tillbook.operators.joins import join_summary, with_group_aggregates
from tillbook.scratch import materialize
from tillbook.session import ROWS_PER_TASK, estimate_task_count

_ORDER_KEY = ("store", "datetime", "order_number", "is_return")
_BASKET_KEY = ["store", "basket_0", "basket_1"]
_BUCKET_MINUTES = 60
_SIEVE_BITS = 2**24


def _repartition_unless_skewed(df: DataFrame) -> DataFrame:
    """Repartition by store and day, unless one store-day holds a large share of the rows.

    Skewed input is returned unchanged and relies on partial aggregation before each shuffle.
    """
    group_sizes = df.groupBy("store", "day").count()
    total_rows, max_group_size = group_sizes.agg(F.sum("count"), F.max("count")).first()
    if not total_rows or max_group_size > max(ROWS_PER_TASK, total_rows // 100):
        return df
    return df.repartition(
        estimate_task_count(df.sparkSession, total_rows), "store", "day"
    )


def _orders(lines: DataFrame) -> DataFrame:
    """Aggregate lines into orders with a 128-bit hash of their distinct (product, quantity) pairs.

    ``kopecks`` is set for returns only. Product names are dropped before the shuffle, and both
    aggregations reuse its partitioning.
    """
    hash_inputs = (F.col("product").isNull(), "product", to_hundredths(F.abs("qty")))
    hash_cols = _BASKET_KEY[1:]
    hashed_lines = lines.withColumn("store", F.col("store_name")).select(
        *_ORDER_KEY,
        F.col("datetime").cast("date").alias("day"),
        *(F.xxhash64(F.lit(name), *hash_inputs).alias(name) for name in hash_cols),
        F.when(F.col("is_return"), to_hundredths("revenue")).alias("kopecks"),
    )
    kopecks = F.sum("kopecks").alias("kopecks")
    return (
        _repartition_unless_skewed(hashed_lines)
        .groupBy(*_ORDER_KEY, "day", *hash_cols)
        .agg(kopecks)
        .groupBy(*_ORDER_KEY, "day")
        .agg(kopecks, *(F.bit_xor(name).alias(name) for name in hash_cols))
        .drop("day")
    )


def _filter_sales_by_returned_basket(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Keep the sales whose basket matches any return in the same store.

    A fixed-size Bloom filter drops most other sales without shuffling them. An exact semi join
    then removes the false positives.
    """
    bit_index = F.pmod(F.xxhash64(*_BASKET_KEY), F.lit(_SIEVE_BITS)).alias("slot")
    bloom_filter = (
        returns.select(bit_index)
        .groupBy(bitmap_word_index("slot"))
        .agg(bitmap_word_agg("slot").alias("bits"))
    )
    candidates = (
        sales.select("*", bit_index)
        .select("*", bitmap_word_index("slot"))
        .join(F.broadcast(bloom_filter), "word")
        .filter(F.getbit("bits", (F.col("slot") % 64).cast("int")) == 1)
        .select(*sales.columns)
    )
    return join_summary(
        candidates, returns.select(*_BASKET_KEY).distinct(), _BASKET_KEY, "left_semi"
    )


def _get_candidate_orders(lines: DataFrame) -> DataFrame:
    """Select all return orders and the sales that could match them."""
    returns = materialize(_orders(lines.filter("is_return")))
    sales = _orders(lines.filter(is_sale()))
    return returns.unionByName(
        materialize(_filter_sales_by_returned_basket(sales, returns))
    )


def _with_latest_sale(orders: DataFrame) -> DataFrame:
    """As-of join each return to the latest ``sale`` at or before it, by store and basket.

    A popular basket can be a hot key, so its orders are never sorted in a single window. Orders
    are aggregated by hour, and only hours containing a return are scanned row by row.
    """
    sale = F.when(is_sale(), F.struct("datetime", "order_number"))
    hour_keys = [*_BASKET_KEY, "hour"]
    bucketed = orders.withColumn("hour", time_bucket("datetime", _BUCKET_MINUTES))
    basket_window = Window.partitionBy(*_BASKET_KEY).orderBy("hour")
    prior_hours_window = basket_window.rowsBetween(Window.unboundedPreceding, -1)
    hours_with_returns = (
        bucketed.groupBy(*hour_keys)
        .agg(F.max(sale).alias("last_sale"), F.bool_or("is_return").alias("has_return"))
        .withColumn("earlier_sale", F.max("last_sale").over(prior_hours_window))
        .filter("has_return")
    )
    latest_sale_in_hour = F.max(sale).over(
        Window.partitionBy(*hour_keys).orderBy("datetime")
    )
    return (
        bucketed.join(hours_with_returns, hour_keys)
        .withColumn("sale", F.coalesce(latest_sale_in_hour, "earlier_sale"))
        .filter("is_return")
        .select("store", "datetime", "order_number", "kopecks", "sale")
    )


def match_returns_to_sales(lines: DataFrame) -> DataFrame:
    """Build one row per return order with its refund, matching sale and ``status``.

    Orders are keyed by store, timestamp and order number. A sale matches if it has the same
    products and quantities, ignoring duplicate lines; timestamp ties go to the higher order number.
    The status is ``no_sale``, ``refunded_again`` (every return after a sale's first) or
    ``matched``.
    """
    returns = materialize(_with_latest_sale(_get_candidate_orders(lines)))
    sort_key = F.struct("datetime", "order_number")
    status = (
        F.when(F.col("sale").isNull(), "no_sale")
        .when(sort_key != F.col("first_return"), "refunded_again")
        .otherwise("matched")
    )
    return with_group_aggregates(
        returns, ["store", "sale"], first_return=F.min(sort_key)
    ).select(
        "store",
        F.col("datetime").alias("returned_at"),
        F.col("order_number").alias("return_number"),
        (-F.col("kopecks") / 100).alias("refund"),
        F.col("sale.datetime").alias("sold_at"),
        F.col("sale.order_number").alias("sale_number"),
        status.alias("status"),
    )
