"""Market basket analysis: product pair lift and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.lines import ORDER_KEY, is_basket_line
from tillbook.scratch import materialize, release_materialized

PAIR_KEY = ("product_a", "product_b")

# When counting pairs, orders with more lines than this are never collected into a single row.
MAX_BASKET_LINES = 128

# Number of blocks (salt values) used to split the self-join of each large order.
_NUM_BLOCKS = 64

_ORDER_KEY_COLUMNS = list(ORDER_KEY)


def _get_order_items(lines: DataFrame) -> DataFrame:
    basket_lines = lines.filter(is_basket_line() & F.col("product").isNotNull())
    return basket_lines.select(*ORDER_KEY, "product")


def _sum_orders(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("orders").alias("orders"))


def _build_weighted_baskets(items: DataFrame) -> DataFrame:
    """Return each distinct sorted ``products`` array with its count of ``orders``."""
    baskets = items.groupBy(*_ORDER_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("product")).alias("products")
    )
    return materialize(baskets.groupBy("products").agg(F.count("*").alias("orders")))


def _generate_basket_pairs(baskets: DataFrame) -> DataFrame:
    """Explode baskets of bounded size into product pairs, weighted by each basket's ``orders``."""
    remaining_products = F.slice("products", F.col("index") + 2, F.size("products"))
    return (
        baskets.filter(F.size("products") > 1)
        .select("*", F.posexplode("products").alias("index", "product_a"))
        .select("product_a", F.explode(remaining_products).alias("product_b"), "orders")
    )


def _count_large_order_pairs(
    items: DataFrame, small_order_pairs: DataFrame, min_orders: int
) -> DataFrame:
    """Count the large orders containing each pair that can reach ``min_orders``.

    Products that appear in exactly the same large orders form a group (``kind``), and orders are
    counted per pair of groups. Groups are expanded into product pairs only if they share at least
    ``min_orders`` large orders, so every expanded pair is in the result. Any other pair needs small
    orders to reach the threshold, so it must be in ``small_order_pairs`` and is counted by lookup.
    """
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(seed), *_ORDER_KEY_COLUMNS)) for seed in (1, 2)
    ]
    products = materialize(
        items.groupBy("product").agg(
            F.concat_ws("/", *fingerprint).alias("kind"), F.count("*").alias("orders")
        )
    )
    group_orders = materialize(
        items.join(products, "product")
        .select("kind", "orders", *_ORDER_KEY_COLUMNS)
        .distinct()
    )

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        names = ("product", "kind", "orders")
        return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in names})

    frequent_group_orders = group_orders.filter(F.col("orders") >= min_orders)
    salted_left = add_suffix(frequent_group_orders, "a").withColumn(
        "block", F.pmod(F.hash("kind_a"), _NUM_BLOCKS)
    )
    replicated_right = add_suffix(frequent_group_orders, "b").withColumn(
        "block", F.explode(F.lit([*range(_NUM_BLOCKS)]))
    )
    # Set the partition count explicitly: the join is far more expensive than its input size suggests.
    num_partitions = max(
        _NUM_BLOCKS, items.sparkSession.sparkContext.defaultParallelism
    )
    frequent_pairs = (
        salted_left.repartition(num_partitions, *_ORDER_KEY_COLUMNS, "block")
        .join(replicated_right, [*_ORDER_KEY_COLUMNS, "block"])
        .filter(F.col("kind_a") <= F.col("kind_b"))
        .groupBy("kind_a", "kind_b")
        .agg(F.count("*").alias("orders"))
        .filter(F.col("orders") >= min_orders)
        .join(add_suffix(products, "a"), "kind_a")
        .join(add_suffix(products, "b"), "kind_b")
        .filter(
            (F.col("kind_a") < F.col("kind_b"))
            | (F.col("product_a") < F.col("product_b"))
        )
        .withColumns(
            {"product_a": F.least(*PAIR_KEY), "product_b": F.greatest(*PAIR_KEY)}
        )
    )

    a_is_rarer = F.col("orders_a") <= F.col("orders_b")
    join_keys = {
        "kind_rare": F.when(a_is_rarer, F.col("kind_a")).otherwise(F.col("kind_b")),
        "kind_common": F.when(a_is_rarer, F.col("kind_b")).otherwise(F.col("kind_a")),
    }
    below_threshold_pairs = (
        small_order_pairs.select(*PAIR_KEY)
        .join(add_suffix(products, "a"), "product_a")
        .join(add_suffix(products, "b"), "product_b")
        .withColumns(join_keys)
        .join(add_suffix(group_orders, "rare"), "kind_rare")
        .join(add_suffix(group_orders, "common"), ["kind_common", *_ORDER_KEY_COLUMNS])
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("orders"))
        .filter(F.col("orders") < min_orders)
    )
    return frequent_pairs.select(*PAIR_KEY, "orders").unionByName(below_threshold_pairs)


def compute_pair_lift(
    lines: DataFrame, min_orders: int = 3, max_basket_lines: int = MAX_BASKET_LINES
) -> DataFrame:
    """Compute the lift of item pairs that co-occur in at least ``min_orders`` orders.

    Orders with the same products are aggregated into one weighted basket before generating pairs.
    Orders above ``max_basket_lines`` are counted in full, but separately to avoid quadratic growth.
    """
    items = _get_order_items(lines.filter(~F.col("is_topping")))
    large_orders = materialize(
        items.groupBy(*_ORDER_KEY_COLUMNS)
        .count()
        .filter(F.col("count") > max_basket_lines)
    )
    baskets = _build_weighted_baskets(
        items.join(large_orders, _ORDER_KEY_COLUMNS, "left_anti")
    )
    pair_counts = _sum_orders(_generate_basket_pairs(baskets), *PAIR_KEY)
    product_counts = baskets.select(F.explode("products").alias("product"), "orders")

    large_order_count = large_orders.count()
    if large_order_count:
        pair_counts = materialize(pair_counts)
        large_order_items = materialize(
            items.join(large_orders, _ORDER_KEY_COLUMNS, "left_semi").distinct()
        )
        large_order_pairs = _count_large_order_pairs(
            large_order_items, pair_counts, min_orders
        )
        pair_counts = _sum_orders(pair_counts.unionByName(large_order_pairs), *PAIR_KEY)
        product_counts = product_counts.unionByName(
            large_order_items.select("product", F.lit(1).alias("orders"))
        )

    product_counts = _sum_orders(product_counts, "product")
    total_orders = baskets.agg(
        F.zeroifnull(F.sum("orders")) + large_order_count
    ).scalar()
    lift_numerator = F.col("pair_orders").cast("double") * total_orders
    return (
        pair_counts.filter(F.col("orders") >= min_orders)
        .withColumnRenamed("orders", "pair_orders")
        .join(product_counts.toDF("product_a", "orders_a"), "product_a")
        .join(product_counts.toDF("product_b", "orders_b"), "product_b")
        .select(*PAIR_KEY, "pair_orders", "orders_a", "orders_b")
        .withColumn(
            "lift",
            lift_numerator / (F.col("orders_a").cast("double") * F.col("orders_b")),
        )
    )


def _grow_itemsets(baskets: DataFrame, min_support_count: int) -> list[DataFrame]:
    """Mine frequent itemsets from weighted, sorted baskets, one DataFrame per size from two up.

    Uses pattern growth: each row holds a frequent prefix and a basket suffix (``rest``). Only
    frequent itemsets are extended, and rows with the same prefix and suffix are merged at each step.
    """
    suffix = F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest")
    next_product = F.posexplode("rest").alias("index", "product")
    prefixes = baskets.withColumnRenamed("products", "rest").select("*", next_product)
    prefixes = prefixes.select(F.array("product").alias("products"), suffix, "orders")
    levels = []
    while True:
        candidates = prefixes.select("*", next_product).withColumn(
            "products", F.array_append("products", F.col("product"))
        )
        levels.append(
            materialize(
                _sum_orders(candidates, "products").filter(
                    F.col("orders") >= min_support_count
                )
            )
        )
        # Apriori property: a frequent itemset of size k requires k frequent subsets of size k - 1.
        if levels[-1].count() < len(levels) + 2:
            return levels
        extensible = candidates.filter(F.col("index") + 1 < F.size("rest"))
        frequent_candidates = extensible.join(levels[-1], "products", "left_semi")
        next_prefixes = materialize(
            _sum_orders(
                frequent_candidates.withColumn("rest", suffix), "products", "rest"
            )
        )
        if len(levels) > 1:
            release_materialized(prefixes)
        prefixes = next_prefixes


def find_frequent_itemsets(
    lines: DataFrame, min_support: float = 0.001, min_orders: int = 5
) -> DataFrame:
    """Find all frequent itemsets of two or more products, including toppings.

    Infrequent products are pruned before the baskets are built, which bounds basket size by the
    number of frequent products regardless of order size.
    """
    items = _get_order_items(lines)
    order_count = items.select(*_ORDER_KEY_COLUMNS).distinct().count()
    min_support_count = max(
        min_orders, math.ceil(Fraction(str(min_support)) * order_count)
    )

    # A product's line count is an upper bound on its order count.
    frequent_products = materialize(
        items.groupBy("product").count().filter(F.col("count") >= min_support_count)
    )
    baskets = _build_weighted_baskets(
        items.join(frequent_products, "product", "left_semi")
    )
    return reduce(
        lambda acc, df: acc.union(df), _grow_itemsets(baskets, min_support_count)
    ).select(
        "products",
        F.size("products").alias("set_size"),
        F.col("orders").alias("order_count"),
        (F.col("orders") / max(order_count, 1)).alias("support"),
    )
