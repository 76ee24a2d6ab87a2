"""Find and resolve terminals that were unmapped at load time, and reassign their lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import exact_sum, cast_decimals_to_double
from tillbook.functions.lines import is_placeholder, is_sale, placeholder_store
from tillbook.operators.joins import is_broadcastable


def _with_new_name(df: DataFrame, renames: DataFrame, old_name: Column) -> DataFrame:
    name_map = renames.select("old_name", F.col("store").alias("new_name"))
    return (
        df.withColumn("old_name", old_name)
        .join(name_map, "old_name", "left")
        .drop("old_name")
    )


def rename_stores(df: DataFrame, renames: DataFrame) -> DataFrame:
    """Replace ``store`` with its current name where one is mapped. Renames are not transitive."""
    joined = _with_new_name(df, renames, F.col("store"))
    return joined.withColumn("store", F.coalesce("new_name", "store")).drop("new_name")


def terminal_inventory(lines: DataFrame, renames: DataFrame) -> DataFrame:
    """Count orders and lines per terminal and store; resolve unknown terminals by last digits."""
    terminals = lines.groupBy("rnm", "store_name").agg(
        F.count_distinct("order_number").alias("order_count"),
        F.count("*").alias("line_count"),
    )
    return resolve_terminal_names(terminals, renames)


def resolve_terminal_names(terminals: DataFrame, renames: DataFrame) -> DataFrame:
    """Add ``resolved_name`` to the counts per terminal and store."""
    mapped_name = F.when(F.col("store_name").contains("UNKNOWN"), F.col("new_name"))
    return _with_new_name(terminals, renames, placeholder_store()).select(
        "rnm",
        "store_name",
        F.coalesce(mapped_name, "store_name").alias("resolved_name"),
        "order_count",
        "line_count",
    )


def aggregate_daily_store_orders(lines: DataFrame, renames: DataFrame) -> DataFrame:
    """Aggregate revenue and order count per date and store, excluding returns and toppings.

    An unknown terminal that has since been identified is attributed to its store.
    """
    sales = lines.filter(is_sale() & ~F.col("is_topping")).withColumnRenamed(
        "store_name", "store"
    )
    return cast_decimals_to_double(
        rename_stores(sales, renames.filter(is_placeholder("old_name")))
        .groupBy("date", "store")
        .agg(
            exact_sum("revenue").alias("revenue"),
            F.count_distinct("order_number").alias("order_count"),
        )
    )


def reassign_lines(lines: DataFrame, terminal_map: DataFrame) -> DataFrame:
    """Reassign lines from a placeholder store to their terminal's store, flagged as ``moved``.

    A small map is broadcast, so the lines are scanned once. A large map requires a shuffle join,
    which lines of known stores (the vast majority) bypass in a separate scan. Lines with a null
    store name are dropped.
    """
    is_unknown = is_placeholder("store_name")
    resolved_store = F.coalesce("store", "store_name")
    terminal_lookup = terminal_map.withColumnRenamed("rnm", "listed_rnm")

    def reassign(df: DataFrame, lookup: DataFrame) -> DataFrame:
        return (
            df.join(lookup, is_unknown & (F.col("rnm") == F.col("listed_rnm")), "left")
            .withColumns(
                {
                    "moved": resolved_store != F.col("store_name"),
                    "store_name": resolved_store,
                }
            )
            .drop("listed_rnm", "store")
        )

    if is_broadcastable(terminal_map):
        return reassign(
            lines.dropna(subset=["store_name"]), F.broadcast(terminal_lookup)
        )
    known_store_lines = lines.filter(~is_unknown).withColumn("moved", F.lit(False))
    return known_store_lines.unionByName(
        reassign(lines.filter(is_unknown), terminal_lookup)
    )


def _aggregate_store_days(
    lines: DataFrame, count_alias: str, revenue_alias: str
) -> DataFrame:
    return lines.groupBy("date", "store_name").agg(
        F.count("*").alias(count_alias),
        exact_sum("revenue").cast("double").alias(revenue_alias),
    )


def preview_reassignments(lines: DataFrame, terminal_map: DataFrame) -> DataFrame:
    """Total the lines and revenue that ``reassign_lines`` would move, per date and target store."""
    moved = reassign_lines(
        lines.filter(is_placeholder("store_name")), terminal_map
    ).filter("moved")
    return _aggregate_store_days(moved, "moved_lines", "moved_revenue")


def summarise_reassignments(
    corrected_lines: DataFrame, reassignments: DataFrame
) -> DataFrame:
    """Return the corrected totals per store day, with the portion that was reassigned to it."""
    return (
        _aggregate_store_days(corrected_lines, "line_count", "revenue")
        .join(reassignments, ["date", "store_name"], "left")
        .fillna({"moved_lines": 0, "moved_revenue": 0.0})
    )
