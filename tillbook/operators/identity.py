"""Entity resolution for store and product names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import text
from tillbook.functions.amounts import exact_sum, cast_decimals_to_double
from tillbook.operators.graph import with_component
from tillbook.operators.joins import spread, with_group_aggregates
from tillbook.operators.menu import NameRules
from tillbook.scratch import materialize

_GAP_BATCH_SIZE = 256


def _normalise_store_name(column: str) -> Column:
    return F.nullif(text.normalise_name(column), F.lit(""))


def resolve_store_groups(
    aliases: DataFrame, renames: DataFrame, daily_sales: DataFrame
) -> DataFrame:
    """Group store names connected by aliases or renames, and sum each group's revenue."""
    edges = (
        aliases.select("store", F.col("alias").alias("other"))
        .unionByName(renames.select("store", F.col("old_name").alias("other")))
        .select(
            _normalise_store_name("store").alias("store"),
            _normalise_store_name("other").alias("other"),
        )
    )
    store_revenue = (
        daily_sales.groupBy("store")
        .agg(exact_sum("revenue").alias("revenue"))
        .select(_normalise_store_name("store").alias("name"), "revenue")
    )
    names = materialize(
        edges.select(F.explode(F.array("store", "other")).alias("name"))
        .unionByName(store_revenue, allowMissingColumns=True)
        .groupBy("name")
        .agg(F.zeroifnull(F.sum("revenue")).alias("revenue"))
    )
    grouped = with_group_aggregates(
        with_component(names.filter(F.col("name").isNotNull()), "name", edges.dropna()),
        ["root"],
        group_size=F.count("*"),
        group_revenue=F.sum("revenue"),
    )
    return cast_decimals_to_double(
        grouped.select(
            "name", F.col("root").alias("group_name"), "group_size", "group_revenue"
        )
    )


def build_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges between ``id`` values so that all names at edit distance 1 are connected.

    Each name is expanded into patterns with one wildcard, either substituted for a character or
    inserted. Names are one edit apart if and only if they share a pattern. All names of a pattern
    are linked to its smallest ``id``, which gives the same components as linking every pair.
    """
    # The cost is quadratic in name length, so split long names across tasks.
    batch_start = F.explode(
        F.sequence(F.lit(0), F.length("name"), F.lit(_GAP_BATCH_SIZE))
    ).alias("first")
    batch_end = F.least(F.col("first") + _GAP_BATCH_SIZE - 1, F.length("name"))
    wildcards = (
        spread(names.select("id", "name", batch_start))
        .withColumn("hole", F.explode(F.sequence("first", batch_end)))
        .withColumn("width", F.explode(F.lit([0, 1])))
    )
    remainder = F.overlay("name", F.lit(""), F.col("hole") + 1, F.col("width"))
    # Hash the remainder of the name to keep the shuffle small for long names.
    patterns = wildcards.filter(
        F.col("hole") + F.col("width") <= F.length("name")
    ).select("id", "hole", F.unhex(F.md5(remainder)).alias("rest"))
    # Names that share a pattern differ by one character, so the alphabet size bounds each list.
    ids_by_pattern = patterns.groupBy("hole", "rest").agg(
        F.collect_list("id").alias("ids")
    )
    return ids_by_pattern.filter(F.size("ids") > 1).select(
        F.array_min("ids").alias("first"), F.explode("ids").alias("other")
    )


def cluster_product_names(lines: DataFrame, rules: NameRules) -> DataFrame:
    """Cluster product names connected by single edits under their most frequent spelling."""
    raw_name_counts = lines.groupBy("product").agg(F.count("*").alias("line_count"))
    names = materialize(
        raw_name_counts.groupBy(F.lower(rules.lookup_name("product")).alias("name"))
        .agg(F.sum("line_count").alias("line_count"))
        .withColumn("id", F.unhex(F.md5("name")))
    ).filter(F.col("name") != "")
    most_frequent_name = F.min(F.struct(-F.col("line_count"), "name"))["name"]
    grouped = with_group_aggregates(
        with_component(names, "id", build_single_edit_edges(names)),
        ["root"],
        usual_name=most_frequent_name,
        group_size=F.count("*"),
    )
    return grouped.select("name", "usual_name", "group_size", "line_count")
