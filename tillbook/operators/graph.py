"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The iteration count
is logarithmic in the length of the longest path, the edge count never grows, and no step collects
a component or the neighbours of one node in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_summary, with_group_aggregates
from tillbook.scratch import materialize, release_materialized


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest parent, if it has one."""
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return join_summary(edges, grandparents, ["parent"]).select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and connect its other parents to that one."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        with_group_aggregates(edges, ["node"], smallest=F.min("parent"))
        .select(child.alias("node"), F.col("smallest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has at most one parent and every parent is a root."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "name")
    is_unconverged = F.bool_or(F.col("role") == "node") & (F.count("*") > 1)
    return (
        endpoints.groupBy("name")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots and nodes that only have self-loops are omitted.
    """
    endpoint_cols = edges.columns
    current_edges = materialize(
        edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("parent"),
        )
        .filter(F.col("node") != F.col("parent"))
        .distinct()
    )
    while not _is_star_forest(current_edges):
        previous_edges = current_edges
        current_edges = materialize(_small_star(_large_star(current_edges)))
        release_materialized(previous_edges)
    return current_edges.withColumnRenamed("parent", "root")


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``root``, the smallest node in each row's component. An isolated node is its own root."""
    roots = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(roots, node_col, "left").withColumn(
        "root", F.coalesce("root", node_col)
    )
