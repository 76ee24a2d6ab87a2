"""Join and repartitioning helpers for skewed data, where one key or row can dominate the work."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Well below Spark's default 10 MB broadcast threshold, which uses the same size estimate.
_BROADCAST_THRESHOLD_BYTES = 4 * 2**20


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the plan's size estimate is small enough to broadcast, without running a job."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _BROADCAST_THRESHOLD_BYTES
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a summary that has one row per key, using null-safe key equality.

    Spark splits a skewed key across tasks only if both sides come directly from a shuffle, and a
    summary that was just aggregated by the same keys does not. Joining on a struct of the keys
    forces a separate shuffle. A summary that turns out to be small is broadcast as usual.
    """
    join_key = F.struct(*keys).alias("_key")
    keyed_summary = summary.select(join_key, "*").drop(*keys)
    return df.select(join_key, "*").join(keyed_summary, "_key", how).drop("_key")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row without moving a whole group into a single task."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return join_summary(df, df.groupBy(*keys).agg(*agg_exprs), keys)


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores, for work that is expensive relative to the input size."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
