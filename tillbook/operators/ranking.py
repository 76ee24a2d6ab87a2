"""Ranks, row numbers and exact percentiles over groups that are too large for one task.

A window over all stores in a week would sort them in a single task. Instead, each task numbers its
own partition, and only the partition sizes are combined to compute offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import Period
from tillbook.scratch import materialize


def _number_rows_across_partitions(
    df: DataFrame, partition_id: Column, group_keys: list[str], output_col: str
) -> DataFrame:
    """Number each group's rows by partition ID, then by existing order within the partition."""
    indexed = materialize(
        df.withColumns(
            {"_slice": partition_id, "_place": F.monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(*group_keys, "_slice").agg(
        F.min("_place").alias("first_place"), F.count("*").alias("size")
    )
    group_window = Window.partitionBy(*group_keys)
    preceding_count = F.sum("size").over(group_window.orderBy("_slice")) - F.col("size")
    offsets = partition_stats.select(
        *group_keys,
        "_slice",
        (preceding_count + 1 - F.col("first_place")).alias("_shift"),
        F.sum("size").over(group_window).alias("_group_size"),
    )
    # Safe to broadcast: at most one offset per task or file, plus one per calendar period.
    with_offsets = indexed.join(F.broadcast(offsets), [*group_keys, "_slice"])
    row_number = F.col("_place") + F.col("_shift")
    return with_offsets.select(*df.columns, row_number.alias(output_col), "_group_size")


def _rank(
    df: DataFrame,
    group_keys: list[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    sort_keys = [*group_keys, *order_by]
    ordered = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return _number_rows_across_partitions(
        ordered, F.spark_partition_id(), group_keys, output_col
    )


def with_rank(
    df: DataFrame,
    period: Period,
    order_by: Sequence[Column | str],
    output_col: str = "rank",
) -> DataFrame:
    """Add a 1-based rank within each period. ``order_by`` should produce no ties."""
    ranked = _rank(df, [period.column], order_by, output_col)
    return ranked.drop("_group_size").withColumn(
        output_col, F.col(output_col).cast("int")
    )


def with_overall_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global rank as a long. Rows that tie on ``order_by`` should be identical."""
    return _rank(df, [], order_by, output_col).drop("_group_size")


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group (``place``) and ``previous`` and ``next`` row structs.

    The structs hold the ``order_by`` columns, which should produce no ties, and ``extra_cols``.
    Large groups are split across range partitions, which exchange only their boundary rows.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_group": F.struct(*keys), "_slice": F.spark_partition_id()}
        )
    )
    row_struct = F.struct(*order_by, *extra_cols)
    # Only a partition's first and last groups can span other partitions.
    bounds = partitioned.groupBy("_slice").agg(
        F.array(F.min("_group"), F.max("_group")).alias("ends")
    )
    boundary_groups = bounds.select(
        "_slice", F.explode(F.array_distinct("ends")).alias("_group")
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    boundaries = (
        partitioned.join(F.broadcast(boundary_groups), ["_slice", "_group"])
        .groupBy("_slice", "_group")
        .agg(
            F.count("*").alias("size"),
            F.min(row_struct).alias("first"),
            F.max(row_struct).alias("last"),
        )
        .select(
            "_slice",
            "_group",
            (F.sum("size").over(group_window) - F.col("size")).alias("_earlier"),
            F.lag("last").over(group_window).alias("_before"),
            F.lead("first").over(group_window).alias("_after"),
        )
    )
    local_window = Window.partitionBy("_slice", "_group").orderBy(*order_by)
    return partitioned.join(
        F.broadcast(boundaries), ["_slice", "_group"], "left"
    ).select(
        *df.columns,
        (F.row_number().over(local_window) + F.zeroifnull("_earlier")).alias("place"),
        F.coalesce(F.lag(row_struct).over(local_window), "_before").alias("previous"),
        F.coalesce(F.lead(row_struct).over(local_window), "_after").alias("next"),
    )


def top_n_per_period(
    df: DataFrame, period: Period, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each period's top ``n`` rows with ``rank``. Tasks apply the limit before shuffling."""
    rank = F.row_number().over(Window.partitionBy(period.column).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def with_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Number rows from 1 by file name, then position. ``df`` must come directly from unsplit files."""
    return _number_rows_across_partitions(df, F.input_file_name(), [], output_col).drop(
        "_group_size"
    )


def percentile_per_period(
    df: DataFrame, period: Period, column: str, fraction: float
) -> DataFrame:
    """Return each period's exact, linearly interpolated ``percentile`` and its ``value_count``."""
    return _compute_percentiles(df, [period.column], column, fraction)


def percentile(df: DataFrame, value: Column, fraction: float) -> float | None:
    """Return the exact, linearly interpolated percentile of non-null values, or None if empty."""
    values = materialize(df.select(value.alias("value")).dropna())
    return _compute_percentiles(values, [], "value", fraction).first().percentile


def _compute_percentiles(
    df: DataFrame, group_keys: list[str], column: str, fraction: float
) -> DataFrame:
    ranked = _rank(df.select(*group_keys, column), group_keys, [column], "rank")
    target_rank = (F.col("_group_size") - 1) * fraction + 1
    bounding_rows = ranked.filter(
        F.col("rank").between(F.floor(target_rank), F.ceil(target_rank))
    )
    lower, upper = F.min(column), F.max(column)
    return bounding_rows.groupBy(*group_keys).agg(
        (lower + (upper - lower) * F.max(target_rank - F.floor(target_rank))).alias(
            "percentile"
        ),
        F.max("_group_size").alias("value_count"),
    )
