"""Period-over-period comparisons by week or month, computed for all periods at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.amounts import sum_where
from tillbook.functions.calendar import Period


def join_period_aggregates(
    df: DataFrame, aggregates: DataFrame, period: Period, how: str = "inner"
) -> DataFrame:
    """Broadcast join chain-wide aggregates (one row per period) to avoid shuffling ``df``.

    The broadcast size depends only on the number of periods, not on the number of stores or lines.
    """
    return df.join(F.broadcast(aggregates), period.column, how)


def with_period_aggregates(
    df: DataFrame, period: Period, **aggregates: Column
) -> DataFrame:
    """Add per-period aggregates to each row without moving a whole period into one partition."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return join_period_aggregates(df, df.groupBy(period.column).agg(*agg_exprs), period)


def explode_lookback_periods(
    totals: DataFrame, period: Period, lookback: int = 1
) -> DataFrame:
    """Explode each row into its own period (``age`` 0) and the next ``lookback`` periods.

    Aggregating the result avoids one outer join per prior period.
    """
    exploded = totals.withColumn("age", F.explode(F.lit(list(range(lookback + 1)))))
    return exploded.withColumn(period.column, period.shifted(F.col("age")))


def compare_periods(
    totals: DataFrame,
    period: Period,
    keys: Sequence[str],
    measures: Sequence[str],
    lookback: int = 1,
) -> DataFrame:
    """Compare each key's totals with its totals in prior periods.

    For every non-empty period, return one row per key present in that period or the prior one.
    Each measure ``m`` produces the following sums, which default to 0:

    * ``m``: the key in the current period; ``is_current`` flags whether it has a row there,
    * ``prior_m``: the key in the prior period,
    * ``trailing_m``: the key in the preceding ``lookback`` periods,
    * ``total_m``: all keys in the current period.
    """
    age = F.col("age")
    conditions = {"": age == 0, "prior_": age == 1, "trailing_": age > 0}
    sums = [
        sum_where(condition, measure).alias(prefix + measure)
        for measure in measures
        for prefix, condition in conditions.items()
    ]
    compared = (
        explode_lookback_periods(totals, period, lookback)
        .groupBy(period.column, *keys)
        .agg(*sums, F.min(age).alias("age"))
        .filter(age <= 1)
        .withColumn("is_current", age == 0)
        .drop("age")
    )
    chain_totals = totals.groupBy(period.column).agg(
        *(F.sum(m).alias(f"total_{m}") for m in measures)
    )
    return join_period_aggregates(compared, chain_totals, period)


def trailing_sum(
    measure: Column | str, period: Period, keys: Sequence[str], periods: int = 1
) -> Column:
    """Sum ``measure`` per key over prior periods, or 0 if none. Expects daily or coarser grain."""
    window = (
        Window.partitionBy(*keys).orderBy(period.ordinal()).rangeBetween(-periods, -1)
    )
    return F.coalesce(F.sum(measure).over(window), F.lit(0))
