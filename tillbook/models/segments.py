"""Cluster stores by sales pattern so that each can be compared with its peers."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import is_weekend
from tillbook.functions.lines import is_cash, is_placeholder
from tillbook.operators.gaps import get_store_sales
from tillbook.scratch import materialize
from tillbook.session import run_concurrently

MIN_LINES = 30

# k-means can converge to a poor local optimum, so fit this many seeds and keep the best model.
KMEANS_RESTARTS = 6

_CONSTANT_FEATURE_TOLERANCE = 1e-12


def build_store_profiles(lines: DataFrame) -> DataFrame:
    """Compute each store's share of cash, online, weekend, morning and night sales lines.

    Only known stores with at least ``MIN_LINES`` sales lines are included.
    """
    hour = F.hour("datetime")
    conditions = {
        "cash_share": is_cash(),
        "online_share": F.col("online"),
        "weekend_share": is_weekend(),
        "morning_share": hour.between(2, 11),
        "night_share": ~hour.between(2, 19),
    }
    shares = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        get_store_sales(lines)
        .filter(~is_placeholder())
        .groupBy("store")
        .agg(*shares, F.count("*").alias("line_count"))
        .filter(F.col("line_count") >= MIN_LINES)
        .drop("line_count")
    )


def with_segments(profiles: DataFrame, segment_count: int = 4) -> DataFrame:
    """Add a 1-based ``segment`` using k-means on standardised ``build_store_profiles`` features."""
    profiles = materialize(profiles.sortWithinPartitions("store"))
    feature_columns = profiles.columns[1:]
    feature_stats = profiles.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_columns)
    ).first()
    standardised = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(feature_columns, feature_stats)
        if (stddev or 0) > _CONSTANT_FEATURE_TOLERANCE
    ]
    if not standardised:
        return profiles.withColumn("segment", F.lit(1))

    training_data = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    # Unlike the block solver, the row solver handles fewer distinct stores than segments.
    k_means = partial(KMeans, k=segment_count, solver="row", maxIter=50, tol=1e-3)
    fit_tasks = {
        seed: partial(k_means(seed=seed).fit, training_data)
        for seed in range(KMEANS_RESTARTS)
    }
    models = run_concurrently(profiles.sparkSession, fit_tasks).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    segment = (F.col("prediction") + 1).alias("segment")
    return best_model.transform(training_data).select(*profiles.columns, segment)
