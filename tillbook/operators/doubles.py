"""Deduplicate transaction lines across loads while preserving legitimate repeats.

Rows that differ only in load metadata are copies of the same line. Copies within one load are
legitimate, such as two identical teas sold in a row. A load can be incomplete, so the load with the
most copies of a line is kept, with ties going to the earliest. Copies of that line in all other
loads are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import to_hundredths
from tillbook.operators.gaps import STORE_DAY_KEY
from tillbook.schemas import TRANSACTIONS

_COUNT_COLUMNS = ("line_count", "double_lines", "real_repeats")
_AMOUNT_COLUMNS = ("kept_revenue", "double_revenue", "revenue_at_stake")


def detect_duplicates(lines: DataFrame) -> DataFrame:
    """Return counts, amounts in kopecks and the ``kept_load`` for each duplicated ``line``.

    All other lines are aggregated into one row per store and date, with a null ``line``.
    """
    line_counts = (
        lines.groupBy(*TRANSACTIONS.names, "load_id")
        .agg(F.count("*").alias("copies"))
        .groupBy(*TRANSACTIONS.names)
        .agg(
            F.sum("copies").alias("copies"),
            F.max("copies").alias("kept"),
            F.min_by("load_id", F.struct(-F.col("copies"), "load_id")).alias(
                "kept_load"
            ),
        )
    )
    kept_count = F.col("kept")
    kopecks = to_hundredths("revenue")
    duplicate_count = F.col("copies") - kept_count
    metrics = (
        *(F.col("copies"), duplicate_count, kept_count - 1),
        *(
            kept_count * kopecks,
            duplicate_count * kopecks,
            duplicate_count * F.abs(kopecks),
        ),
    )
    return line_counts.groupBy(
        F.col("store_name").alias("store"),
        "date",
        F.when(duplicate_count > 0, F.struct(*TRANSACTIONS.names)).alias("line"),
        F.when(duplicate_count > 0, F.col("kept_load")).alias("kept_load"),
    ).agg(
        *(
            F.sum(metric).alias(name)
            for name, metric in zip(_COUNT_COLUMNS + _AMOUNT_COLUMNS, metrics)
        )
    )


def get_duplicate_rows(lines: DataFrame, duplicate_stats: DataFrame) -> DataFrame:
    """Return the rows of ``lines`` that duplicate another load."""
    duplicates = duplicate_stats.select("line", "kept_load").dropna()
    return (
        lines.join(duplicates, F.struct(*TRANSACTIONS.names) == F.col("line"))
        .filter(F.col("load_id") != F.col("kept_load"))
        .select(*lines.columns)
    )


def drop_duplicate_rows(lines: DataFrame, duplicate_stats: DataFrame) -> DataFrame:
    """Remove cross-load duplicates from ``lines``, preserving any extra columns."""
    duplicates = duplicate_stats.select("line", "kept_load").dropna()
    is_copy = F.struct(*TRANSACTIONS.names) == duplicates["line"]
    return lines.join(
        duplicates, is_copy & (F.col("load_id") != duplicates["kept_load"]), "left_anti"
    )


def summarise_duplicates_by_store_day(duplicate_stats: DataFrame) -> DataFrame:
    """Aggregate duplicate counts and revenue per store and date.

    ``revenue_at_stake`` sums absolute amounts, so returns do not offset sales.
    """
    return duplicate_stats.groupBy(*STORE_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        *((F.sum(name) / 100).alias(name) for name in _AMOUNT_COLUMNS),
    )
