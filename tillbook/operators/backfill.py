"""Backfill the daily table from the manually maintained legacy sales sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import exact_sum, truncate_to_integer
from tillbook.functions.calendar import parse_iso_date
from tillbook.operators.joins import join_summary
from tillbook.operators.terminals import rename_stores
from tillbook.schemas import DAILY_SALES


def _rejection_reason() -> Column:
    has_invalid_date = parse_iso_date("date").isNull()
    return F.when(F.col("store").isNull(), "no_store").when(
        has_invalid_date, "bad_date"
    )


def get_rejected_rows(legacy: DataFrame) -> DataFrame:
    """Return legacy rows with a missing store or invalid date, each with its rejection ``reason``."""
    return legacy.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def build_candidate_rows(
    legacy: DataFrame, renames: DataFrame, daily: DataFrame
) -> DataFrame:
    """Convert valid legacy rows to the daily table's schema and flag existing data per store day.

    ``is_taken``: the daily table already has positive revenue. ``has_online``: it has an online row.
    """
    payment_type = F.when(F.col("cash") == "cash", "cash").when(
        F.col("cash") == "non-cash", "card"
    )
    valid_rows = legacy.filter(_rejection_reason().isNull()).select(
        parse_iso_date("date").alias("date"),
        "store",
        payment_type.alias("payment_type"),
        truncate_to_integer(F.zeroifnull("total")).cast("double").alias("revenue"),
    )
    existing_days = daily.groupBy("date", "store").agg(
        (exact_sum("revenue") > 0).alias("is_taken"),
        F.bool_or(F.col("payment_type") == "online").alias("has_online"),
    )
    candidates = join_summary(
        rename_stores(valid_rows, renames), existing_days, ["date", "store"]
    )
    return candidates.fillna({"is_taken": False, "has_online": False})


def get_rows_to_insert(candidates: DataFrame) -> DataFrame:
    """Return the rows to append to the daily table.

    The legacy sheet has no online sales, so a zero-revenue online row is added where none exists.
    """
    new_rows = candidates.filter(~F.col("is_taken"))
    zero_online_rows = (
        new_rows.filter(~F.col("has_online"))
        .select("date", "store")
        .distinct()
        .withColumns({"payment_type": F.lit("online"), "revenue": F.lit(0.0)})
    )
    return new_rows.select(*DAILY_SALES.names).unionByName(zero_online_rows)


def preview_backfill(candidates: DataFrame) -> DataFrame:
    """Count the legacy rows to insert and skip per store, with the date range to be backfilled."""
    backfill_date = F.when(~F.col("is_taken"), F.col("date"))
    return candidates.groupBy("store").agg(
        F.count(backfill_date).alias("inserted_rows"),
        F.count_if("is_taken").alias("skipped_rows"),
        F.min(backfill_date).alias("first_date"),
        F.max(backfill_date).alias("last_date"),
    )
