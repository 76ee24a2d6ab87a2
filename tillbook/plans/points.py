"""In-place refresh of an externally owned fact table whose lines carry a sales point ID.

A fetch covers one point and day, so it can overwrite exactly that slice, including lines with no
terminal, lines from a terminal shared by two points, and sales the POS API no longer returns.
Without a point ID, ``refresh_from_pages`` must match on terminal and cannot delete any of these.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import (
    from_ten_thousandths,
    sum_where,
    to_ten_thousandths,
)
from tillbook.functions.calendar import DateRange
from tillbook.operators import flatten
from tillbook.operators.joins import join_summary
from tillbook.plans.pages import fetch_log, fetched_lines, replay_fetches
from tillbook.schemas import POINT_TRANSACTIONS
from tillbook.scratch import materialize
from tillbook.sinks.feed import WEIGHT_COLUMN, difference
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

POINT_LINES_TABLE = "point_transactions"
_POINT_DAY_KEY = ("point_id", "date")


@dataclass(frozen=True)
class PointRefreshResult:
    # ``lines_added``, ``lines_removed`` and ``revenue_change`` for each changed point and date.
    changes: DataFrame
    # Points and dates that have only incomplete fetches.
    failed_days: DataFrame
    # Lines excluded because their timestamp is invalid or outside the fetch's sales day.
    stray_lines: DataFrame


def _compute_deltas(new_lines: DataFrame, existing_lines: DataFrame) -> DataFrame:
    weight = F.col(WEIGHT_COLUMN)
    deltas = (
        difference(new_lines, existing_lines)
        .groupBy(*_POINT_DAY_KEY)
        .agg(
            sum_where(weight > 0, WEIGHT_COLUMN).alias("lines_added"),
            (-sum_where(weight < 0, WEIGHT_COLUMN)).alias("lines_removed"),
            F.sum(weight * to_ten_thousandths("revenue")).alias("value"),
        )
    )
    return deltas.withColumn(
        "revenue_change", from_ten_thousandths("value").cast("double")
    ).drop("value")


def refresh_point_days(
    target: Warehouse, pages: DataFrame, terminal_map: DataFrame
) -> PointRefreshResult:
    """Overwrite each point's lines for the days in ``pages`` with its latest complete fetch.

    A complete fetch with no orders deletes that day's lines. Other points and days are unchanged.
    Only dates with changes are rewritten, so a rerun writes nothing.
    """
    table = target.foreign_table(POINT_LINES_TABLE, target.declared[POINT_LINES_TABLE])
    table.prepare()
    replay_fetches(target, pages)
    partitions = fetched_lines(target).partitions_of(pages)
    fetches = (
        fetch_log(target)
        .read_partitions(partitions)
        .withColumnRenamed("sales_day", "date")
    )
    fetch_status = materialize(
        fetches.groupBy(*_POINT_DAY_KEY).agg(F.bool_or("is_complete").alias("is_whole"))
    )
    complete_days = fetch_status.filter("is_whole").select(*_POINT_DAY_KEY)

    source_lines = fetched_lines(target).read_partitions(partitions)
    matches_sales_day = F.col("date").eqNullSafe(F.col("sales_day"))
    valid_lines = flatten.with_store_name(
        source_lines.filter(matches_sales_day), terminal_map
    )
    new_lines = valid_lines.select(*POINT_TRANSACTIONS.names)
    existing_lines = join_summary(
        table.read_range(DateRange.found_in(complete_days)),
        complete_days,
        _POINT_DAY_KEY,
        "left_semi",
    )
    changes = materialize(
        _compute_deltas(table.as_read_back(new_lines), existing_lines)
    )
    table.replace_slices(new_lines, changes.select(*_POINT_DAY_KEY))

    failed_days = fetch_status.filter(~F.col("is_whole")).select(*_POINT_DAY_KEY)
    rejected_lines = materialize(source_lines.filter(~matches_sales_day))
    if any(skipped_counts := (failed_days.count(), rejected_lines.count())):
        log.warning(
            "%d point days have no complete fetch; %d lines are not of their day",
            *skipped_counts,
        )
    return PointRefreshResult(changes, failed_days, rejected_lines)


def aggregate_point_days(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and unrounded revenue by sales point, date and store."""
    totals = lines.groupBy(*_POINT_DAY_KEY, F.col("store_name").alias("store")).agg(
        F.count("*").alias("line_count"),
        F.sum(to_ten_thousandths("revenue")).alias("revenue"),
    )
    return totals.withColumn("revenue", from_ten_thousandths("revenue").cast("double"))
