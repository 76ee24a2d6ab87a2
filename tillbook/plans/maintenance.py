"""Jobs that repair or backfill stored tables outside the regular refresh."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import ALL_DATES, DAY, WEEK, DateRange, latest_date
from tillbook.operators import backfill, doubles, rota, terminals
from tillbook.operators.joins import is_broadcastable
from tillbook.schemas import LOADED_LINES
from tillbook.scratch import materialize
from tillbook.session import run_concurrently
from tillbook.sinks.exports import write_csv
from tillbook.sinks.foreign import ForeignTable, ReplaceResult
from tillbook.sinks.tables import PartitionLayout, PartitionedTable
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillResult:
    """The rows appended to the daily table, with inserted, skipped and rejected row counts."""

    appended: DataFrame
    inserted: int
    skipped: int
    rejected: int
    rejected_csv: str


@dataclass(frozen=True)
class ReassignmentResult:
    """The lines reassigned per date and target store, and the dates whose roll-ups are stale."""

    moves: DataFrame
    stale_dates: list[date]


def backfill_daily_sales(
    target: Warehouse, legacy_sheet: DataFrame, renames: DataFrame
) -> BackfillResult:
    """Append the legacy sales sheet's rows for store days that have no real revenue yet.

    Existing rows are never modified. Rows without a store or a valid date are quarantined as CSV.
    """
    table = target.table("daily_sales")
    table.prepare()
    candidates = materialize(
        backfill.build_candidate_rows(
            legacy_sheet, renames, table.read_range(ALL_DATES)
        )
    )
    rows_to_insert = backfill.get_rows_to_insert(candidates)
    rejected = backfill.get_rejected_rows(legacy_sheet)
    run_name = f"{datetime.now():%Y%m%d-%H%M%S-%f}"
    quarantine_location = (f"{target.location}/rejected_legacy_sales", run_name)
    steps = {
        "append": partial(table.append, rows_to_insert),
        "quarantine": partial(write_csv, rejected, *quarantine_location),
        "placed": candidates.agg(
            F.count_if(~F.col("is_taken")), F.count_if("is_taken")
        ).first,
        "rejected": rejected.count,
    }
    results = run_concurrently(target.spark, steps)
    counts = (*results["placed"], results["rejected"])
    log.info("Backfill: %d rows inserted, %d skipped, %d rejected", *counts)
    return BackfillResult(rows_to_insert, *counts, results["quarantine"])


def snapshot_rota(target: Warehouse, sheets: DataFrame) -> int:
    """Overwrite the snapshot partition of every half-month in which a sheet was fetched."""
    table = target.own_table("shift_snapshots")
    partitions = table.partitions_of(rota.with_snapshot_key(sheets))
    row_count = table.replace(rota.build_snapshots(sheets), partitions)
    log.info("Rota: wrote %d rows for the snapshots %s", row_count, sorted(partitions))
    return row_count


def reassign_unknown_terminals(
    target: Warehouse, terminal_map: DataFrame
) -> ReassignmentResult:
    """Reassign the stored lines of newly mapped terminals to their stores."""
    table = target.table("pos_transactions")
    interrupted_partitions = table.prepare()
    reassignments = materialize(
        terminals.preview_reassignments(table.read(), terminal_map)
    )
    affected_dates = DateRange.found_in(reassignments)
    if affected_dates.only:
        options = (
            {"row_by_row": is_broadcastable(terminal_map)}
            if isinstance(table, PartitionedTable)
            else {}
        )
        table.revise_range(
            affected_dates,
            lambda stored: terminals.reassign_lines(stored, terminal_map),
            **options,
        )
    stale_dates = sorted(
        {*(affected_dates.only or ()), *map(date.fromisoformat, interrupted_partitions)}
    )
    log.info(
        "Roll-ups must be refreshed for: %s",
        ", ".join(map(str, stale_dates)) or "no date",
    )
    return ReassignmentResult(reassignments, stale_dates)


def double_lines(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of duplicate lines most recently detected by ``list_doubles``."""
    return warehouse.side_table("double_lines", LOADED_LINES, PartitionLayout.by(DAY))


def list_doubles(
    target: Warehouse, lines: DataFrame, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Overwrite the recorded duplicates for ``dates``; return affected revenue per store day."""
    lines = lines.filter(dates.covers())
    detection_results = materialize(doubles.detect_duplicates(lines))
    duplicate_count = double_lines(target).replace_range(
        doubles.get_duplicate_rows(lines, detection_results), dates
    )
    log.info("%d lines were loaded twice", duplicate_count)
    return doubles.summarise_duplicates_by_store_day(detection_results)


def purge_doubles(table: ForeignTable, dates: DateRange | None = None) -> ReplaceResult:
    """Deduplicate ``dates`` in place in the loader's table, so its consumers see the result.

    Defaults to all dates before the latest week, which is still being loaded. Only days with
    duplicates are overwritten, so a second run writes nothing.
    """
    table.prepare()
    if dates is None:
        dates = DateRange(
            last=WEEK.first_day(latest_date(table.read())) - timedelta(days=1)
        )
    duplicates = materialize(
        doubles.detect_duplicates(table.read_range(dates)).dropna(subset=["line"])
    )
    affected_dates = DateRange.found_in(duplicates)
    return table.revise_range(
        affected_dates, lambda lines: doubles.drop_duplicate_rows(lines, duplicates)
    )
