"""Unpivot staff rota sheets, with a column per store and shift, into one row per assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import text
from tillbook.functions.calendar import WEEK, parse_day_first_date
from tillbook.operators.periods import join_period_aggregates
from tillbook.schemas import SHIFT_SNAPSHOTS

SNAPSHOT_MONTH = ("snapshot_year", "snapshot_month")
SNAPSHOT_KEY = (*SNAPSHOT_MONTH, "snapshot_half")
ASSIGNMENT_COLUMNS = ("date", "store", "shift", "employee")

LAST_DAY_OF_FIRST_HALF = 15

# Header prefixes of columns that are empty or hold the sheet's own validation checks.
HELPER_HEADERS = ("Unnamed", "проверка")

# Some exports write an empty cell as NaN.
EMPTY_CELL_VALUES = ("", *text.case_variants("nan"))

_STORE_SHIFT_PATTERN = r"(?s)\A(.*) - (.*)\z"
_DUPLICATE_SUFFIX_PATTERN = r"\.\d+\z"


def employee_name() -> Column:
    """Return the trimmed employee name, or null if the cell was empty."""
    name = text.trim("employee")
    return F.when(~name.isin(*EMPTY_CELL_VALUES), name)


def _with_parsed_date(sheets: DataFrame) -> DataFrame:
    return sheets.withColumn("date", parse_day_first_date("day_text"))


def _filter_latest_fetch(sheets: DataFrame, *keys: str) -> DataFrame:
    latest = sheets.groupBy("sheet_id", *keys).agg(
        F.max("fetched_on").alias("fetched_on")
    )
    return sheets.join(latest, latest.columns, "left_semi")


def _explode_non_empty_cells(sheets: DataFrame) -> DataFrame:
    """Explode non-empty cells that have a header, split at its last dash into store and shift."""
    cells = sheets.select(
        "*", F.posexplode(F.arrays_zip("headers", "cells")).alias("index", "at")
    )
    cell_cols = {
        "title": F.col("at.headers"),
        "employee": F.col("at.cells"),
        "column_no": F.col("index") + 1,
    }
    has_shift = F.col("title").contains(" - ")
    store = F.when(has_shift, F.regexp_extract("title", _STORE_SHIFT_PATTERN, 1))
    shift = F.when(has_shift, F.regexp_extract("title", _STORE_SHIFT_PATTERN, 2))
    return (
        cells.withColumns(cell_cols)
        .filter(F.col("title").isNotNull() & (text.trim("employee") != ""))
        .withColumns(
            {"store": text.trim(F.coalesce(store, "title")), "shift": text.trim(shift)}
        )
    )


def _extract_assignments(dated_sheets: DataFrame) -> DataFrame:
    cells = _explode_non_empty_cells(dated_sheets.filter(F.col("date").isNotNull()))
    for prefix in HELPER_HEADERS:
        cells = cells.filter(~F.col("title").startswith(prefix))
    return cells.withColumn(
        "shift", F.regexp_replace("shift", _DUPLICATE_SUFFIX_PATTERN, "")
    )


def parse_live_assignments(sheets: DataFrame) -> DataFrame:
    """Parse every fetch of every sheet into dated assignments, excluding helper columns."""
    cell_keys = ("sheet_id", "fetched_on", "row_no", "column_no")
    return _extract_assignments(_with_parsed_date(sheets)).select(
        *cell_keys, *ASSIGNMENT_COLUMNS
    )


def with_snapshot_key(sheets: DataFrame) -> DataFrame:
    """Add the half-month in which each sheet row was fetched."""
    half = F.when(F.dayofmonth("fetched_on") <= LAST_DAY_OF_FIRST_HALF, 1).otherwise(2)
    return sheets.withColumns(
        dict(zip(SNAPSHOT_KEY, (F.year("fetched_on"), F.month("fetched_on"), half)))
    )


def build_snapshots(sheets: DataFrame) -> DataFrame:
    """Snapshot each sheet's latest fetch per half-month, archiving every non-empty cell."""
    latest = _filter_latest_fetch(with_snapshot_key(sheets), *SNAPSHOT_KEY)
    return _explode_non_empty_cells(_with_parsed_date(latest)).select(
        *SHIFT_SNAPSHOTS.names
    )


def build_schedule(stored: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the stored rota's assignments, falling back to the latest sheets for missing weeks."""

    def with_source(assignments: DataFrame, source: str) -> DataFrame:
        return assignments.select(
            WEEK.of(), F.lit(source).alias("source"), *ASSIGNMENT_COLUMNS, "column_no"
        )

    from_table = with_source(stored.filter(F.col("date").isNotNull()), "table")
    from_sheets = with_source(
        _extract_assignments(_filter_latest_fetch(_with_parsed_date(sheets), "date")),
        "sheet",
    )
    stored_weeks = from_table.select("week_start").distinct()
    return from_table.unionByName(
        join_period_aggregates(from_sheets, stored_weeks, WEEK, "left_anti")
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the shifts whose employees differ between a month's first and second snapshots."""
    dated = snapshots.filter(F.col("date").isNotNull())
    presence_flags = [
        F.bool_or(F.col("snapshot_half") == n).alias(f"in_half_{n}") for n in (1, 2)
    ]
    in_first = F.col("in_half_1")
    in_second = F.col("in_half_2")
    # Safe to broadcast: at most one row per month.
    complete_months = F.broadcast(
        dated.groupBy(*SNAPSHOT_MONTH).agg(*presence_flags).filter(in_first & in_second)
    )

    shift_keys = (*SNAPSHOT_MONTH, "date", "store", "shift")
    normalised_cols = {
        "store": text.normalise_name("store"),
        "shift": F.coalesce(text.trim("shift"), F.lit("")),
        "employee": employee_name(),
    }
    assignments = (
        dated.join(complete_months, list(SNAPSHOT_MONTH), "left_semi")
        .withColumns(normalised_cols)
        .filter(F.col("employee").isNotNull())
        .groupBy(*shift_keys, "employee")
        .agg(*presence_flags)
    )

    def collect_employees(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("employee"))))

    change_type = F.when(~F.bool_or(in_first), "filled").when(
        ~F.bool_or(in_second), "dropped"
    )
    shifts = assignments.groupBy(*shift_keys).agg(
        change_type.otherwise("reassigned").alias("change"),
        collect_employees(in_first & ~in_second).alias("removed"),
        collect_employees(in_second & ~in_first).alias("added"),
    )
    return shifts.filter(F.size("removed") + F.size("added") > 0)
