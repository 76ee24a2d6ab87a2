"""Queries on staff schedules and how they relate to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.text import trim
from tillbook.operators import anomalies, gaps, rota, staffing
from tillbook.plans.inputs import load_schedule
from tillbook.scratch import materialize
from tillbook.sources.warehouse import Warehouse


def _read_rota_and_aliases(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return warehouse.read("shift_snapshots"), warehouse.read("store_aliases")


def schedule_sheet_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the live schedule sheets into rows of date, store, shift and employee."""
    return rota.parse_live_assignments(Warehouse(spark, data_dir).read("shift_sheets"))


def schedule_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's shift assignments from snapshots, falling back to the live sheets."""
    return load_schedule(Warehouse(spark, data_dir)).drop("column_no")


def schedule_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule changes between the two snapshots of each month."""
    return rota.diff_snapshots(Warehouse(spark, data_dir).read("shift_snapshots"))


def on_duty_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff on duty for each store-day with transaction lines."""
    warehouse = Warehouse(spark, data_dir)
    store_days = warehouse.lines().select(trim("store_name").alias("store"), "date")
    return staffing.lookup_on_duty_staff(store_days, *_read_rota_and_aliases(warehouse))


def staffed_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-days with low sales, a drop in cash share or sales gaps, and their staff."""
    warehouse = Warehouse(spark, data_dir)
    anomalous_days = anomalies.find_anomalous_days(
        gaps.get_store_sales(warehouse.lines())
    )
    return staffing.with_staff_list(
        anomalous_days, staffing.resolve_store_staff(*_read_rota_and_aliases(warehouse))
    )


def cash_share_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a store's cash share on the days each employee worked with its other days."""
    warehouse = Warehouse(spark, data_dir)
    staff = staffing.resolve_store_staff(*_read_rota_and_aliases(warehouse))
    return staffing.compute_cash_share_by_employee(
        staffing.aggregate_daily_revenue(warehouse.lines()), staff
    )


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-days with sales but no scheduled staff, or scheduled staff but no sales."""
    warehouse = Warehouse(spark, data_dir)
    daily_revenue = materialize(staffing.aggregate_daily_revenue(warehouse.lines()))
    return staffing.find_coverage_mismatches(
        daily_revenue, *_read_rota_and_aliases(warehouse)
    )
