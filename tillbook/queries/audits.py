"""Data quality audits for incoming and stored data, and store identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.calendar import ALL_DATES, DateRange
from tillbook.operators import fetches, identity, returns, rollups, terminals
from tillbook.operators.deliveries import find_payment_mismatches
from tillbook.plans.deliveries import audit_orders
from tillbook.plans.maintenance import list_doubles
from tillbook.scratch import materialize
from tillbook.sources.pages import summarize_pages
from tillbook.sources.warehouse import Warehouse


def order_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality issues in delivered orders that would drop or misattribute revenue."""
    source = Warehouse(spark, data_dir)
    orders = source.read_as_found("pos_orders")
    return audit_orders(
        source.working_copy(), orders, source.read("terminal_map")
    ).findings


def fetch_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fetch from the POS service is complete."""
    return fetches.audit_fetches(
        summarize_pages(Warehouse(spark, data_dir).read("order_pages"))
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-store orders whose payments do not match their item totals."""
    return find_payment_mismatches(Warehouse(spark, data_dir).read("pos_orders"))


def daily_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the stored daily sales table and the transaction lines."""
    source = Warehouse(spark, data_dir)
    expected_sales = materialize(rollups.aggregate_daily_sales(source.lines()))
    return rollups.reconcile_daily_sales(expected_sales, source.read("daily_sales"))


def double_loaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lines duplicated across loads and return the affected revenue per store and day."""
    source = Warehouse(spark, data_dir)
    return list_doubles(source.working_copy(), source.read("loaded_lines"))


def trace_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its original sale, if one exists and is not already refunded."""
    return returns.match_returns_to_sales(Warehouse(spark, data_dir).lines())


def terminal_explorer(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Return each terminal with its store, order count and line count."""
    source = Warehouse(spark, data_dir)
    return terminals.terminal_inventory(
        source.lines(dates), source.read("store_renames")
    )


def daily_store_orders(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Return daily revenue and order counts per store, including resolved unknown terminals."""
    source = Warehouse(spark, data_dir)
    return terminals.aggregate_daily_store_orders(
        source.lines(dates), source.read("store_renames")
    )


def store_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directly or transitively linked store names, with each group's total revenue."""
    read = Warehouse(spark, data_dir).read
    return identity.resolve_store_groups(
        read("store_aliases"), read("store_renames"), read("daily_sales")
    )
