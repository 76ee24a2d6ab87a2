"""Sales queries: the weekly report and its metrics for every week in the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import rollups, sales, traffic
from tillbook.plans.summaries import OrderSummaries
from tillbook.plans.weekly_report import WeeklyReport
from tillbook.scratch import materialize, new_scratch_path
from tillbook.sources.warehouse import LINES_TABLE, Warehouse


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("daily_sales")


def _load_weekly_store_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        traffic.aggregate_weekly_store_orders(Warehouse(spark, data_dir).lines())
    )


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all report sections for the last complete week and return its headline metrics."""
    report = WeeklyReport(Warehouse(spark, data_dir))
    report.write(new_scratch_path(spark, "weekly_report"))
    return report.headline()


def weekly_executive_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide revenue, order count and average ticket, compared with prior weeks."""
    lines = Warehouse(spark, data_dir).lines()
    return traffic.build_executive_snapshot(
        rollups.aggregate_daily_sales(lines),
        traffic.aggregate_weekly_chain_orders(lines),
    )


def weekly_chain_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide revenue, classified with the same status rules as stores."""
    return sales.chain_trend(_daily(spark, data_dir))


def weekly_store_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's revenue and status relative to its prior week and four-week average."""
    return sales.store_matrix(_daily(spark, data_dir))


def weekly_store_callouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three growing stores by revenue and the declining stores that need action."""
    return sales.select_store_callouts(
        materialize(sales.store_matrix(_daily(spark, data_dir)))
    )


def weekly_day_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's weekday and weekend revenue and its week-over-week pattern."""
    return sales.compute_day_type_split(_daily(spark, data_dir))


def weekly_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide revenue per payment channel."""
    return sales.compute_channel_mix(_daily(spark, data_dir))


def weekly_store_channel_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known store's revenue per payment channel, zero-filling unused channels."""
    return sales.build_store_channel_grid(_daily(spark, data_dir))


def weekly_display_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each store's metrics as display strings for reports."""
    return sales.format_store_metrics(_daily(spark, data_dir))


def weekly_traffic_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify whether order count or ticket size drove each store's revenue change."""
    return traffic.classify_revenue_drivers(_load_weekly_store_orders(spark, data_dir))


def weekly_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's average basket value, net of returns, and its rank."""
    return traffic.basket_size(_load_weekly_store_orders(spark, data_dir))


def weekly_chain_basket(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Return the chain-wide average basket value, net of returns.

    Reads line items from the catalog ``table`` if given, otherwise from the warehouse.
    """
    warehouse = Warehouse(spark, data_dir)
    lines = (
        warehouse.declared[LINES_TABLE].conform(spark.table(table), table)
        if table
        else warehouse.lines()
    )
    return traffic.chain_basket(traffic.aggregate_weekly_chain_orders(lines))


def period_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact order counts and average tickets per week, four-week window and month.

    Computed from persisted daily summaries.
    """
    warehouse = Warehouse(spark, data_dir)
    summaries = OrderSummaries(warehouse.working_copy())
    summaries.replace_range(warehouse.lines())
    return summaries.calendar_order_counts()
