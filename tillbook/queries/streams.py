"""Streaming queries, each run from a fresh checkpoint until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import maintenance, refresh
from tillbook.scratch import new_scratch_path
from tillbook.sources.warehouse import LINES_TABLE, Warehouse, scratch_catalog
from tillbook.streaming.alerts import (
    CashAlerts,
    PlanOverruns,
    SilentTills,
    StockoutAlerts,
)
from tillbook.streaming.closing import DayClosing
from tillbook.streaming.corrections import CurrentSales
from tillbook.streaming.orders import LateOrderWatch, OrderLineFeed
from tillbook.streaming.sales import (
    LiveDailySales,
    LiveProductSales,
    ProductLeaders,
    TradingSpells,
)

_UNLIMITED_BYTES = 2**62


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).stream("pos_transactions", once=True)


def stream_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten incoming orders into transaction lines, appending each exactly once."""
    warehouse = Warehouse(spark, data_dir)
    feed = OrderLineFeed(
        spark, new_scratch_path(spark, "stream"), warehouse.read("terminal_map")
    )
    key_columns = ("delivery_id", "item_no", "position_no")
    lines = feed.catch_up(warehouse.stream("pos_orders"))
    return lines.select(
        *key_columns, "datetime", "store_name", "product", "qty", "revenue"
    )


def stream_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track duplicate deliveries and orders received after midnight, per sales point and day."""
    monitor = LateOrderWatch(spark, new_scratch_path(spark, "stream"))
    return monitor.catch_up(Warehouse(spark, data_dir).stream("pos_orders"))


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running revenue per date, store and payment channel."""
    return LiveDailySales(spark, new_scratch_path(spark, "stream")).catch_up(
        _lines(spark, data_dir)
    )


def stream_product_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten products by revenue."""
    return ProductLeaders(spark, new_scratch_path(spark, "stream")).catch_up(
        _lines(spark, data_dir)
    )


def stream_trading_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each store's sales with a one-hour inactivity gap."""
    return TradingSpells(spark, new_scratch_path(spark, "stream")).catch_up(
        _lines(spark, data_dir)
    )


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout alerts for stores whose sales continue without any tapioca."""
    return StockoutAlerts(spark, new_scratch_path(spark, "stream")).catch_up(
        _lines(spark, data_dir)
    )


def stream_cash_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-days whose running cash share is far below the historical baseline."""
    history = Warehouse(spark, data_dir).read("daily_sales")
    alerts = CashAlerts(spark, new_scratch_path(spark, "stream"), history)
    return alerts.catch_up(_lines(spark, data_dir))


def stream_plan_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time slots in the last four weeks where tapioca demand exceeded the plan."""
    history = Warehouse(spark, data_dir).lines()
    overruns = PlanOverruns(spark, new_scratch_path(spark, "stream"), history)
    return overruns.catch_up(_lines(spark, data_dir))


def stream_current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live sales per date, store and product using the latest version of each order."""
    warehouse = Warehouse(spark, data_dir)
    sales = CurrentSales(
        spark, new_scratch_path(spark, "stream"), warehouse.read("terminal_map")
    )
    return sales.catch_up(warehouse.stream("pos_orders"))


def stream_silent_tills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactivity alerts raised after an hour without a sale, with their final status."""
    return SilentTills(spark, new_scratch_path(spark, "stream")).catch_up(
        _lines(spark, data_dir)
    )


def stream_corrected_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return till inactivity alerts, corrected after a refresh that retracts stale lines."""
    warehouse = Warehouse(spark, data_dir)
    working_copy = warehouse.working_copy("pos_transactions")
    changes = working_copy.track_changes()
    alerts = SilentTills(spark, new_scratch_path(spark, "stream"))
    alerts.catch_up(changes.stream())
    orders = warehouse.read_as_found("pos_orders")
    refresh.refresh_transactions(working_copy, orders, warehouse.read("terminal_map"))
    return alerts.catch_up(changes.stream())


def stream_purged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live product sales from the loader's table, detecting an external purge via CDC."""
    with scratch_catalog(spark, in_place=True) as loader:
        loader.import_tables(Warehouse(spark, data_dir), "loaded_lines")
        sources = {LINES_TABLE: loader.evolving("loaded_lines").sources}
        consumer = Warehouse(
            spark, new_scratch_path(spark, "warehouse"), sources=sources
        )
        sales = LiveProductSales(spark, new_scratch_path(spark, "stream"))
        consumer.capture_changes()
        sales.catch_up(consumer.stream(LINES_TABLE))
        maintenance.purge_doubles(loader.foreign_table("loaded_lines"))
        consumer.capture_changes()
        return sales.catch_up(consumer.stream(LINES_TABLE))


def stream_day_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-day totals at closing, 24 hours after the day ends, plus late-arriving totals."""
    # Files are not guaranteed to be in load order, so read them all in a single micro-batch.
    loaded_lines = Warehouse(spark, data_dir).stream("loaded_lines", _UNLIMITED_BYTES)
    return DayClosing(spark, new_scratch_path(spark, "stream")).catch_up(loaded_lines)
