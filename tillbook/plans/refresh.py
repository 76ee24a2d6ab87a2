"""Refresh the transaction, daily sales and product sales tables from delivered orders.

Each stage overwrites a date range with data derived from the previous stage. The refresh is
therefore idempotent: a run that fails at any point can be rerun and produces the same tables.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import ALL_DATES, MONTH, DateRange
from tillbook.operators import fetches, flatten, rollups
from tillbook.operators.joins import join_summary
from tillbook.plans.arranged import ArrangedLines
from tillbook.plans.deliveries import (
    merge_deliveries,
    merged_orders,
    read_orders_by_sale_date,
)
from tillbook.plans.pages import (
    booked_orders,
    fetch_log,
    get_fetch_sale_date_index,
    fetched_lines,
    replay_fetches,
)
from tillbook.plans.summaries import OrderSummaries
from tillbook.schemas import ORDERS, require_schema
from tillbook.scratch import materialize
from tillbook.session import run_concurrently
from tillbook.sinks.tables import PartitionLayout, PartitionedTable
from tillbook.sources.warehouse import CatalogWarehouse, Warehouse

log = logging.getLogger(__name__)

_DELIVERY_COLUMNS = ("delivery_id", "received_at")
_STORED_ORDER_KEY = ("rnm", "datetime", "order_number")


@dataclass(frozen=True)
class RefreshResult:
    """The date range a run overwrote and the number of rows written to each table."""

    dates: DateRange
    rows_written: dict[str, int]


@dataclass(frozen=True)
class PageRefreshResult(RefreshResult):
    """Refresh result plus skipped data: point days with no complete fetch, lines with no timestamp."""

    failed_days: DataFrame
    untimed_lines: DataFrame


def untimed_orders(warehouse: Warehouse) -> PartitionedTable:
    """Return the quarantine table for deliveries without a valid order timestamp."""
    return warehouse.side_table(
        "untimed_orders", ORDERS, PartitionLayout.by(MONTH, "received_at")
    )


def _replace(
    target: Warehouse, name: str, rows: DataFrame, dates: DateRange
) -> RefreshResult:
    row_count = target.table(name).replace_range(rows, dates)
    log.info("%s: wrote %d rows for %s to %s", name, row_count, dates.first, dates.last)
    return RefreshResult(dates, {name: row_count})


def refresh_transactions(
    target: Warehouse,
    orders: DataFrame,
    terminal_map: DataFrame,
    dates: DateRange = ALL_DATES,
) -> RefreshResult:
    """Overwrite a date range of the transaction table with the lines from ``orders``.

    Open bounds default to the earliest or latest sale date. Orders without a valid timestamp are
    quarantined.
    """
    orders = require_schema(orders, ORDERS, "orders")
    dates = dates.closed_by(flatten.get_sale_dates(orders))
    lines = flatten.transactions(
        orders.filter(flatten.may_be_in_date_range(dates)), terminal_map
    )

    def quarantine_invalid_orders() -> None:
        invalid_orders = materialize(orders.filter(flatten.order_time().isNull()))
        untimed_orders(target).merge(
            invalid_orders, invalid_orders.select(*_DELIVERY_COLUMNS)
        )

    steps = {
        "quarantine": quarantine_invalid_orders,
        "lines": partial(_replace, target, "pos_transactions", lines, dates),
    }
    return run_concurrently(target.spark, steps)["lines"]


def refresh_daily_sales(
    target: Warehouse, dates: DateRange = ALL_DATES, source: Warehouse | None = None
) -> RefreshResult:
    """Rebuild a date range of daily sales from the lines in ``source`` (default: ``target``).

    Open bounds default to the earliest or latest line date, which preserves older history.
    """
    daily_totals = materialize(
        rollups.aggregate_daily_sales((source or target).lines(dates))
    )
    return _replace(
        target,
        "daily_sales",
        rollups.densify_daily_sales(daily_totals),
        dates.closed_by(daily_totals),
    )


def refresh_product_sales(
    target: Warehouse, dates: DateRange = ALL_DATES, source: Warehouse | None = None
) -> RefreshResult:
    """Rebuild a date range of product sales, with the same semantics as ``refresh_daily_sales``."""
    lines = (source or target).lines(dates)
    return _replace(
        target, "product_sales", rollups.product_sales(lines), dates.closed_by(lines)
    )


def _refresh_optional_tables(target: Warehouse, dates: DateRange) -> RefreshResult:
    table_classes = [
        OrderSummaries,
        *([ArrangedLines] if isinstance(target, CatalogWarehouse) else []),
    ]
    existing_tables = (
        table for table_cls in table_classes if (table := table_cls(target)).exists()
    )
    return RefreshResult(
        dates,
        {t.NAME: t.replace_range(target.lines(dates), dates) for t in existing_tables},
    )


def refresh_rollups(target: Warehouse, dates: DateRange = ALL_DATES) -> RefreshResult:
    """Rebuild a date range of both rollups from the stored transaction table.

    The order summary and bucketed line tables are also rebuilt if they exist.
    """
    steps = (refresh_daily_sales, refresh_product_sales, _refresh_optional_tables)
    daily, products, optional = run_concurrently(
        target.spark, {step: partial(step, target, dates) for step in steps}
    ).values()
    return RefreshResult(
        daily.dates, daily.rows_written | products.rows_written | optional.rows_written
    )


def _cascade_to_rollups(
    target: Warehouse, lines_result: RefreshResult
) -> RefreshResult:
    rollup_result = refresh_rollups(target, lines_result.dates)
    return RefreshResult(
        lines_result.dates, lines_result.rows_written | rollup_result.rows_written
    )


def refresh_all(
    target: Warehouse,
    orders: DataFrame,
    terminal_map: DataFrame,
    dates: DateRange = ALL_DATES,
) -> RefreshResult:
    """Refresh all three tables. A scheduled run passes ``DateRange.day(today)``."""
    return _cascade_to_rollups(
        target, refresh_transactions(target, orders, terminal_map, dates)
    )


def refresh_from_current_orders(
    target: Warehouse, deliveries: DataFrame, terminal_map: DataFrame
) -> RefreshResult:
    """Merge deliveries into the current orders, then refresh all three tables from the result.

    This deduplicates orders and excludes voided ones. Every date referenced by any version of a
    delivered order, in this run or an earlier one, is overwritten. Current orders without a valid
    timestamp are quarantined until a later version corrects them.
    """
    merge_result = merge_deliveries(target, deliveries)
    versions = merge_result.versions
    affected_days = merge_result.days
    dates = DateRange.found_in(affected_days)
    orders_table = merged_orders(target)
    invalid_orders = (
        orders_table.read_partitions(
            orders_table.partitions_of(affected_days.filter(F.col("date").isNull()))
        )
        .filter(flatten.order_time().isNull())
        .join(versions, "delivery_id", "left_semi")
    )
    lines = flatten.transactions(read_orders_by_sale_date(target, dates), terminal_map)
    steps = {
        "quarantine": partial(
            untimed_orders(target).merge,
            invalid_orders,
            versions.select(*_DELIVERY_COLUMNS),
        ),
        "lines": partial(_replace, target, "pos_transactions", lines, dates),
    }
    return _cascade_to_rollups(target, run_concurrently(target.spark, steps)["lines"])


def refresh_from_pages(
    target: Warehouse, pages: DataFrame, terminal_map: DataFrame
) -> PageRefreshResult:
    """Refresh all three tables from each point's latest complete fetch of the days in ``pages``.

    A fetch overwrites that day's lines for its point's terminals, plus any orders loaded by it or
    by an earlier fetch of the same day. All other lines are preserved: those for points whose
    fetches failed, points or days with no pages, and other sales with no terminal.
    """
    replay_fetches(target, pages)
    fetched_table = fetched_lines(target)
    booked_table = booked_orders(target)
    partitions = fetched_table.partitions_of(pages)
    fetch_status = (
        fetch_log(target).read_partitions(partitions).groupBy(*fetches.POINT_DAY_KEY)
    )
    fetch_status = materialize(
        fetch_status.agg(F.bool_or("is_complete").alias("is_complete"))
    )
    source_lines = fetched_table.read_partitions(partitions)
    orders = materialize(
        source_lines.dropna(subset=["date"])
        .select(*booked_table.schema.names)
        .distinct()
    )
    booked_table.merge(orders, orders)

    order_history = booked_table.read_partitions(partitions)
    covered_terminal_days = materialize(
        fetches.get_covered_terminal_days(
            fetch_status.filter("is_complete"), order_history
        )
    )
    dates = DateRange.found_in(
        covered_terminal_days.select("date").union(order_history.select("date"))
    )
    # A fetch can include sales outside its requested day, so read other days' fetches too.
    lines_in_range = (
        get_fetch_sale_date_index(target).read(dates).filter(dates.covers())
    )
    new_lines = flatten.with_store_name(lines_in_range, terminal_map)
    replaced_keys = (
        order_history.select(*_STORED_ORDER_KEY)
        .union(new_lines.select(*_STORED_ORDER_KEY))
        .distinct()
    )

    def merge_lines(existing_lines: DataFrame) -> DataFrame:
        uncovered_lines = existing_lines.join(
            covered_terminal_days, ["rnm", "date"], "left_anti"
        )
        retained_lines = join_summary(
            uncovered_lines, replaced_keys, _STORED_ORDER_KEY, "left_anti"
        )
        return retained_lines.unionByName(new_lines.select(*existing_lines.columns))

    target.table("pos_transactions").revise_range(dates, merge_lines)
    lines_result = RefreshResult(
        dates, {"pos_transactions": target.lines(dates).count()}
    )
    failed_days = fetch_status.filter(~F.col("is_complete")).drop("is_complete")
    rejected_lines = materialize(source_lines.filter(F.col("date").isNull()))
    if any(skipped_counts := (failed_days.count(), rejected_lines.count())):
        log.warning(
            "%d point days have no complete fetch, and %d lines no valid time",
            *skipped_counts,
        )
    return PageRefreshResult(
        dates,
        _cascade_to_rollups(target, lines_result).rows_written,
        failed_days,
        rejected_lines,
    )


def summarise_run(target: Warehouse, dates: DateRange) -> DataFrame:
    """Summarise the three tables by date and store over a refreshed date range."""
    table_names = ("pos_transactions", "daily_sales", "product_sales")
    return rollups.build_refresh_summary(
        *(target.read(name, dates) for name in table_names)
    )
