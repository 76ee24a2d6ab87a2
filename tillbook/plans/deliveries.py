"""Jobs that run data quality checks on deliveries and maintain the current orders table."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillbook.functions.calendar import DAY, MONTH, DateRange
from tillbook.operators import deliveries, flatten
from tillbook.operators.joins import join_summary
from tillbook.schemas import (
    DATE,
    TIMESTAMP_NTZ,
    LONG,
    ORDERS,
    STRING,
    make_struct,
    require_schema,
)
from tillbook.scratch import materialize
from tillbook.session import run_concurrently
from tillbook.sinks.indexes import ORDER_LOG_LAYOUT, OrderLog, SaleDateIndex
from tillbook.sinks.tables import PartitionLayout, PartitionedTable
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditResult:
    """Audit findings, one row per invalid delivery and problem, and the count of each problem."""

    findings: DataFrame
    counts: dict[str, int]


@dataclass(frozen=True)
class MergeResult:
    """Delivery log entries for all versions of a batch's orders, and their ``get_receipt_days``."""

    versions: DataFrame
    days: DataFrame


def faulty_orders(warehouse: Warehouse) -> PartitionedTable:
    """Return the quarantine table of deliveries whose problems would lose or misassign revenue."""
    schema = StructType([*ORDERS, *make_struct(problems=ArrayType(STRING))])
    return warehouse.side_table(
        "faulty_orders", schema, PartitionLayout.by(MONTH, "received_at")
    )


def merged_orders(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of each non-deleted order's latest version and ``deliveries`` count."""
    schema = StructType([*ORDERS, *make_struct(deliveries=LONG)])
    return warehouse.side_table(
        "merged_orders", schema, PartitionLayout.by(DAY, "received_at")
    )


def _get_delivery_log(warehouse: Warehouse) -> OrderLog:
    """Return the log that holds one narrow row for every delivery ever merged."""
    schema = make_struct(
        delivery_id=LONG,
        point_id=LONG,
        number=LONG,
        received_at=TIMESTAMP_NTZ,
        date=DATE,
    )
    return OrderLog(warehouse.side_table("order_receipts", schema, ORDER_LOG_LAYOUT))


def _get_sale_date_index(warehouse: Warehouse) -> SaleDateIndex:
    return SaleDateIndex(merged_orders(warehouse), flatten.order_time().cast("date"))


def read_current_orders(warehouse: Warehouse) -> DataFrame:
    return merged_orders(warehouse).read_or_empty()


def read_orders_by_sale_date(warehouse: Warehouse, dates: DateRange) -> DataFrame:
    """Read the current orders in a closed date range, scanning only their arrival partitions."""
    return (
        _get_sale_date_index(warehouse)
        .read(dates)
        .filter(flatten.may_be_in_date_range(dates))
    )


def audit_orders(
    target: Warehouse, orders: DataFrame, terminal_map: DataFrame
) -> AuditResult:
    """Quarantine invalid deliveries and release any that now pass validation."""
    orders = require_schema(orders, ORDERS, "orders")
    invalid_deliveries = materialize(deliveries.with_problems(orders, terminal_map))
    faulty_orders(target).merge(
        invalid_deliveries, orders.select("delivery_id", "received_at")
    )
    problem = F.explode("problems").alias("problem")
    findings = invalid_deliveries.select("delivery_id", problem, "point_id", "number")
    counts = dict(findings.groupBy("problem").count().collect())
    log.info("Problems found in deliveries: %s", counts)
    return AuditResult(findings, counts)


def merge_deliveries(target: Warehouse, batch: DataFrame) -> MergeResult:
    """Upsert a batch into ``merged_orders``. Batches may overlap and arrive out of order.

    Existing versions are looked up in the delivery log, which also prevents a stale version from
    restoring a deleted order; only log files with a match are opened. In the orders table, only
    the arrival-date partitions of versions of the batch's orders are read and rewritten.
    """
    batch = require_schema(batch, ORDERS, "orders")
    table = merged_orders(target)
    delivery_log = _get_delivery_log(target)
    delivery_log.prepare()
    incoming = deliveries.receipts(batch)
    existing = delivery_log.find(incoming)
    versions = materialize(
        deliveries.with_current_flag(incoming.unionByName(existing).distinct())
    )
    new_entries = join_summary(
        versions, existing, delivery_log.schema.names, "left_anti"
    )
    # The number of date pairs is bounded, so one task can look them up without a shuffle.
    days = materialize(deliveries.get_receipt_days(versions)).coalesce(1)
    # Write the log first, so an older version is never treated as the latest after a failed run.
    steps = {
        "receipts": partial(delivery_log.append, new_entries),
        "dates": partial(_get_sale_date_index(target).note, days),
    }
    run_concurrently(target.spark, steps)
    table.revise(
        table.partitions_of(days),
        lambda stored: deliveries.upsert_orders(stored, batch, versions),
        repeatable=True,
    )
    return MergeResult(versions, days)


def batch_by_arrival_date(
    orders: DataFrame, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Split a backlog into equal arrival-date ranges, so a failure loses at most one batch."""
    arrival_date = F.col("received_at").cast("date")
    date_range = DateRange.spanning(orders.select(arrival_date.alias("date")))
    span_days = max((date_range.last - date_range.first).days, 0)
    days_per_batch = span_days // num_batches + 1
    for offset in range(0, span_days + 1, days_per_batch):
        start = date_range.first + timedelta(days=offset)
        yield orders.filter(
            DateRange(start, start + timedelta(days=days_per_batch - 1)).covers(
                arrival_date
            )
        )


def merge_backlog(target: Warehouse, orders: DataFrame, num_batches: int = 3) -> None:
    for batch in batch_by_arrival_date(orders, num_batches):
        merge_deliveries(target, batch)
