"""A queryable order version history, updated at a cost proportional to the batch size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.flatten import VALUE_UNITS
from tillbook.operators.versions import (
    DELIVERY_FIELDS,
    VERSION_FIELDS,
    extract_delivery_metadata,
    with_version_fields,
)
from tillbook.schemas import INT, ORDERS, make_struct, require_schema
from tillbook.scratch import releasing, staged
from tillbook.sinks.indexes import ORDER_LOG_LAYOUT, OrderLog
from tillbook.sources.warehouse import Warehouse

_HISTORY_SCHEMA = make_struct(**DELIVERY_FIELDS, **VERSION_FIELDS, revision=INT)


def _get_latest_revisions(df: DataFrame) -> DataFrame:
    """Deduplicate by ``delivery_id``, keeping the highest revision."""
    revision_window = Window.partitionBy("delivery_id").orderBy(F.desc("revision"))
    return (
        df.withColumn("age", F.row_number().over(revision_window))
        .filter("age = 1")
        .drop("age")
    )


def _select_output_columns(df: DataFrame) -> DataFrame:
    delivery_columns = ("delivery_id", "point_id", "number", "received_at")
    amounts = (
        (F.col(name) / VALUE_UNITS).alias(name) for name in ("gross", "gross_change")
    )
    return df.select(
        *delivery_columns, "version_no", "superseded_at", "change", *amounts
    )


class OrderHistory:
    """A history table with one row per delivery, recording its order version and what changed.

    ``change`` is ``new``, ``voided``, ``restored``, ``repeat`` or ``corrected``, and an order's
    ``gross_change`` values sum to its latest ``gross``.

    The table is append-only. When a delivery changes the version fields of others, for example by
    arriving out of order, their rows are appended again with a higher ``revision``.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._log = OrderLog(
            warehouse.side_table("order_history", _HISTORY_SCHEMA, ORDER_LOG_LAYOUT)
        )

    def add(self, batch: DataFrame) -> None:
        """Add deliveries. Batches may overlap, arrive out of order and be retried on failure."""
        metadata = extract_delivery_metadata(require_schema(batch, ORDERS, "orders"))
        self._log.prepare()
        with releasing(), staged(
            self._spark, metadata.withColumn("revision", F.lit(0))
        ) as incoming:
            latest = _get_latest_revisions(
                self._log.find(incoming).unionByName(incoming, allowMissingColumns=True)
            )
            versions = with_version_fields(
                latest.withColumn("stored_as", F.struct(*VERSION_FIELDS))
            )
            changed = versions.filter(F.col("stored_as") != F.struct(*VERSION_FIELDS))
            self._log.append(changed.withColumn("revision", F.col("revision") + 1))

    def versions_of(self, orders: DataFrame) -> DataFrame:
        """Return all versions of the orders identified by ``point_id`` and ``number``.

        An order without a number is identified by its ``delivery_id``.
        """
        if "delivery_id" not in orders.columns:
            orders = orders.withColumn("delivery_id", F.lit(None))
        keys = (
            F.col(name).cast("long") for name in ("point_id", "number", "delivery_id")
        )
        return _select_output_columns(
            _get_latest_revisions(self._log.find(orders.select(*keys)))
        )

    def read(self) -> DataFrame:
        """Read the full history. Only the few deliveries that were ever revised are aggregated."""
        history = self._log.read()
        revised = history.filter(F.col("revision") > 1).groupBy("delivery_id")
        joined = history.join(
            revised.agg(F.max("revision").alias("latest")), "delivery_id", "left"
        )
        return _select_output_columns(
            joined.filter(F.col("revision") == F.coalesce("latest", F.lit(1)))
        )
