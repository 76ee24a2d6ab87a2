"""Streaming sales with order corrections: each order is counted once, at its latest version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.calendar import MONTH
from tillbook.operators import flatten
from tillbook.operators.deliveries import order_key
from tillbook.schemas import ORDERS, STRING, TRANSACTIONS, make_struct
from tillbook.scratch import staged
from tillbook.sinks.feed import ChangeFeed, difference
from tillbook.sinks.indexes import ORDER_LOG_LAYOUT, OrderLog
from tillbook.sinks.tables import PartitionLayout
from tillbook.streaming.live_table import LiveTable
from tillbook.streaming.sales import LiveProductSales

_APPLIED_ORDERS_SCHEMA = StructType([*ORDERS, *make_struct(store_name=STRING)])


def get_order_change_feed(spark: SparkSession, folder: str) -> ChangeFeed:
    """Return the feed of lines inserted and retracted by the ``CurrentSales`` job in ``folder``."""
    return ChangeFeed(spark, f"{folder}/changes", TRANSACTIONS)


def _version() -> Column:
    return F.struct("received_at", "delivery_id")


def _get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest delivery for each order.

    Each task deduplicates before the shuffle, so a hot key's rows never all land in one task.
    """
    latest_first_window = Window.partitionBy(order_key()).orderBy(_version().desc())
    ranked_df = deliveries_df.withColumn(
        "age", F.row_number().over(latest_first_window)
    )
    return ranked_df.filter(F.col("age") == 1).drop("age")


def _find_order_upserts(incoming_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Return the ``new`` and ``old`` version of each upserted order; inserts have no ``old``."""

    def get_latest_versions(deliveries_df: DataFrame, alias: str) -> DataFrame:
        return _get_latest_deliveries(deliveries_df).select(
            order_key().alias("order"),
            _version().alias(f"{alias}_version"),
            F.struct(*_APPLIED_ORDERS_SCHEMA.names).alias(alias),
        )

    joined_df = get_latest_versions(incoming_df, "new").join(
        get_latest_versions(applied_df, "old"), "order", "left"
    )
    is_newer = F.col("old").isNull() | (F.col("new_version") > F.col("old_version"))
    return joined_df.filter(is_newer).select("new", "old")


def _lines(orders_df: DataFrame) -> DataFrame:
    timestamped_df = orders_df.filter(flatten.order_time().isNotNull())
    return flatten.order_lines(timestamped_df).select(*TRANSACTIONS.names)


class CurrentSales(LiveTable):
    """Aggregate deliveries into line count, quantity and revenue per date, store and product.

    A newer version of an order retracts the previous version's lines and inserts its own, in a
    single entry of a change feed that other jobs can also consume. Duplicates and late-arriving
    older versions produce no changes.

    Each version is logged with the store it was attributed to, so it is retracted from that store
    even if the terminal map has since changed. A batch reads only the versions of its own orders.
    """

    def __init__(
        self, spark: SparkSession, folder: str, terminal_map: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.changes = get_order_change_feed(spark, folder)
        self._terminal_map = terminal_map
        self._booked = OrderLog(
            self._table("booked_orders", _APPLIED_ORDERS_SCHEMA, ORDER_LOG_LAYOUT)
        )
        self._untimed = self._table(
            "untimed_orders", ORDERS, PartitionLayout.by(MONTH, "received_at")
        )
        self._sales = LiveProductSales(spark, folder)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*ORDERS.names, flatten.booked_terminal().alias("rnm"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        entry_name = f"batch-{batch_id}"
        self._booked.prepare()
        incoming_df = flatten.with_store_name(batch_df, self._terminal_map)
        with staged(
            self.spark, _find_order_upserts(incoming_df, self._booked.find(batch_df))
        ) as upserts_df:
            new_df = upserts_df.select("new.*")
            old_df = upserts_df.dropna(subset=["old"]).select("old.*")
            # Log the applied versions last. A batch replayed after that step finds no upserts and
            # continues from the feed entry published by its first attempt.
            self.changes.publish(entry_name, difference(_lines(new_df), _lines(old_df)))
            self._set_aside(new_df, old_df)
            self._booked.append(new_df)
        self._sales.process(
            self._sales.transform(self.changes.entry(entry_name)), batch_id
        )

    def _set_aside(self, new_df: DataFrame, old_df: DataFrame) -> None:
        should_quarantine = flatten.order_time().isNull() & ~flatten.is_deleted()
        affected_keys_df = (
            new_df.union(old_df)
            .filter(should_quarantine)
            .select("delivery_id", "received_at")
        )
        self._untimed.merge(new_df.filter(should_quarantine), affected_keys_df)

    def read(self) -> DataFrame:
        return self._sales.read()

    def quarantined(self) -> DataFrame:
        """Return current order versions with no valid timestamp, until they are superseded."""
        return self._untimed.read_or_empty()
