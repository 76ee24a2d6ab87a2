"""Streaming jobs that ingest orders and monitor duplicate and late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.functions.calendar import seconds_between
from tillbook.operators import flatten
from tillbook.schemas import DATE, INT, LONG, ORDERS, TRANSACTIONS, make_struct
from tillbook.sources.parquet import DEFAULT_BATCH_BYTES, read_parquet
from tillbook.streaming.live_table import LiveTable, build_checkpointed_writer

_LINE_KEY = make_struct(delivery_id=LONG, item_no=INT, position_no=INT)
DELIVERED_LINES = StructType([*_LINE_KEY, *TRANSACTIONS])
_DELIVERY_COUNT_COLUMNS = ("deliveries", "order_count", "late_deliveries")


class OrderLineFeed:
    """Appends incoming order lines to a table and quarantines orders without a valid timestamp.

    Both outputs use Spark's file sink, whose commit log ensures each delivery appears exactly once.
    """

    def __init__(
        self, spark: SparkSession, folder: str, terminal_map: DataFrame
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._terminal_map = terminal_map

    def start(
        self, orders: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        has_timestamp = flatten.order_time().isNotNull()
        lines = flatten.order_lines(orders.filter(has_timestamp))
        enriched_lines = flatten.with_store_name(lines, self._terminal_map).select(
            *DELIVERED_LINES.names
        )

        def start_sink(df: DataFrame, name: str, *partition_by: str) -> StreamingQuery:
            writer = build_checkpointed_writer(
                df, f"{self.folder}/checkpoint/{name}", every
            )
            return writer.start(
                f"{self.folder}/{name}", "parquet", partitionBy=list(partition_by)
            )

        return [
            start_sink(enriched_lines, "lines", "date"),
            start_sink(orders.filter(~has_timestamp), "untimed_orders"),
        ]

    def catch_up(self, orders: DataFrame) -> DataFrame:
        """Process all orders received since the last run and return the order lines table."""
        for query in self.start(orders):
            query.awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/lines", DELIVERED_LINES)

    def quarantined(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/untimed_orders", ORDERS)


def read_feed_stream(
    spark: SparkSession, folder: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream the lines written by the ``OrderLineFeed`` in ``folder`` for downstream jobs."""
    reader = spark.readStream.schema(DELIVERED_LINES).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{folder}/lines").select(*TRANSACTIONS.names)


class LateOrderWatch(LiveTable):
    """Tracks duplicate and late order deliveries per point of sale and day.

    A delivery is late if it arrives after the refresh for its sale date has run.

    The streaming query is stateless. Order numbers are deduplicated against an append-only table,
    and each batch adds its delivery counts and its count of new orders to the daily totals.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        metric_fields = dict.fromkeys(
            (*_DELIVERY_COUNT_COLUMNS, "max_delay_seconds"), LONG
        )
        self._totals = self._table(
            "totals", make_struct(point_id=LONG, date=DATE, **metric_fields)
        )
        self._seen = self._table(
            "numbers", make_struct(point_id=LONG, date=DATE, number=LONG, batch=LONG)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_orders = stream.withColumn("sold_at", flatten.order_time()).dropna(
            subset=["sold_at"]
        )
        return valid_orders.select("point_id", "number", "received_at", "sold_at")

    def condense(self, batch: DataFrame, batch_id: int) -> DataFrame:
        sale_date = F.col("sold_at").cast("date")
        delay_seconds = F.floor(seconds_between("sold_at", "received_at")).cast("long")
        return batch.groupBy("point_id", sale_date.alias("date"), "number").agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.col("received_at").cast("date") > sale_date).alias(
                "late_deliveries"
            ),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        partitions = self._totals.partitions_of(batch)
        # Ignore rows appended by a failed attempt at this batch so a retry still counts them as new.
        seen_orders = self._seen.read_partitions(partitions).filter(
            F.col("batch") < batch_id
        )
        numbered_orders = batch.dropna(subset=["number"])
        new_orders = numbered_orders.join(
            seen_orders, ["point_id", "date", "number"], "left_anti"
        )
        self._seen.append(new_orders.withColumn("batch", F.lit(batch_id).cast("long")))

        unnumbered_count = F.when(
            F.col("number").isNull(), F.col("deliveries")
        ).otherwise(0)
        increments = batch.withColumn("order_count", unnumbered_count).unionByName(
            new_orders.select("point_id", "date", F.lit(1).alias("order_count")),
            allowMissingColumns=True,
        )

        def merge_totals(existing: DataFrame) -> DataFrame:
            combined = existing.unionByName(increments, allowMissingColumns=True)
            return combined.groupBy("point_id", "date").agg(
                *(F.sum(name).alias(name) for name in _DELIVERY_COUNT_COLUMNS),
                F.max("max_delay_seconds").alias("max_delay_seconds"),
            )

        self._totals.revise(partitions, merge_totals, step=f"batch_{batch_id}")

    def read(self) -> DataFrame:
        needs_refresh = (F.col("late_deliveries") > 0).alias("needs_refresh")
        return self._totals.read_or_empty().select(
            "point_id",
            "date",
            *_DELIVERY_COUNT_COLUMNS,
            needs_refresh,
            "max_delay_seconds",
        )
