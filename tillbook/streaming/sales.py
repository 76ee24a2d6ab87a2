"""Incremental sales aggregates over a stream of transaction lines or their change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.amounts import (
    from_ten_thousandths,
    to_hundredths,
    round_to_integer,
    to_ten_thousandths,
)
from tillbook.functions.calendar import DAY
from tillbook.functions.lines import is_fiscal, payment_channel
from tillbook.operators import gaps, rollups
from tillbook.operators.joins import join_summary
from tillbook.operators.ranking import top_n_per_period
from tillbook.schemas import DATE, DOUBLE, INT, TIMESTAMP_NTZ, LONG, STRING, make_struct
from tillbook.sinks.feed import WEIGHT_COLUMN
from tillbook.sources.evolving import FileArrivalStream
from tillbook.streaming.live_table import LiveTable, RunningTotals

TOP_PRODUCT_COUNT = 10


class LiveDailySales(RunningTotals):
    """Line count and revenue per date, store and payment channel. Sums are rounded only on read."""

    keys, amounts = rollups.DAILY_SALES_KEY, ("value",)

    def entries(self, lines: DataFrame) -> DataFrame:
        derived_columns = {
            "payment_type": payment_channel(),
            "value": to_ten_thousandths("revenue"),
        }
        return lines.withColumnRenamed("store_name", "store").withColumns(
            derived_columns
        )

    def read(self) -> DataFrame:
        revenue = round_to_integer(from_ten_thousandths("value")).cast("double")
        return self.totals().select(*self.keys, "line_count", revenue.alias("revenue"))


class LiveProductSales(RunningTotals):
    """Line count, quantity and unrounded revenue per date, store and product.

    Lines with a null product form their own group.
    """

    keys, amounts = ("date", "store", "product"), ("centi", "value")

    def entries(self, lines: DataFrame) -> DataFrame:
        metrics = {
            "centi": to_hundredths("qty"),
            "value": to_ten_thousandths("revenue"),
        }
        return lines.withColumnRenamed("store_name", "store").withColumns(metrics)

    def read(self) -> DataFrame:
        return self.totals().select(
            *self.keys,
            "line_count",
            (F.col("centi") / 100).alias("qty"),
            from_ten_thousandths("value").cast("double").alias("revenue"),
        )


class ProductLeaders(RunningTotals):
    """Daily top products by revenue across all stores. Returns can drop a product from the list."""

    keys, amounts = ("date", "product"), ("kopecks", "centi")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = make_struct(
            date=DATE, rank=INT, product=STRING, revenue=DOUBLE, qty=DOUBLE
        )
        self._leaders = self._table("leaders", schema)

    def entries(self, lines: DataFrame) -> DataFrame:
        items = lines.filter(
            F.col("product").isNotNull() & ~F.col("is_topping") & is_fiscal()
        )
        return items.withColumns(
            {"kopecks": to_hundredths("revenue"), "centi": to_hundredths("qty")}
        )

    def assess(self, batch: DataFrame, partitions: set[str]) -> None:
        metrics = {"revenue": F.col("kopecks") / 100, "qty": F.col("centi") / 100}
        order_by = [F.desc("kopecks"), "product"]
        top_products = top_n_per_period(
            self.totals(partitions), DAY, order_by, TOP_PRODUCT_COUNT
        )
        self._leaders.replace(top_products.withColumns(metrics), partitions)

    def read(self) -> DataFrame:
        return self._leaders.read_or_empty()


class SaleTimes(RunningTotals):
    """Line count and revenue in kopecks per store and sale timestamp, net of retractions."""

    keys, amounts = (*gaps.STORE_DAY_KEY, "datetime"), ("kopecks",)

    def __init__(self, spark: SparkSession, folder: str, trim_names: bool) -> None:
        self._trim_names = trim_names
        super().__init__(spark, folder)

    def entries(self, lines: DataFrame) -> DataFrame:
        sales = gaps.get_store_sales(lines, self._trim_names)
        return sales.withColumn("kopecks", to_hundredths("revenue"))

    def read(self) -> DataFrame:
        return self.totals()


class TradingSpells(LiveTable):
    """Sessionizes each store's sales by inactivity gap. A late line can merge two sessions.

    Spark's session windows require a watermark to emit results, which would drop late lines.
    Instead, the sessions table holds the state, and each batch is merged into it exactly once.
    Sessions are split at midnight, so a line affects only its own date, and merged again on read.

    A retracted line can shorten or split a session, which cannot be determined from the session
    aggregate alone. For a change feed, the job therefore also maintains ``SaleTimes`` and
    recomputes the affected date partitions.
    """

    takes_back = True
    trims_names = False

    def __init__(
        self, spark: SparkSession, folder: str, pause_minutes: int = 60
    ) -> None:
        super().__init__(spark, folder)
        self._pin("pause_minutes", pause_minutes)
        self._pause_minutes = pause_minutes
        time_fields = {
            "date": DATE,
            "first_at": TIMESTAMP_NTZ,
            "last_at": TIMESTAMP_NTZ,
        }
        self._spells = self._table(
            "spells",
            make_struct(store=STRING, **time_fields, line_count=LONG, kopecks=LONG),
        )
        self._sale_times: SaleTimes | None = None

    def start(
        self, stream: DataFrame | FileArrivalStream, every: str | None = None
    ) -> StreamingQuery:
        self._pin("change_feed", WEIGHT_COLUMN in stream.columns)
        if WEIGHT_COLUMN in stream.columns:
            self._sale_times = SaleTimes(self.spark, self.folder, self.trims_names)
        return super().start(stream, every)

    def transform(self, stream: DataFrame) -> DataFrame:
        if self._sale_times:
            return self._sale_times.transform(stream)
        sales = gaps.get_store_sales(stream, self.trims_names)
        return sales.select(*gaps.STORE_DAY_KEY, "datetime", "revenue")

    def condense(self, batch: DataFrame, batch_id: int) -> DataFrame:
        if self._sale_times:
            return self._sale_times.condense(batch, batch_id)
        return gaps.build_partial_sessions(batch, self._pause_minutes)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._update_spells(batch, batch_id)

    def _update_spells(self, batch: DataFrame, batch_id: int) -> set[str]:
        """Apply a batch to the sessions table and return the batch's date partitions."""

        def merge_daily_sessions(partial_sessions: DataFrame) -> DataFrame:
            return gaps.merge_sessions(
                partial_sessions, self._pause_minutes, gaps.STORE_DAY_KEY
            )

        if not self._sale_times:
            partitions = self._spells.partitions_of(batch)
            step = f"batch_{batch_id}"
            self._spells.revise(
                partitions,
                lambda existing: merge_daily_sessions(existing.unionByName(batch)),
                step,
            )
            return partitions
        # Partitions are overwritten in full, so filtering to the changed stores would only add joins.
        partitions = self._sale_times.add(batch, batch_id)
        sum_exprs = (F.sum(name).alias(name) for name in ("line_count", "kopecks"))
        partial_sessions = gaps.aggregate_activity_buckets(
            self._sale_times.totals(partitions), self._pause_minutes, *sum_exprs
        )
        self._spells.prepare()
        self._spells.replace(
            merge_daily_sessions(partial_sessions),
            self._spells.partitions() & partitions,
        )
        return partitions

    def read(self) -> DataFrame:
        return gaps.merge_sessions(
            self._spells.read_or_empty(), self._pause_minutes
        ).select(
            "store",
            F.col("first_at").alias("spell_start"),
            F.col("last_at").alias("spell_end"),
            "line_count",
            (F.col("kopecks") / 100).alias("revenue"),
        )
