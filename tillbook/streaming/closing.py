"""Close each trading day after a grace period to keep streaming state bounded."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.amounts import to_hundredths
from tillbook.functions.bitmaps import (
    bitmap_word_agg,
    bitmap_cardinality,
    bitmap_word_index,
)
from tillbook.functions.calendar import DateRange, as_utc_timestamp
from tillbook.functions.lines import is_sale
from tillbook.schemas import (
    DATE,
    LOADED_LINES,
    TIMESTAMP_NTZ,
    LONG,
    STRING,
    make_struct,
)
from tillbook.sinks.tables import PartitionLayout
from tillbook.streaming.live_table import Handover, LiveTable

_RUNNING_TOTALS_KEY = {"opened_on": DATE, "date": DATE, "store": STRING, "word": LONG}
_RUNNING_TOTALS_SCHEMA = make_struct(
    **_RUNNING_TOTALS_KEY, line_count=LONG, orders=LONG, kopecks=LONG
)
_CLOSED_DAYS_SCHEMA = make_struct(
    date=DATE, store=STRING, line_count=LONG, order_count=LONG, kopecks=LONG
)
_LATE_LINES_SCHEMA = StructType([*LOADED_LINES, *make_struct(batch=LONG)])


def _aggregate_store_days(running_totals_df: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("line_count", "kopecks")]
    bitmap_words_df = running_totals_df.groupBy("date", "store", "word").agg(
        F.bit_or("orders").alias("orders"), *sum_exprs
    )
    return bitmap_words_df.groupBy("date", "store").agg(
        bitmap_cardinality("orders").alias("order_count"), *sum_exprs
    )


class DayClosing(LiveTable):
    """Aggregate a ``loaded_lines`` stream into line count, order count and revenue per store day.

    A date closes once ``grace`` has elapsed since its end, measured by the latest ``loaded_at``
    seen. Its totals are then written once and never change, and a watermark evicts it from Spark's
    state store.

    A watermark also silently drops late rows, so every line goes through a second branch that
    bypasses the aggregation. Lines loaded after their date closed are routed to a late-lines table,
    as are lines that were loaded on time but reached the stream after the close.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grace: timedelta = timedelta(days=1)
    ) -> None:
        if grace < timedelta(0):
            raise ValueError("A day cannot close before it has ended.")
        super().__init__(spark, folder)
        self._pin("grace", grace)
        self._open_for = timedelta(days=1) + grace
        self._open = Handover(spark, f"{folder}/open_days", _RUNNING_TOTALS_SCHEMA)
        self._closed = self._table("closed_days", _CLOSED_DAYS_SCHEMA)
        self._late = self._table(
            "late_lines",
            _LATE_LINES_SCHEMA,
            PartitionLayout("batch", lambda: F.col("batch")),
        )

    def _has_closed(self, date_col: str, now: Column) -> Column:
        return (
            F.col(date_col).cast(TIMESTAMP_NTZ) + F.lit(self._open_for) <= now
        ).eqNullSafe(True)

    def transform(self, stream: DataFrame) -> DataFrame:
        # Key future-dated lines by their load date, so that a till whose clock runs ahead cannot
        # advance the watermark.
        lines = stream.withColumn(
            "opened_on", F.least("date", F.col("loaded_at").cast("date"))
        )
        watermark_delay = (
            f"{self._open_for // timedelta(milliseconds=1) + 1} milliseconds"
        )
        running_totals_df = (
            lines.filter(~self._has_closed("opened_on", F.col("loaded_at")))
            .withColumns(
                {"opening": as_utc_timestamp("opened_on"), "store": F.col("store_name")}
            )
            .withWatermark("opening", watermark_delay)
            .groupBy(
                "opening",
                "opened_on",
                "date",
                "store",
                bitmap_word_index("order_number"),
            )
            .agg(
                F.count("*").alias("line_count"),
                bitmap_word_agg("order_number", where=is_sale()).alias("orders"),
                F.sum(to_hundredths("revenue")).alias("kopecks"),
                F.max("loaded_at").alias("loaded_at"),
            )
        )
        raw_lines_df = lines.select(
            "opened_on", "loaded_at", F.struct(*LOADED_LINES.names).alias("line")
        )
        return running_totals_df.drop("opening").unionByName(
            raw_lines_df, allowMissingColumns=True
        )

    def condense(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Keep on-time rows from the aggregated branch and late rows from the raw branch."""
        now = F.greatest("loaded_at", self._open.clock(batch_id - 1))
        return batch_df.filter(
            self._has_closed("opened_on", now) == F.col("line").isNotNull()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late_line = F.col("line").isNotNull()
        self._late.replace(
            batch_df.filter(is_late_line).select(
                "line.*", F.lit(batch_id).alias("batch")
            )
        )

        # A key's line count only increases, so the row with the highest count is the latest.
        latest_exprs = (
            F.max_by(name, "line_count").alias(name) for name in ("orders", "kopecks")
        )
        running_totals_df = (
            self._open.waiting(batch_id - 1)
            .union(batch_df.filter(~is_late_line).select(*_RUNNING_TOTALS_SCHEMA.names))
            .groupBy(*_RUNNING_TOTALS_KEY)
            .agg(F.max("line_count").alias("line_count"), *latest_exprs)
        )
        clock_time = self._open.time_after(batch_df, batch_id, "loaded_at")
        is_closed = self._has_closed("date", F.lit(clock_time).cast(TIMESTAMP_NTZ))
        self._closed.replace(_aggregate_store_days(running_totals_df.filter(is_closed)))
        self._open.leave(batch_id, clock_time, running_totals_df.filter(~is_closed))

    def late_lines(self, after_batch: int = -1) -> DataFrame:
        """Return each late line once, with all its columns and the ``batch`` that recorded it."""
        in_batch_range = F.col("batch").between(
            after_batch + 1, self._open.last_batch()
        )
        return self._late.read_or_empty().filter(in_batch_range)

    def stale_dates(self, after_batch: int = -1) -> list[date]:
        """Return the closed dates that have received late lines and need a refresh."""
        return sorted(DateRange.found_in(self.late_lines(after_batch)).only or ())

    def read(self) -> DataFrame:
        last_batch_id = self._open.last_batch()
        is_closed = self._has_closed("date", self._open.clock(last_batch_id))
        late_df = self.late_lines().select(
            "date",
            F.col("store_name").alias("store"),
            to_hundredths("revenue").alias("late_kopecks"),
        )

        def sum_or_zero(name: str) -> Column:
            return F.zeroifnull(F.sum(name))

        return (
            self._closed.read_or_empty()
            .filter(is_closed)
            .unionByName(_aggregate_store_days(self._open.waiting(last_batch_id)))
            .unionByName(late_df, allowMissingColumns=True)
            .groupBy("date", "store")
            .agg(
                sum_or_zero("line_count").alias("line_count"),
                sum_or_zero("order_count").alias("order_count"),
                (sum_or_zero("kopecks") / 100).alias("revenue"),
                F.count("late_kopecks").alias("late_lines"),
                (sum_or_zero("late_kopecks") / 100).alias("late_revenue"),
            )
            .withColumn("closed", is_closed)
        )
