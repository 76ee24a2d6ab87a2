"""Shared infrastructure for streaming jobs: per-job storage, checkpointing and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillbook import files
from tillbook.functions.calendar import DAY
from tillbook.schemas import TIMESTAMP_NTZ, TRANSACTIONS
from tillbook.scratch import staged
from tillbook.sinks.exports import write_parquet
from tillbook.sinks.feed import WEIGHT_COLUMN
from tillbook.sinks.tables import PartitionLayout, PartitionedTable
from tillbook.sources.evolving import FileArrivalStream
from tillbook.sources.parquet import create_empty_df


def build_checkpointed_writer(
    df: DataFrame, checkpoint_path: str, every: str | None
) -> DataStreamWriter:
    """Build a stream writer with trigger interval ``every``, or ``availableNow`` if it is unset."""
    writer = df.writeStream.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


class LiveTable(ABC):
    """A persisted result updated by a stream. Restarting with the same folder resumes the job.

    Lines can reach the warehouse weeks late and must still be counted, so historical state is kept
    in tables rather than in Spark's state store. Spark may replay the last batch after a restart,
    so ``apply`` must be idempotent.
    """

    # Whether the job supports retractions and can therefore consume a change feed.
    takes_back = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformation. Aggregations emit updated rows in each batch."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of ``transform`` output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last batch."""

    def condense(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Reduce a batch before it is staged for ``apply``."""
        return batch_df

    def start(
        self, stream: DataFrame | FileArrivalStream, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. A ``FileArrivalStream`` requires a row-wise ``transform``."""
        if WEIGHT_COLUMN in stream.columns and not self.takes_back:
            raise ValueError(
                f"{type(self).__name__} needs lines that are never taken back."
            )
        checkpoint_path = f"{self.folder}/checkpoint"
        if not isinstance(stream, FileArrivalStream):
            writer = build_checkpointed_writer(
                self.transform(stream), checkpoint_path, every
            )
            return writer.outputMode("update").foreachBatch(self.process).start()

        def process_files(paths_df: DataFrame, batch_id: int) -> None:
            self.process(self.transform(stream.rows_of(paths_df)), batch_id)

        return (
            build_checkpointed_writer(stream.paths, checkpoint_path, every)
            .foreachBatch(process_files)
            .start()
        )

    def catch_up(self, stream: DataFrame | FileArrivalStream) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage and apply a batch. Staging avoids recomputing it each time ``apply`` reads it."""
        with staged(self.spark, self.condense(batch_df, batch_id)) as staged_df:
            self.apply(staged_df, batch_id)

    def _table(
        self,
        name: str,
        schema: StructType,
        layout: PartitionLayout = PartitionLayout.by(DAY),
    ) -> PartitionedTable:
        """Return a table owned by this job. A batch rewrites only the affected partitions."""
        return PartitionedTable(self.spark, f"{self.folder}/{name}", schema, layout)

    def _fixed(self, name: str, df: DataFrame) -> DataFrame:
        """Snapshot ``df`` before the first run, and return that same snapshot on every restart."""
        for snapshot_name in files.list_names(self.spark, self.folder, f"{name}-*"):
            if files.exists(self.spark, f"{self.folder}/{snapshot_name}/_complete"):
                return self.spark.read.parquet(f"{self.folder}/{snapshot_name}")
        snapshot_name = f"{name}-{uuid4().hex}"
        snapshot_df = write_parquet(df, self.folder, snapshot_name)
        files.write_text(self.spark, f"{self.folder}/{snapshot_name}/_complete")
        return snapshot_df

    def _pin(self, name: str, value: object) -> None:
        """Persist a setting that the stored state depends on, and raise if it has changed."""
        path = f"{self.folder}/settings/{name}"
        pinned_value = (
            files.read_text(self.spark, path) if files.exists(self.spark, path) else ""
        )
        if not pinned_value:
            files.write_text(self.spark, path, str(value))
        elif pinned_value != str(value):
            raise ValueError(
                f"The job in {self.folder} was started with {name} {pinned_value}."
            )


class RunningTotals(LiveTable):
    """Running totals of lines, grouped by day and other ``keys``, with support for retractions.

    The streaming query is stateless. Each batch is merged exactly once into the stored totals of
    the affected days, so its cost does not grow with history. Totals are integers, so retractions
    cancel out exactly.
    """

    takes_back = True
    keys: tuple[str, ...]
    amounts: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        empty_totals_df = self.condense(
            self.transform(create_empty_df(spark, TRANSACTIONS)), 0
        )
        self._totals = self._table("totals", empty_totals_df.schema)

    @abstractmethod
    def entries(self, lines: DataFrame) -> DataFrame:
        """Return the lines to aggregate, including the ``keys`` and ``amounts`` columns."""

    def assess(self, batch_df: DataFrame, days: set[str]) -> None:
        """Update results derived from the totals after a batch has changed ``days``."""

    def transform(self, stream: DataFrame) -> DataFrame:
        lines = (
            stream
            if WEIGHT_COLUMN in stream.columns
            else stream.withColumn(WEIGHT_COLUMN, F.lit(1))
        )
        weighted_amounts = (
            (F.col(name) * F.col(WEIGHT_COLUMN)).alias(name) for name in self.amounts
        )
        return self.entries(lines).select(
            *self.keys, F.col(WEIGHT_COLUMN).alias("line_count"), *weighted_amounts
        )

    def condense(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        measures = ("line_count", *self.amounts)
        totals_df = batch_df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        return totals_df.filter(F.greatest(*(F.col(name) != 0 for name in measures)))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.assess(batch_df, self.add(batch_df, batch_id))

    def add(self, batch_df: DataFrame, batch_id: int) -> set[str]:
        """Idempotently merge a pre-aggregated batch into the totals; return the affected days."""
        days = self._totals.partitions_of(batch_df)

        def merge_totals(existing_df: DataFrame) -> DataFrame:
            if days.isdisjoint(self._totals.partitions()):
                return batch_df
            return self.condense(existing_df.unionByName(batch_df), batch_id)

        self._totals.revise(days, merge_totals, f"batch_{batch_id}")
        return days

    def totals(self, days: set[str] | None = None) -> DataFrame:
        """Return the totals with a positive line count for ``days`` (all days by default)."""
        totals_df = self._totals.read_partitions(
            self._totals.partitions() if days is None else days
        )
        return totals_df.filter(F.col("line_count") > 0)


class Handover:
    """State persisted between micro-batches: an event-time clock and the rows still pending.

    The clock is the latest event time seen. Batches alternate between two storage slots, so a
    replayed batch starts from the same state as its first attempt and storage stays bounded.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def last_batch(self) -> int:
        """Return the ID of the last batch that committed state, or -1 if there is none."""
        return max(int(self._note(slot)[0] or -1) for slot in (0, 1))

    def clock(self, batch_id: int) -> Column:
        """Return the clock time committed by a batch, or null if no rows had been seen yet."""
        return F.lit(self._note(batch_id)[1] or None).cast(TIMESTAMP_NTZ)

    def waiting(self, batch_id: int) -> DataFrame:
        return self._place(batch_id).read_partitions([str(batch_id % 2)])

    def time_after(
        self, batch_df: DataFrame, batch_id: int, event_time_col: str
    ) -> str | None:
        """Return the later of the previous clock and the batch's max event time, as a string."""
        max_event_time = F.greatest(F.max(event_time_col), self.clock(batch_id - 1))
        return batch_df.agg(max_event_time.cast("string")).first()[0]

    def leave(
        self, batch_id: int, clock_time: str | None, pending_df: DataFrame
    ) -> None:
        """Commit the pending rows and the clock time. This must be the last step of a batch."""
        self._place(batch_id).replace(pending_df, [str(batch_id % 2)])
        files.write_text(
            self._spark, self._note_path(batch_id), f"{batch_id},{clock_time or ''}"
        )

    def _place(self, batch_id: int) -> PartitionedTable:
        layout = PartitionLayout(
            "turn", lambda: F.lit(batch_id % 2), many_per_write=False
        )
        return PartitionedTable(
            self._spark, f"{self._folder}/rows", self._schema, layout
        )

    def _note_path(self, batch_id: int) -> str:
        return f"{self._folder}/clock-{batch_id % 2}"

    def _note(self, batch_id: int) -> tuple[str, str]:
        path = self._note_path(batch_id)
        text = (
            files.read_text(self._spark, path)
            if files.exists(self._spark, path)
            else ""
        )
        return text.partition(",")[::2]
