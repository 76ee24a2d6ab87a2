"""Change feeds: logs of inserted and retracted rows for streaming consumers.

Each feed row has a ``weight``: the number of copies inserted or, if negative, retracted. Summing
the weights across all entries reconstructs the current table state, so any sum over the table can
be maintained incrementally from the feed alone.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import files
from tillbook.functions.calendar import DateRange
from tillbook.schemas import LONG, make_struct
from tillbook.sinks.journal import Journal
from tillbook.sinks.tables import DatedTable
from tillbook.sources.parquet import DEFAULT_BATCH_BYTES, read_parquet

WEIGHT_COLUMN = "weight"

_INITIAL_ENTRY_NAME = "start"


def difference(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return the weighted diff from ``old_df``, which may already be weighted, to ``new_df``.

    Rows present in both cancel out.
    """
    inserts_df = new_df.withColumn(WEIGHT_COLUMN, F.lit(1))
    old_weight = F.col(WEIGHT_COLUMN) if WEIGHT_COLUMN in old_df.columns else F.lit(1)
    return (
        inserts_df.unionByName(old_df.withColumn(WEIGHT_COLUMN, -old_weight))
        .groupBy(*new_df.columns)
        .agg(F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN))
        .filter(F.col(WEIGHT_COLUMN) != 0)
    )


class ChangeFeed:
    """An append-only folder of named, immutable entries.

    Entries are published atomically, provided that the file system supports atomic directory
    renames. Spark's streaming checkpoints have the same requirement.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = StructType([*schema, *make_struct(**{WEIGHT_COLUMN: LONG})])
        self._entries = f"{folder}/entries"
        self._first_day = f"{folder}/first_day"

    def has_started(self) -> bool:
        return self.has(_INITIAL_ENTRY_NAME)

    def start(self, snapshot_df: DataFrame, first_day: date) -> DataFrame:
        """Publish and return the initial entry: a table snapshot from ``first_day`` onward."""
        files.write_text(self.spark, self._first_day, first_day.isoformat())
        self.publish(
            _INITIAL_ENTRY_NAME, snapshot_df.withColumn(WEIGHT_COLUMN, F.lit(1))
        )
        return self.entry(_INITIAL_ENTRY_NAME)

    def followed_dates(self) -> DateRange:
        return DateRange(
            date.fromisoformat(files.read_text(self.spark, self._first_day))
        )

    def has(self, entry_name: str) -> bool:
        return files.exists(self.spark, f"{self._entries}/{entry_name}")

    def publish(self, entry_name: str, changes_df: DataFrame) -> None:
        """Add an entry unless one with that name exists, which makes retries idempotent."""
        if not self.has(entry_name):
            staging_dir = files.ManagedFolder(
                self.spark, f"{self.folder}/drafts", "entry", create=False
            )
            changes_df.to(self.schema).write.parquet(staging_dir.path)
            staging_dir.publish_as(f"{self._entries}/{entry_name}")

    def entry(self, name: str) -> DataFrame:
        return read_parquet(self.spark, f"{self._entries}/{name}", self.schema)

    def read(self) -> DataFrame:
        """Read the rows of all entries."""
        files.make_folder(self.spark, self._entries)
        return self.spark.read.schema(self.schema).parquet(
            self._entries, recursiveFileLookup=True
        )

    def stream(self, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        """Stream the rows of all existing and future entries, for a ``RunningTotals`` job."""
        files.make_folder(self.spark, self._entries)
        reader = self.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(self._entries, recursiveFileLookup=True)


class TrackedTable:
    """A dated table that publishes every change to a change feed exactly once.

    New rows are first staged in a journal. Their diff against the existing rows is published
    before the table is overwritten. Recovery from an interrupted change skips the feed entry if
    it already exists and replays the remaining steps.
    """

    def __init__(self, table: DatedTable, feed: ChangeFeed) -> None:
        self.schema = table.schema
        self.feed = feed
        self._table = table
        self._journal = Journal(feed.spark, f"{feed.folder}/changes", self._publish)

    def start(self, first_day: date = date.min) -> None:
        """Initialize the feed from the table. Dates before ``first_day`` are never published."""
        self._table.prepare()
        if not self.feed.has_started():
            self.feed.start(self._table.read_range(DateRange(first_day)), first_day)

    def read(self) -> DataFrame:
        return self._table.read()

    def read_range(self, dates: DateRange) -> DataFrame:
        return self._table.read_range(dates)

    def prepare(self) -> set[str]:
        recovered_days = self._table.prepare()
        for scope in self._journal.recover():
            recovered_days |= {
                day.isoformat()
                for day in DateRange.from_json(scope["dates"]).only or ()
            }
        return recovered_days

    def append(self, df: DataFrame) -> int:
        new_df = df.select(*self.schema.names)
        self.revise_range(
            DateRange.found_in(new_df), lambda existing_df: existing_df.union(new_df)
        )
        return new_df.count()

    def replace_range(self, df: DataFrame, dates: DateRange) -> int:
        self.prepare()
        new_df = df.filter(F.col("date").isNotNull() & dates.covers()).select(
            *self.schema.names
        )
        scope = {"dates": dates.as_json(), "entry": f"change-{uuid4().hex}"}
        return self._journal.commit(new_df, lambda _: scope)

    def revise_range(
        self, dates: DateRange, change: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.prepare()
        self.replace_range(change(self.read_range(dates)), dates)

    def _publish(self, new_df: DataFrame, scope: dict) -> int:
        dates = DateRange.from_json(scope["dates"])
        existing_df = self._table.read_range(dates)
        # Dates with no existing rows contain only inserts, so they can skip the diff.
        is_existing_date = DateRange.found_in(existing_df).covers()
        inserts_df = new_df.filter(~is_existing_date).withColumn(
            WEIGHT_COLUMN, F.lit(1)
        )
        changes_df = difference(
            new_df.filter(is_existing_date), existing_df
        ).unionByName(inserts_df)
        self.feed.publish(
            scope["entry"], changes_df.filter(self.feed.followed_dates().covers())
        )
        return self._table.replace_range(new_df, dates)
