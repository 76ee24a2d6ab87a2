"""Partitioned Parquet tables that support partition-level overwrites.

A marker file is written when a table is created, and writes to an existing path without that
marker are rejected. Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import files
from tillbook.functions.calendar import ALL_DATES, DateRange, Period
from tillbook.session import (
    ROWS_PER_TASK,
    preferred_setting,
    run_concurrently,
    estimate_task_count,
)
from tillbook.sinks.journal import Journal
from tillbook.sources.parquet import create_empty_df, read_parquet

# The partition Spark uses for rows whose partition value is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_MIN_READ_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# A copy skips the shuffle if its files average enough rows and no task has too many rows to sort.
_MIN_ROWS_PER_FILE = 8_000
_MAX_SORTED_ROWS = 5 * ROWS_PER_TASK

DYNAMIC_OVERWRITE = {"partitionOverwriteMode": "dynamic"}


class ForeignTableError(FileExistsError):
    """The path exists but is not a table created by this library with the expected layout."""


class DatedTable(Protocol):
    """Interface that refresh jobs require of any table. See ``PartitionedTable``."""

    schema: StructType

    def prepare(self) -> set[str]: ...

    def read(self) -> DataFrame: ...

    def read_range(self, dates: DateRange) -> DataFrame: ...

    def append(self, rows: DataFrame) -> int: ...

    def replace_range(self, rows: DataFrame, dates: DateRange) -> int: ...

    def revise_range(
        self, dates: DateRange, change: Callable[[DataFrame], DataFrame]
    ) -> object: ...


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partition column and the expression that computes its value.

    With ``sorted_by``, files are sorted and range-partitioned by those columns or, in a catalog
    table with ``buckets``, sorted and bucketed by the first one. ``options`` are passed to the
    Parquet writer. Set ``dealt_out`` to skip rebalancing rows that are already well distributed.
    """

    column: str
    value: Callable[[], Column]
    period: Period | None = None
    many_per_write: bool = True
    sorted_by: tuple[str, ...] = ()
    buckets: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    dealt_out: bool = False

    @classmethod
    def by(cls, period: Period, day: str = "date") -> PartitionLayout:
        """Create a layout with one partition per calendar period of the ``day`` column."""
        return cls(period.column, lambda: period.start(F.col(day).cast("date")), period)

    def deal_out(self, rows: DataFrame) -> DataFrame:
        """Repartition so that the rows of each output file are in the same task."""
        if self.buckets:
            return rows.repartition(self.buckets, self.sorted_by[0])
        if self.sorted_by:
            return rows.repartitionByRange(self.column, *self.sorted_by)
        if self.dealt_out:
            return rows
        # Rebalancing gives a small partition one file and spreads a large one over many tasks.
        return rows.hint("rebalance", self.column)


def _to_partition_names(values: Iterable[Row]) -> set[str]:
    return {NULL_PARTITION if value is None else str(value) for (value,) in values}


def _can_write_without_shuffle(
    rows: DataFrame, count: int, layout: PartitionLayout
) -> bool:
    """Return whether writing these ``count`` rows unshuffled avoids small files and large sorts."""
    if count < _MIN_ROWS_PER_FILE:
        return False
    task_values_df = rows.select(
        F.spark_partition_id().alias("task"), layout.value().alias("value")
    )
    file_count, max_task_rows = (
        task_values_df.groupBy("task")
        .agg(
            F.count_distinct(F.struct("value")).alias("files"),
            F.count("*").alias("rows"),
        )
        .agg(F.zeroifnull(F.sum("files")), F.zeroifnull(F.max("rows")))
        .first()
    )
    return (
        count >= file_count * _MIN_ROWS_PER_FILE and max_task_rows <= _MAX_SORTED_ROWS
    )


def write_partitioned(
    rows: DataFrame,
    target: str,
    layout: PartitionLayout,
    mode: str,
    by_name: bool = False,
) -> tuple[int, set[str]]:
    """Append to or overwrite the partitions that ``rows`` belong to.

    ``target`` is a path, or a catalog table name if ``by_name`` is set. Returns the row count and
    the partitions written.
    """
    observation = Observation()
    column = layout.column
    many_partitions = layout.many_per_write
    output_df = layout.deal_out(rows).observe(
        observation,
        F.count("*").alias("rows"),
        F.count(column).alias("with_value"),
        F.collect_set(column).alias("values"),
    )
    if layout.sorted_by:
        output_df = output_df.sortWithinPartitions(column, *layout.sorted_by)
    writer = output_df.write.mode(mode).options(**DYNAMIC_OVERWRITE, **layout.options)
    # Opening a file has a fixed cost regardless of row count. By default, AQE would coalesce many
    # small partitions into one task, which would open their files sequentially.
    with (
        preferred_setting(rows.sparkSession, _MIN_PARTITION_SIZE_KEY, "4k")
        if many_partitions
        else nullcontext()
    ):
        if by_name:
            writer.insertInto(target)
        else:
            writer.partitionBy(column).parquet(target)
    metrics = observation.get
    null_partitions = (
        {NULL_PARTITION} if metrics["with_value"] < metrics["rows"] else set()
    )
    return (
        metrics["rows"],
        {str(value) for value in metrics["values"]} | null_partitions,
    )


class PartitionedTable:
    """A Parquet table with one partition column. Partitions are identified by their string value."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: PartitionLayout,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema.toNullable()
        self.layout = layout
        self._mark = f"{self.path}/_partitioned_by_{layout.column}"
        self._journal = Journal(spark, self.path, self._overwrite)
        self._file_by_file_journal = Journal(
            spark, self.path, self._overwrite_file_by_file
        )

    def partitions(self, dates: DateRange = ALL_DATES) -> set[str]:
        """Return the existing partitions that overlap ``dates``."""
        values = {folder.partition("=")[2] for folder in self._folders()}
        if dates == ALL_DATES:
            return values
        if dates.only:
            return values & {
                self.layout.period.first_day(day).isoformat() for day in dates.only
            }
        first = self.layout.period.first_day(dates.first or date.min).isoformat()
        last = (dates.last or date.max).isoformat()
        return {value for value in values - {NULL_PARTITION} if first <= value <= last}

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the partitions that ``rows`` belong to."""
        return _to_partition_names(
            rows.select(self.layout.value()).distinct().collect()
        )

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path, self.schema)

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing files in the others. Missing ones are skipped."""
        folders = [
            self._folder(value) for value in sorted(self.partitions() & set(partitions))
        ]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return read_parquet(self.spark, self.path, self.schema, folders)

    def read_range(self, dates: DateRange) -> DataFrame:
        """Read the rows within ``dates`` with partition pruning. A missing table reads as empty."""
        return self.read_partitions(self.partitions(dates)).filter(dates.covers())

    def read_or_empty(self) -> DataFrame:
        return self.read_partitions(self.partitions())

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` and return the row count."""
        self.prepare()
        count, _ = self._write(rows, "append", self.layout)
        return count

    def append_copy(self, rows: DataFrame) -> int:
        """Like ``append``, for rows read from a stored table, which are cheap to scan in advance.

        Tables are usually loaded day by day. If the rows are already clustered by partition, they
        are written without a shuffle; otherwise they are shuffled as usual.
        """
        self.prepare()
        count = rows.count()
        # These tasks only sort, so each can handle twice the rows, which halves the file count.
        task_count = estimate_task_count(self.spark, count // 2)
        with preferred_setting(self.spark, _MIN_READ_PARTITIONS_KEY, str(task_count)):
            layout = replace(
                self.layout,
                dealt_out=_can_write_without_shuffle(rows, count, self.layout),
            )
            written_count, _ = self._write(rows, "append", layout)
        return written_count

    def replace(self, rows: DataFrame, partitions: Collection[str] = ()) -> int:
        """Overwrite the partitions that ``rows`` belong to and truncate the rest of ``partitions``.

        ``rows`` must not be read from this table; use ``revise`` for that. Returns the row count.
        """
        self.prepare()
        return self._overwrite(rows, partitions)

    def replace_range(self, rows: DataFrame, dates: DateRange) -> int:
        """Overwrite a date range with ``rows``, clearing any days that have no new rows.

        Input rows outside the range are ignored. Existing rows outside it, or with a null date,
        are preserved. Returns the number of rows written in the range.
        """
        self.prepare()
        in_range = F.col("date").isNotNull() & dates.covers()
        rows = rows.filter(in_range)
        existing_partitions = self.partitions(dates) - {NULL_PARTITION}
        partition_days = {
            value: self.layout.period.days(date.fromisoformat(value))
            for value in existing_partitions
        }
        boundaries = {
            value
            for value, days in partition_days.items()
            if not all(day in dates for day in days)
        }
        if not boundaries:
            return self._overwrite(rows, existing_partitions)
        # Only boundary partitions, which extend beyond the range, contain rows to preserve.
        in_boundary = self.layout.value().cast("string").isin(sorted(boundaries))
        self.revise(
            boundaries,
            lambda df: df.filter(~in_range).unionByName(rows.filter(in_boundary)),
        )
        interior_count = self._overwrite(
            rows.filter(~in_boundary), existing_partitions - boundaries
        )
        return (
            interior_count + self.read_partitions(boundaries).filter(in_range).count()
        )

    def revise(
        self,
        partitions: Collection[str],
        change: Callable[[DataFrame], DataFrame],
        step: str | None = None,
        repeatable: bool = False,
        row_by_row: bool = False,
    ) -> None:
        """Rewrite ``partitions`` by applying ``change`` to their rows.

        Pass a ``step`` name for a change that must be applied only once; later calls skip it.
        A ``repeatable`` (idempotent) change completes its own partial output when rerun, so it
        needs the journal only if existing rows could be lost. A ``row_by_row`` change is a narrow
        transformation that keeps rows clustered by partition, so the write also skips the shuffle.
        """
        self.prepare()
        if step is None or not self._journal.has_applied(step):
            existing_partitions = self.partitions() & set(partitions)
            rows = change(self.read_partitions(existing_partitions))
            if repeatable and step is None and not existing_partitions:
                self._overwrite(rows, ())
            else:
                journal = self._file_by_file_journal if row_by_row else self._journal
                journal.commit(rows, lambda _: sorted(existing_partitions), step)

    def revise_range(
        self,
        dates: DateRange,
        change: Callable[[DataFrame], DataFrame],
        row_by_row: bool = False,
    ) -> None:
        """Rewrite the rows within ``dates`` by applying ``change`` to them. See ``revise``."""
        self.prepare()
        in_range = F.col("date").isNotNull() & dates.covers()
        self.revise(
            self.partitions(dates),
            lambda df: df.filter(~in_range).union(
                change(df.filter(in_range)).select(*df.columns)
            ),
            row_by_row=row_by_row,
        )

    def merge(self, rows: DataFrame, keys_df: DataFrame) -> None:
        """Upsert by deleting the existing rows that match ``keys_df`` and inserting ``rows``.

        ``keys_df`` must contain the key of every row in ``rows``, including the column that
        determines the partition. Only those partitions are rewritten, and the merge is idempotent.
        """
        self.prepare()
        if not self.partitions():
            self._overwrite(rows, ())
            return
        prefixed_keys_df = keys_df.toDF(*(f"key_{name}" for name in keys_df.columns))
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"key_{name}")) for name in keys_df.columns
        ]
        inserts_df = rows.select(*self.schema.names)
        self.revise(
            self.partitions_of(keys_df),
            lambda df: df.join(
                prefixed_keys_df, join_condition, "left_anti"
            ).unionByName(inserts_df),
        )

    def prepare(self) -> set[str]:
        """Check that the table is writable and recover any interrupted change.

        Every write method calls this. A job should call it first if it reads the table to decide
        what to write. Returns the partitions of the recovered change.
        """
        if self._is_foreign():
            raise ForeignTableError(
                f"{self.path} was not created as a table partitioned by {self.layout.column}. "
                "Import it into a warehouse or, if it is a catalog table, pass in_place."
            )
        return set().union(*self._journal.recover())

    def was_created_here(self) -> bool:
        return files.exists(self.spark, self._mark)

    def _is_foreign(self) -> bool:
        return files.exists(self.spark, self.path) and not self.was_created_here()

    def _folders(self) -> list[str]:
        return files.list_names(self.spark, self.path, f"{self.layout.column}=*")

    def _overwrite(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        layout: PartitionLayout | None = None,
    ) -> int:
        count, written_partitions = self._write(
            rows, "overwrite", layout or self.layout
        )
        # Dynamic overwrite only replaces partitions that have new rows, so truncate the rest.
        self._empty(set(partitions) - written_partitions)
        return count

    def _overwrite_file_by_file(
        self, rows: DataFrame, partitions: Collection[str]
    ) -> int:
        """Overwrite with one task per input file, so each writes few partitions and needs no sort.

        A task that exceeds the concurrent writer limit falls back to sorting its remaining rows.
        """
        task_count = max(len(rows.inputFiles()), 1)
        with (
            preferred_setting(self.spark, _MIN_READ_PARTITIONS_KEY, str(task_count)),
            preferred_setting(self.spark, _MAX_FILE_WRITERS_KEY, "16"),
        ):
            return self._overwrite(
                rows, partitions, replace(self.layout, dealt_out=True)
            )

    def _write(
        self, rows: DataFrame, mode: str, layout: PartitionLayout
    ) -> tuple[int, set[str]]:
        if not self.was_created_here():
            files.write_text(self.spark, self._mark)
        return write_partitioned(self._placed(rows), self.path, layout, mode)

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns, with the computed partition column last."""
        data_columns = [
            name for name in self.schema.names if name != self.layout.column
        ]
        return rows.select(*data_columns, self.layout.value().alias(self.layout.column))

    def _empty(self, partitions: Collection[str]) -> None:
        def truncate_partition(value: str) -> None:
            empty_df = create_empty_df(self.spark, self.schema).drop(self.layout.column)
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{self._folder(value)}"
            )

        run_concurrently(
            self.spark,
            {value: partial(truncate_partition, value) for value in partitions},
        )

    def _folder(self, value: str) -> str:
        return f"{self.layout.column}={value}"
