"""In-place overwrite of a date range in a catalog table owned by another application.

Formats that support overwrite by predicate, such as Delta and Iceberg, do this in a single commit.
For plain file-based tables, the retained and new rows are staged in a journal next to the table
and then overwrite the affected partitions, or the whole table if it is unpartitioned. Concurrent
readers may see incomplete partitions during that overwrite.

In both cases the table keeps its name, location, format, schema, partitioning and bucketing, and
no ownership marker is set.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField, StructType

from tillbook.functions.calendar import ALL_DATES, DateRange
from tillbook.schemas import DATE, SchemaError, make_struct
from tillbook.scratch import staged
from tillbook.session import clone_session
from tillbook.sinks.catalog import describe_table, sql_literal, get_table_format
from tillbook.sinks.journal import Journal
from tillbook.sinks.tables import ForeignTableError
from tillbook.sources.evolving import (
    DeclaredSchema,
    converted,
    get_formula_inputs,
    quoted,
)
from tillbook.sources.parquet import MissingTableError

log = logging.getLogger(__name__)

FILE_FORMATS = ("avro", "csv", "hive", "json", "orc", "parquet")

_DYNAMIC_OVERWRITE_CONF = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "hive.exec.dynamic.partition.mode": "nonstrict",
}


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the table while rows were being staged. No changes were applied."""


@dataclass(frozen=True)
class ReplaceResult:
    """Row counts of a date range before and after an overwrite."""

    removed: int
    written: int


@dataclass(frozen=True)
class _TableFingerprint:
    """Point-in-time row count and file list of part of a table. Any write changes at least one."""

    rows: int
    # No larger than the file listing Spark already holds on the driver to read these rows.
    files: list[str]

    @classmethod
    def of(cls, df: DataFrame) -> _TableFingerprint:
        files_df = df.select(F.input_file_name().alias("file"))
        return cls(
            *files_df.agg(F.count("*"), F.sort_array(F.collect_set("file"))).first()
        )


def replace_date_range(
    name: str, dates: DateRange, rows: DataFrame, *, in_place: bool = False
) -> ReplaceResult:
    """Overwrite a closed date range of the catalog table ``name`` with ``rows``.

    ``rows`` must have all the table's columns, in any order. The write requires ``in_place``.
    """
    if not (dates.first and dates.last):
        raise ValueError("The range to replace needs a first and a last date.")
    return ForeignTable(rows.sparkSession, name, in_place=in_place).exchange(
        rows, dates
    )


class ForeignTable:
    """An externally owned catalog table with a ``date`` column, writable only with ``in_place``.

    If ``declared`` is given, reads and writes use that schema regardless of the table's physical
    column names and types. Undeclared columns are populated by the SQL expressions in ``computed``
    or left null; an expression is required for any from which a declared column is derived. Every
    change can be retried, including after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        declared: DeclaredSchema | None = None,
        *,
        in_place: bool = False,
        computed: Mapping[str, str] | None = None,
    ) -> None:
        if not spark.catalog.tableExists(name):
            raise MissingTableError(f"There is no table {name} in the catalog.")
        self.spark = spark
        self.name = name
        self._stored_schema = spark.table(name).schema
        self._declared = declared or DeclaredSchema(self._stored_schema)
        self._in_place = in_place
        self._computed = computed or {}
        self.schema = self._declared.schema
        self._day = self._stored_as(make_struct(date=DATE))["date"]
        self._format = get_table_format(spark, name)
        self._files = (
            _PartitionRewriter(spark, name, self._day)
            if self._format in FILE_FORMATS
            else None
        )

    def read(self) -> DataFrame:
        return self.read_range(ALL_DATES)

    def read_range(self, dates: DateRange) -> DataFrame:
        return self._declared.conform(
            _refresh_and_read_table(self.spark, self.name), self.name, dates
        )

    def as_read_back(self, rows: DataFrame) -> DataFrame:
        """Simulate a write/read round trip, with defaults for columns the table cannot store."""
        return self._declared.conform(self._as_stored(rows), self.name)

    def prepare(self) -> set[str]:
        """Check that the table is writable and recover any interrupted write.

        Returns the dates of the recovered write if it listed them explicitly.
        """
        if not self._format:
            raise ForeignTableError(f"{self.name} is a view, which cannot be written.")
        if not self._in_place:
            raise ForeignTableError(
                f"{self.name} belongs to another program. Pass in_place to change it all the same."
            )
        recovered_ranges = self._files.recover() if self._files else []
        return {
            day.isoformat() for dates in recovered_ranges for day in dates.only or ()
        }

    def append(self, rows: DataFrame) -> int:
        self.prepare()
        with staged(self.spark, self._as_stored(rows)) as new_df:
            new_df.write.insertInto(self.name)
            return new_df.count()

    def replace_range(self, rows: DataFrame, dates: DateRange) -> int:
        return self.exchange(rows, dates).written

    def revise_range(
        self, dates: DateRange, change: Callable[[DataFrame], DataFrame]
    ) -> ReplaceResult:
        """Apply ``change`` to the rows in ``dates`` and overwrite them with the result.

        Only the rows passed to ``change`` are replaced. A concurrent write to those dates aborts
        the update, and rows that the owner adds to them after an interruption are preserved.
        """
        self.prepare()
        undeclared_columns = self._declared.adaptation(
            self._stored_schema, self.name
        ).dropped
        if lost_columns := [
            name for name in undeclared_columns if name not in self._computed
        ]:
            raise SchemaError(
                f"Revising {self.name} would lose what {', '.join(lost_columns)} holds"
            )
        fingerprint = _TableFingerprint.of(self._stored_within(dates))
        return self._overwrite(
            self._as_stored(change(self.read_range(dates))), dates, fingerprint
        )

    def exchange(self, rows: DataFrame, dates: DateRange) -> ReplaceResult:
        """Overwrite a date range with ``rows``, clearing any dates that have no new rows.

        Input rows outside the range are ignored. Existing rows outside it or with a null date are
        preserved. Use ``revise_range`` if the new rows are derived from the existing ones.
        """
        self.prepare()
        return self._overwrite(self._as_stored(rows), dates)

    def replace_slices(self, rows: DataFrame, keys_df: DataFrame) -> ReplaceResult:
        """Overwrite the slices matching ``keys_df``, such as one sales point's day, with ``rows``.

        A slice key is ``date`` plus any other columns, matched with null-safe equality. Keys are
        joined rather than inlined in a predicate, so their number is unlimited. Outside the slices,
        input rows are ignored and existing rows are preserved, including undeclared columns. Only
        the slices' dates are rewritten, and the returned counts cover all rows on those dates.
        """
        self.prepare()
        dates = DateRange.found_in(keys_df)
        fingerprint = _TableFingerprint.of(self._stored_within(dates))
        key_columns = (
            expr.alias(name) for name, expr in self._stored_as(keys_df.schema).items()
        )
        slices_df = keys_df.select(F.struct(*keys_df.columns).alias("slice"))
        join_condition = F.struct(*key_columns) == slices_df["slice"]
        retained_df = self._stored_within(dates).join(
            slices_df, join_condition, "left_anti"
        )
        new_df = self._as_stored(rows).join(slices_df, join_condition, "left_semi")
        return self._overwrite(retained_df.union(new_df), dates, fingerprint)

    def _stored_within(self, dates: DateRange) -> DataFrame:
        return _refresh_and_read_table(self.spark, self.name).filter(
            _is_in_date_range(self._day, dates)
        )

    def _stored_as(self, schema: StructType) -> dict[str, Column]:
        """Map the declared columns in ``schema`` to expressions over the physical columns."""
        table_df = self.spark.table(self.name)
        return replace(self._declared, schema=schema).columns(table_df, self.name)

    def _overwrite(
        self,
        conformed_df: DataFrame,
        dates: DateRange,
        seen: _TableFingerprint | None = None,
    ) -> ReplaceResult:
        """Overwrite a date range. If ``seen`` is given, the range must still match it."""
        in_range = _is_in_date_range(self._day, dates)
        with staged(self.spark, conformed_df.filter(in_range)) as new_df:
            current_fingerprint = _TableFingerprint.of(self._stored_within(dates))
            if seen not in (None, current_fingerprint):
                raise ConcurrentWriteError(
                    f"{self.name} is being written. Run the job again."
                )
            counts = ReplaceResult(current_fingerprint.rows, new_df.count())
            if not self._files:
                new_df.writeTo(self.name).overwrite(in_range)
            elif counts.removed:
                self._files.replace(new_df, dates, seen)
            elif counts.written:
                # A date's initial load needs no rewrite. A rerun cleans up any partial write.
                new_df.write.insertInto(self.name)
        log.info(
            "%s: removed %d rows and wrote %d",
            self.name,
            counts.removed,
            counts.written,
        )
        return counts

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        """Convert ``rows`` to the physical schema. A value that does not fit fails the job."""
        stored_fields = self._declared.match(self._stored_schema, self.name)
        input_df = self._declared.conform(rows, f"What is to be written to {self.name}")
        declared_names = {column.name: name for name, column in stored_fields.items()}
        formulas = self._declared.adaptation(
            self._stored_schema, self.name
        ).derived.values()

        def build_column(column: StructField) -> Column:
            if column.name in declared_names:
                return converted(
                    input_df.schema[declared_names[column.name]],
                    column.dataType,
                    self.name,
                )
            if column.name in self._computed:
                return F.expr(self._computed[column.name]).cast(column.dataType)
            if column.name.lower() in get_formula_inputs(*formulas):
                raise SchemaError(
                    f"{self.name} is read through {column.name}; give its formula"
                )
            if self._files and column.name in self._files.partition_columns:
                raise SchemaError(
                    f"{self.name} is partitioned by {column.name}; give its formula"
                )
            return F.lit(None).cast(column.dataType)

        columns = (
            _enforce_varchar_length(build_column(c), c).alias(c.name)
            for c in self._stored_schema
        )
        return input_df.select(*columns)


def _refresh_and_read_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table. Spark would otherwise reuse its cached file listing."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _is_in_date_range(day: Column, dates: DateRange) -> Column:
    return day.isNotNull() & dates.covers(day)


def _enforce_varchar_length(value: Column, column: StructField) -> Column:
    """Validate VARCHAR length early. Spark checks mid-overwrite, too late to abort safely."""
    declared_type = column.metadata.get("__CHAR_VARCHAR_TYPE_STRING", "")
    if not (length_match := re.fullmatch(r"\w+\((\d+)\)", declared_type)):
        return value
    error = F.raise_error(f"{column.name} holds a value that is no {declared_type}")
    return F.when(F.length(F.rtrim(value)) > int(length_match[1]), error).otherwise(
        value
    )


class _PartitionRewriter:
    """Rewrites a file-based table's partitions that have existing or new rows in a date range."""

    def __init__(self, spark: SparkSession, name: str, day: Column) -> None:
        metadata = describe_table(spark, name)
        name_parts = (
            metadata["catalog_name"],
            *metadata["namespace"],
            metadata["table_name"],
        )
        options = {
            k.lower(): v.lower()
            for k, v in metadata.get("storage_properties", {}).items()
        }
        self._spark = spark
        self._day = day
        self._name = ".".join(map(quoted, name_parts))
        self.partition_columns = metadata.get("partition_columns", [])
        # The table option overrides the session config, and static mode overwrites the whole table.
        is_static = options.get("partitionoverwritemode") == "static"
        self._keys = [] if is_static else list(map(quoted, self.partition_columns))
        self._arrange = _build_repartitioner(metadata)
        self._journal = Journal(spark, metadata["location"].rstrip("/"), self._publish)

    def replace(
        self,
        new_df: DataFrame,
        dates: DateRange,
        read_fingerprint: _TableFingerprint | None,
    ) -> None:
        table_df = _refresh_and_read_table(self._spark, self._name)
        in_range = _is_in_date_range(self._day, dates)
        # Safe to collect: bounded by the table's partitions, which Spark lists anyway.
        partitions_df = (
            table_df.filter(in_range)
            .union(new_df)
            .agg(F.collect_set(self._partition()))
        )
        scope = {"dates": dates.as_json(), "partitions": partitions_df.first()[0]}
        if read_fingerprint:
            scope["revised_files"] = read_fingerprint.files
        affected_df = table_df.filter(self._is_concerned(scope))
        partitions_fingerprint = _TableFingerprint.of(affected_df)

        def check_for_conflicts(_: DataFrame) -> dict:
            current_df = self._now_concerned(scope)
            if (
                _TableFingerprint.of(current_df) != partitions_fingerprint
                or read_fingerprint
                and _TableFingerprint.of(current_df.filter(in_range))
                != read_fingerprint
            ):
                raise ConcurrentWriteError(
                    f"{self._name} is being written. Run the job again."
                )
            return scope

        self._journal.commit(
            affected_df.filter(~in_range).union(new_df), check_for_conflicts
        )

    def recover(self) -> list[DateRange]:
        """Complete an interrupted rewrite, preserving rows since added outside its date range.

        ``revise_range`` replaces only the files it read, so later rows in its range are kept too.
        """

        def find_added_rows(staged_df: DataFrame, scope: dict) -> DataFrame:
            is_replaced = _is_in_date_range(
                self._day, DateRange.from_json(scope["dates"])
            )
            if "revised_files" in scope:
                is_replaced &= F.input_file_name().isin(scope["revised_files"])
            # Spark cannot compare maps, so convert them to entry arrays for the set operations.
            map_columns = [
                c.name for c in staged_df.schema if isinstance(c.dataType, MapType)
            ]
            entry_arrays = {name: F.map_entries(quoted(name)) for name in map_columns}
            current_df = self._now_concerned(scope).withColumns(entry_arrays)
            journal_df = staged_df.withColumns(entry_arrays)
            retained_df = current_df.filter(~is_replaced).union(
                current_df.filter(is_replaced).intersectAll(journal_df)
            )
            added_df = retained_df.exceptAll(journal_df)
            return added_df.withColumns(
                {name: F.map_from_entries(quoted(name)) for name in map_columns}
            )

        return [
            DateRange.from_json(scope["dates"])
            for scope in self._journal.recover(find_added_rows)
        ]

    def _partition(self) -> Column:
        """Return a row's partition values as strings. Spark partitions empty strings as null."""
        values = (F.nullif(F.col(key).cast("string"), F.lit("")) for key in self._keys)
        return F.array(*values).cast("array<string>")

    def _is_concerned(self, scope: dict) -> Column:
        partitions = [
            F.lit(values).cast("array<string>") for values in scope["partitions"]
        ]
        return self._partition().isin(partitions)

    def _now_concerned(self, scope: dict) -> DataFrame:
        return _refresh_and_read_table(self._spark, self._name).filter(
            self._is_concerned(scope)
        )

    def _publish(self, rows: DataFrame, scope: dict) -> None:
        # Clone the shared session so that dynamic overwrite mode does not affect other steps.
        session = clone_session(self._spark, _DYNAMIC_OVERWRITE_CONF)
        observation = Observation()
        staging_path = unquote(rows.inputFiles()[0]).rpartition("/")[0]
        repartitioned_df = self._arrange(
            session.read.schema(rows.schema).parquet(staging_path)
        )
        observed_df = repartitioned_df.observe(
            observation, F.collect_set(self._partition()).alias("partitions")
        )
        observed_df.write.insertInto(self._name, overwrite=True)
        written_partitions = set(map(tuple, observation.get["partitions"]))
        empty_query = f"SELECT {', '.join(['NULL'] * (len(rows.columns) - len(self._keys)))} LIMIT 0"
        for values in scope["partitions"]:
            if values and tuple(values) not in written_partitions:
                spec = ", ".join(
                    f"{k} = {sql_literal(v)}" for k, v in zip(self._keys, values)
                )
                session.sql(
                    f"INSERT OVERWRITE {self._name} PARTITION ({spec}) {empty_query}"
                )
        self._spark.catalog.refreshTable(self._name)


def _build_repartitioner(metadata: dict) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that colocates rows by output file, so no task writes every partition."""
    if "bucket_columns" in metadata:
        keys = list(map(quoted, metadata["bucket_columns"]))
        return lambda rows: rows.repartition(metadata["num_buckets"], *keys)
    keys = [F.col(quoted(name)) for name in metadata.get("partition_columns", [])]
    return lambda rows: rows.hint("rebalance", *keys) if keys else rows
