"""Named tables stored in a directory or in a Spark catalog database."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.calendar import ALL_DATES, DAY, MONTH, DateRange, latest_date
from tillbook.schemas import (
    LINE_DEFAULTS,
    LINE_COLUMN_ALIASES,
    TABLE_SCHEMAS,
    TRANSACTIONS,
    SchemaError,
)
from tillbook.scratch import new_scratch_path
from tillbook.session import run_concurrently
from tillbook.sinks.capture import ChangeCapture
from tillbook.sinks.catalog import CatalogTable, sql_literal
from tillbook.sinks.feed import ChangeFeed, TrackedTable
from tillbook.sinks.foreign import ForeignTable
from tillbook.sinks.tables import (
    DatedTable,
    ForeignTableError,
    PartitionLayout,
    PartitionedTable,
)
from tillbook.sources.evolving import (
    TABLE_PREFIX,
    FileArrivalStream,
    DeclaredSchema,
    EvolvingTable,
    to_stream_glob,
)
from tillbook.sources.parquet import (
    DEFAULT_BATCH_BYTES,
    MissingTableError,
    create_empty_df,
    read_parquet,
)

CATALOG_PREFIX = "catalog:"
LINES_TABLE = "pos_transactions"


class RewritableTableError(ValueError):
    """Raised when streaming a table whose files jobs rewrite, which would double-count rows."""


def _snapshot_name() -> Column:
    return F.concat_ws("_", "snapshot_year", "snapshot_month", "snapshot_half")


# Tables maintained by jobs. The daily table has few rows per day, so it is partitioned by month.
TABLE_LAYOUTS = {
    LINES_TABLE: PartitionLayout.by(DAY),
    "product_sales": PartitionLayout.by(DAY),
    "daily_sales": PartitionLayout.by(MONTH),
    "shift_snapshots": PartitionLayout("snapshot", _snapshot_name),
}

DECLARED_SCHEMAS = {
    name: DeclaredSchema(schema) for name, schema in TABLE_SCHEMAS.items()
} | {
    name: DeclaredSchema(TABLE_SCHEMAS[name], LINE_DEFAULTS, LINE_COLUMN_ALIASES)
    for name in (LINES_TABLE, "loaded_lines", "point_transactions")
}


class Warehouse:
    """Tables stored at ``<folder>/<name>.parquet``, each a Parquet file or directory.

    Passing ``catalog:<database>`` as ``folder`` returns a ``CatalogWarehouse``; passing a warehouse
    returns that same instance. For tables stored elsewhere or in multiple locations, ``sources``
    lists their paths and catalog names (as ``table:<name>``).

    Any layout can be read, and line tables may omit columns that have a default. To derive other
    missing columns, ``formulas`` maps ``<table>.<column>`` to expressions; see ``DeclaredSchema``.

    Jobs can modify tables created by a job or by ``import_tables``, which are partitioned according
    to ``TABLE_LAYOUTS``. With ``in_place`` they can also modify dated catalog tables owned by other
    applications; ``computed`` provides SQL expressions for columns that exist only in those tables.
    """

    def __new__(
        cls, spark: SparkSession, folder: str | Warehouse, **options: object
    ) -> Warehouse:
        if isinstance(folder, Warehouse):
            return folder
        return super().__new__(
            CatalogWarehouse if str(folder).startswith(CATALOG_PREFIX) else cls
        )

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Warehouse,
        *,
        sources: Mapping[str, Sequence[str]] | None = None,
        formulas: Mapping[str, Sequence[str]] | None = None,
        in_place: bool = False,
        computed: Mapping[str, str] | None = None,
    ) -> None:
        if folder is self:
            return
        configured_tables = {
            *(sources or ()),
            *(column.partition(".")[0] for column in formulas or ()),
        }
        if unknown_tables := configured_tables - set(TABLE_SCHEMAS):
            raise ValueError(
                f"There is no table called {', '.join(sorted(unknown_tables))}"
            )
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._sources = sources or {}
        self._in_place = in_place
        self._computed = computed
        self.declared = dict(DECLARED_SCHEMAS)
        for column, column_formulas in (formulas or {}).items():
            table_name, _, column_name = column.partition(".")
            for formula in column_formulas:
                self.declared[table_name] = self.declared[table_name].with_formula(
                    column_name, formula
                )

    @property
    def location(self) -> str:
        """The root directory of the tables' data files."""
        return self.folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def evolving(self, name: str) -> EvolvingTable:
        """Return an ``EvolvingTable`` over all of a table's sources, whose layouts may differ."""
        sources = self._sources.get(name) or [self._usual_source(name)]
        return EvolvingTable(self.spark, self.declared[name], sources)

    def has(self, name: str) -> bool:
        return self.evolving(name).exists()

    def read(self, name: str, dates: DateRange = ALL_DATES) -> DataFrame:
        """Read a table's rows within ``dates``. Raises ``MissingTableError`` if it is missing."""
        if table := self._own(name):
            can_prune = dates != ALL_DATES and table.layout.period
            return (
                table.read_range(dates)
                if can_prune
                else table.read().filter(dates.covers())
            )
        evolving_table = self.evolving(name)
        uses_default_path = evolving_table.sources == [self.path(name)]
        # Skip file inspection when there are no columns to fill in and no dates to prune.
        if (
            uses_default_path
            and dates == ALL_DATES
            and evolving_table.declared == DeclaredSchema(TABLE_SCHEMAS[name])
        ):
            return read_parquet(self.spark, self.path(name), TABLE_SCHEMAS[name])
        return evolving_table.read(dates)

    def read_or_empty(self, name: str) -> DataFrame:
        return (
            self.read(name)
            if self.has(name)
            else create_empty_df(self.spark, TABLE_SCHEMAS[name])
        )

    def read_as_found(self, name: str) -> DataFrame:
        """Read a table with its stored schema, without validating its columns."""
        source = self._only_source(name)
        if not self.has(name):
            raise MissingTableError(
                f"There is no {source}. Run the job that writes it first."
            )
        if source.startswith(TABLE_PREFIX):
            return self.spark.table(source.removeprefix(TABLE_PREFIX))
        return self.spark.read.parquet(source)

    def lines(self, dates: DateRange = ALL_DATES) -> DataFrame:
        """Read the transaction table, which has one row per item or modifier sold."""
        return self.read(LINES_TABLE, dates)

    def latest_date(self) -> date:
        """Return the latest transaction date, scanning only that day of a partitioned table."""
        uses_default_path = self.evolving(LINES_TABLE).sources == [
            self.path(LINES_TABLE)
        ]
        table = (
            self.own_table(LINES_TABLE) if uses_default_path else self._own(LINES_TABLE)
        )
        for day in sorted(
            table.partitions(DateRange(date.min)) if table else (), reverse=True
        ):
            if not table.read_partitions([day]).isEmpty():
                partition_date = date.fromisoformat(day)
                # An externally written directory may have later lines outside its partitions.
                return (
                    partition_date
                    if self._own(LINES_TABLE)
                    else latest_date(self.lines(DateRange(partition_date)))
                )
        return latest_date(self.lines())

    def stream(
        self, name: str, batch_bytes: int = DEFAULT_BATCH_BYTES, once: bool = False
    ) -> DataFrame:
        """Stream a table's existing and new files in size-limited micro-batches.

        After ``track_changes`` or ``capture_changes``, lines are read from their change feed and
        include a weight column. Any other table that jobs rewrite is rejected, unless ``once``
        indicates that the stream will process the available data and never be resumed.
        """
        if not once and self._is_tracked(name):
            return self.line_changes().stream(batch_bytes)
        if not once and self._is_rewritten(name):
            raise RewritableTableError(
                f"A refresh rewrites the files of {name} in {self.folder}, and a stream would count"
                " their rows again. Track the table's changes first, or follow a stream of orders."
            )
        source = self._only_source(name)
        declared_schema = self.declared[name]
        reader = self.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        if source.startswith(TABLE_PREFIX):
            return declared_schema.conform(
                reader.table(source.removeprefix(TABLE_PREFIX)), source
            )
        schema_may_differ = declared_schema.former_names or declared_schema.formulas
        if schema_may_differ and any(
            a.renamed or a.derived for a in self.evolving(name).adaptations()
        ):
            raise SchemaError(
                f"A stream cannot rename the columns of {source}. Import it first."
            )
        reader = reader.schema(declared_schema.schema_with_defaults())
        return reader.parquet(to_stream_glob(self.spark, source)).select(
            *declared_schema.schema.names
        )

    def arriving_lines(
        self, batch_bytes: int = DEFAULT_BATCH_BYTES
    ) -> DataFrame | FileArrivalStream:
        """Stream lines for a live table, via ``stream`` or from external files in any layout."""
        lines_table = self.evolving(LINES_TABLE)
        if (
            self._is_tracked(LINES_TABLE)
            or self._is_rewritten(LINES_TABLE)
            or not lines_table.is_all_files()
        ):
            return self.stream(LINES_TABLE, batch_bytes)
        return lines_table.arrivals(batch_bytes)

    def table(self, name: str) -> DatedTable:
        """Return a writable handle to one of the tables in ``TABLE_LAYOUTS``."""
        is_foreign = name in self._sources or self._in_place and not self._own(name)
        if is_foreign and TABLE_LAYOUTS[name].period and self.has(name):
            table = self.foreign_table(name, self.declared[name])
        else:
            table = self.own_table(name)
        return (
            TrackedTable(table, self.line_changes())
            if self._is_tracked(name)
            else table
        )

    def own_table(self, name: str) -> PartitionedTable:
        """Return a ``TABLE_LAYOUTS`` table at its default location; the first write creates it."""
        if name in self._sources:
            raise ForeignTableError(
                f"{name} lies elsewhere, and cannot be created or changed."
            )
        return self.side_table(name, TABLE_SCHEMAS[name], TABLE_LAYOUTS[name])

    def foreign_table(
        self, name: str, declared_schema: DeclaredSchema | None = None
    ) -> ForeignTable:
        """Return the externally owned catalog table that ``name`` maps to."""
        source = self._only_source(name)
        if not source.startswith(TABLE_PREFIX):
            raise ForeignTableError(
                f"{source} is no catalog table, so it cannot change in place."
            )
        options = {"in_place": self._in_place, "computed": self._computed}
        return ForeignTable(
            self.spark, source.removeprefix(TABLE_PREFIX), declared_schema, **options
        )

    def side_table(
        self, name: str, schema: StructType, layout: PartitionLayout
    ) -> PartitionedTable:
        """Return an auxiliary table owned by a single job, such as a quarantine table."""
        return PartitionedTable(self.spark, self.path(name), schema, layout)

    def line_changes(self) -> ChangeFeed:
        """Return the change feed of lines inserted and retracted since ``track_changes``."""
        return ChangeFeed(self.spark, f"{self.path(LINES_TABLE)}.changes", TRANSACTIONS)

    def track_changes(self, start_date: date = date.min) -> ChangeFeed:
        """Enable a change feed for future job writes to lines dated ``start_date`` or later."""
        if not self._is_tracked(LINES_TABLE):
            TrackedTable(self.table(LINES_TABLE), self.line_changes()).start(start_date)
        return self.line_changes()

    def capture_changes(self, start_date: date = date.min) -> DataFrame:
        """Publish other applications' changes to the lines on the change feed, and return them.

        The source is never modified, regardless of its location. If no feed exists, one is started
        from ``start_date``.
        """
        return ChangeCapture(self.evolving(LINES_TABLE), self.line_changes()).run(
            start_date
        )

    def import_tables(self, source: Warehouse, *names: str) -> dict[str, int]:
        """Copy the named tables found in ``source``, partitioned for writing; return row counts."""
        available_tables = [name for name in names if source.has(name)]
        if conflicting_tables := [name for name in available_tables if self.has(name)]:
            raise FileExistsError(
                f"{self.folder} already has {', '.join(conflicting_tables)}"
            )

        def copy_table(name: str) -> int:
            if name in TABLE_LAYOUTS:
                table = self.table(name)
                append = (
                    table.append_copy
                    if isinstance(table, PartitionedTable)
                    else table.append
                )
                return append(source.read(name))
            self._create(name, source.read_as_found(name))
            return self.read(name).count()

        return run_concurrently(
            self.spark, {name: partial(copy_table, name) for name in available_tables}
        )

    def working_copy(self, *names: str) -> Warehouse:
        """Copy the named tables into a scratch warehouse for trial runs of a job."""
        scratch_warehouse = Warehouse(
            self.spark, new_scratch_path(self.spark, "warehouse")
        )
        scratch_warehouse.import_tables(self, *names)
        return scratch_warehouse

    def _usual_source(self, name: str) -> str:
        return self.path(name)

    def _only_source(self, name: str) -> str:
        source, *extra_sources = self.evolving(name).sources
        if extra_sources:
            raise ForeignTableError(
                f"{name} has several sources. Import it into one table first."
            )
        return source

    def _own(self, name: str) -> PartitionedTable | None:
        """Return the table if this library created it, otherwise ``None``."""
        table = (
            self.own_table(name)
            if name in TABLE_LAYOUTS and name not in self._sources
            else None
        )
        return table if table and table.was_created_here() else None

    def _is_rewritten(self, name: str) -> bool:
        return name in TABLE_LAYOUTS and bool(self._in_place or self._own(name))

    def _is_tracked(self, name: str) -> bool:
        return name == LINES_TABLE and self.line_changes().has_started()

    def _create(self, name: str, df: DataFrame) -> None:
        df.write.parquet(self.path(name))


class CatalogWarehouse(Warehouse):
    """The tables and views of one catalog database, in any format. Jobs create missing tables."""

    @property
    def database(self) -> str:
        return self.folder.removeprefix(CATALOG_PREFIX)

    def full_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    @cached_property
    def location(self) -> str:
        return self.spark.catalog.getDatabase(self.database).locationUri

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def side_table(
        self, name: str, schema: StructType, layout: PartitionLayout
    ) -> PartitionedTable:
        return CatalogTable(
            self.spark, self.full_name(name), self.path(name), schema, layout
        )

    def _usual_source(self, name: str) -> str:
        return TABLE_PREFIX + self.full_name(name)

    def _create(self, name: str, df: DataFrame) -> None:
        df.write.saveAsTable(self.full_name(name), "parquet")


@contextmanager
def scratch_catalog(
    spark: SparkSession, **options: object
) -> Iterator[CatalogWarehouse]:
    """Yield a warehouse backed by a temporary database in scratch storage, dropped on exit."""
    database = f"tillbook_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {sql_literal(new_scratch_path(spark, 'database'))}"
    )
    try:
        yield Warehouse(spark, CATALOG_PREFIX + database, **options)
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
