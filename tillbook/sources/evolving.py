"""Read tables whose schema has evolved over time, conforming them to one declared schema.

Spark's schema merging fails on type changes such as string to date. When it does succeed, a missing
boolean column is read as null, and filtering on that column silently drops the rows. Files are
therefore grouped by their actual schema, and each group is read and conformed separately.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from tillbook import files
from tillbook.functions.calendar import ALL_DATES, DateRange
from tillbook.schemas import STRING, SchemaError
from tillbook.session import run_concurrently
from tillbook.sources.parquet import (
    MissingTableError,
    limit_listing_parallelism,
    create_empty_df,
)

log = logging.getLogger(__name__)

TABLE_PREFIX = "table:"

# Spark includes the write job ID in each file name, and all files from one job share a schema.
_WRITE_JOB_ID_PATTERN = re.compile(r"/part-\d+-([0-9a-f-]{36})[^/]*\Z")
_PARTITION_PATH_PATTERN = re.compile(r"((?:/[^/=]+=[^/]*)*)/[^/]*\Z")
_DATE_PARTITION_PATTERN = re.compile(r"date=(\d{4}-\d\d-\d\d)")
_FORMULA_INPUT_PATTERN = re.compile(r"\{([^\W\d][^{}]*)\}")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def converted(source_field: StructField, target_type: DataType, source: str) -> Column:
    """Cast a column to ``target_type``. Invalid values fail the job instead of becoming null."""
    return _cast_or_raise(
        F.col(quoted(source_field.name)),
        source_field.dataType,
        target_type,
        f"{source}: {source_field.name}",
    )


def _cast_or_raise(
    value: Column, source_type: DataType, target_type: DataType, label: str
) -> Column:
    if source_type.simpleString() == target_type.simpleString():
        return value
    result = value.try_cast(target_type)
    is_invalid = value.isNotNull() & result.isNull()
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        is_invalid |= result != value
    error_prefix = F.lit(
        f"{label} holds a value that is no {target_type.simpleString()}: "
    )
    return F.when(
        is_invalid, F.raise_error(F.concat(error_prefix, value.cast("string")))
    ).otherwise(result)


def get_formula_inputs(*formulas: str) -> set[str]:
    """Return the lowercase names of the source columns referenced by ``formulas``."""
    return {
        name.lower()
        for formula in formulas
        for name in _FORMULA_INPUT_PATTERN.findall(formula)
    }


def _derive_column(
    df: DataFrame, formula: str, target_type: DataType, source: str
) -> Column:
    value = F.expr(_FORMULA_INPUT_PATTERN.sub(lambda name: quoted(name[1]), formula))
    return _cast_or_raise(
        value, df.select(value).schema[0].dataType, target_type, f"{source}: {formula}"
    )


@dataclass(frozen=True)
class SchemaMapping:
    """How a catalog table, or a group of files sharing a schema, maps to the declared schema."""

    source: str
    # Keyed by declared column: defaults of missing columns, source names of renamed columns,
    # source types of cast columns, and formulas of derived columns.
    defaulted: dict[str, object]
    renamed: dict[str, str]
    converted: dict[str, str]
    derived: dict[str, str]
    dropped: list[str]

    def __bool__(self) -> bool:
        return any(
            (self.defaulted, self.renamed, self.converted, self.derived, self.dropped)
        )


@dataclass(frozen=True)
class DeclaredSchema:
    """A table's target schema, with fallbacks for columns missing from a source.

    A missing column falls back to one of its former names, then to the first formula whose inputs
    are all present, then to its default. A formula is a SQL expression that references source
    columns in braces, such as ``{kopecks} / 100``.
    """

    schema: StructType
    defaults: Mapping[str, bool | float | str] = field(default_factory=dict)
    former_names: Mapping[str, Sequence[str]] = field(default_factory=dict)
    formulas: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def with_formula(self, name: str, formula: str) -> DeclaredSchema:
        """Return a copy with an added formula. A bare column reference adds a former name instead."""
        if name not in self.schema.names:
            raise ValueError(f"There is no column called {name}")
        column_ref = _FORMULA_INPUT_PATTERN.fullmatch(formula.strip())
        attr_name, fallback = (
            ("former_names", column_ref[1]) if column_ref else ("formulas", formula)
        )
        fallbacks = getattr(self, attr_name)
        return replace(
            self,
            **{attr_name: {**fallbacks, name: (*fallbacks.get(name, ()), fallback)}},
        )

    def match(self, source_schema: StructType, source: str) -> dict[str, StructField]:
        """Map declared columns to source fields case-insensitively, preferring current names."""
        source_fields = {column.name.lower(): column for column in source_schema}
        matches = {
            name: source_fields[alias.lower()]
            for name in self.schema.names
            for alias in reversed((name, *self.former_names.get(name, ())))
            if alias.lower() in source_fields
        }
        available = {
            *matches,
            *self._formulas_for(source_schema, matches),
            *self.defaults,
        }
        if missing := [name for name in self.schema.names if name not in available]:
            raise SchemaError(
                f"{source} lacks {', '.join(missing)}, for which there is no default"
            )
        return matches

    def _formulas_for(
        self, source_schema: StructType, matches: Collection[str]
    ) -> dict[str, str]:
        source_names = {name.lower() for name in source_schema.names}
        return {
            name: formula
            for name in self.schema.names
            for formula in reversed(self.formulas.get(name, ()))
            if name not in matches and get_formula_inputs(formula) <= source_names
        }

    def adaptation(self, source_schema: StructType, source: str) -> SchemaMapping:
        matches = self.match(source_schema, source)
        source_types = {
            name: column.dataType.simpleString() for name, column in matches.items()
        }
        target_types = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        derived = self._formulas_for(source_schema, matches)
        used_names = get_formula_inputs(*derived.values()) | {
            column.name.lower() for column in matches.values()
        }
        return SchemaMapping(
            source,
            {
                name: self.defaults[name]
                for name in target_types
                if name not in {*matches, *derived}
            },
            {
                name: column.name
                for name, column in matches.items()
                if column.name != name
            },
            {
                name: dtype
                for name, dtype in source_types.items()
                if dtype != target_types[name]
            },
            derived,
            [name for name in source_schema.names if name.lower() not in used_names],
        )

    def columns(self, df: DataFrame, source: str) -> dict[str, Column]:
        """Build an expression for each declared column from the columns of ``df``."""
        matches = self.match(df.schema, source)
        formulas = self._formulas_for(df.schema, matches)

        def resolve_column(target: StructField) -> Column:
            if target.name in matches:
                return converted(matches[target.name], target.dataType, source)
            if target.name in formulas:
                return _derive_column(
                    df, formulas[target.name], target.dataType, source
                )
            return F.lit(self.defaults[target.name]).cast(target.dataType)

        return {target.name: resolve_column(target) for target in self.schema}

    def conform(
        self, df: DataFrame, source: str, dates: DateRange = ALL_DATES
    ) -> DataFrame:
        """Conform ``df`` to the declared schema and filter to ``dates``. Existing nulls stay null."""
        date_field = self.match(df.schema, source).get("date")
        try:
            columns = [
                value.alias(name) for name, value in self.columns(df, source).items()
            ]
            if dates != ALL_DATES and date_field and date_field.dataType == STRING:
                df = _push_down_string_date_filter(df, date_field.name, dates)
            conformed_df = df.select(*columns)
        except (AnalysisException, SparkRuntimeException) as error:
            raise SchemaError(f"{source}: {error.getMessage()}") from error
        return (
            conformed_df if dates == ALL_DATES else conformed_df.filter(dates.covers())
        )

    def schema_with_defaults(self) -> StructType:
        """Return a schema whose metadata makes Spark's reader fill missing columns with defaults.

        Intended for streams, whose files are not known in advance.
        """
        defaults = {
            name: {"EXISTS_DEFAULT": repr(value)}
            for name, value in self.defaults.items()
        }
        return StructType(
            [
                StructField(c.name, c.dataType, True, defaults.get(c.name))
                for c in self.schema
            ]
        )


def _push_down_string_date_filter(
    df: DataFrame, name: str, dates: DateRange
) -> DataFrame:
    """Filter on the raw date string, since a predicate on the cast date cannot be pushed down.

    Only valid for ``yyyy-MM-dd``, so this raises if the first non-null date has another format.
    """
    date_str = F.col(quoted(name))
    iso_check = F.assert_true(
        date_str.rlike(r"\A\d{4}-\d\d-\d\d"), f"{name} is not written yyyy-MM-dd"
    )
    df.filter(date_str.isNotNull()).select(iso_check).first()
    return df.filter(
        date_str.between(str(dates.first or date.min), f"{dates.last or date.max}~")
    )


def to_stream_glob(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob, since file streams only accept directories or globs."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/{{{name}}}" if files.is_file(spark, path) else path


@dataclass(frozen=True)
class FileArrivalStream:
    """A stream of new file ``paths``, with a ``rows_of`` callback that reads a batch of them.

    A regular file stream fixes its schema at startup, so it fails on files with different types and
    reads renamed columns as null. Streaming paths lets each file's schema be inspected on arrival.
    """

    paths: DataFrame
    columns: list[str]
    rows_of: Callable[[DataFrame], DataFrame]

    def filter(self, condition: Column) -> FileArrivalStream:
        return replace(
            self, rows_of=lambda batch_df: self.rows_of(batch_df).filter(condition)
        )


class EvolvingTable:
    """A logical table over several ``sources``: Parquet files or directories, and ``table:<name>``.

    A directory may mix files with different schemas, at any depth, partitioned or not. How a file
    is read depends only on its schema, never on its age.
    """

    def __init__(
        self, spark: SparkSession, declared: DeclaredSchema, sources: Sequence[str]
    ) -> None:
        self.spark = spark
        self.declared = declared
        self.sources = list(sources)

    def exists(self) -> bool:
        return all(map(self._exists, self.sources))

    def read(self, dates: DateRange = ALL_DATES) -> DataFrame:
        """Read the rows within ``dates``. Raises ``SchemaError`` if a required column is missing."""
        return self._united(self._layouts(dates), dates)

    def parts(self, dates: DateRange = ALL_DATES) -> list[tuple[str, DataFrame]]:
        """Like ``read``, but return a (label, DataFrame) pair per catalog table or file layout."""
        layouts = self._layouts(dates)
        return [
            (source, self.declared.conform(df, source, dates)) for source, df in layouts
        ]

    def refresh(self) -> None:
        """Invalidate Spark's cached file listings for the catalog tables."""
        for source in self.sources:
            if source.startswith(TABLE_PREFIX) and self._exists(source):
                self.spark.catalog.refreshTable(source.removeprefix(TABLE_PREFIX))

    def is_all_files(self) -> bool:
        return not any(source.startswith(TABLE_PREFIX) for source in self.sources)

    def arrivals(self, batch_bytes: int) -> FileArrivalStream:
        """Stream existing and newly arriving files. All sources must be files or directories.

        A file missing a required column fails the stream before its batch has written anything.
        """

        def read_batch(batch_df: DataFrame) -> DataFrame:
            # Safe to collect: one path per file, which the stream has already listed on the driver.
            groups = self._by_layout(sorted(path for (path,) in batch_df.collect()))
            return self._united(
                [self._layout(*key, paths, paths) for key, paths in groups.items()]
            )

        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(
            maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True
        )
        # Files are not opened unless the content column is selected.
        streams = [
            reader.load(to_stream_glob(self.spark, source)).select("path")
            for source in self.sources
        ]
        return FileArrivalStream(
            reduce(DataFrame.union, streams), self.declared.schema.names, read_batch
        )

    def adaptations(self, dates: DateRange = ALL_DATES) -> list[SchemaMapping]:
        """Return a mapping for each layout, describing how it differs from the declared schema."""
        layouts = self._layouts(dates)
        return [self.declared.adaptation(df.schema, source) for source, df in layouts]

    def _exists(self, source: str) -> bool:
        if source.startswith(TABLE_PREFIX):
            return self.spark.catalog.tableExists(source.removeprefix(TABLE_PREFIX))
        return files.exists(self.spark, source)

    def _united(
        self, layouts: list[tuple[str, DataFrame]], dates: DateRange = ALL_DATES
    ) -> DataFrame:
        conformed_dfs = []
        for source, df in layouts:
            if mapping := self.declared.adaptation(df.schema, source):
                log.info("Reading with %s", mapping)
            conformed_dfs.append(self.declared.conform(df, source, dates))
        return reduce(
            DataFrame.union,
            conformed_dfs or [create_empty_df(self.spark, self.declared.schema)],
        )

    def _layouts(self, dates: DateRange) -> list[tuple[str, DataFrame]]:
        """Return the raw DataFrame of each layout, labelled with its source location."""
        layouts = []
        for source in self.sources:
            if not self._exists(source):
                raise MissingTableError(
                    f"There is no {source}. Run the job that writes it first."
                )
            if source.startswith(TABLE_PREFIX):
                layouts.append(
                    (source, self.spark.table(source.removeprefix(TABLE_PREFIX)))
                )
            else:
                with limit_listing_parallelism(self.spark):
                    layouts += self._file_layouts(
                        files.qualify_path(self.spark, source), dates
                    )
        return layouts

    def _file_layouts(
        self, path: str, dates: DateRange
    ) -> Iterator[tuple[str, DataFrame]]:
        roots = self._roots(path, dates)
        groups = self._by_layout(self._files_in(roots))
        for (schema, base_path), file_paths in groups.items():
            # Spark lists a directory much faster than it looks up each of its files.
            can_read_roots = len(groups) == 1 and path.startswith(base_path)
            yield self._layout(
                schema, base_path, file_paths, roots if can_read_roots else file_paths
            )

    def _layout(
        self,
        schema: tuple,
        base_path: str,
        file_paths: list[str],
        read_paths: list[str],
    ) -> tuple[str, DataFrame]:
        """Return a label and DataFrame for one layout. ``read_paths`` must contain only its files."""
        reader = self.spark.read.schema(StructType(list(schema)))
        reader = reader.options(
            **{"basePath": base_path} if base_path else {"recursiveFileLookup": True}
        )
        label_suffix = (
            f" and {len(file_paths) - 1} more files" if len(file_paths) > 1 else ""
        )
        return file_paths[0] + label_suffix, reader.parquet(
            *map(files.literal_pattern, read_paths)
        )

    def _roots(self, path: str, dates: DateRange) -> list[str]:
        """Return the root paths to list, pruning any daily partitions outside ``dates``."""
        names = (
            files.list_names(self.spark, path, "[^_.]*") if dates != ALL_DATES else []
        )
        days = {
            name: match[1]
            for name in names
            if (match := _DATE_PARTITION_PATTERN.fullmatch(name))
        }
        pruned = {
            name for name, day in days.items() if date.fromisoformat(day) not in dates
        }
        return (
            [f"{path}/{name}" for name in names if name not in pruned]
            if pruned
            else [path]
        )

    def _files_in(self, roots: list[str]) -> list[str]:
        reader = self.spark.read.schema(self.declared.schema).option(
            "recursiveFileLookup", True
        )
        uris = (
            reader.parquet(*map(files.literal_pattern, roots)).inputFiles()
            if roots
            else []
        )
        return sorted(unquote(uri).replace(":///", ":/", 1) for uri in uris)

    def _by_layout(self, paths: list[str]) -> dict[tuple[tuple, str], list[str]]:
        """Group files by layout: their schema and, if partitioned, their base path."""
        job_ids = {
            path: match[1] if (match := _WRITE_JOB_ID_PATTERN.search(path)) else path
            for path in paths
        }
        footer_readers = {
            job_id: partial(files.parquet_schema, self.spark, path)
            for path, job_id in job_ids.items()
        }
        schemas = run_concurrently(self.spark, footer_readers)

        target_types = {column.name: column.dataType for column in self.declared.schema}
        groups = defaultdict(list)
        for path, match in job_ids.items():
            partition_dirs = _PARTITION_PATH_PATTERN.search(path)
            partition_cols = re.findall(r"/([^/=]+)=", partition_dirs[1])
            data_fields = [
                column for column in schemas[match] if column.name not in partition_cols
            ]
            columns = (
                *data_fields,
                *(
                    StructField(name, target_types.get(name, STRING))
                    for name in partition_cols
                ),
            )
            groups[
                columns, path[: partition_dirs.start()] if partition_cols else ""
            ].append(path)
        return groups
