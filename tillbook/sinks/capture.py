"""Change data capture (CDC): detect external changes to a table and publish them to its feed.

The feed's entries sum to the table state that consumers have seen, so no snapshot is needed for
comparison. Checksums are compared before rows: each table and feed file gets a per-date sum of row
hashes, negated for the feed. Where table and feed match, the checksums cancel out regardless of
file layout or row order. Only the remaining dates are diffed row by row.

Checksums are persisted, so a run lists all files but reads only those written since the last run.
A date that was only reloaded or compacted costs one scan and no shuffle.
"""

from __future__ import annotations

import logging
import zlib
from dataclasses import replace
from datetime import date
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import files
from tillbook.functions.calendar import MONTH, DateRange
from tillbook.schemas import DATE, LONG, STRING, make_struct
from tillbook.scratch import staged
from tillbook.sinks.catalog import get_table_format
from tillbook.sinks.feed import WEIGHT_COLUMN, ChangeFeed, difference
from tillbook.sinks.tables import PartitionLayout, PartitionedTable
from tillbook.sources.evolving import TABLE_PREFIX, EvolvingTable
from tillbook.sources.parquet import create_empty_df

log = logging.getLogger(__name__)

# In these formats a row changes only if its file does, unlike with deletion vectors or views.
_FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet")
# Split each hash into three parts so that sums over 2**41 rows do not overflow a long.
_CHECKSUM_PART_BITS = 22
_CHECKSUM_COLUMNS = ["rows", "low", "middle", "high"]
_FILE_VERSION_COLUMNS = ["file", "modified", "size"]
_CHECKSUM_SCHEMA = make_struct(
    file=STRING,
    modified=LONG,
    size=LONG,
    date=DATE,
    **dict.fromkeys(_CHECKSUM_COLUMNS, LONG),
)
_MODIFICATION_TIME_COLUMN = "_metadata.file_modification_time"


def _get_file_version_columns() -> list[Column]:
    columns = (
        F.col("_metadata.file_path"),
        F.unix_micros(_MODIFICATION_TIME_COLUMN),
        F.col("_metadata.file_size"),
    )
    return [column.alias(name) for name, column in zip(_FILE_VERSION_COLUMNS, columns)]


def _compute_checksums(weighted: DataFrame, *keys: Column) -> DataFrame:
    """Aggregate weighted rows into ``_CHECKSUM_COLUMNS``, grouped by ``keys`` and date."""
    columns = [F.col(name) for name in weighted.columns if name != WEIGHT_COLUMN]
    # xxhash64 skips nulls, so hash null flags too, to capture which columns are null.
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns)).alias(
        "hash"
    )
    shifted = (
        F.shiftrightunsigned("hash", offset)
        for offset in range(0, 64, _CHECKSUM_PART_BITS)
    )
    parts = (
        F.lit(1),
        *(part.bitwiseAND(2**_CHECKSUM_PART_BITS - 1) for part in shifted),
    )
    hashed_df = weighted.select(*keys, "date", WEIGHT_COLUMN, row_hash)
    sums = (
        F.sum(part * F.col(WEIGHT_COLUMN)).alias(name)
        for name, part in zip(_CHECKSUM_COLUMNS, parts)
    )
    return hashed_df.groupBy(*hashed_df.columns[:-2]).agg(*sums)


def _patterns(addresses: list[str]) -> list[str]:
    return [files.literal_pattern(unquote(uri)) for uri in addresses]


class ChangeCapture:
    """Syncs a change feed with an externally modified table. Never writes to the table.

    A run does not depend on the previous one, so it repairs the effects of an interrupted run or
    of a read during a concurrent write. Rows with a null date are not tracked, and the table's
    sources must not share files. Views and transactional formats require a full scan.
    """

    def __init__(self, table: EvolvingTable, feed: ChangeFeed) -> None:
        self._spark = feed.spark
        self._table = table
        self._feed = feed
        # Key by declared schema: other defaults or formulas yield other rows from the same files.
        checksum_path = (
            f"{feed.folder}/digests/{zlib.crc32(repr(table.declared).encode()):08x}"
        )
        layout = replace(PartitionLayout.by(MONTH), many_per_write=False)
        self._known = PartitionedTable(
            self._spark, checksum_path, _CHECKSUM_SCHEMA, layout
        )

    def run(self, first_day: date = date.min) -> DataFrame:
        """Publish the changes as one entry and return its rows (empty if nothing changed).

        A new feed is initialized with all rows from ``first_day`` onward.
        """
        if not self._feed.has_started():
            self._table.refresh()
            snapshot_df = self._table.read(DateRange(first_day)).dropna(subset=["date"])
            return self._feed.start(snapshot_df, first_day)

        days = self._differing_days()
        log.info(
            "Changed dates: %s", ", ".join(map(str, sorted(days.only or ()))) or "none"
        )
        if not days.only:
            return create_empty_df(self._spark, self._feed.schema)
        entry_name = f"capture-{uuid4().hex}"
        self._feed.publish(
            entry_name, difference(self._table.read(days), self._published(days))
        )
        return self._feed.entry(entry_name)

    def _parts(self) -> tuple[list[DataFrame], list[DataFrame]]:
        """Return table rows and negated feed rows as (file-based, full-scan) DataFrame lists."""
        self._table.refresh()
        file_dfs = [self._feed.read().withColumn(WEIGHT_COLUMN, -F.col(WEIGHT_COLUMN))]
        full_scan_dfs = []
        for source, df in self._table.parts(self._feed.followed_dates()):
            weighted_df = df.withColumn(WEIGHT_COLUMN, F.lit(1))
            (file_dfs if self._is_plain(source) else full_scan_dfs).append(weighted_df)
        return file_dfs, full_scan_dfs

    def _differing_days(self) -> DateRange:
        file_dfs, full_scan_dfs = self._parts()
        self._digest_new_files([uri for df in file_dfs for uri in df.inputFiles()])
        stored_df = self._known.read_or_empty().drop(*_FILE_VERSION_COLUMNS)
        by_date = reduce(
            DataFrame.union, map(_compute_checksums, full_scan_dfs), stored_df
        ).groupBy("date")
        has_mismatch = F.greatest(
            *(F.sum(name) != 0 for name in _CHECKSUM_COLUMNS)
        ).alias("differs")
        return DateRange.found_in(by_date.agg(has_mismatch).filter("differs"))

    def _is_plain(self, source: str) -> bool:
        name = source.removeprefix(TABLE_PREFIX)
        return name == source or get_table_format(self._spark, name) in _FILE_FORMATS

    def _digest_new_files(self, addresses: list[str]) -> None:
        """Update the stored checksums to cover exactly the given files."""
        self._known.prepare()
        stored_df = self._known.read_or_empty()
        # binaryFile does not open a file unless its content column is selected.
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(_patterns(addresses))
        num_partitions = self._spark.sparkContext.defaultParallelism
        with staged(
            self._spark,
            files_df.select(*_get_file_version_columns()).coalesce(num_partitions),
        ) as listing_df:
            (min_mtime,) = (
                listing_df.join(stored_df, _FILE_VERSION_COLUMNS, "left_anti")
                .agg(F.min("modified"))
                .first()
            )
            checksums_df = stored_df.join(
                listing_df, _FILE_VERSION_COLUMNS, "left_semi"
            )
            if min_mtime is not None:
                # Reload after listing, so no file's modification time is older than the listed one.
                file_dfs, _ = self._parts()
                # Spark pushes this filter down to the file listing and skips older files.
                is_recent = F.col(_MODIFICATION_TIME_COLUMN) >= F.timestamp_micros(
                    F.lit(min_mtime)
                )
                new_checksum_dfs = [
                    _compute_checksums(
                        df.filter(is_recent), *_get_file_version_columns()
                    )
                    for df in file_dfs
                ]
                checksums_df = reduce(
                    DataFrame.union,
                    new_checksum_dfs,
                    checksums_df.filter(F.col("modified") < min_mtime),
                )
                # Record empty files too, or every run would treat them as new.
                recent_files_df = listing_df.filter(F.col("modified") >= min_mtime)
                checksums_df = checksums_df.unionByName(
                    recent_files_df, allowMissingColumns=True
                )
            self._known.revise(self._known.partitions(), lambda _: checksums_df)

    def _published(self, days: DateRange) -> DataFrame:
        """Read the feed's rows for ``days``, opening only the files that contain those dates."""
        (candidate_uris,) = (
            self._known.read_range(days).agg(F.collect_set("file")).first()
        )
        # Compare only the entry and file names, since the same path can have several URI forms.
        feed_files = {
            tuple(uri.split("/")[-2:]) for uri in self._feed.read().inputFiles()
        }
        matching_uris = [
            uri for uri in candidate_uris if tuple(uri.split("/")[-2:]) in feed_files
        ]
        if not matching_uris:
            return create_empty_df(self._spark, self._feed.schema)
        reader = self._spark.read.schema(self._feed.schema)
        return reader.parquet(*_patterns(matching_uris)).filter(days.covers())
