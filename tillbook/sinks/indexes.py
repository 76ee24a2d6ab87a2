"""Data-skipping indexes, which let a batch read only the relevant files.

Each index is a small Parquet table stored next to the indexed table.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillbook import files
from tillbook.functions.bitmaps import bitmap_word_agg, bitmap_word_index
from tillbook.functions.calendar import MONTH, DateRange
from tillbook.operators.deliveries import order_key
from tillbook.schemas import DATE, LONG, STRING, make_struct
from tillbook.scratch import staged
from tillbook.sinks.journal import Journal
from tillbook.sinks.tables import PartitionLayout, PartitionedTable
from tillbook.sources.parquet import create_empty_df, read_parquet

# Layout of an ``OrderLog``. Sorting lets Parquet skip other sales points' pages within a file.
ORDER_LOG_LAYOUT = PartitionLayout(
    "arrival_day",
    lambda: F.col("received_at").cast("date"),
    sorted_by=("point_id", "number"),
    options={
        "maxRecordsPerFile": str(2**20),
        "parquet.page.row.count.limit": str(2**11),
    },
)

_ORDER_BITMAP_FIELDS = {"point_id": LONG, "word": LONG, "bits": LONG}
_INDEX_LAYOUT = replace(
    PartitionLayout.by(MONTH),
    sorted_by=("point_id", "word"),
    options=ORDER_LOG_LAYOUT.options,
    many_per_write=False,
)


def _order_index_key() -> Column:
    """Return the order number, or the delivery ID if null. Collisions only cost extra reads."""
    return F.coalesce("number", "delivery_id")


def _build_order_bitmaps(
    df: DataFrame, index_key: Column, *group_keys: Column | str
) -> DataFrame:
    keyed_df = df.select("point_id", *group_keys, index_key.alias("filed_as"))
    by_word = keyed_df.groupBy(*keyed_df.columns[:-1], bitmap_word_index("filed_as"))
    return by_word.agg(bitmap_word_agg("filed_as").alias("bits"))


def _find_overlapping_entries(index_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the index entries whose bitmaps intersect those in ``lookup_df``."""
    joined_df = index_df.join(
        lookup_df.withColumnRenamed("bits", "wanted"), ["point_id", "word"]
    )
    return joined_df.filter(F.col("bits").bitwiseAND(F.col("wanted")) != 0)


class OrderLog:
    """An append-only table with a two-level bitmap index for efficient order lookups.

    The table has ``delivery_id``, ``point_id``, ``number`` and ``received_at`` columns and uses
    ``ORDER_LOG_LAYOUT``. The file index holds the exact set of order numbers per file and sales
    point. The month index, 64 times coarser, prunes the file index's partitions. Looking up a new
    order reads no data files; an existing one reads only the files with its versions, however old.

    The month index is the only lookup input that grows with history, at about one row per sales
    point and month.
    """

    def __init__(self, table: PartitionedTable) -> None:
        self.schema = table.schema
        self._spark = spark = table.spark
        self._table = table
        file_schema = make_struct(**_ORDER_BITMAP_FIELDS, date=DATE, file=STRING)
        month_schema = make_struct(**_ORDER_BITMAP_FIELDS, date=DATE)
        self._by_file = PartitionedTable(
            spark, f"{table.path}.index/files", file_schema, _INDEX_LAYOUT
        )
        self._by_month = PartitionedTable(
            spark, f"{table.path}.index/months", month_schema, _INDEX_LAYOUT
        )
        self._journal = Journal(spark, f"{table.path}.index/appends", self._publish)

    def read(self) -> DataFrame:
        return self._table.read_or_empty()

    def prepare(self) -> None:
        """Recover any interrupted append. Call this before deciding which rows to append."""
        self._table.prepare()
        self._journal.recover()

    def find(self, orders_df: DataFrame) -> DataFrame:
        """Look up order rows by ``point_id`` and ``number``, falling back to ``delivery_id``."""
        if not self._by_month.partitions():
            return create_empty_df(self._spark, self.schema)
        observation = Observation()
        bitmaps_df = _build_order_bitmaps(orders_df, _order_index_key()).observe(
            observation, F.struct(F.min("point_id"), F.max("point_id")).alias("points")
        )
        with staged(self._spark, bitmaps_df) as lookup_df:
            in_point_range = F.col("point_id").between(*observation.get["points"])
            month_index_df = self._by_month.read_or_empty().filter(in_point_range)
            candidates_df = _find_overlapping_entries(
                month_index_df, _build_order_bitmaps(lookup_df, F.col("word"))
            )
            file_index_df = self._by_file.read_partitions(
                self._by_month.partitions_of(candidates_df)
            )
            (file_names,) = (
                _find_overlapping_entries(
                    file_index_df.filter(in_point_range), lookup_df
                )
                .agg(F.collect_set("file"))
                .first()
            )
        keys_df = orders_df.select(order_key().alias("wanted_order"))
        log_df = self._read_files(file_names).filter(in_point_range)
        return log_df.join(
            keys_df.distinct(), order_key() == F.col("wanted_order"), "left_semi"
        )

    def append(self, df: DataFrame) -> None:
        """Append and index rows. If interrupted, they are written once or absent until retried."""
        self.prepare()

        def snapshot_existing_files(staged_df: DataFrame) -> dict:
            days = sorted(self._table.partitions_of(staged_df))
            return {"days": days, "files": sorted(self._files_of(days))}

        self._journal.commit(df.select(*self.schema.names), snapshot_existing_files)

    def _publish(self, df: DataFrame, snapshot: dict) -> None:
        def list_new_files() -> set[str]:
            return self._files_of(snapshot["days"]) - set(snapshot["files"])

        if snapshot["days"]:
            self._table.append(
                df.exceptAll(self._read_files(new_files))
                if (new_files := list_new_files())
                else df
            )
            self._index(list_new_files(), {f"{day[:7]}-01" for day in snapshot["days"]})

    def _index(self, file_names: Collection[str], months: Collection[str]) -> None:
        file = F.substring_index("_metadata.file_path", "/", -2).alias("file")
        month = MONTH.start(F.col("received_at").cast("date")).alias("date")
        self._by_file.append(
            _build_order_bitmaps(
                self._read_files(file_names), _order_index_key(), month, file
            )
        )
        file_index_df = self._by_file.read_partitions(months)
        self._by_month.replace(
            _build_order_bitmaps(file_index_df, F.col("word"), "date")
        )

    def _files_of(self, days: Collection[str]) -> set[str]:
        folders = (f"{self._table.layout.column}={day}" for day in days)
        return {
            f"{folder}/{name}"
            for folder in folders
            for name in files.list_names(
                self._spark, f"{self._table.path}/{folder}", "part-*"
            )
        }

    def _read_files(self, file_names: Collection[str]) -> DataFrame:
        if not file_names:
            return create_empty_df(self._spark, self.schema)
        return read_parquet(
            self._spark, self._table.path, self.schema, sorted(file_names)
        )


class SaleDateIndex:
    """Maps each sale date to the partitions that contain it, in a table partitioned by arrival.

    Rows are indexed before they are written and entries are never deleted, so lookups can return
    false positives but no false negatives. The index has one row per (sale date, arrival date)
    pair, regardless of the number of stores.
    """

    def __init__(self, table: PartitionedTable, sale_date: Column) -> None:
        self._table = table
        self._sale_date = sale_date
        schema = make_struct(date=DATE, partition=STRING)
        layout = PartitionLayout.by(MONTH)
        self._pairs = PartitionedTable(
            table.spark, f"{table.path}.index/dates", schema, layout
        )

    def note(self, df: DataFrame) -> None:
        """Index rows that are about to be written, backfilling existing rows on the first call.

        ``df`` only needs the sale ``date`` and the column that determines the partition.
        """
        pairs_df = self._pairs_of(df)
        marker_path = f"{self._pairs.path}/_complete"
        if not files.exists(self._table.spark, marker_path):
            existing_df = self._table.read_or_empty().withColumn(
                "date", self._sale_date
            )
            pairs_df = pairs_df.union(self._pairs_of(existing_df))
        self._pairs.append(pairs_df.dropna().distinct())
        files.write_text(self._table.spark, marker_path)

    def read(self, dates: DateRange) -> DataFrame:
        """Read all rows of the partitions that contain sales in ``dates``."""
        (partitions,) = (
            self._pairs.read_range(dates).agg(F.collect_set("partition")).first()
        )
        return self._table.read_partitions(partitions)

    def _pairs_of(self, df: DataFrame) -> DataFrame:
        partition = self._table.layout.value().cast("string")
        return df.select("date", partition.alias("partition"))
