"""A bucketed catalog table of transaction lines, for store-day analyses without a shuffle.

The bucket key is ``run``: a store and a week or, optionally, a day. Including the period spreads a
high-volume store across buckets, which limits skew. The store name in the key is trimmed so that
names differing only in padding are co-located, as the gap analyses require.

Spark only skips the shuffle if ``run`` is among the grouping keys. Every analysis here therefore
adds it to keys that already determine it, which does not affect the results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.config import AnomalyThresholds
from tillbook.functions import text
from tillbook.functions.calendar import ALL_DATES, DAY, WEEK, DateRange, Period
from tillbook.functions.lines import is_sale
from tillbook.operators import baskets, gaps, rollups
from tillbook.operators.menu import Menu
from tillbook.schemas import DATE, STRING, TRANSACTIONS, make_struct
from tillbook.session import estimate_task_count
from tillbook.sinks.catalog import describe_table
from tillbook.sinks.tables import PartitionLayout, PartitionedTable
from tillbook.sources.parquet import MissingTableError
from tillbook.sources.warehouse import CatalogWarehouse

_BUCKETED_SCHEMA = StructType(
    [*TRANSACTIONS, *make_struct(run=make_struct(store=STRING, start=DATE))]
)
_SORT_COLUMNS = ("run", "store_name", "date", "datetime")

# A shorter initial load is extrapolated to this many days when choosing the bucket count.
_PLANNED_DAYS = 182


def _estimate_bucket_count(lines: DataFrame) -> int:
    """Choose a bucket count that keeps bucket size, and so task memory, independent of volume."""
    spark = lines.sparkSession
    row_count, day_count = lines.agg(F.count("date"), F.count_distinct("date")).first()
    projected_rows = max(row_count, row_count * _PLANNED_DAYS // max(day_count, 1))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(estimate_task_count(spark, projected_rows), max_buckets)


class ArrangedLines:
    """The ``arranged_lines`` table. Once created, it is updated by every roll-up refresh.

    ``period`` (``WEEK`` or ``DAY``) and ``buckets`` only apply when the table is created. Each
    bucket is sorted by one task, so the default count scales with the initial load: one bucket per
    500,000 lines, assuming at least six months of data. ``DAY`` spreads a high-volume store across
    seven times as many keys, but orders, which are grouped by week, then require a shuffle.
    """

    NAME = "arranged_lines"

    def __init__(
        self,
        warehouse: CatalogWarehouse,
        period: Period = WEEK,
        buckets: int | None = None,
    ) -> None:
        if not isinstance(warehouse, CatalogWarehouse):
            raise ValueError(
                "Only a catalog remembers buckets. Name one as catalog:<database>."
            )
        spark = warehouse.spark
        self.name = warehouse.full_name(self.NAME)
        if spark.catalog.tableExists(self.name):
            metadata = describe_table(spark, self.name)
            period = DAY if metadata.get("partition_columns") == [DAY.column] else WEEK
            buckets = metadata.get("num_buckets")
        self._warehouse = warehouse
        self._period = period
        self._buckets = buckets

    @property
    def _table(self) -> PartitionedTable:
        sort_columns = tuple(
            name for name in _SORT_COLUMNS if name != self._period.column
        )
        layout = replace(
            PartitionLayout.by(self._period),
            sorted_by=sort_columns,
            buckets=self._buckets,
        )
        return self._warehouse.side_table(self.NAME, _BUCKETED_SCHEMA, layout)

    def exists(self) -> bool:
        return self._table.was_created_here()

    def replace_range(self, lines: DataFrame, dates: DateRange = ALL_DATES) -> int:
        """Overwrite ``dates`` with the full lines, duplicates included; return the row count."""
        self._buckets = self._buckets or _estimate_bucket_count(
            lines.filter(dates.covers())
        )
        bucket_key = F.struct(
            text.trim("store_name").alias("store"), self._period.of().alias("start")
        )
        return self._table.replace_range(
            lines.select(*TRANSACTIONS.names, bucket_key.alias("run")), dates
        )

    def lines(self, dates: DateRange = ALL_DATES) -> DataFrame:
        """Read the lines within ``dates``, including the ``run`` bucket key."""
        if not self.exists():
            raise MissingTableError(
                f"There is no table {self.name}. Arrange the lines first."
            )
        return self._table.read_range(dates)

    def store_day_profiles(self, dates: DateRange = ALL_DATES) -> DataFrame:
        return rollups.store_day_profiles(self.lines(dates), within=["run"])

    def sales_gaps(
        self,
        dates: DateRange = ALL_DATES,
        limits: AnomalyThresholds = AnomalyThresholds(),
    ) -> DataFrame:
        return self._per_run(
            dates, lambda sales: gaps.sales_gaps(sales, limits.sales_gap_minutes)
        )

    def stockout_gaps(
        self,
        dates: DateRange = ALL_DATES,
        limits: AnomalyThresholds = AnomalyThresholds(),
    ) -> DataFrame:
        return self._per_run(dates, lambda sales: gaps.stockout_gaps(sales, limits))

    def order_profiles(self, menu: Menu, dates: DateRange = ALL_DATES) -> DataFrame:
        extra_keys = ["run"] if self._period is WEEK else []
        return baskets.order_profiles(self.lines(dates), menu, extra_keys)

    def _per_run(
        self, dates: DateRange, analyse: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Run a store-day analysis with the bucket key as ``store``, then restore the name."""
        sales = self.lines(dates).filter(is_sale()).withColumnRenamed("run", "store")
        return analyse(sales).withColumn("store", F.col("store.store"))
