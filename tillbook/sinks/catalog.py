"""Overwritable partitioned tables that are read and written by name through the Spark catalog."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.calendar import DateRange
from tillbook.sinks import tables
from tillbook.sinks.tables import (
    DYNAMIC_OVERWRITE,
    NULL_PARTITION,
    PartitionLayout,
    PartitionedTable,
)
from tillbook.sources.parquet import create_empty_df

_PARTITIONED_BY_PROPERTY = "tillbook.partitionedBy"


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return a file-based table's catalog metadata: location, partitioning, buckets and options."""
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0])


def get_table_format(spark: SparkSession, name: str) -> str:
    """Return the lowercase format, such as ``parquet`` or ``delta``, or ``""`` for a view."""
    metadata = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    return metadata.get("Provider", "").lower()


def sql_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


class CatalogTable(PartitionedTable):
    """A ``PartitionedTable`` registered in the catalog as ``name``, journaled next to ``path``.

    The first write creates the table and marks ownership with a table property.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: StructType,
        layout: PartitionLayout,
    ) -> None:
        super().__init__(spark, path, schema, layout)
        self.name = name

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.schema.names)

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        if not partitions or not self._exists():
            return create_empty_df(self.spark, self.schema)
        partition_value = F.coalesce(
            F.col(self.layout.column).cast("string"), F.lit(NULL_PARTITION)
        )
        df = self.spark.table(self.name).filter(
            partition_value.isin(sorted(partitions))
        )
        return df.select(*self.schema.names)

    def read_range(self, dates: DateRange) -> DataFrame:
        """Read a date range, bounding the partition column for metastore partition pruning."""
        if not self._exists():
            return create_empty_df(self.spark, self.schema)
        bounds = (
            day and self.layout.period.first_day(day)
            for day in (dates.first, dates.last)
        )
        in_range = DateRange(*bounds).covers(self.layout.column) & dates.covers()
        return self.spark.table(self.name).filter(in_range).select(*self.schema.names)

    def was_created_here(self) -> bool:
        if not self._exists():
            return False
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        return properties.get(_PARTITIONED_BY_PROPERTY) == self.layout.column

    def _exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _is_foreign(self) -> bool:
        return self._exists() and not self.was_created_here()

    def _folders(self) -> list[str]:
        partition_rows = (
            self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            if self._exists()
            else []
        )
        return [folder for (folder,) in partition_rows]

    def _write(
        self, df: DataFrame, mode: str, layout: PartitionLayout
    ) -> tuple[int, set[str]]:
        output_df = self._placed(df)
        if not self._exists():
            self._create(output_df.schema.toNullable())
        return tables.write_partitioned(output_df, self.name, layout, mode, True)

    def _create(self, schema: StructType) -> None:
        layout = self.layout
        options = (
            f"'{k}' '{v}'" for k, v in {**DYNAMIC_OVERWRITE, **layout.options}.items()
        )
        clauses = [
            f"CREATE TABLE {self.name} ({schema.toDDL()}) USING parquet",
            f"OPTIONS ({', '.join(options)}) PARTITIONED BY ({layout.column})",
            f"TBLPROPERTIES ('{_PARTITIONED_BY_PROPERTY}' = '{layout.column}')",
        ]
        if layout.buckets:
            bucket_spec = f"CLUSTERED BY ({layout.sorted_by[0]}) SORTED BY ({', '.join(layout.sorted_by)})"
            clauses.append(f"{bucket_spec} INTO {layout.buckets} BUCKETS")
        self.spark.sql(" ".join(clauses))

    def _empty(self, partitions: Collection[str]) -> None:
        """Truncate partitions sequentially, since inserts into a table share a staging folder."""
        column = self.layout.column
        for value in partitions:
            literal = sql_literal(None if value == NULL_PARTITION else value)
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({column} = {literal})"
                f" SELECT * EXCEPT ({column}) FROM {{empty}}",
                empty=self._placed(create_empty_df(self.spark, self.schema)),
            )
