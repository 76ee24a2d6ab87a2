"""Read Parquet with an explicit schema."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import files
from tillbook.session import preferred_setting

DEFAULT_BATCH_BYTES = 256 * 2**30

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class MissingTableError(FileNotFoundError):
    """A job needs a table that has not been written yet."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing parallelism, since Spark starts one task per directory by default."""
    return preferred_setting(
        spark, _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
    )


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_dirs: Collection[str] = (),
) -> DataFrame:
    """Read a Parquet file or directory, optionally limited to the given partition directories."""
    if not files.exists(spark, path):
        raise MissingTableError(
            f"There is no table at {path}. Run the job that writes it first."
        )
    reader = spark.read.schema(schema)
    with limit_listing_parallelism(spark):
        if partition_dirs:
            df = reader.option("basePath", path).parquet(
                *(f"{path}/{name}" for name in partition_dirs)
            )
        else:
            df = reader.parquet(path)
    return df.select(*schema.names)
