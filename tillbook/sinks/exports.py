"""File exports for users and downstream systems: CSV, JSON Lines and report sections.

Each export is written to a new subfolder of the output folder and fails if it already exists.
Report sections are partitioned tables, in which a rerun overwrites only its own periods.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.calendar import Period
from tillbook.session import run_concurrently
from tillbook.sinks.tables import PartitionLayout, PartitionedTable

_CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv(rows: DataFrame, folder: str, name: str) -> str:
    """Write UTF-8 CSV with a header, preserving whitespace and row order. Returns the path."""
    path = f"{folder}/{name}"
    rows.write.option("timestampNTZFormat", _CSV_TIME_FORMAT).csv(
        path,
        header=True,
        encoding="UTF-8",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return path


def write_json_lines(rows: DataFrame, folder: str, name: str) -> str:
    """Write UTF-8 JSON Lines, one document per row. Returns the path."""
    path = f"{folder}/{name}"
    rows.write.json(path, encoding="UTF-8")
    return path


def write_parquet(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` as Parquet and return a DataFrame that reads the written files."""
    path = f"{folder}/{name}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_sections(
    sections: Mapping[str, DataFrame],
    folder: str,
    period: Period,
    start_dates: Collection[date],
) -> dict[str, int]:
    """Write the given periods of each section to ``<folder>/<section>/<period>=<start>``.

    A section with no rows for a period gets an empty partition, which clears stale results from
    earlier runs. Returns the row count per section.
    """
    spark = next(iter(sections.values())).sparkSession
    partitions = [start.isoformat() for start in start_dates]
    layout = PartitionLayout(
        period.column, lambda: F.col(period.column), many_per_write=False
    )

    def write_section(name: str) -> int:
        df = sections[name].filter(F.col(period.column).isin(list(start_dates)))
        return PartitionedTable(spark, f"{folder}/{name}", df.schema, layout).replace(
            df, partitions
        )

    return run_concurrently(
        spark, {name: partial(write_section, name) for name in sections}
    )


def read_sorted_section(
    spark: SparkSession,
    path: str,
    period: Period,
    start_date: date,
    order_by: Sequence[str],
) -> DataFrame:
    """Read one period of a section, sorted by ``order_by``. A ``-`` prefix sorts descending."""
    sort_keys = [
        F.desc(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
        for key in order_by
    ]
    return spark.read.parquet(f"{path}/{period.column}={start_date}").orderBy(
        *sort_keys
    )
