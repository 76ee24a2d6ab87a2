"""Read manually maintained spreadsheets, exported as UTF-8 CSV with a header and optional BOM."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.ranking import with_row_numbers
from tillbook.schemas import (
    DATE,
    DOUBLE,
    BOOLEAN,
    LEGACY_SALES,
    TIMESTAMP_NTZ,
    STRING,
    SchemaError,
    make_struct,
)

ROTA_DATE_HEADER = "Дата"

_CSV_CELL_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_CSV_RECORD_PATTERN = rf"\A\uFEFF?{_CSV_CELL_PATTERN}(?:,{_CSV_CELL_PATTERN})*+\z"

INGREDIENT_LINES = make_struct(
    datetime=TIMESTAMP_NTZ,
    date=DATE,
    store_name=STRING,
    qty=DOUBLE,
    is_return=BOOLEAN,
    transaction_type=STRING,
)


def _build_csv_reader(spark: SparkSession) -> DataFrameReader:
    # Use a nullValue that never occurs, so empty cells are null but quoted empty ones ("") are not.
    return spark.read.options(
        encoding="UTF-8", escape='"', multiLine=True, nullValue="\0"
    )


def _read_typed_csv(
    reader: DataFrameReader, path: str, schema: StructType
) -> DataFrame:
    """Read CSV files, validating the header against ``schema``. Unparseable cells become null."""
    return reader.csv(path, schema=schema, header=True, enforceSchema=False)


def _read_large_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files in parallel splits, except for files that contain multiline cells.

    An initial parallel scan detects those files by looking for lines with an unclosed quote.
    """
    file_path = F.col("_metadata.file_path")
    has_open_quote = F.col("value").contains('"') & ~F.col("value").rlike(
        _CSV_RECORD_PATTERN
    )
    multiline_files = (
        spark.read.text(path)
        .filter(has_open_quote)
        .agg(F.collect_set(file_path))
        .first()[0]
    )
    single_line_df = _read_typed_csv(
        _build_csv_reader(spark).option("multiLine", False), path, schema
    )
    if not multiline_files:
        return single_line_df
    multiline_df = _read_typed_csv(_build_csv_reader(spark), path, schema).filter(
        file_path.isin(multiline_files)
    )
    return single_line_df.filter(~file_path.isin(multiline_files)).unionByName(
        multiline_df
    )


def read_legacy_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the legacy sales sheet that predates the till integration."""
    return _read_large_csv(spark, path, LEGACY_SALES)


def read_ingredient_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export of one ingredient's line items for the cooking plan."""
    return _read_large_csv(spark, path, INGREDIENT_LINES)


def read_product_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read all product sheet columns as strings, adding ``row_no`` in file order if missing."""
    sheet_df = _build_csv_reader(spark).csv(path, header=True)
    return (
        sheet_df
        if "row_no" in sheet_df.columns
        else with_row_numbers(sheet_df, "row_no")
    )


def _deduplicate_headers(headers: Iterable[str | None]) -> Iterator[str]:
    """Name blank headers ``Unnamed: n`` and suffix duplicates with ``.1``, ``.2`` and so on."""
    seen: Counter[str] = Counter()
    for index, header in enumerate(headers):
        header = header or f"Unnamed: {index}"
        yield f"{header}.{seen[header]}" if seen[header] else header
        seen[header] += 1


def _read_rota_sheet(
    spark: SparkSession, path: str, sheet_id: int, fetched_on: date
) -> DataFrame:
    raw_df = _build_csv_reader(spark).csv(path)
    columns = dict(zip(_deduplicate_headers(raw_df.first() or ()), raw_df.columns))
    if ROTA_DATE_HEADER not in columns:
        raise SchemaError(f"The rota at {path} has no column titled {ROTA_DATE_HEADER}")
    day_column = columns.pop(ROTA_DATE_HEADER)
    data_df = with_row_numbers(raw_df, "line_no").filter(F.col("line_no") > 1)
    return data_df.select(
        F.lit(sheet_id).cast("long").alias("sheet_id"),
        F.lit(fetched_on).alias("fetched_on"),
        (F.col("line_no") - 1).cast("int").alias("row_no"),
        F.col(day_column).alias("day_text"),
        F.lit(list(columns)).cast("array<string>").alias("headers"),
        F.array(*columns.values()).cast("array<string>").alias("cells"),
    )


def read_rota(spark: SparkSession, paths: Sequence[str], fetched_on: date) -> DataFrame:
    """Read the wide-format rota, one file per area, into the ``shift_sheets`` schema."""
    area_dfs = [
        _read_rota_sheet(spark, path, sheet_id, fetched_on)
        for sheet_id, path in enumerate(paths, 1)
    ]
    return reduce(lambda acc, df: acc.unionByName(df), area_dfs)
