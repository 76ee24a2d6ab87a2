"""Helpers for comparing a Spark result with a DuckDB query result or another result set."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.schemas import TABLE_SCHEMAS


def run_sql(warehouse_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB statement with the tables in ``warehouse_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(warehouse_dir) / f"{table_name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
                )
        return connection.sql(statement).to_arrow_table()


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so floating-point error cannot reorder them."""
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list:
        values = (
            round(row[i], 4) if is_float[i] and row[i] else row[i] for i in column_order
        )
        return [(value is None, value) for value in values]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "list" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, including duplicates, in any row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
