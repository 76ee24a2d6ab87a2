"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tillbook.sinks import tables


@contextmanager
def stopped_while_writing(path_ending: str) -> Iterator[None]:
    """Fail a write to the matching table path after one row, and expect the block to raise."""
    original_write = tables.write_partitioned

    def write_one_row_then_fail(df, path, *args):
        if not path.endswith(path_ending):
            return original_write(df, path, *args)
        original_write(df.limit(1), path, *args)
        raise OSError("stopped in mid-write")

    with patch.object(tables, "write_partitioned", write_one_row_then_fail):
        with pytest.raises(Exception, match="stopped in mid-write"):
            yield


@contextmanager
def stopped_at(owner: type, method: str, after: bool = False) -> Iterator[None]:
    """Fail ``method`` on entry, or just ``after`` it returns, and expect the block to raise."""
    original = getattr(owner, method)

    def inject_failure(*args):
        if after:
            original(*args)
        raise OSError(f"stopped at {method}")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match=f"stopped at {method}"
    ):
        yield


@contextmanager
def stopped_while_inserting() -> Iterator[None]:
    """Fail an insert into a catalog table after one row, and expect the block to raise."""
    original_insert = DataFrameWriter.insertInto

    def insert_one_row_then_fail(writer, table_name, overwrite=None):
        original_insert(writer._df.limit(1).write, table_name, overwrite)
        raise OSError("stopped in mid-insert")

    with patch.object(DataFrameWriter, "insertInto", insert_one_row_then_fail):
        with pytest.raises(Exception, match="stopped in mid-insert"):
            yield
