"""Intermediate tables, stored in the cluster's shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillbook.files import ManagedFolder
from tillbook.session import run_concurrently

_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_scoped_temp_folders: ContextVar[list[ManagedFolder]] = ContextVar("short_lived")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_folder = ManagedFolder(spark, tempfile.gettempdir(), "tillbook")
    temp_folder.discard_at_exit()
    context.setCheckpointDir(temp_folder.path)
    return context.getCheckpointDir()


@cache
def _get_scratch_subfolder(spark: SparkSession, parent: str) -> str:
    folder = ManagedFolder(spark, parent, "tillbook")
    folder.discard_at_exit()
    return folder.path


def _get_run_folder(spark: SparkSession) -> str:
    return _get_scratch_subfolder(spark, get_checkpoint_folder(spark))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return f"{_get_run_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read them back.

    This truncates the lineage, lets several consumers share one scan, and gives the optimizer
    accurate size statistics for choosing broadcast joins. ``options`` are passed to the writer.
    """
    spark = rows.sparkSession
    folder = ManagedFolder(spark, _get_run_folder(spark), "rows", create=False)
    rows.write.options(**options or {}).parquet(folder.path)
    table = spark.read.schema(rows.schema).parquet(folder.path)
    _folders[table] = folder
    _scoped_temp_folders.get([]).append(folder)
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files backing tables from ``materialize``. The tables must not be read again."""
    for table in tables:
        _folders.pop(table).discard()


@contextmanager
def releasing() -> Iterator[None]:
    """On exit, delete every table that this thread materialized within the block."""
    temp_folders: list[ManagedFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.discard()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    steps = {index: partial(materialize, df) for index, df in enumerate(dfs)}
    return list(run_concurrently(dfs[0].sparkSession, steps).values())


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` like ``materialize``, but read through ``spark`` and clean up on exit."""
    folder = ManagedFolder(spark, _get_run_folder(spark), "staged")
    try:
        rows.write.mode("append").parquet(folder.path)
        yield spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.discard()
