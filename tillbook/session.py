"""Helpers for creating a Spark session and sharing it between concurrent steps."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8

# Number of transaction lines a task can sort or aggregate in a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of stores, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A report or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_ref_counts: Counter[tuple[int, str]] = Counter()
_conf_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a new session with the catalog and config of ``spark``, overridden by ``settings``."""
    new_session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for key, value in {**inherited_conf, **settings}.items():
        if key in settings or new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def preferred_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Apply a tuning setting within the block, unless the user has already set it."""
    ref_key = (id(spark), key)
    with _conf_ref_counts_lock:
        is_managed = _conf_ref_counts[ref_key] > 0 or spark.conf.get(key, None) is None
        if is_managed:
            spark.conf.set(key, value)
            _conf_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _conf_ref_counts_lock:
                _conf_ref_counts[ref_key] -= 1
                if not _conf_ref_counts[ref_key]:
                    spark.conf.unset(key)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed to use all cores with at most ``ROWS_PER_TASK`` rows per task."""
    return max(spark.sparkContext.defaultParallelism, ceil(row_count / ROWS_PER_TASK))


def run_concurrently(
    spark: SparkSession, steps: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark steps concurrently so that small jobs don't queue up."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(step))
            for key, step in steps.items()
        }
        return {key: future.result() for key, future in futures.items()}


def memoize_step(step: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize a step across threads: the first caller runs it and others wait for the result."""
    lock, cached_step = threading.Lock(), cache(step)

    def get_result() -> Result:
        with lock:
            return cached_step()

    return get_result
