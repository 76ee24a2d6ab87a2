"""Helpers to capture every query plan a job runs, including those of intermediate actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

_PLAN_LISTENER_PROPERTY = "tests.planWatch"
_plan_listeners: dict[str, Callable[[DataFrame], None]] = {}


def _with_plan_capture(action: Callable) -> Callable:
    def capture_and_run(df: DataFrame) -> object:
        listener_id = df.sparkSession.sparkContext.getLocalProperty(
            _PLAN_LISTENER_PROPERTY
        )
        if listener_id in _plan_listeners:
            _plan_listeners[listener_id](df)
        return action(df)

    return capture_and_run


@contextmanager
def explainable_actions() -> Iterator[None]:
    """Patch DataFrame actions and writes so that ``executed_plans`` can capture their plans."""
    with ExitStack() as stack:
        for name in ("collect", "count", "isEmpty", "toArrow"):
            stack.enter_context(
                patch.object(
                    DataFrame, name, _with_plan_capture(getattr(DataFrame, name))
                )
            )
        write = property(_with_plan_capture(DataFrame.write.fget))
        stack.enter_context(patch.object(DataFrame, "write", write))
        yield


@contextmanager
def _register_plan_listener(
    spark: SparkSession, watcher: Callable[[DataFrame], None]
) -> Iterator[None]:
    listener_id = uuid4().hex
    _plan_listeners[listener_id] = watcher
    spark.sparkContext.setLocalProperty(_PLAN_LISTENER_PROPERTY, listener_id)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_PLAN_LISTENER_PROPERTY, None)
        del _plan_listeners[listener_id]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of actions run in the block, including in threads it starts."""
    plans = []
    with _register_plan_listener(spark, lambda df: plans.append(get_executed_plan(df))):
        yield plans


@contextmanager
def opened_files(spark: SparkSession, folder: str | Path) -> Iterator[dict[str, int]]:
    """Record sizes of pre-existing files in ``folder`` that plans in the block list as input."""
    sizes = {str(path): path.stat().st_size for path in Path(folder).rglob("*.parquet")}
    input_sizes = {}

    def record_input_files(df: DataFrame) -> None:
        paths = (uri.removeprefix("file://") for uri in df.inputFiles())
        input_sizes.update({path: sizes[path] for path in paths if path in sizes})

    with _register_plan_listener(spark, record_input_files):
        yield input_sizes


def find_table_scans(table: str, *plans: str) -> list[str]:
    nodes = (node for plan in plans for node in plan.splitlines())
    return [node for node in nodes if "FileScan" in node and table in node]
