"""Write-ahead journal that makes rewrites of existing rows recoverable after a crash.

Parquet directories are not transactional. A job that overwrites the partitions it has just read
would lose them if it failed mid-write, so the new rows are first staged next to the table. The
next writer replays any pending changes it finds there.

Each change has a *scope*: any JSON value that tells the publish callback what the rows replace.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tillbook import files


class Journal:
    """Tracks the pending changes and already applied steps of one table."""

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        publish: Callable[[DataFrame, Any], Any],
    ) -> None:
        self._spark = spark
        self._folder = f"{table_path}.journal"
        self._publish = publish

    def has_applied(self, step: str) -> bool:
        return files.exists(self._spark, self._step_marker(step))

    def commit(
        self,
        df: DataFrame,
        get_scope: Callable[[DataFrame], Any],
        step: str | None = None,
    ) -> Any:
        """Stage ``df``, publish it, and return the result of the publish callback.

        ``get_scope`` receives the staged rows and can raise to abort the change.
        """
        staging_dir = files.ManagedFolder(self._spark, self._folder, "rows")
        try:
            df.write.mode("append").parquet(staging_dir.path)
            staged_df = self._spark.read.schema(df.schema).parquet(staging_dir.path)
            change = {
                "rows": staging_dir.path,
                "scope": get_scope(staged_df),
                "step": step,
            }
        except Exception:
            staging_dir.discard()
            raise
        entry_dir = files.ManagedFolder(self._spark, self._folder, "entry")
        files.write_text(
            self._spark, f"{entry_dir.path}/change.json", json.dumps(change)
        )
        files.write_text(self._spark, f"{entry_dir.path}/ready")
        result = self._finish(staged_df, change)
        entry_dir.discard()
        staging_dir.discard()
        return result

    def recover(
        self, get_extra_rows: Callable[[DataFrame, Any], DataFrame] | None = None
    ) -> list[Any]:
        """Replay the changes left pending by an earlier run and return their scopes.

        ``get_extra_rows`` takes a change's staged rows and scope, and returns rows to add to it.
        """
        scopes = []
        for name in files.list_names(self._spark, self._folder, "entry-*"):
            entry_path = f"{self._folder}/{name}"
            if set(files.list_names(self._spark, entry_path)) == {
                "change.json",
                "ready",
            }:
                change = json.loads(
                    files.read_text(self._spark, f"{entry_path}/change.json")
                )
                if get_extra_rows:
                    extra_df = get_extra_rows(
                        self._spark.read.parquet(change["rows"]), change["scope"]
                    )
                    extra_df.write.mode("append").parquet(change["rows"])
                self._finish(self._spark.read.parquet(change["rows"]), change)
                files.write_text(self._spark, f"{entry_path}/recovered")
                scopes.append(change["scope"])
        return scopes

    def _finish(self, df: DataFrame, change: dict) -> Any:
        result = self._publish(df, change["scope"])
        if change["step"] is not None:
            files.write_text(self._spark, self._step_marker(change["step"]))
        return result

    def _step_marker(self, step: str) -> str:
        return f"{self._folder}/applied/step-{quote(step, safe='')}"
