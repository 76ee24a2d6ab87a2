"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
import re
from contextlib import closing
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """List the names in ``directory`` that match a glob pattern; empty if it does not exist."""
    fs, glob_path = _get_fs_and_path(spark, f"{directory}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(glob_path) or ()]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Read the schema from a Parquet file's footer without running a Spark job."""
    parquet = spark._jvm.org.apache.parquet
    sql = spark._jvm.org.apache.spark.sql
    metadata_filter = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    footer = parquet.hadoop.ParquetFileReader.readFooter(
        spark._jsc.hadoopConfiguration(),
        _get_fs_and_path(spark, path)[1],
        metadata_filter,
    )
    sql_conf = spark._jsparkSession.sessionState().conf()
    converter = sql.execution.datasources.parquet.ParquetToSparkSchemaConverter(
        sql_conf
    )
    schema = converter.convert(footer.getFileMetaData().getSchema())
    return StructType.fromJson(json.loads(schema.json())).toNullable()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class ManagedFolder:
    """A new, uniquely named directory. Only those created this way in this run can be deleted."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str, create: bool = True
    ) -> None:
        """Generate a unique path. If ``create`` is false, leave its creation to a Spark writer."""
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._spark = spark
        self._system, self._location = _get_fs_and_path(spark, self.path)
        if create:
            self._system.mkdirs(self._location)

    def publish_as(self, path: str) -> None:
        """Publish all files at once by renaming the directory to ``path``, which must not exist."""
        _, target = _get_fs_and_path(self._spark, path)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._location, target
        ):
            raise OSError(f"{self.path} could not be renamed to {path}")

    def discard(self) -> None:
        self._system.delete(self._location, True)

    def discard_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
