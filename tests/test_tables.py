"""Tests for partitioned tables: partial overwrites and recovery from interrupted writes."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.builders import daily, day, frame, line, to_sorted_tuples, write_tables
from tests.stops import stopped_while_writing
from tillbook.functions.calendar import DAY, MONTH, DateRange
from tillbook.schemas import DAILY_SALES
from tillbook.scratch import (
    get_checkpoint_folder,
    materialize,
    release_materialized,
    staged,
)
from tillbook.session import preferred_setting
from tillbook.sinks.exports import write_csv, write_json_lines, write_parquet
from tillbook.sinks.tables import ForeignTableError, PartitionLayout, PartitionedTable
from tillbook.sources.parquet import MissingTableError
from tillbook.sources.warehouse import Warehouse

EXISTING_ROWS = [
    daily("2026-02-27", 1),
    daily("2026-02-27", 1),
    daily("2026-02-28", 2),
    daily("2026-03-01", 3),
    daily("2026-03-02", 4),
    daily("2026-04-01", 5),
    daily(None, 6),
]
MONTH_BOUNDARY_RANGE = DateRange(day("2026-02-28"), day("2026-03-01"))


@pytest.fixture(params=[DAY, MONTH], ids=["by_day", "by_month"])
def table(request, spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "sales"), DAILY_SALES, PartitionLayout.by(request.param)
    )
    assert table.append(frame(spark, "daily_sales", EXISTING_ROWS)) == len(
        EXISTING_ROWS
    )
    return table


def read_revenues(table):
    return [revenue for (revenue,) in to_sorted_tuples(table.read(), "revenue")]


def doubled(rows):
    return rows.withColumn("revenue", F.col("revenue") * 2)


def test_replace_range_overwrites_full_range_and_preserves_other_rows(spark, table):
    replacement_df = frame(
        spark, "daily_sales", [daily("2026-02-28", 20), daily("2026-03-02", 40)]
    )
    for _ in range(2):
        assert table.replace_range(replacement_df, MONTH_BOUNDARY_RANGE) == 1
        assert read_revenues(table) == [1, 1, 4, 5, 6, 20]


def test_interrupted_replace_range_completes_on_retry(spark, table):
    replacement_df = frame(
        spark, "daily_sales", [daily("2026-02-28", 20), daily("2026-02-28", 30)]
    )
    with stopped_while_writing("sales"):
        table.replace_range(replacement_df, MONTH_BOUNDARY_RANGE)
    table.replace_range(replacement_df, MONTH_BOUNDARY_RANGE)
    assert read_revenues(table) == [1, 1, 4, 5, 6, 20, 30]


def test_named_step_is_applied_exactly_once_across_retries(table):
    with stopped_while_writing("sales"):
        table.revise(table.partitions(), doubled, step="first")
    for step in ("first", "second/a", "first", "second/a"):
        table.revise(table.partitions(), doubled, step=step)
    assert read_revenues(table) == [4, 4, 8, 12, 16, 20, 24]


def test_merge_upserts_deletes_and_rewrites_only_affected_partitions(spark, table):
    april_files = [path for path in table.read().inputFiles() if "2026-04" in path]
    upserts_df = frame(
        spark, "daily_sales", [daily("2026-02-27", 10), daily("2026-05-05", 50)]
    )
    deletes_df = frame(spark, "daily_sales", [daily("2026-03-01", 0), daily(None, 0)])
    table.merge(upserts_df, upserts_df.union(deletes_df).select("date", "store"))
    assert read_revenues(table) == [2, 4, 5, 10, 50]
    assert april_files and set(april_files) <= set(table.read().inputFiles())


def test_large_partition_is_written_by_multiple_tasks(spark, table):
    single_day_df = spark.range(40_000, numPartitions=4).select(
        F.lit(day("2027-01-01")),
        F.md5(F.col("id").cast("string")),
        F.lit("card"),
        F.lit(1.0),
    )
    with preferred_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"
    ):
        table.replace(single_day_df.toDF(*DAILY_SALES.names))
    assert len(table.read_partitions(["2027-01-01"]).inputFiles()) == 4


def test_journal_is_empty_after_successful_write(table):
    table.revise(table.partitions(), doubled)
    assert not list(Path(f"{table.path}.journal").iterdir())


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(MissingTableError, match="pos_transactions"):
        warehouse.lines()


def test_writes_to_externally_created_tables_are_rejected(spark, tmp_path):
    source = Warehouse(spark, write_tables(tmp_path, daily_sales=EXISTING_ROWS))
    lines_df = frame(spark, "pos_transactions", [line("2026-03-01 10:00")])
    lines_df.write.partitionBy("date").parquet(source.path("pos_transactions"))
    for name, expected_count in (
        ("daily_sales", len(EXISTING_ROWS)),
        ("pos_transactions", 1),
    ):
        with pytest.raises(ForeignTableError):
            source.table(name).replace_range(
                frame(spark, name, []), MONTH_BOUNDARY_RANGE
            )
        with pytest.raises(FileExistsError):
            source.import_tables(source, name)
        assert source.read(name).count() == expected_count


@pytest.mark.parametrize("export", [write_csv, write_json_lines, write_parquet])
def test_export_does_not_overwrite_existing_path(spark, tmp_path, export):
    (tmp_path / "plan").write_text("someone's notes")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export(spark.range(1), str(tmp_path), "plan")
    assert (tmp_path / "plan").read_text() == "someone's notes"


def test_date_range_read_lists_only_matching_partitions(spark, tmp_path):
    lines = [line(f"2026-03-0{n} 10:00") for n in range(1, 6)]
    source = Warehouse(spark, write_tables(tmp_path, pos_transactions=lines))
    working_copy = source.working_copy("pos_transactions")
    date_range = DateRange(day("2026-03-02"), day("2026-03-03"))
    assert len(working_copy.lines(date_range).inputFiles()) == 2
    assert to_sorted_tuples(working_copy.lines(date_range)) == to_sorted_tuples(
        source.lines(date_range)
    )


def test_scratch_tables_are_stored_in_checkpoint_directory(spark):
    materialized_files = materialize(spark.range(3)).inputFiles()
    assert materialized_files and all(
        get_checkpoint_folder(spark) in path for path in materialized_files
    )
    with staged(spark, spark.range(3)) as staged_df:
        paths = [Path(path.removeprefix("file://")) for path in staged_df.inputFiles()]
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)


def test_release_materialized_deletes_only_scratch_tables(spark, table):
    materialized_df = materialize(spark.range(3))
    paths = [
        Path(path.removeprefix("file://")) for path in materialized_df.inputFiles()
    ]
    release_materialized(materialized_df)
    assert paths and not any(path.exists() for path in paths)
    with pytest.raises(KeyError):
        release_materialized(table.read())


def test_cluster_requires_shared_checkpoint_directory():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)


def test_preferred_setting_respects_explicit_config_and_reverts_on_exit(spark):
    unset_key = "spark.sql.files.openCostInBytes"
    configured_key = "spark.sql.shuffle.partitions"
    with preferred_setting(spark, unset_key, "1"), preferred_setting(
        spark, configured_key, "99"
    ):
        with preferred_setting(spark, unset_key, "1"):
            assert spark.conf.get(configured_key) == "8"
        assert spark.conf.get(unset_key) == "1"
    assert (spark.conf.get(unset_key, None), spark.conf.get(configured_key)) == (
        None,
        "8",
    )
