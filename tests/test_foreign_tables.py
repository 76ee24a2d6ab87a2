"""Tests for in-place date range replacement in catalog tables created by other applications."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriterV2
from pyspark.sql import functions as F

from tests.builders import (
    daily,
    frame,
    line,
    make_lines_df,
    make_loaded_line,
    march_range,
    order,
    to_sorted_tuples,
)
from tests.stops import stopped_at, stopped_while_inserting
from tillbook.functions.calendar import ALL_DATES
from tillbook.plans import maintenance, refresh
from tillbook.schemas import SchemaError
from tillbook.sinks import foreign
from tillbook.sinks.catalog import describe_table
from tillbook.sinks.foreign import (
    ConcurrentWriteError,
    ReplaceResult,
    replace_date_range,
)
from tillbook.sinks.journal import Journal
from tillbook.sinks.tables import ForeignTableError
from tillbook.sources.warehouse import Warehouse

SPECIAL_CHARS_STORE = "Кафе {O'Neil} 5%/\\"
EXISTING_ROWS = [
    daily("2026-03-01", 1),
    daily("2026-03-01", 1),
    daily("2026-03-02", 2),
    daily("2026-03-03", 3, store=SPECIAL_CHARS_STORE),
    daily("2026-03-03", 4, store=None),
    daily("2026-03-09", 5, store="B"),
    daily(None, 6),
]
NEW_ROWS = [
    daily("2026-03-02", 20),
    daily("2026-03-04", 40, store="B"),
    daily("2026-03-20", 99),
]
EXPECTED_REVENUES = [(1,), (1,), (5,), (6,), (20,), (40,)]

LAYOUTS = {
    "unpartitioned": lambda writer, _: writer,
    "by date": lambda writer, _: writer.partitionBy("date"),
    "by store, external": lambda writer, path: writer.partitionBy("store").option(
        "path", path
    ),
    "by both, as ORC": lambda writer, _: writer.partitionBy("store", "date").format(
        "orc"
    ),
    "bucketed": lambda writer, _: writer.bucketBy(2, "store").sortBy("date"),
    "always overwritten whole": lambda writer, _: writer.partitionBy("date").option(
        "partitionOverwriteMode", "static"
    ),
}


@pytest.fixture
def create(spark, catalog, tmp_path):
    def create_table(layout="unpartitioned"):
        name = catalog.full_name("theirs")
        writer = frame(spark, "daily_sales", EXISTING_ROWS).write
        LAYOUTS[layout](writer, str(tmp_path / "theirs")).saveAsTable(name)
        return name

    return create_table


def replace(spark, name, dates=march_range(2, 5), rows=NEW_ROWS):
    return replace_date_range(
        name, dates, frame(spark, "daily_sales", rows), in_place=True
    )


def read_revenues(spark, name):
    """Read revenues in a new session, simulating an application that shares only the catalog."""
    return to_sorted_tuples(spark.newSession().table(name), "revenue")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_replace_recovers_from_interruption_and_preserves_table_metadata(
    spark, create, layout
):
    name = create(layout)
    metadata = describe_table(spark, name)
    with stopped_while_inserting():
        replace(spark, name)
    replace(spark, name)
    assert (
        read_revenues(spark, name)
        == to_sorted_tuples(spark.table(name), "revenue")
        == EXPECTED_REVENUES
    )
    assert describe_table(spark, name) == metadata
    assert (
        to_sorted_tuples(
            spark.read.load(metadata["location"], metadata["provider"]), "revenue"
        )
        == EXPECTED_REVENUES
    )


def test_replace_rewrites_only_affected_partitions_and_returns_row_counts(
    spark, create
):
    name = create("by date")
    files_before = set(spark.table(name).inputFiles())
    assert replace(spark, name) == ReplaceResult(removed=3, written=2)
    removed_files = files_before - set(spark.table(name).inputFiles())
    assert {path.split("/")[-2] for path in removed_files} == {
        "date=2026-03-02",
        "date=2026-03-03",
    }
    assert replace(spark, name, rows=[]) == ReplaceResult(removed=2, written=0)
    assert read_revenues(spark, name) == EXPECTED_REVENUES[:4]


def test_first_load_of_date_is_append_only_and_retryable(spark, create):
    name, duplicated_rows = create(), NEW_ROWS * 2
    files_before = set(spark.table(name).inputFiles())
    with stopped_while_inserting():
        replace(spark, name, march_range(20, 20), duplicated_rows)
    assert files_before < set(spark.table(name).inputFiles())
    assert replace(spark, name, march_range(20, 20), duplicated_rows) == ReplaceResult(
        removed=1, written=2
    )
    assert read_revenues(spark, name)[len(EXISTING_ROWS) :] == [(99,), (99,)]


def test_replace_preserves_rows_appended_after_interruption(spark, create):
    name = create()
    for revenue in (70, 80):
        with stopped_while_inserting():
            replace(spark, name)
        frame(spark, "daily_sales", [daily("2026-03-10", revenue)]).write.insertInto(
            name
        )
    replace(spark, name)
    assert read_revenues(spark, name) == [*EXPECTED_REVENUES, (70,), (80,)]


def test_concurrent_append_aborts_replace(spark, create):
    name, original_commit = create(), Journal.commit

    def commit_with_concurrent_append(*args):
        frame(
            spark.newSession(), "daily_sales", [daily("2026-03-10", 70)]
        ).write.insertInto(name)
        return original_commit(*args)

    with patch.object(Journal, "commit", commit_with_concurrent_append), pytest.raises(
        ConcurrentWriteError
    ):
        replace(spark, name)
    assert len(read_revenues(spark, name)) == len(EXISTING_ROWS) + 1
    replace(spark, name)
    assert read_revenues(spark, name) == [*EXPECTED_REVENUES, (70,)]


def test_missing_in_place_or_invalid_input_leaves_table_unchanged(spark, catalog):
    name = catalog.full_name("narrow")
    new_df = frame(spark, "daily_sales", NEW_ROWS)
    spark.sql(
        f"CREATE TABLE {name} (date date, store varchar(1), revenue tinyint) USING parquet"
    )
    spark.sql(f"INSERT INTO {name} VALUES (DATE'2026-03-02', 'A', 2)")
    spark.sql(f"CREATE VIEW {name}_view AS SELECT * FROM {name}")
    with pytest.raises(ForeignTableError, match="in_place"):
        replace_date_range(name, march_range(2, 5), new_df)
    with pytest.raises(ForeignTableError, match="view"):
        replace(spark, f"{name}_view")
    with pytest.raises(ValueError, match="first and a last"):
        replace(spark, name, ALL_DATES)
    with pytest.raises(SchemaError, match="lacks store"):
        replace_date_range(name, march_range(2, 5), new_df.drop("store"), in_place=True)
    for invalid_field in ({"store": "AB"}, {"revenue": 1000.0}, {"revenue": 0.5}):
        with pytest.raises(
            Exception, match=f"{next(iter(invalid_field))} holds a value"
        ):
            replace(spark, name, rows=[NEW_ROWS[0] | invalid_field])
    assert read_revenues(spark, name) == [(2,)]


def test_transactional_format_overwrites_by_date_predicate(spark, create):
    # No transactional format is available, so treat Parquet as one and inspect the overwrite call.
    name, overwrite_calls = create(), []
    with (
        patch.object(foreign, "FILE_FORMATS", ()),
        patch.object(
            DataFrameWriterV2,
            "overwrite",
            lambda writer, predicate: overwrite_calls.append(
                (to_sorted_tuples(writer._df, "revenue"), predicate)
            ),
        ),
    ):
        assert replace(spark, name) == ReplaceResult(removed=3, written=2)
    ((written, predicate),) = overwrite_calls
    assert (
        to_sorted_tuples(spark.table(name).filter(~predicate), "revenue") + written
        == EXPECTED_REVENUES
    )


def test_refresh_updates_foreign_tables_with_custom_names_and_schemas(spark, catalog):
    existing_lines = [
        line(f"2026-03-0{n} 10:00", n, store_name="UNKNOWN_0001") for n in (1, 2)
    ]
    lines_df = (
        make_lines_df(spark, existing_lines)
        .withColumnRenamed("store_name", "store")
        .drop("online")
    )
    custom_columns = {
        "order_number": F.col("order_number").cast("int"),
        "month": F.month("date"),
    }
    lines_df.withColumns(custom_columns).write.partitionBy("month").saveAsTable(
        catalog.full_name("sold")
    )
    frame(spark, "daily_sales", EXISTING_ROWS).write.saveAsTable(
        catalog.full_name("daily_sales")
    )
    frame(spark, "product_sales", []).write.saveAsTable(
        catalog.full_name("product_sales")
    )
    orders_df = frame(spark, "pos_orders", [order(1, "2026-03-02 12:00:00")])
    terminals_df = frame(spark, "terminal_map", [{"rnm": "0001", "store": "A"}])

    def warehouse_with_foreign_source(**options):
        sources = {"pos_transactions": [f"table:{catalog.full_name('sold')}"]}
        return Warehouse(spark, catalog.folder, sources=sources, **options)

    with pytest.raises(ForeignTableError, match="in_place"):
        refresh.refresh_all(warehouse_with_foreign_source(), orders_df, terminals_df)
    with pytest.raises(SchemaError, match="partitioned by month"):
        refresh.refresh_all(
            warehouse_with_foreign_source(in_place=True), orders_df, terminals_df
        )
    target = warehouse_with_foreign_source(
        in_place=True, computed={"month": "month(date)"}
    )
    result = refresh.refresh_all(target, orders_df, terminals_df)
    assert result.rows_written == {
        "pos_transactions": 1,
        "daily_sales": 4,
        "product_sales": 1,
    }
    assert to_sorted_tuples(
        target.read("daily_sales", march_range(2, 2)), "revenue"
    ) == [(0,)] * 3 + [(100,)]
    assert target.read("daily_sales").count() == len(EXISTING_ROWS) + 3
    assert to_sorted_tuples(target.read("product_sales"), "revenue") == [(100,)]

    maintenance.reassign_unknown_terminals(target, terminals_df)
    transactions_df = spark.table(catalog.full_name("sold"))
    assert to_sorted_tuples(transactions_df, "store", "month", "revenue") == [
        ("A", 3, 1),
        ("A", 3, 100),
    ]


def test_deduplication_skips_current_week_by_default_and_is_idempotent(spark, catalog):
    prior_monday, sunday, monday = (
        line(f"2026-03-{n} 10:00", product=None) for n in ("02", "08", "09")
    )
    loads = [
        (7, prior_monday),
        (8, prior_monday),
        (8, prior_monday),
        (5, sunday),
        (4, sunday),
        (1, monday),
        (2, monday),
    ]
    rows = [
        make_loaded_line(n, load, "2026-03-10", sale)
        for n, (load, sale) in enumerate(loads)
    ]
    name = catalog.full_name("loaded_lines")
    frame(spark, "loaded_lines", rows).withColumn(
        "note", -F.col("line_id")
    ).write.saveAsTable(name)
    with pytest.raises(ForeignTableError):
        maintenance.purge_doubles(catalog.foreign_table("loaded_lines"))

    table = Warehouse(spark, catalog.folder, in_place=True).foreign_table(
        "loaded_lines"
    )
    with stopped_while_inserting():
        maintenance.purge_doubles(table)
    maintenance.purge_doubles(table)
    assert to_sorted_tuples(spark.table(name), "line_id", "note") == [
        (n, -n) for n in (1, 2, 4, 5, 6)
    ]
    files_before = set(spark.table(name).inputFiles())
    assert maintenance.purge_doubles(table) == ReplaceResult(removed=0, written=0)
    assert set(spark.table(name).inputFiles()) == files_before
    assert maintenance.purge_doubles(table, march_range(9, 9)) == ReplaceResult(
        removed=2, written=1
    )


def test_concurrent_overwrite_with_same_row_count_aborts_replace(spark, create):
    name, original_commit = create(), Journal.commit
    corrected_df = frame(
        spark.newSession(), "daily_sales", [*EXISTING_ROWS[:-1], daily(None, 66)]
    )

    def commit_with_concurrent_overwrite(journal, rows, scope_fn):
        def overwrite_then_get_scope(staged_df):
            corrected_df.write.insertInto(name, overwrite=True)
            return scope_fn(staged_df)

        return original_commit(journal, rows, overwrite_then_get_scope)

    with patch.object(
        Journal, "commit", commit_with_concurrent_overwrite
    ), pytest.raises(ConcurrentWriteError):
        replace(spark, name)
    assert read_revenues(spark, name) == to_sorted_tuples(corrected_df, "revenue")


@pytest.fixture
def load(spark, catalog):
    """Return a function that appends a line dated 2 March to loaded_lines, with an extra tags column."""

    def append(line_id, revenue):
        row = make_loaded_line(
            line_id, line_id, "2026-03-10", line("2026-03-02 10:00", revenue)
        )
        df = frame(spark.newSession(), "loaded_lines", [row])
        tagged_df = df.withColumn("tags", F.create_map(F.lit("id"), "line_id"))
        tagged_df.write.saveAsTable(catalog.full_name("loaded_lines"), mode="append")

    return append


@pytest.fixture
def doubled(spark, catalog, load):
    for line_id, revenue in ((1, 10), (2, 10), (3, 30)):
        load(line_id, revenue)
    return Warehouse(spark, catalog.folder, in_place=True).foreign_table("loaded_lines")


@pytest.mark.parametrize(
    "stop",
    [stopped_while_inserting, lambda: stopped_at(Journal, "_finish")],
    ids=["in the overwrite", "before it"],
)
def test_deduplication_preserves_late_rows_loaded_after_interruption(
    spark, doubled, load, stop
):
    for late_row in ((4, 40), (5, 50)):
        with stop():
            maintenance.purge_doubles(doubled, march_range(2, 2))
        load(*late_row)
    maintenance.purge_doubles(doubled, march_range(2, 2))
    assert to_sorted_tuples(doubled.read(), "line_id", "tags.id") == [
        (n, n) for n in (1, 3, 4, 5)
    ]


def test_concurrent_load_aborts_deduplication(spark, doubled, load):
    original_replace = foreign._PartitionRewriter.replace

    def replace_with_concurrent_load(*args):
        load(4, 40)
        return original_replace(*args)

    with patch.object(
        foreign._PartitionRewriter, "replace", replace_with_concurrent_load
    ):
        with pytest.raises(ConcurrentWriteError):
            maintenance.purge_doubles(doubled, march_range(2, 2))
    assert maintenance.purge_doubles(doubled, march_range(2, 2)) == ReplaceResult(
        removed=4, written=3
    )
    assert to_sorted_tuples(doubled.read(), "line_id") == [(1,), (3,), (4,)]
