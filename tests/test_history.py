"""Tests for order version history and how much data batches and lookups scan as it grows."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import at, frame, item, order, to_sorted_tuples, make_order_version
from tests.comparing import assert_same_rows, run_sql
from tests.plans import opened_files
from tests.stops import stopped_while_writing
from tillbook.operators.ranking import with_adjacent_rows
from tillbook.plans import refresh
from tillbook.plans.history import OrderHistory
from tillbook.queries.loading_sql import ORDER_VERSIONS
from tillbook.session import preferred_setting
from tillbook.sources.warehouse import Warehouse

POINTS, ORDERS_A_DAY = 4, 20


def keys(spark, *orders):
    return spark.createDataFrame(orders, "point_id long, number long, delivery_id long")


def test_out_of_order_delivery_updates_existing_versions(spark, catalog):
    history = OrderHistory(catalog)
    # These payloads are equivalent: a null flag means false, and a null entry has all-null fields.
    sparse_payload = {
        "payments": [None],
        "sale_nomenclatures": [item(price=10.0, check_discount=-0.0)],
    }
    explicit_payload = {"payments": [{"nonfiscal": False}], "is_return": False}
    explicit_payload["sale_nomenclatures"] = [item(price=10.0, check_discount=0.0)]
    deliveries = [
        make_order_version(1, 7, 1, **sparse_payload),
        make_order_version(2, 7, 1, **explicit_payload),
        make_order_version(3, 7, 1, 12.5),
        make_order_version(4, 7, 1, 12.5, deleted=True),
        make_order_version(5, 7, 1, 12.5),
        make_order_version(6, None, 1, 3.0),
        make_order_version(7, None, 1, 3.0),
    ]

    def add_and_get_versions(*new_deliveries):
        history.add(frame(spark, "pos_orders", new_deliveries))
        select_exprs = (
            "version_no",
            "day(superseded_at)",
            "change",
            "gross",
            "gross_change",
        )
        return to_sorted_tuples(
            history.versions_of(keys(spark, (1, 7, None))).selectExpr(*select_exprs)
        )

    assert add_and_get_versions(*deliveries[2::2]) == [
        (1, 15, "new", 12.5, 12.5),
        (2, None, "repeat", 12.5, 0),
    ]
    assert add_and_get_versions(*deliveries) == [
        (1, 12, "new", 10, 10),
        (2, 13, "repeat", 10, 0),
        (3, 14, "corrected", 12.5, 2.5),
        (4, 15, "voided", 0, -12.5),
        (5, None, "restored", 12.5, 12.5),
    ]
    other_versions_df = history.versions_of(
        keys(spark, (1, None, 7), (1, 6, None), (2, 7, None))
    )
    assert to_sorted_tuples(other_versions_df, "delivery_id", "change") == [(7, "new")]
    assert history.versions_of(keys(spark)).count() == 0


def test_history_handles_overlapping_interrupted_and_out_of_order_batches(
    spark, warehouse, awkward_dir, tmp_path
):
    history = OrderHistory(warehouse)
    orders_df = Warehouse(spark, awkward_dir).read("pos_orders")
    batches = [
        orders_df.filter(F.pmod(F.hash("delivery_id"), 3) == n) for n in range(3)
    ]
    with stopped_while_writing("order_history.parquet"):
        history.add(batches[2])
    history.add(batches[0].union(batches[0]))
    for index_path in ("index/files", "index/months"):
        with stopped_while_writing(index_path):
            history.add(batches[1])
    history.add(batches[1])
    files_before = set(tmp_path.rglob("*.parquet"))
    history.add(orders_df)
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert_same_rows(history.read(), run_sql(awkward_dir, ORDER_VERSIONS))


def test_rows_of_skewed_key_are_numbered_across_partitions(spark):
    group_key = F.when(F.col("id") % 4 > 0, None).otherwise(F.col("id") % 40)
    skewed_df = spark.range(400).withColumn("group", group_key)
    with preferred_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        ranked_df = with_adjacent_rows(skewed_df, ["group"], ["id"])
    assert len(ranked_df.inputFiles()) == 8

    ids_by_key = {}
    for row_id, key in to_sorted_tuples(skewed_df):
        ids_by_key.setdefault(key, []).append(row_id)
    expected = (
        zip(ids, range(1, 400), [None, *ids], [*ids[1:], None])
        for ids in ids_by_key.values()
    )
    actual = to_sorted_tuples(ranked_df, "id", "place", "previous.id", "next.id")
    assert actual == sorted(row for group_rows in expected for row in group_rows)


def make_daily_order(days_ago, point_id, order_index):
    """Build an order received at its sale time, with order numbers increasing across days."""
    order_time = at("2026-03-28 12:00") - timedelta(days_ago)
    sequence_no = order_index - days_ago * ORDERS_A_DAY
    fields = {
        "point_id": point_id,
        "number": 10_000 + sequence_no,
        "received_at": order_time,
    }
    return order(sequence_no * POINTS + point_id, str(order_time), **fields)


def make_orders_for_days(day_offsets):
    point_order_pairs = [
        (point_id, order_index)
        for point_id in range(POINTS)
        for order_index in range(ORDERS_A_DAY)
    ]
    return [
        make_daily_order(days_ago, *pair)
        for days_ago in day_offsets
        for pair in point_order_pairs
    ]


def add_to_history(target, orders):
    OrderHistory(target).add(orders)


def refresh_tables(target, orders):
    refresh.refresh_from_current_orders(
        target, orders, frame(target.spark, "terminal_map", [])
    )


@pytest.mark.parametrize("job", [add_to_history, refresh_tables])
def test_batch_scan_size_is_constant_when_history_grows_tenfold(spark, tmp_path, job):
    correction = make_daily_order(6, 1, 1) | {
        "delivery_id": 10**6,
        "received_at": at("2026-03-29 12:00"),
    }
    batch_df = frame(spark, "pos_orders", [*make_orders_for_days([-1]), correction])

    def get_scanned_files(history_days):
        target = Warehouse(spark, str(tmp_path / str(history_days)))
        job(
            target,
            frame(spark, "pos_orders", make_orders_for_days(range(0, history_days, 2))),
        )
        with opened_files(spark, target.folder) as file_sizes:
            job(target, batch_df)
        # Only the month index may grow: one row per point and month, or two at a bitmap word boundary.
        (month_index_dir,) = (tmp_path / str(history_days)).glob("*.index/months")
        monthly_counts_df = (
            spark.read.parquet(str(month_index_dir)).groupBy("point_id", "date").count()
        )
        assert monthly_counts_df.filter("count > 2").isEmpty()
        return {
            path: size
            for path, size in file_sizes.items()
            if not path.startswith(str(month_index_dir))
        }

    short_history_files = get_scanned_files(28)
    long_history_files = get_scanned_files(280)
    assert len(long_history_files) == len(short_history_files) > 0
    assert sum(long_history_files.values()) == pytest.approx(
        sum(short_history_files.values()), rel=0.05
    )
    corrected_partitions = {
        "arrival_day=2026-03-22",
        "date=2026-03-22",
        "month_start=2026-03-01",
    }
    assert {path.split("/")[-2] for path in long_history_files} <= corrected_partitions


def test_lookup_scans_only_files_containing_requested_orders(spark, warehouse):
    history = OrderHistory(warehouse)
    boundary_numbers = (-(2**63), -1, 2**63 - 1)
    boundary_orders = [
        order(10**6 + n, None, number=number)
        for n, number in enumerate(boundary_numbers)
    ]
    history.add(
        frame(
            spark,
            "pos_orders",
            [*make_orders_for_days(range(0, 90, 9)), *boundary_orders],
        )
    )

    def look_up(*order_numbers):
        keys_df = keys(spark, *((1, n, None) for n in order_numbers))
        versions_df = history.versions_of(keys_df.drop("delivery_id"))
        return [number for (number,) in to_sorted_tuples(versions_df, "number")], len(
            versions_df.inputFiles()
        )

    old_order_number = make_daily_order(81, 1, 3)["number"]
    assert look_up(old_order_number, old_order_number) == ([old_order_number], 1)
    assert look_up(old_order_number + ORDERS_A_DAY) == ([], 0)
    assert look_up(*boundary_numbers) == (list(boundary_numbers), 1)
