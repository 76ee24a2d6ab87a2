"""Tests for ingesting raw pages and merging redelivered orders across multiple runs."""

import json

import pytest
from pyspark.sql import functions as F

from tests.awkward import as_service_json, generate_edge_case_tables
from tests.builders import (
    at,
    day,
    frame,
    item,
    line,
    make_lines_df,
    order,
    to_sorted_tuples,
)
from tests.comparing import assert_same_rows, run_sql
from tests.plans import executed_plans, find_table_scans
from tests.stops import stopped_while_writing
from tillbook.operators.deliveries import summarise_orders
from tillbook.operators.fetches import audit_fetches
from tillbook.operators.flatten import transactions
from tillbook.plans import deliveries, pages, refresh
from tillbook.queries.loading_sql import CURRENT_ORDERS
from tillbook.sources.pages import summarize_pages, read_page_files
from tillbook.sources.warehouse import Warehouse


def page(hour, *products, page_no=0, has_more=False, point_id=1):
    orders = [
        {"SaleNomenclatures": [{"Name": name, "Quantity": 1}]} for name in products
    ]
    return {
        "point_id": point_id,
        "sales_day": day("2026-03-02"),
        "fetched_at": at(f"2026-03-02 {hour}:00"),
        "page_no": page_no,
        "body": json.dumps({"orders": orders, "outcome": {"hasMore": has_more}}),
    }


def test_refresh_from_page_files_matches_flattened_orders(spark, tmp_path, awkward_dir):
    source = Warehouse(spark, awkward_dir)
    documents = as_service_json(generate_edge_case_tables()["pos_orders"])
    for sales_day, orders in (
        ("2026-03-07", documents[:100]),
        ("2026-03-10", documents[100:]),
    ):
        partition_path = (
            f"point_id=1/sales_day={sales_day}/fetched_at=2026-03-11 01%3A00%3A00"
        )
        page_file = tmp_path / "landed" / partition_path / "page_no=0" / "answer.json"
        page_file.parent.mkdir(parents=True)
        page_file.write_text(json.dumps({"orders": orders}, indent=2, default=str))
    target = Warehouse(spark, str(tmp_path / "warehouse"))
    pages_df = read_page_files(spark, f"{tmp_path}/landed")
    terminals_df = source.read("terminal_map")

    refresh.refresh_from_pages(target, pages_df, terminals_df)

    assert to_sorted_tuples(pages_df, "fetched_at") == [(at("2026-03-11 01:00"),)] * 2
    assert_same_rows(
        target.lines(), transactions(source.read("pos_orders"), terminals_df)
    )


def make_sales_page(point_id, sales_day, *sales, hour=23):
    """Build a complete single-page fetch from ``(terminal, time, price)`` sales."""
    orders = [
        order(
            1,
            sale_time,
            payments=[{"kkt_number": rnm}],
            sale_nomenclatures=[item(price=price)],
        )
        for rnm, sale_time, price in sales
    ]
    body = json.dumps({"orders": as_service_json(orders)}, default=str)
    return page(hour, point_id=point_id) | {"sales_day": day(sales_day), "body": body}


def test_refresh_replaces_only_rows_covered_by_complete_fetch(spark, warehouse):
    terminals_df = frame(spark, "terminal_map", [{"rnm": "0001", "store": "A"}])
    existing_rows = [
        line("2026-03-02 09:00", 600),
        line("2026-03-02 09:00", 700, store_name="B", rnm="0002"),
        line("2026-03-02 09:00", 50, store_name="C", rnm="Non-Fiscal"),
        line("2026-03-03 09:00", 800),
        line("2026-03-05 09:00", 900),
    ]
    warehouse.table("pos_transactions").append(make_lines_df(spark, existing_rows))
    refresh.refresh_rollups(warehouse)

    def refresh_and_get_revenues(*page_rows):
        result = refresh.refresh_from_pages(
            warehouse, frame(spark, "order_pages", page_rows), terminals_df
        )
        line_revenues, daily_revenues, product_revenues = (
            [
                revenue
                for (revenue,) in to_sorted_tuples(
                    warehouse.read(table_name), "revenue"
                )
                if revenue
            ]
            for table_name in ("pos_transactions", "daily_sales", "product_sales")
        )
        assert line_revenues == daily_revenues == product_revenues
        return line_revenues, result

    # The error responses are synthetic.
    error_response = {"body": "<html>busy</html>"}
    revenues, result = refresh_and_get_revenues(
        make_sales_page(
            1,
            "2026-03-02",
            ("0001", "2026-03-02 10:00:00", 1),
            ("", "2026-03-02 11:00:00", 2),
        ),
        make_sales_page(
            1, "2026-03-04", ("0001", "2026-03-04 10:00:00", 3), ("0001", "soon", 4)
        ),
        make_sales_page(2, "2026-03-02") | error_response,
        make_sales_page(1, "2026-03-05") | error_response,
    )
    assert revenues == [1, 2, 3, 50, 700, 800, 900]
    assert to_sorted_tuples(result.failed_days) == [
        (1, day("2026-03-05")),
        (2, day("2026-03-02")),
    ]
    assert to_sorted_tuples(result.untimed_lines, "revenue") == [(4,)]

    empty_page = make_sales_page(1, "2026-03-02") | {
        "fetched_at": at("2026-03-09 01:00")
    }
    assert refresh_and_get_revenues(empty_page)[0] == [3, 50, 700, 800, 900]


def test_ingest_audit_and_replay_reject_malformed_json_but_allow_type_mismatches(
    spark, warehouse
):
    # The first two bodies are deliberately malformed JSON; the rest contain type mismatches.
    bodies = [
        '{"orders":[]},"outcome":{"hasMore":true}',
        '{"orders":[]},{"seal of the body":0}]',
        '{"orders":[{"Number":"A-17","SaleNomenclatures":[{"Quantity":3}]}]}',
        '{"orders":[{"Number":5,"SaleNomenclatures":[{"Quantity":"2"}]}]}',
        '{"orders":[7,{"Number":6,"SaleNomenclatures":[{"Quantity":4}]}],"outcome":[1]}',
    ]
    page_rows = [page(10, point_id=n) | {"body": body} for n, body in enumerate(bodies)]
    pages_df = frame(spark, "order_pages", page_rows)

    audit_rows = to_sorted_tuples(
        audit_fetches(summarize_pages(pages_df)), "point_id", "status", "refetch"
    )
    assert [row[1:] for row in audit_rows] == [("corrupt", True)] * 2 + [
        ("complete", False)
    ] * 3
    pages.ingest_pages(warehouse, pages_df)
    assert to_sorted_tuples(pages.bad_pages(warehouse).read(), "point_id") == [
        (0,),
        (1,),
    ]
    assert to_sorted_tuples(pages.replay_fetches(warehouse, pages_df), "point_id") == [
        (0,),
        (1,),
    ]
    replayed_rows = to_sorted_tuples(
        pages.fetched_lines(warehouse).read(), "point_id", "order_number", "qty"
    )
    assert replayed_rows == [(2, None, 3), (3, 5, 2), (4, 6, 4)]


def test_ingest_is_idempotent_and_preserves_raw_body_of_bad_pages(spark, warehouse):
    # The body of the second fetch is deliberately truncated.
    morning_pages = [
        page(10, "Tea"),
        page(10, "Tea"),
        page(11) | {"body": '{"orders": ['},
    ]
    for page_rows in (morning_pages, morning_pages, [page(12, "Cake")]):
        pages.ingest_pages(warehouse, frame(spark, "order_pages", page_rows))
    ingested_df = pages.ingested_orders(warehouse).read()
    assert to_sorted_tuples(ingested_df, "sale_nomenclatures.name") == [
        (["Cake"],),
        (["Tea"],),
    ]
    assert to_sorted_tuples(pages.bad_pages(warehouse).read(), "body") == [
        ('{"orders": [',)
    ]


def test_only_newer_complete_fetch_replaces_sales_day(spark, warehouse):
    def replay(*page_rows):
        incomplete_df = pages.replay_fetches(
            warehouse, frame(spark, "order_pages", page_rows)
        )
        products = to_sorted_tuples(pages.fetched_lines(warehouse).read(), "product")
        return [name for (name,) in products], [
            row.fetched_at.hour for row in incomplete_df.collect()
        ]

    first_page = page(14, "Cake", has_more=True)
    assert replay(page(12, "Tea"), page(12, "Pie", point_id=2)) == (["Pie", "Tea"], [])
    assert replay(page(10, "Stale"), first_page) == (["Pie", "Tea"], [14])

    complete_fetch = (
        first_page,
        page(14, "Bun", page_no=1),
        page(14, "Stray", page_no=2),
    )
    with stopped_while_writing("fetched_lines.parquet"):
        replay(*complete_fetch)
    with stopped_while_writing("fetch_log.parquet"):
        replay(*complete_fetch)
    assert replay(*complete_fetch) == (["Bun", "Cake", "Pie"], [])
    assert replay(page(16)) == (["Pie"], [])
    assert pages.fetch_log(warehouse).read().filter("is_complete").count() == 5


def test_merge_handles_overlapping_and_out_of_order_batches(
    spark, warehouse, awkward_dir
):
    orders_df = spark.read.parquet(f"{awkward_dir}/pos_orders.parquet")
    batches = [
        orders_df.filter(F.pmod(F.hash("delivery_id"), 3) == n) for n in range(3)
    ]
    deliveries.merge_deliveries(warehouse, batches[2])
    with stopped_while_writing("merged_orders.parquet"):
        deliveries.merge_deliveries(warehouse, batches[0])
    for batch_df in (batches[1].union(batches[0]), batches[2]):
        deliveries.merge_deliveries(warehouse, batch_df)
    merged_df = summarise_orders(deliveries.read_current_orders(warehouse))
    assert_same_rows(merged_df, run_sql(awkward_dir, CURRENT_ORDERS))


@pytest.mark.parametrize(("hour", "expected"), [(11, []), (13, [(2, 2)])])
def test_only_newer_version_restores_deleted_order(spark, warehouse, hour, expected):
    deleted_version = order(
        1, None, number=7, deleted=True, received_at=at("2026-03-02 12:00")
    )
    active_version = order(2, None, number=7, received_at=at(f"2026-03-02 {hour}:00"))
    for delivery in (deleted_version, active_version):
        deliveries.merge_deliveries(warehouse, frame(spark, "pos_orders", [delivery]))
    current_df = summarise_orders(deliveries.read_current_orders(warehouse))
    assert to_sorted_tuples(current_df, "delivery_id", "deliveries") == expected


def test_duplicate_deliveries_with_null_fields_are_recorded_once(spark, warehouse):
    noon = "2026-03-02 12:00:00"
    orders_with_nulls = [
        order(1, None),
        order(2, noon, number=None),
        order(3, noon, point_id=None),
    ]
    for batch in (
        [*orders_with_nulls, *orders_with_nulls],
        [*orders_with_nulls[:2], order(4, noon, number=1)],
    ):
        merge_result = deliveries.merge_deliveries(
            warehouse, frame(spark, "pos_orders", batch)
        )
    receipts_df = spark.read.parquet(warehouse.path("order_receipts"))
    assert to_sorted_tuples(receipts_df, "delivery_id") == [(1,), (2,), (3,), (4,)]
    current_rows = to_sorted_tuples(
        deliveries.read_current_orders(warehouse), "delivery_id", "deliveries"
    )
    assert current_rows == [(2, 1), (3, 1), (4, 2)]
    assert to_sorted_tuples(merge_result.days, "date") == [
        (day("2026-03-02"),),
        (None,),
    ]


def test_initial_merge_reads_batch_twice_and_writes_orders_once(spark, warehouse):
    orders_df = frame(spark, "pos_orders", [order(1, "2026-03-02 12:00:00")])
    read_count = spark.sparkContext.accumulator(0)
    instrumented_df = orders_df.rdd.map(lambda row: read_count.add(1) or row).toDF(
        orders_df.schema
    )
    with executed_plans(spark) as plans:
        deliveries.merge_deliveries(warehouse, instrumented_df)
    assert read_count.value == 2
    assert not find_table_scans("merged_orders.parquet.journal", *plans)


def test_rerun_completes_interrupted_initial_merge(spark, warehouse):
    batch_df = frame(
        spark, "pos_orders", [order(n, None, number=n % 3) for n in (1, 2, 3, 3, 4)]
    )
    with stopped_while_writing("merged_orders.parquet"):
        deliveries.merge_deliveries(warehouse, batch_df)
    deliveries.merge_deliveries(warehouse, batch_df)
    current_rows = to_sorted_tuples(
        deliveries.read_current_orders(warehouse), "delivery_id", "deliveries"
    )
    assert current_rows == [(2, 1), (3, 1), (4, 2)]


def test_merge_scans_only_arrival_date_partitions_of_affected_orders(spark, warehouse):
    def make_delivery(delivery_id, number, day_of_month):
        return order(
            delivery_id, None, number=number, received_at=at(f"2026-03-0{day_of_month}")
        )

    initial_deliveries = [make_delivery(n, n, n) for n in (1, 2, 3)]
    deliveries.merge_deliveries(
        warehouse, frame(spark, "pos_orders", initial_deliveries)
    )
    with executed_plans(spark) as plans:
        deliveries.merge_deliveries(
            warehouse, frame(spark, "pos_orders", [make_delivery(9, 2, 4)] * 2)
        )
    scans = find_table_scans("merged_orders.parquet/", *plans)
    assert scans and all(
        "(1 paths)" in scan and "date=2026-03-02" in scan for scan in scans
    )
    current_rows = to_sorted_tuples(
        deliveries.read_current_orders(warehouse), "delivery_id", "deliveries"
    )
    assert current_rows == [(1, 1), (3, 1), (9, 2)]


def test_delivery_is_removed_from_quarantine_once_terminal_is_mapped(spark, warehouse):
    orders_df = frame(
        spark, "pos_orders", [order(1, "2026-03-02 12:00:00"), order(2, "", number=1)]
    )

    def audit(*terminals):
        terminals_df = frame(
            spark, "terminal_map", [{"rnm": rnm, "store": "A"} for rnm in terminals]
        )
        return deliveries.audit_orders(warehouse, orders_df, terminals_df).counts

    assert audit() == {"unknown_terminal": 2, "bad_time": 1, "repeated": 1}
    assert audit("0001") == {"bad_time": 1, "repeated": 1}
    quarantined_df = deliveries.faulty_orders(warehouse).read()
    assert to_sorted_tuples(quarantined_df, "delivery_id", "problems") == [
        (2, ["bad_time", "repeated"])
    ]
