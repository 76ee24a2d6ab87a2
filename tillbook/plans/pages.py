"""Ingestion jobs for landed POS API pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.calendar import DAY
from tillbook.operators import fetches, flatten
from tillbook.operators.fetches import POINT_DAY_KEY
from tillbook.schemas import (
    DATE,
    BOOLEAN,
    INT,
    TIMESTAMP_NTZ,
    LONG,
    ORDER_FIELDS,
    ORDER_PAGES,
    STRING,
    TRANSACTIONS,
    make_struct,
)
from tillbook.scratch import materialize
from tillbook.session import run_concurrently
from tillbook.sinks.indexes import SaleDateIndex
from tillbook.sinks.tables import PartitionLayout, PartitionedTable
from tillbook.sources.pages import FETCH_KEY, PAGE_KEY, page_orders, parse_pages
from tillbook.sources.warehouse import Warehouse

_SALES_DAY_LAYOUT = PartitionLayout("sales_day", lambda: F.col("sales_day"), DAY)
_FETCH_KEY_FIELDS = {"point_id": LONG, "sales_day": DATE, "fetched_at": TIMESTAMP_NTZ}


def ingested_orders(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of typed, nested orders, with one row per order and fetch."""
    schema = make_struct(**_FETCH_KEY_FIELDS, page_no=INT, position=INT, **ORDER_FIELDS)
    return warehouse.side_table("ingested_orders", schema, _SALES_DAY_LAYOUT)


def bad_pages(warehouse: Warehouse) -> PartitionedTable:
    """Return the quarantine table for pages that are not JSON objects, including their raw bodies."""
    return warehouse.side_table("bad_pages", ORDER_PAGES, _SALES_DAY_LAYOUT)


def fetch_log(warehouse: Warehouse) -> PartitionedTable:
    """Return the log of fetches processed by ``replay_fetches``, each with a completeness flag."""
    schema = make_struct(**_FETCH_KEY_FIELDS, last_page=INT, is_complete=BOOLEAN)
    return warehouse.side_table("fetch_log", schema, _SALES_DAY_LAYOUT)


def fetched_lines(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of lines from the latest complete fetch per sales point and day."""
    lineage_fields = make_struct(
        **_FETCH_KEY_FIELDS, page_no=INT, position=INT, item_no=INT, position_no=INT
    )
    schema = StructType(
        [
            *lineage_fields,
            *(field for field in TRANSACTIONS if field.name != "store_name"),
        ]
    )
    return warehouse.side_table("fetched_lines", schema, _SALES_DAY_LAYOUT)


def get_fetch_sale_date_index(warehouse: Warehouse) -> SaleDateIndex:
    """Return the sale date index, needed because a fetch can include sales outside its requested day."""
    return SaleDateIndex(fetched_lines(warehouse), F.col("date"))


def booked_orders(warehouse: Warehouse) -> PartitionedTable:
    """Return the history of fetched orders loaded into the transaction table, which has no point ID."""
    schema = make_struct(
        point_id=LONG,
        sales_day=DATE,
        date=DATE,
        rnm=STRING,
        datetime=TIMESTAMP_NTZ,
        order_number=LONG,
    )
    return warehouse.side_table("booked_orders", schema, _SALES_DAY_LAYOUT)


def ingest_pages(target: Warehouse, pages: DataFrame) -> None:
    """Upsert orders from valid pages and quarantine malformed pages. Idempotent per page."""
    parsed = materialize(parse_pages(pages))
    page_keys = parsed.select(*PAGE_KEY)
    malformed_pages = parsed.filter(~F.col("is_good")).withColumnRenamed(
        "bad_body", "body"
    )
    steps = {
        "orders": partial(
            ingested_orders(target).merge, page_orders(parsed), page_keys
        ),
        "quarantine": partial(bad_pages(target).merge, malformed_pages, page_keys),
    }
    run_concurrently(target.spark, steps)


def replay_fetches(target: Warehouse, pages: DataFrame) -> DataFrame:
    """Overwrite lines per sales point and day from complete fetches; return the incomplete fetches.

    Only the latest new fetch of a day is written, since it supersedes the rest, and fetches older
    than the stored one are ignored. A fetch is logged after its lines are written and skipped on
    later runs, so a failure between the two steps only repeats an idempotent overwrite.
    """
    log_table = fetch_log(target)
    log_table.prepare()
    applied_fetches = log_table.read_partitions(log_table.partitions_of(pages)).filter(
        "is_complete"
    )
    parsed = materialize(
        parse_pages(pages.join(applied_fetches, list(FETCH_KEY), "left_anti"))
    )
    fetch_status = materialize(fetches.check_fetch_completeness(parsed))

    complete_fetches = fetch_status.filter("is_complete")
    latest_fetches = fetches.get_latest_fetches(
        applied_fetches.unionByName(complete_fetches)
    )
    fetches_to_apply = complete_fetches.join(
        latest_fetches, list(FETCH_KEY), "left_semi"
    )
    pages_to_load = parsed.join(fetches_to_apply, list(FETCH_KEY)).filter(
        F.col("page_no").between(0, F.col("last_page"))
    )
    lines = flatten.order_lines(page_orders(pages_to_load))
    get_fetch_sale_date_index(target).note(lines)
    fetched_lines(target).merge(lines, fetches_to_apply.select(*POINT_DAY_KEY))
    log_table.merge(fetch_status, fetch_status.select(*FETCH_KEY))
    return fetch_status.filter(~F.col("is_complete")).select(*FETCH_KEY)
