"""Validate fetches from the POS service. Each fetch holds one sales point's pages for one day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.amounts import exact_sum
from tillbook.functions.lines import NON_FISCAL
from tillbook.operators.flatten import is_deleted, is_set, length, modifiers, order_time
from tillbook.operators.joins import with_group_aggregates
from tillbook.sources.pages import FETCH_KEY, PAGE_KEY

POINT_DAY_KEY = ("point_id", "sales_day")


def audit_fetches(page_metadata: DataFrame) -> DataFrame:
    """Report each fetch's completeness status and whether its day needs to be refetched."""
    pages = page_metadata.groupBy(
        *PAGE_KEY, "is_good", "order_count", "has_more"
    ).count()
    expected_page_count = F.greatest(F.max("page_no").cast("long") + 1, F.lit(0))
    fetches = pages.groupBy(*FETCH_KEY).agg(
        F.count("*").alias("page_count"),
        F.sum(F.col("count") - 1).alias("repeated_pages"),
        F.count_if(~F.col("is_good")).alias("bad_pages"),
        (expected_page_count - F.count_if(F.col("page_no") >= 0)).alias(
            "missing_pages"
        ),
        F.sum("order_count").alias("order_count"),
        F.max_by("has_more", "page_no").alias("promises_more"),
    )
    status = (
        F.when(F.col("bad_pages") > 0, "corrupt")
        .when(F.col("missing_pages") > 0, "holes")
        .when(F.col("promises_more"), "cut_short")
        .otherwise("complete")
    )
    is_latest = F.col("fetched_at") == F.max("fetched_at").over(
        Window.partitionBy(*POINT_DAY_KEY)
    )
    return (
        fetches.withColumn("status", status)
        .withColumn("refetch", is_latest & (F.col("status") != "complete"))
        .drop("promises_more")
    )


def check_fetch_completeness(parsed_pages: DataFrame) -> DataFrame:
    """Return each fetch's ``last_page`` and ``is_complete`` flag.

    ``last_page`` is the first valid page where ``has_more`` is false. A fetch is complete if every
    page up to that one is present and readable. Later pages are ignored.
    """
    pages = parsed_pages.select(*PAGE_KEY, "is_good", "has_more")
    is_valid = F.col("is_good") & (F.col("page_no") >= 0)
    last_page = F.min(F.when(is_valid & ~F.col("has_more"), F.col("page_no")))
    valid_page_count = F.count_if(is_valid & (F.col("page_no") <= F.col("last_page")))
    return (
        with_group_aggregates(pages, FETCH_KEY, last_page=last_page)
        .groupBy(*FETCH_KEY, "last_page")
        .agg((valid_page_count - 1).eqNullSafe(F.col("last_page")).alias("is_complete"))
    )


def get_latest_fetches(complete_fetches: DataFrame) -> DataFrame:
    """Return the latest fetch per sales point and day, with the number of fetches it replaces."""
    return complete_fetches.groupBy(*POINT_DAY_KEY).agg(
        F.max("fetched_at").alias("fetched_at"),
        (F.count("*") - 1).alias("replaced_fetches"),
    )


def get_covered_terminal_days(complete_days: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each ``rnm`` and ``date`` where all points using the terminal have a complete fetch.

    Sales without a terminal are excluded: they can come from any sales point, so no fetch is
    guaranteed to cover them all.
    """
    terminals = (
        orders.filter(F.col("rnm") != NON_FISCAL).select("point_id", "rnm").distinct()
    )
    return (
        complete_days.join(
            with_group_aggregates(terminals, ["rnm"], points=F.count("*")), "point_id"
        )
        .groupBy("rnm", F.col("sales_day").alias("date"), "points")
        .count()
        .filter(F.col("count") == F.col("points"))
        .select("rnm", "date")
    )


def summarise_replay(complete_fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``get_latest_fetches`` with the order, line and quantity totals each fetch loaded."""
    is_first_order_line = (F.col("item_no") == 1) & (F.col("position_no") == 0)
    totals = lines.groupBy(*POINT_DAY_KEY).agg(
        F.count_if(is_first_order_line).alias("order_count"),
        F.count("*").alias("line_count"),
        exact_sum("qty").cast("double").alias("qty"),
    )
    return (
        get_latest_fetches(complete_fetches)
        .join(totals, list(POINT_DAY_KEY), "left")
        .fillna(0)
    )


def summarise_ingest(orders: DataFrame, bad_pages: DataFrame) -> DataFrame:
    """Return one flat summary row per parsed order and one per unreadable page."""
    modifier_count = F.aggregate(
        "sale_nomenclatures", F.lit(0), lambda acc, item: acc + length(modifiers(item))
    )
    order_rows = orders.select(
        *PAGE_KEY,
        "position",
        F.when(order_time().isNull(), "bad_time").otherwise("ok").alias("status"),
        "number",
        order_time().alias("datetime"),
        "customer_name",
        is_deleted().alias("deleted"),
        is_set(F.col("is_return")).alias("is_return"),
        length("payments").alias("payment_count"),
        length("sale_nomenclatures").alias("item_count"),
        F.zeroifnull(modifier_count).alias("modifier_count"),
    )
    bad_page_rows = bad_pages.select(
        *PAGE_KEY, F.lit(0).alias("position"), F.lit("bad_page").alias("status")
    )
    return order_rows.unionByName(bad_page_rows, allowMissingColumns=True)
