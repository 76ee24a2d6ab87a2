"""Table loading and maintenance jobs. Each job runs on a working copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import backfill, fetches, rollups, terminals
from tillbook.operators.deliveries import summarise_orders
from tillbook.plans import deliveries, maintenance, pages, points, refresh
from tillbook.plans.arranged import ArrangedLines
from tillbook.plans.history import OrderHistory
from tillbook.scratch import materialize
from tillbook.sources.warehouse import Warehouse, scratch_catalog

REFRESHED_TABLES = ("pos_transactions", "daily_sales", "product_sales")


def ingest_order_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed pages and list the ingested orders and quarantined pages."""
    source = Warehouse(spark, data_dir)
    target = source.working_copy()
    pages.ingest_pages(target, source.read("order_pages"))
    return fetches.summarise_ingest(
        pages.ingested_orders(target).read(), pages.bad_pages(target).read()
    )


def replay_daily_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay complete fetches as daily overwrites and summarise each day's current fetch."""
    source = Warehouse(spark, data_dir)
    target = source.working_copy()
    pages.replay_fetches(target, source.read("order_pages"))
    applied_fetches = pages.fetch_log(target).read().filter("is_complete")
    return fetches.summarise_replay(applied_fetches, pages.fetched_lines(target).read())


def refresh_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the delivered orders' date range in the transaction table and return the table."""
    source = Warehouse(spark, data_dir)
    target = source.working_copy("pos_transactions")
    orders = source.read_as_found("pos_orders")
    refresh.refresh_transactions(target, orders, source.read("terminal_map"))
    return target.lines()


def refresh_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily sales table for all transaction dates and return it."""
    source = Warehouse(spark, data_dir)
    target = source.working_copy("daily_sales")
    refresh.refresh_daily_sales(target, source=source)
    return target.read("daily_sales")


def refresh_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product sales table for all transaction dates and return it."""
    source = Warehouse(spark, data_dir)
    target = source.working_copy()
    refresh.refresh_product_sales(target, source=source)
    return target.read("product_sales")


def refresh_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all three tables and summarise them per refreshed date and store."""
    source = Warehouse(spark, data_dir)
    target = source.working_copy(*REFRESHED_TABLES)
    run = refresh.refresh_all(
        target, source.read_as_found("pos_orders"), source.read("terminal_map")
    )
    return refresh.summarise_run(target, run.dates)


def refresh_from_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh catalog tables from current order versions and aggregate lines per store and day."""
    source = Warehouse(spark, data_dir)
    orders = source.read_as_found("pos_orders")
    terminal_map = source.read("terminal_map")
    with scratch_catalog(spark) as target:
        target.import_tables(source, *REFRESHED_TABLES)
        refresh.refresh_from_current_orders(target, orders, terminal_map)
        return materialize(rollups.aggregate_store_days(target.lines()))


def refresh_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all three tables from the landed pages and summarise the changed dates."""
    source = Warehouse(spark, data_dir)
    target = source.working_copy(*REFRESHED_TABLES)
    run = refresh.refresh_from_pages(
        target, source.read("order_pages"), source.read("terminal_map")
    )
    return refresh.summarise_run(target, run.dates)


def refresh_point_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each fully fetched point and day in an externally owned table; return totals."""
    source = Warehouse(spark, data_dir)
    with scratch_catalog(spark, in_place=True) as target:
        target.import_tables(source, points.POINT_LINES_TABLE)
        points.refresh_point_days(
            target, source.read("order_pages"), source.read("terminal_map")
        )
        return materialize(
            points.aggregate_point_days(target.read(points.POINT_LINES_TABLE))
        )


def snapshot_shift_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite half-month shift snapshots from the fetched sheets and return the table."""
    source = Warehouse(spark, data_dir)
    target = source.working_copy("shift_snapshots")
    maintenance.snapshot_rota(target, source.read("shift_sheets"))
    return target.read("shift_snapshots")


def merge_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries in batches and summarise the current orders."""
    source = Warehouse(spark, data_dir)
    target = source.working_copy()
    deliveries.merge_backlog(target, source.read("pos_orders"))
    return summarise_orders(deliveries.read_current_orders(target))


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order history in batches and return every order version with its changes."""
    source = Warehouse(spark, data_dir)
    history = OrderHistory(source.working_copy())
    for batch in deliveries.batch_by_arrival_date(source.read("pos_orders")):
        history.add(batch)
    return history.read()


def purge_doubles_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all completed weeks of the loader's table in place and return the table."""
    with scratch_catalog(spark, in_place=True) as target:
        target.import_tables(Warehouse(spark, data_dir), "loaded_lines")
        maintenance.purge_doubles(target.foreign_table("loaded_lines"))
        return materialize(target.read("loaded_lines"))


def arrange_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines to a bucketed table and profile each store and day without a shuffle."""
    with scratch_catalog(spark) as target:
        bucketed_lines = ArrangedLines(target)
        bucketed_lines.replace_range(Warehouse(spark, data_dir).lines())
        return materialize(bucketed_lines.store_day_profiles())


def remap_unknown_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign lines from newly mapped terminals and summarise the result per store and day."""
    source = Warehouse(spark, data_dir)
    target = source.working_copy("pos_transactions")
    reassignment = maintenance.reassign_unknown_terminals(
        target, source.read("terminal_map")
    )
    return terminals.summarise_reassignments(target.lines(), reassignment.moves)


def backfill_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what a backfill from the legacy sales sheet would insert and skip per store."""
    read = Warehouse(spark, data_dir).read
    return backfill.preview_backfill(
        backfill.build_candidate_rows(
            read("legacy_sales"), read("store_renames"), read("daily_sales")
        )
    )
