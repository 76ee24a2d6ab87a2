"""Run a job against a warehouse directory: ``python -m tillbook <job> <warehouse> [options]``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import Field, fields, replace
from datetime import date, timedelta
from importlib import import_module
from pkgutil import iter_modules
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import queries
from tillbook.config import (
    TAPIOCA_PORTION,
    CookingSettings,
    Ingredient,
    MonthlyThresholds,
)
from tillbook.functions.amounts import sum_where
from tillbook.functions.calendar import DAY, WEEK, DateRange
from tillbook.operators import cooking
from tillbook.operators.menu import Menu
from tillbook.plans import deliveries, maintenance, pages, points, refresh, studies
from tillbook.plans.arranged import ArrangedLines
from tillbook.plans.history import OrderHistory
from tillbook.plans.inputs import load_menu
from tillbook.plans.monthly_report import MonthlyReport
from tillbook.plans.summaries import OrderSummaries
from tillbook.plans.weekly_report import WeeklyReport, WeeklySettings
from tillbook.schemas import TABLE_SCHEMAS
from tillbook.session import build_session
from tillbook.sinks.exports import write_parquet
from tillbook.sinks.feed import WEIGHT_COLUMN
from tillbook.sources import sheets
from tillbook.sources.pages import read_page_files
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.alerts import (
    CashAlerts,
    PlanOverruns,
    SilentTills,
    StockoutAlerts,
)
from tillbook.streaming.closing import DayClosing
from tillbook.streaming.corrections import CurrentSales, get_order_change_feed
from tillbook.streaming.orders import LateOrderWatch, OrderLineFeed, read_feed_stream
from tillbook.streaming.sales import (
    LiveDailySales,
    LiveProductSales,
    ProductLeaders,
    TradingSpells,
)

Job = Callable[[Warehouse, Namespace], object]
Option = tuple[str, dict]
Settings = TypeVar("Settings")

_JOBS: dict[str, tuple[Job, tuple[Option, ...]]] = {}


def _register_job(name: str, *options: Option) -> Callable[[Job], Job]:
    def decorator(job_fn: Job) -> Job:
        _JOBS[name] = (job_fn, options)
        return job_fn

    return decorator


def _option(flag: str, text: str, **kwargs: object) -> Option:
    return flag, {"help": text, **kwargs}


def _date_option(flag: str, text: str, **kwargs: object) -> Option:
    return _option(flag, text, type=date.fromisoformat, metavar="YYYY-MM-DD", **kwargs)


def _get_numeric_fields(settings: object) -> list[Field]:
    return [field for field in fields(settings) if field.type in ("int", "float")]


def _settings_options(*defaults: object) -> list[Option]:
    """Build a CLI option for each numeric field of the given settings dataclasses."""
    return [
        _option(
            "--" + field.name.replace("_", "-"),
            "default: %(default)s",
            type=int if field.type == "int" else float,
            default=getattr(settings, field.name),
        )
        for settings in defaults
        for field in _get_numeric_fields(settings)
    ]


def _settings(defaults: Settings, args: Namespace) -> Settings:
    return replace(
        defaults,
        **{
            field.name: getattr(args, field.name)
            for field in _get_numeric_fields(defaults)
        },
    )


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _group_by_name(assignments: list[tuple[str, str]]) -> dict[str, list[str]]:
    values_by_name = defaultdict(list)
    for name, value in assignments:
        values_by_name[name].append(value)
    return values_by_name


def _warehouse(args: Namespace) -> Warehouse:
    read_options = {
        "sources": _group_by_name(args.sources),
        "formulas": _group_by_name(args.formulas),
    }
    write_options = {"in_place": args.in_place, "computed": dict(args.computed)}
    return Warehouse(build_session(), args.warehouse, **read_options, **write_options)


def _menu(warehouse: Warehouse, args: Namespace) -> Menu:
    path = args.product_sheet
    return load_menu(
        warehouse, sheets.read_product_sheet(warehouse.spark, path) if path else None
    )


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``tillbook.queries`` by name, skipping ``*_sql`` modules."""
    module_names = [
        info.name
        for info in iter_modules(queries.__path__)
        if not info.name.endswith("_sql")
    ]
    modules = [
        import_module(f"{queries.__name__}.{module_name}")
        for module_name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


_OUT_OPTION = _option("out", "the folder to write to")
_DATE_RANGE_OPTIONS = (
    _date_option("--first", "the first date"),
    _date_option("--last", "the last date"),
)
_PRODUCT_SHEET_OPTION = _option(
    "--product-sheet", "a CSV file to use in place of the stored sheet"
)
_ASSIGNMENT_KWARGS = {"type": _assignment, "action": "append", "default": []}
_WAREHOUSE_OPTIONS = (
    _option("warehouse", "the folder of the tables, or catalog:<database>"),
    _option(
        "--source",
        "where a table lies instead, as a path or table:<name>; repeat it for several places",
        dest="sources",
        metavar="TABLE=PLACE",
        **_ASSIGNMENT_KWARGS,
    ),
    _option(
        "--formula",
        "how to get a column where it is absent, as SQL with stored columns in braces",
        dest="formulas",
        metavar="TABLE.COLUMN=SQL",
        **_ASSIGNMENT_KWARGS,
    ),
    _option(
        "--in-place",
        "also change catalog tables that others created",
        action="store_true",
    ),
    _option(
        "--computed",
        "how to fill a column that only such a table has",
        metavar="COLUMN=SQL",
        **_ASSIGNMENT_KWARGS,
    ),
)


@_register_job("import", _option("source", "a folder of Parquet tables"))
def _import(warehouse: Warehouse, args: Namespace) -> object:
    """Import tables into the warehouse, partitioned so that jobs can update them."""
    return warehouse.import_tables(
        Warehouse(warehouse.spark, args.source), *TABLE_SCHEMAS
    )


@_register_job(
    "refresh",
    *_DATE_RANGE_OPTIONS,
    _date_option("--day", "the one day to refresh, in place of a range"),
    _option("--only", "a single stage", choices=("transactions", "daily", "products")),
)
def _refresh(warehouse: Warehouse, args: Namespace) -> object:
    """Overwrite a date range in the transaction table and its two rollups."""
    date_range = (
        DateRange.day(args.day) if args.day else DateRange(args.first, args.last)
    )
    rollups = {
        "daily": refresh.refresh_daily_sales,
        "products": refresh.refresh_product_sales,
    }
    if args.only in rollups:
        return rollups[args.only](warehouse, date_range)
    refresh_fn = refresh.refresh_transactions if args.only else refresh.refresh_all
    orders_df = warehouse.read_as_found("pos_orders")
    return refresh_fn(warehouse, orders_df, warehouse.read("terminal_map"), date_range)


@_register_job(
    "refresh-from-pages",
    *_DATE_RANGE_OPTIONS,
    _option("--files", "a folder of pages saved as JSON files; default: order_pages"),
)
def _refresh_from_pages(warehouse: Warehouse, args: Namespace) -> object:
    """Refresh transactions and rollups from complete fetches, and list the days without one."""
    date_filter = DateRange(args.first, args.last).covers("sales_day")
    spark = warehouse.spark
    terminal_map_df = warehouse.read("terminal_map")
    pages_df = (
        read_page_files(spark, args.files)
        if args.files
        else warehouse.read("order_pages")
    )
    return refresh.refresh_from_pages(
        warehouse, pages_df.filter(date_filter), terminal_map_df
    ).failed_days


@_register_job("refresh-points", *_DATE_RANGE_OPTIONS)
def _refresh_points(warehouse: Warehouse, args: Namespace) -> object:
    """Overwrite point_transactions per sales point and day from complete fetches; show changes."""
    date_filter = DateRange(args.first, args.last).covers("sales_day")
    pages_df = warehouse.read("order_pages").filter(date_filter)
    return points.refresh_point_days(
        warehouse, pages_df, warehouse.read("terminal_map")
    ).changes


@_register_job(
    "refresh-current",
    _date_option("--received-from", "skip deliveries that arrived earlier"),
)
def _refresh_current(warehouse: Warehouse, args: Namespace) -> object:
    """Merge deliveries, then refresh transactions and rollups from each order's current version."""
    is_new = DateRange(args.received_from).covers("received_at")
    orders_df = warehouse.read_as_found("pos_orders").filter(is_new)
    return refresh.refresh_from_current_orders(
        warehouse, orders_df, warehouse.read("terminal_map")
    )


@_register_job("list-doubles", *_DATE_RANGE_OPTIONS)
def _list_doubles(warehouse: Warehouse, args: Namespace) -> object:
    """List duplicate loaded lines and show the affected revenue."""
    date_range = DateRange(args.first, args.last)
    return maintenance.list_doubles(
        warehouse, warehouse.read("loaded_lines"), date_range
    )


@_register_job("purge-doubles", *_DATE_RANGE_OPTIONS)
def _purge_doubles(warehouse: Warehouse, args: Namespace) -> object:
    """Deduplicate the loader's table in place, by default up to the week being loaded."""
    date_range = DateRange(args.first, args.last) if args.first or args.last else None
    return maintenance.purge_doubles(
        warehouse.foreign_table("loaded_lines"), date_range
    )


@_register_job(
    "layouts",
    _option("table", "the table to look into", choices=list(TABLE_SCHEMAS)),
    *_DATE_RANGE_OPTIONS,
)
def _layouts(warehouse: Warehouse, args: Namespace) -> object:
    """Show a table's stored schemas and the columns that must be adapted on read."""
    adaptations = warehouse.evolving(args.table).adaptations(
        DateRange(args.first, args.last)
    )
    return "\n".join(map(str, adaptations))


@_register_job(
    "track-changes", _date_option("--first", "leave earlier days out", default=date.min)
)
def _track_changes(warehouse: Warehouse, args: Namespace) -> object:
    """Enable a change feed on the transaction table for streaming jobs to consume."""
    return warehouse.track_changes(args.first).folder


@_register_job(
    "capture-changes",
    _date_option("--first", "for a new feed: its first day", default=date.min),
)
def _capture_changes(warehouse: Warehouse, args: Namespace) -> object:
    """Capture external writes in the change feed, and count added and retracted lines per date."""
    weight = F.col(WEIGHT_COLUMN)
    added = sum_where(weight > 0, WEIGHT_COLUMN)
    retracted = -sum_where(weight < 0, WEIGHT_COLUMN)
    changes_by_date = warehouse.capture_changes(args.first).groupBy("date")
    return changes_by_date.agg(
        added.alias("added"), retracted.alias("taken_back")
    ).orderBy("date")


@_register_job(
    "record-versions",
    _date_option("--received-from", "skip deliveries that arrived earlier"),
)
def _record_versions(warehouse: Warehouse, args: Namespace) -> object:
    """Add deliveries to the order version history."""
    is_new = DateRange(args.received_from).covers("received_at")
    return OrderHistory(warehouse).add(
        warehouse.read_as_found("pos_orders").filter(is_new)
    )


@_register_job(
    "show-versions",
    _option("point", "the sales point", type=int),
    _option("numbers", "the orders' numbers", type=int, nargs="+"),
)
def _show_versions(warehouse: Warehouse, args: Namespace) -> object:
    """Show all recorded versions of the given orders."""
    keys = [(args.point, number) for number in args.numbers]
    keys_df = warehouse.spark.createDataFrame(keys, "point_id long, number long")
    return OrderHistory(warehouse).versions_of(keys_df).orderBy("number", "version_no")


@_register_job("summarise-orders", *_DATE_RANGE_OPTIONS)
def _summarise_orders(warehouse: Warehouse, args: Namespace) -> object:
    """Materialise the summaries used for order counts. Later refreshes keep them up to date."""
    date_range = DateRange(args.first, args.last)
    return OrderSummaries(warehouse).replace_range(
        warehouse.lines(date_range), date_range
    )


@_register_job(
    "count-orders",
    _date_option("first", "the first date"),
    _date_option("last", "the last date"),
    _option("--stores", "default: all", nargs="+"),
    _option(
        "--by-terminal", "count all orders and lines per terminal", action="store_true"
    ),
)
def _count_orders(warehouse: Warehouse, args: Namespace) -> object:
    """Compute exact order counts and tickets for a range from summaries, without scanning lines."""
    summaries = OrderSummaries(warehouse)
    date_range = DateRange(args.first, args.last)
    if args.by_terminal:
        renames_df = warehouse.read_or_empty("store_renames")
        return summaries.terminal_inventory(renames_df, date_range, args.stores)
    return summaries.order_counts(date_range, args.stores)


@_register_job(
    "arrange-lines",
    *_DATE_RANGE_OPTIONS,
    _option("--buckets", "for a new table; default: by the number of lines", type=int),
    _option(
        "--by-day", "for a new table: bucket store days, not weeks", action="store_true"
    ),
)
def _arrange_lines(warehouse: Warehouse, args: Namespace) -> object:
    """Copy lines to a bucketed table sorted by time. Later refreshes keep it up to date."""
    bucketed_lines = ArrangedLines(
        warehouse, DAY if args.by_day else WEEK, args.buckets
    )
    date_range = DateRange(args.first, args.last)
    return bucketed_lines.replace_range(warehouse.lines(date_range), date_range)


@_register_job("ingest-pages")
def _ingest_pages(warehouse: Warehouse, args: Namespace) -> object:
    """Ingest orders from the landed pages, and list the quarantined pages."""
    pages.ingest_pages(warehouse, warehouse.read("order_pages"))
    return pages.bad_pages(warehouse).read().drop("body")


@_register_job("replay-fetches")
def _replay_fetches(warehouse: Warehouse, args: Namespace) -> object:
    """Replay each complete fetch, overwriting its day, and list the incomplete fetches."""
    return pages.replay_fetches(warehouse, warehouse.read("order_pages"))


@_register_job(
    "merge-orders", _option("--batches", "default: %(default)s", type=int, default=3)
)
def _merge_orders(warehouse: Warehouse, args: Namespace) -> object:
    """Upsert deliveries into the current orders table."""
    return deliveries.merge_backlog(
        warehouse, warehouse.read("pos_orders"), args.batches
    )


@_register_job("audit-orders")
def _audit_orders(warehouse: Warehouse, args: Namespace) -> object:
    """Quarantine invalid deliveries and count their data quality issues."""
    orders_df = warehouse.read_as_found("pos_orders")
    return deliveries.audit_orders(
        warehouse, orders_df, warehouse.read("terminal_map")
    ).counts


@_register_job("backfill", _option("sheet", "the old sales sheet as CSV"))
def _backfill(warehouse: Warehouse, args: Namespace) -> object:
    """Backfill store days that have no revenue from the manually maintained sales sheet."""
    legacy_df = sheets.read_legacy_sales(warehouse.spark, args.sheet)
    return maintenance.backfill_daily_sales(
        warehouse, legacy_df, warehouse.read("store_renames")
    )


@_register_job(
    "snapshot-rota",
    _option(
        "--sheets",
        "the rota as CSV, one file per area; default: shift_sheets",
        nargs="+",
    ),
    _date_option("--fetched-on", "when the files were exported; default: today"),
)
def _snapshot_rota(warehouse: Warehouse, args: Namespace) -> object:
    """Overwrite the half-month snapshots of the staff rota."""
    if args.sheets:
        rota_df = sheets.read_rota(
            warehouse.spark, args.sheets, args.fetched_on or date.today()
        )
    else:
        rota_df = warehouse.read("shift_sheets")
    return maintenance.snapshot_rota(warehouse, rota_df)


@_register_job("rebook-terminals")
def _rebook_terminals(warehouse: Warehouse, args: Namespace) -> object:
    """Reassign the lines of newly mapped terminals to their stores."""
    return maintenance.reassign_unknown_terminals(
        warehouse, warehouse.read("terminal_map")
    ).moves


@_register_job(
    "weekly-report",
    _OUT_OPTION,
    _date_option("--week", "the week's Monday"),
    _PRODUCT_SHEET_OPTION,
    _option(
        "--rota", "the live rota as CSV, for a week that has no stored one", nargs="+"
    ),
    *_settings_options(*vars(WeeklySettings()).values()),
)
def _weekly_report(warehouse: Warehouse, args: Namespace) -> object:
    """Write the weekly report sections, by default for the last complete week."""
    settings = WeeklySettings(
        *(_settings(defaults, args) for defaults in vars(WeeklySettings()).values())
    )
    rota_df = (
        sheets.read_rota(warehouse.spark, args.rota, date.today())
        if args.rota
        else None
    )
    report = WeeklyReport(
        warehouse, args.week, settings, _menu(warehouse, args), rota_df
    )
    report.write(args.out)
    return report.headline()


@_register_job(
    "monthly-report",
    _OUT_OPTION,
    _date_option("--months", "any day of each month", nargs="+"),
    _PRODUCT_SHEET_OPTION,
    *_settings_options(MonthlyThresholds()),
)
def _monthly_report(warehouse: Warehouse, args: Namespace) -> object:
    """Write the product health report, by default for the last complete month."""
    thresholds = _settings(MonthlyThresholds(), args)
    report = MonthlyReport(warehouse, args.months, thresholds, _menu(warehouse, args))
    report.write(args.out)
    return report.summary()


@_register_job(
    "gap-study",
    _OUT_OPTION,
    _option("--keyword", "default: %(default)s", default=TAPIOCA_PORTION.keyword),
    *_DATE_RANGE_OPTIONS,
)
def _gap_study(warehouse: Warehouse, args: Namespace) -> object:
    """Export the hours in which a topping had no sales."""
    date_range = DateRange(args.first, args.last)
    return studies.study_gaps(
        warehouse, args.out, Ingredient(args.keyword), date_range
    ).matched_products


@_register_job("catalogue", _OUT_OPTION)
def _catalogue(warehouse: Warehouse, args: Namespace) -> object:
    """Export the distinct names of all products ever sold as a sheet for manual mapping."""
    return studies.export_catalogue(warehouse, args.out)


@_register_job(
    "cooking-plan",
    _OUT_OPTION,
    _option(
        "--lines", "the ingredient's lines as CSV; default: the transaction table's"
    ),
    *_settings_options(CookingSettings()),
)
def _cooking_plan(warehouse: Warehouse, args: Namespace) -> object:
    """Write the tapioca cooking plan and its backtest, as tables and as JSON documents."""
    if args.lines:
        lines_df = sheets.read_ingredient_lines(warehouse.spark, args.lines)
    else:
        lines_df = cooking.filter_ingredient_lines(warehouse.lines())
    result = studies.plan_cooking(
        lines_df, args.out, _settings(CookingSettings(), args)
    )
    studies.export_documents(cooking.build_plan_documents(result.plan), args.out)
    studies.export_documents(
        cooking.build_backtest_documents(result.backtest), args.out
    )
    return result.plan


# Stream name -> (job class, source table, optional lookup table).
_STREAMS = {
    "order-lines": (OrderLineFeed, "pos_orders", "terminal_map"),
    "late-orders": (LateOrderWatch, "pos_orders", None),
    "current-sales": (CurrentSales, "pos_orders", "terminal_map"),
    "day-closing": (DayClosing, "loaded_lines", None),
    "product-sales": (LiveProductSales, "pos_transactions", None),
    "daily-sales": (LiveDailySales, "pos_transactions", None),
    "product-leaders": (ProductLeaders, "pos_transactions", None),
    "trading-spells": (TradingSpells, "pos_transactions", None),
    "silent-tills": (SilentTills, "pos_transactions", None),
    "stockout-alerts": (StockoutAlerts, "pos_transactions", None),
    "cash-alerts": (CashAlerts, "pos_transactions", "daily_sales"),
    "plan-overruns": (PlanOverruns, "pos_transactions", "pos_transactions"),
}


@_register_job(
    "stream",
    _option("name", "the result to keep current", choices=list(_STREAMS)),
    _OUT_OPTION,
    _option(
        "--every",
        "keep running at this interval, such as '1 minute'; default: catch up",
    ),
    _option(
        "--feed", "the folder of an order-lines stream, to follow in place of the lines"
    ),
    _option(
        "--changes", "the same for a current-sales stream, which also takes lines back"
    ),
    _option(
        "--grace-hours", "for day-closing; default: %(default)s", type=float, default=24
    ),
)
def _stream(warehouse: Warehouse, args: Namespace) -> object:
    """Start or resume a streaming job that processes new files in its source table."""
    job_class, source_table, lookup_table = _STREAMS[args.name]
    if args.feed and source_table == "pos_transactions":
        stream_df = read_feed_stream(warehouse.spark, args.feed)
    elif args.changes and source_table == "pos_transactions":
        stream_df = get_order_change_feed(warehouse.spark, args.changes).stream()
    elif source_table == "pos_transactions":
        stream_df = warehouse.arriving_lines()
    else:
        stream_df = warehouse.stream(source_table)
    lookup_dfs = [warehouse.read(lookup_table)] if lookup_table else []
    job_kwargs = (
        {"grace": timedelta(hours=args.grace_hours)} if job_class is DayClosing else {}
    )
    job = job_class(warehouse.spark, args.out, *lookup_dfs, **job_kwargs)
    if not args.every:
        return job.catch_up(stream_df)
    job.start(stream_df, args.every)
    return warehouse.spark.streams.awaitAnyTermination()


@_register_job(
    "query",
    _option("name", "see below", choices=sorted(get_queries_by_name()), metavar="name"),
    _option(
        "--out", "write the result to <out>/<name> in place of showing its first rows"
    ),
    *_DATE_RANGE_OPTIONS,
    _date_option("--run-day", "for the coffee study: the day on which it ends"),
    _option(
        "--excluded-stores", "for the coffee study: the stores to leave out", nargs="*"
    ),
    _option("--table", "for the chain basket: a catalog table of transaction lines"),
)
def _query(warehouse: Warehouse, args: Namespace) -> object:
    """Run a predefined query without modifying the warehouse."""
    query = get_queries_by_name()[args.name]
    options = {
        name: getattr(args, name) for name in ("run_day", "excluded_stores", "table")
    }
    options["dates"] = (
        DateRange(args.first, args.last) if args.first or args.last else None
    )
    query_kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' and no '.join(sorted(unsupported))}")
    result_df = query(warehouse.spark, warehouse, **query_kwargs)
    return (
        {args.name: write_parquet(result_df, args.out, args.name).count()}
        if args.out
        else result_df
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job_fn, options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job_fn.__doc__, description=job_fn.__doc__
        )
        job_parser.set_defaults(run=job_fn)
        for flag, kwargs in (*_WAREHOUSE_OPTIONS, *options):
            job_parser.add_argument(flag, **kwargs)
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in get_queries_by_name().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    result = args.run(_warehouse(args), args)
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)
