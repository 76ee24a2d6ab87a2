"""Repeats, corrections and voidings reach the live tables through feeds of signed lines."""

from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    day,
    frame,
    line,
    make_lines_df,
    march_range,
    to_sorted_tuples,
    make_order_version,
)
from tests.comparing import assert_same_rows, run_sql
from tests.inbox import StreamingFileSource
from tests.plans import executed_plans
from tests.stops import stopped_at, stopped_while_writing
from tillbook.functions.calendar import ALL_DATES
from tillbook.operators import rollups
from tillbook.plans import maintenance, refresh
from tillbook.queries import streams_sql
from tillbook.schemas import TRANSACTIONS
from tillbook.sinks.feed import ChangeFeed, difference
from tillbook.sinks.indexes import OrderLog
from tillbook.sources.warehouse import RewritableTableError, Warehouse
from tillbook.streaming.alerts import (
    CashAlerts,
    PlanOverruns,
    SilentTills,
    StockoutAlerts,
)
from tillbook.streaming.closing import DayClosing
from tillbook.streaming.corrections import CurrentSales
from tillbook.streaming.live_table import Handover
from tillbook.streaming.sales import (
    LiveDailySales,
    LiveProductSales,
    ProductLeaders,
    TradingSpells,
)


def make_terminal_map(spark, store=None):
    return frame(
        spark, "terminal_map", [{"rnm": "0001", "store": store}] if store else []
    )


def collect_daily_totals(totals):
    return to_sorted_tuples(totals.selectExpr("day(date)", "line_count", "revenue"))


def test_each_order_counts_as_its_current_version_after_every_batch(spark, tmp_path):
    inbox = StreamingFileSource(spark, tmp_path, "pos_orders")
    job = CurrentSales(spark, str(tmp_path / "job"), make_terminal_map(spark, "A"))

    def after(*deliveries):
        return collect_daily_totals(job.catch_up(inbox.after(*deliveries)))

    first = (
        make_order_version(2, 1, 1, 10.0),
        make_order_version(3, 2, 2, 20.0),
        make_order_version(4, 3, None, 30.0),
    )
    assert after(*first) == [(1, 1, 10), (2, 1, 20)]
    assert to_sorted_tuples(job.quarantined(), "delivery_id") == [(4,)]

    repeat = make_order_version(5, 1, 1, 10.0)
    older = make_order_version(1, 2, 2, 99.0)
    assert after(repeat, older, first[0]) == [(1, 1, 10), (2, 1, 20)]
    assert job.changes.entry("batch-1").count() == 0

    moved = make_order_version(6, 1, 3, 11.0)
    voided = make_order_version(7, 2, None, deleted=True)
    assert after(moved, voided, make_order_version(8, 3, 3, 30.0)) == [(3, 2, 41)]
    changes = to_sorted_tuples(job.changes.entry("batch-2"), "revenue", "weight")
    assert changes == [(10, -1), (11, 1), (20, -1), (30, 1)]
    assert job.quarantined().count() == 0

    follower = LiveDailySales(spark, str(tmp_path / "follower"))
    assert collect_daily_totals(
        follower.catch_up(job.changes.stream(batch_bytes=1))
    ) == [(3, 2, 41)]


def test_lines_are_taken_back_from_the_store_that_got_them_whatever_stops(
    spark, tmp_path
):
    inbox = StreamingFileSource(spark, tmp_path, "pos_orders")

    def job(store):
        return CurrentSales(
            spark, str(tmp_path / "job"), make_terminal_map(spark, store)
        )

    job("Old").catch_up(
        inbox.after(
            make_order_version(1, 1, 1, 10.0), make_order_version(2, 2, 1, 20.0)
        )
    )
    stream = inbox.after(
        make_order_version(3, 1, 1, 11.0), make_order_version(4, 3, 2, 30.0)
    )
    for stop in (
        stopped_at(ChangeFeed, "publish", after=True),
        stopped_while_writing("booked_orders"),
        stopped_at(OrderLog, "append", after=True),
        stopped_while_writing("totals"),
    ):
        with stop:
            job("New").catch_up(stream)
    totals = to_sorted_tuples(job("New").catch_up(stream), "store", "revenue")
    assert totals == [("New", 11), ("New", 30), ("Old", 20)]
    assert job("New").changes.read().count() == 5


def test_live_totals_equal_the_batch_ones_after_every_kind_of_refresh(
    spark, warehouse, tmp_path
):
    stored = [
        line(f"2026-03-0{n} 10:00", n, store_name="UNKNOWN_0001") for n in (1, 1, 2, 3)
    ]
    warehouse.table("pos_transactions").append(make_lines_df(spark, stored))
    with pytest.raises(RewritableTableError):
        warehouse.stream("pos_transactions")
    feed = warehouse.track_changes()
    live = LiveDailySales(spark, str(tmp_path / "live"))

    def deliver(*deliveries):
        orders = frame(spark, "pos_orders", deliveries)
        refresh.refresh_from_current_orders(warehouse, orders, make_terminal_map(spark))

    def assert_both_hold(*expected):
        totals = live.catch_up(warehouse.stream("pos_transactions"))
        assert to_sorted_tuples(totals) == to_sorted_tuples(
            rollups.aggregate_daily_sales(warehouse.lines())
        )
        assert collect_daily_totals(totals) == list(expected)

    assert_both_hold((1, 2, 2), (2, 1, 2), (3, 1, 3))
    first = (
        make_order_version(1, 1, 2, 10.0),
        make_order_version(2, 2, 2, 20.0),
        make_order_version(3, 3, 3, 30.0),
    )
    for stop in (
        stopped_at(ChangeFeed, "publish"),
        stopped_while_writing("transactions.parquet"),
    ):
        with stop:
            deliver(*first)
    deliver(*first, make_order_version(4, 1, 2, 10.0))
    assert_both_hold((1, 2, 2), (2, 2, 30), (3, 1, 30))
    assert feed.read().count() == len(stored) + 5

    deliver(
        make_order_version(5, 1, 2, 15.0), make_order_version(6, 3, 3, deleted=True)
    )
    maintenance.reassign_unknown_terminals(warehouse, make_terminal_map(spark, "A"))
    warehouse.table("pos_transactions").append(
        make_lines_df(spark, [line("2026-03-01 10:00", 1)])
    )
    assert_both_hold((1, 3, 3), (2, 2, 35))
    with pytest.raises(ValueError, match="never taken back"):
        DayClosing(spark, str(tmp_path / "closing")).catch_up(feed.stream())


def test_the_table_of_another_program_can_be_followed_from_a_first_day(
    spark, catalog, tmp_path
):
    stored = make_lines_df(spark, [line(f"2026-03-0{n} 10:00", n) for n in (1, 2, 3)])
    stored.write.saveAsTable(catalog.full_name("pos_transactions"))
    theirs = Warehouse(spark, catalog.folder, in_place=True)
    theirs.track_changes(day("2026-03-02"))
    orders = frame(
        spark,
        "pos_orders",
        [make_order_version(1, 1, 1, 10.0), make_order_version(2, 2, 2, 20.0)],
    )
    refresh.refresh_transactions(
        theirs, orders, make_terminal_map(spark, "A"), march_range(1, 2)
    )
    live = LiveProductSales(spark, str(tmp_path / "live"))
    assert collect_daily_totals(live.catch_up(theirs.stream("pos_transactions"))) == [
        (2, 1, 20),
        (3, 1, 3),
    ]


@pytest.fixture
def changed(spark, tmp_path):
    """Adds lines to a feed, takes others back, and gives its stream."""
    feed = ChangeFeed(spark, str(tmp_path / "feed"), TRANSACTIONS)

    def change(added=(), taken_back=()):
        new, old = (make_lines_df(spark, list(lines)) for lines in (added, taken_back))
        feed.publish(uuid4().hex, difference(new, old))
        return feed.stream()

    return change


def test_a_spell_splits_when_the_last_line_that_bridged_it_is_taken_back(
    spark, tmp_path, changed
):
    job = TradingSpells(spark, str(tmp_path / "job"))
    first, bridge, last = (
        line(f"2026-03-{at}", 10) for at in ("02 23:10", "02 23:50", "03 00:30")
    )

    def spells(stream):
        return to_sorted_tuples(job.catch_up(stream), "line_count", "revenue")

    assert spells(changed([first, bridge, bridge, last])) == [(4, 40)]
    stream = changed(taken_back=[bridge])
    with stopped_while_writing("spells"):
        job.catch_up(stream)
    assert spells(stream) == [(3, 30)]
    assert spells(changed(taken_back=[bridge])) == [(1, 10), (1, 10)]
    with pytest.raises(ValueError, match="change_feed True"):
        job.catch_up(stream.drop("weight"))


def test_a_voiding_lays_a_silence_bare_and_can_set_the_clock_back(
    spark, tmp_path, changed
):
    job = SilentTills(spark, str(tmp_path / "job"))
    sales = [
        line(f"2026-03-02 {time}", store_name="A")
        for time in ("10:00", "10:45", "11:30")
    ]
    mistyped, meant = (
        line(f"{year}-03-02 12:00", store_name="B") for year in (2062, 2026)
    )

    def alerts(stream):
        return to_sorted_tuples(
            job.catch_up(stream).selectExpr("store", "hour(last_sale)", "status")
        )

    assert alerts(changed([*sales, mistyped])) == [("A", 11, "day_ended")]
    stream = changed([meant], [mistyped])
    with stopped_at(Handover, "leave"):
        job.catch_up(stream)
    assert alerts(stream) == []
    assert to_sorted_tuples(job.timers().selectExpr("store", "hour(due_at)")) == [
        ("A", 12),
        ("B", 13),
    ]
    assert alerts(changed(taken_back=[sales.pop(1)])) == [("A", 10, "resumed")]
    assert (
        alerts(changed(taken_back=[*sales, meant]))
        == to_sorted_tuples(job.timers())
        == []
    )


def test_silences_follow_a_feed_without_joins_and_leave_other_stores_as_they_were(
    spark, tmp_path, changed
):
    plans = []

    class Watched(SilentTills):
        def apply(self, batch, batch_id):
            with executed_plans(spark) as seen:
                super().apply(batch, batch_id)
            plans.extend(seen)

    job = Watched(spark, str(tmp_path / "job"))
    times = ("10:00", "10:45", "11:30")
    sales = [
        line(f"2026-03-02 {time}", store_name=store) for store in "AB" for time in times
    ]
    job.catch_up(changed([*sales, line("2026-03-02 09:00", store_name="C")]))
    alerts = job.catch_up(changed(taken_back=[sales[1]]))
    assert to_sorted_tuples(alerts, "store", "status") == [
        ("A", "resumed"),
        ("C", "open"),
    ]
    timers = to_sorted_tuples(job.timers().selectExpr("store", "hour(due_at)"))
    assert timers == [("A", 12), ("B", 12), ("C", 0)]
    assert plans and not [plan for plan in plans if "Join" in plan]


def test_wrong_lines_that_were_taken_back_leave_no_trace(
    spark, warehouse, awkward_dir, tmp_path
):
    source = Warehouse(spark, awkward_dir)
    right = source.lines()
    shifted = {"date": F.col("date") + F.lit(1), "qty": F.col("qty") * 9}
    wrong = (
        right.filter("revenue > 99")
        .withColumns(shifted)
        .union(right.filter("is_topping"))
    )
    jobs = {
        LiveDailySales: (streams_sql.RUNNING_DAILY_SALES,),
        ProductLeaders: (streams_sql.PRODUCT_LEADERS,),
        TradingSpells: (streams_sql.TRADING_SESSIONS,),
        SilentTills: (streams_sql.INACTIVITY_ALERTS,),
        StockoutAlerts: (streams_sql.STOCKOUT_ALERTS,),
        CashAlerts: (streams_sql.CASH_ALERTS, source.read("daily_sales")),
        PlanOverruns: (streams_sql.PLAN_OVERRUNS, right),
    }

    def follow(kind):
        job = kind(spark, str(tmp_path / kind.__name__), *jobs[kind][1:])
        return job.catch_up(warehouse.stream("pos_transactions"))

    warehouse.track_changes()
    with ThreadPoolExecutor(len(jobs)) as pool:
        for lines in (wrong, right):
            warehouse.table("pos_transactions").replace_range(lines, ALL_DATES)
            results = list(pool.map(follow, jobs))
    for result, (statement, *_) in zip(results, jobs.values()):
        assert_same_rows(result, run_sql(awkward_dir, statement))
