"""Tests that streaming jobs converge to the batch result despite out-of-order data and restarts."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    at,
    daily,
    frame,
    line,
    make_lines_df,
    order,
    to_sorted_tuples,
)
from tests.comparing import assert_same_rows, run_sql
from tests.inbox import StreamingFileSource
from tests.stops import stopped_while_writing
from tillbook.queries import streams_sql
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.alerts import (
    CashAlerts,
    PlanOverruns,
    SilentTills,
    StockoutAlerts,
)
from tillbook.streaming.corrections import CurrentSales
from tillbook.streaming.orders import LateOrderWatch, OrderLineFeed
from tillbook.streaming.sales import LiveDailySales, ProductLeaders, TradingSpells

# Maps each job class to (source table, lookup table, SQL for the expected result).
JOBS = {
    OrderLineFeed: ("pos_orders", "terminal_map", streams_sql.DELIVERED_LINES),
    LateOrderWatch: ("pos_orders", None, streams_sql.LATE_ORDERS),
    CurrentSales: ("pos_orders", "terminal_map", streams_sql.CURRENT_PRODUCT_SALES),
    SilentTills: ("pos_transactions", None, streams_sql.INACTIVITY_ALERTS),
    LiveDailySales: ("pos_transactions", None, streams_sql.RUNNING_DAILY_SALES),
    ProductLeaders: ("pos_transactions", None, streams_sql.PRODUCT_LEADERS),
    TradingSpells: ("pos_transactions", None, streams_sql.TRADING_SESSIONS),
    StockoutAlerts: ("pos_transactions", None, streams_sql.STOCKOUT_ALERTS),
    CashAlerts: ("pos_transactions", "daily_sales", streams_sql.CASH_ALERTS),
    PlanOverruns: ("pos_transactions", "pos_transactions", streams_sql.PLAN_OVERRUNS),
}


def fail_before_commit(job):
    """Patch the job to fail after applying a micro-batch but before Spark commits it."""
    original_apply = job.apply

    def apply_and_fail(batch, batch_id):
        original_apply(batch, batch_id)
        raise OSError("stopped before the commit")

    job.apply = apply_and_fail
    return job


@pytest.fixture(scope="module")
def final_results(spark, awkward_dir, tmp_path_factory):
    """Run each job on three randomly ordered batches, restarting between them.

    Returns a dict mapping each job class to a future holding its final result.
    """

    def run_job(job_class, work_dir):
        source_table, lookup_table, _ = JOBS[job_class]
        lookup_dfs = (
            [Warehouse(spark, awkward_dir).read(lookup_table)] if lookup_table else []
        )
        rows = generate_edge_case_tables()[source_table]
        source = StreamingFileSource(spark, work_dir, source_table)
        Random(5).shuffle(rows)

        def create_job():
            return job_class(spark, str(work_dir / "job"), *lookup_dfs)

        create_job().catch_up(source.after(*rows[0::3]))
        if job_class is OrderLineFeed:
            create_job().catch_up(source.after(*rows[1::3]))
        else:
            with pytest.raises(Exception, match="stopped before the commit"):
                fail_before_commit(create_job()).catch_up(source.after(*rows[1::3]))
        return create_job().catch_up(source.after(*rows[2::3])).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            job_class: pool.submit(
                run_job, job_class, tmp_path_factory.mktemp("stream")
            )
            for job_class in JOBS
        }


@pytest.mark.parametrize("kind", JOBS, ids=lambda job_class: job_class.__name__)
def test_streaming_result_matches_batch_result(final_results, awkward_dir, kind):
    expected = run_sql(awkward_dir, JOBS[kind][2])
    assert_same_rows(
        final_results[kind].result().select(expected.column_names), expected
    )


def test_late_line_merges_two_sessions_after_interrupted_write(spark, tmp_path):
    source = StreamingFileSource(spark, tmp_path)
    job = TradingSpells(spark, str(tmp_path / "job"))
    sunday_night = "2026-03-01 23:30"
    monday = "2026-03-02 00:30"
    stream = source.after(
        line(sunday_night), line(monday), line(monday, store_name="B")
    )
    assert job.catch_up(stream).count() == 3
    stream = source.after(line("2026-03-02 00:00"))
    with stopped_while_writing("spells"):
        job.catch_up(stream)
    assert to_sorted_tuples(job.catch_up(stream)) == [
        ("A", at(sunday_night), at(monday), 3, 300),
        ("B", at(monday), at(monday), 1, 100),
    ]


@pytest.mark.parametrize(
    "kind", [LateOrderWatch, ProductLeaders, TradingSpells, StockoutAlerts]
)
def test_late_row_rewrites_only_its_date_partition(spark, tmp_path, kind):
    def make_row(day_of_month, hour):
        time = f"2026-03-0{day_of_month} {hour}:00:00"
        sale_line = line(time, 2000, product="Тапиока" if hour == 10 else "Tea")
        return order(hour, time) if kind is LateOrderWatch else sale_line

    source = StreamingFileSource(spark, tmp_path, JOBS[kind][0])
    job = kind(spark, str(tmp_path / "job"))
    job.catch_up(
        source.after(*(make_row(n, hour) for n in (2, 3, 4, 9) for hour in (10, 12)))
    )
    files_before = set((tmp_path / "job").glob("*/date=*/*.parquet"))
    job.catch_up(source.after(make_row(3, 11)))
    changed_files = files_before ^ set((tmp_path / "job").glob("*/date=*/*.parquet"))
    assert {path.parent.name for path in changed_files} == {"date=2026-03-03"}
    assert not (tmp_path / "job/checkpoint/state").exists()


def test_stockout_alert_is_raised_then_resolved_then_retracted(spark, tmp_path):
    source = StreamingFileSource(spark, tmp_path)
    job = StockoutAlerts(spark, str(tmp_path / "job"))

    def process_batch(*rows):
        alerts_df = job.catch_up(source.after(*rows))
        return to_sorted_tuples(
            alerts_df, "alert_at", "revenue_at_alert", "resolved_at"
        )

    def make_tapioca_line(time):
        return line(f"2026-03-02 {time}", product="Тапиока")

    sales = (line("2026-03-02 10:30", 900), line("2026-03-02 11:00", 100))
    expected_alert = (at("2026-03-02 11:00"), 1000)
    assert process_batch(make_tapioca_line("10:00"), *sales) == [
        (*expected_alert, None)
    ]
    assert process_batch(make_tapioca_line("12:00")) == [
        (*expected_alert, at("2026-03-02 12:00"))
    ]
    assert process_batch(make_tapioca_line("10:45")) == []


def test_cash_alert_persists_baseline_and_clears_when_day_recovers(spark, tmp_path):
    source = StreamingFileSource(spark, tmp_path)

    def process_batch(history, sale):
        job = CashAlerts(
            spark, str(tmp_path / "job"), frame(spark, "daily_sales", history)
        )
        return to_sorted_tuples(
            job.catch_up(source.after(sale)), "total", "baseline_ratio"
        )

    history = [daily("2026-01-01", 70), daily("2026-01-01", 30, channel="cash")]
    assert process_batch(history, line("2026-03-02 10:00", 600)) == [(600, 0.3)]
    assert process_batch([], line("2026-03-02 11:00", 100)) == [(700, 0.3)]
    assert (
        process_batch([], line("2026-03-02 12:00", 0.01, transaction_type="Cash")) == []
    )


def test_return_retracts_plan_overrun_alert(spark, tmp_path):
    def make_tapioca_line(time, qty):
        return line(time, product="Тапиока", qty=qty, is_return=qty < 0)

    history = [
        make_tapioca_line("2026-02-02 10:00", 3.0),
        make_tapioca_line("2026-03-02 10:00", 3.5),
    ]
    source = StreamingFileSource(spark, tmp_path)
    job = PlanOverruns(spark, str(tmp_path / "job"), make_lines_df(spark, history))
    assert to_sorted_tuples(
        job.catch_up(source.after(*history)), "planned", "shortfall"
    ) == [(3, 0.5)]
    assert (
        to_sorted_tuples(
            job.catch_up(source.after(make_tapioca_line("2026-03-02 11:00", -0.5)))
        )
        == []
    )


def test_order_line_feed_quarantines_unparseable_timestamps(spark, tmp_path):
    source = StreamingFileSource(spark, tmp_path, "pos_orders")
    feed = OrderLineFeed(spark, str(tmp_path / "job"), frame(spark, "terminal_map", []))
    stream = source.after(order(1, "2026-03-02 10:00:00"), order(2, "soon"))
    for _ in range(2):
        assert to_sorted_tuples(feed.catch_up(stream), "delivery_id") == [(1,)]
        assert to_sorted_tuples(feed.quarantined(), "delivery_id", "date_wtz") == [
            (2, "soon")
        ]
