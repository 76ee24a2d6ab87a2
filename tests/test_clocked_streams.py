"""Tests for time-driven streaming jobs: till inactivity alerts and day closing."""

from datetime import timedelta

import pytest

from tests.builders import at, day, line, make_loaded_line, to_sorted_tuples
from tests.comparing import assert_same_rows, run_sql
from tests.inbox import StreamingFileSource
from tests.plans import opened_files
from tests.stops import stopped_at, stopped_while_writing
from tillbook.queries import anomalies, streams, streams_sql
from tillbook.schemas import LOADED_LINES
from tillbook.streaming.alerts import SilentTills
from tillbook.streaming.closing import DayClosing
from tillbook.streaming.live_table import Handover


def test_inactivity_alert_fires_before_next_sale_and_updates_status(spark, tmp_path):
    source = StreamingFileSource(spark, tmp_path)
    job = SilentTills(spark, str(tmp_path / "job"))

    def process_line(time, store="A", **overrides):
        alerts_df = job.catch_up(
            source.after(line(f"2026-03-{time}", store_name=store, **overrides))
        )
        select_exprs = ("hour(last_sale)", "status", "silent_minutes")
        return to_sorted_tuples(
            alerts_df.filter("store = 'A'").selectExpr(*select_exprs)
        )

    assert process_line("02 10:00", " A") == []
    assert process_line("02 10:59:59.999999", "B") == []
    assert process_line("02 11:00", "B") == [(10, "open", None)]
    assert process_line("02 11:30:59") == [(10, "resumed", 90)]
    assert process_line("02 10:45") == []
    assert process_line("02 23:59", "B") == [(11, "open", None)]
    with stopped_at(Handover, "leave"):
        process_line("03 00:00", "B")
    assert process_line("09 00:00", "B", is_return=True) == [(11, "day_ended", None)]
    assert to_sorted_tuples(job.timers(), "store", "due_at") == [
        ("B", at("2026-03-03 00:59")),
        ("B", at("2026-03-03 01:00")),
    ]
    with pytest.raises(ValueError, match="pause_minutes 60"):
        SilentTills(spark, job.folder, pause_minutes=30)


def test_advancing_event_time_reads_only_partitions_with_pending_timers(
    spark, tmp_path
):
    source = StreamingFileSource(spark, tmp_path)
    job = SilentTills(spark, str(tmp_path / "job"))
    job.catch_up(source.after(*(line(f"2026-03-{n} 10:00") for n in range(10, 20))))
    with opened_files(spark, job.folder) as opened_paths:
        job.catch_up(source.after(line("2026-03-20 10:00", store_name="B")))
    assert {path.split("/")[-2] for path in opened_paths} == {
        "turn=0",
        "date=2026-03-19",
    }
    assert to_sorted_tuples(job.read().groupBy("status").count()) == [("day_ended", 10)]
    assert job.timers().count() == 1


def test_resumed_alerts_match_batch_sales_gaps(spark, awkward_dir):
    resumed_df = streams.stream_silent_tills(spark, awkward_dir).filter(
        "status = 'resumed'"
    )
    gaps_df = anomalies.sales_gaps(spark, awkward_dir).drop("start_label", "end_label")
    assert_same_rows(
        resumed_df.drop("alert_at", "status").toDF(*gaps_df.columns), gaps_df
    )


def test_day_closes_once_and_late_lines_are_stored_separately(spark, tmp_path):
    source = StreamingFileSource(spark, tmp_path, "loaded_lines")
    job = DayClosing(spark, str(tmp_path / "job"), grace=timedelta(hours=2, minutes=30))

    def make_sale(line_id, loaded_at, sale_day=7, **overrides):
        sale = line(f"2026-03-{sale_day:02} 10:00", line_id, **overrides)
        return make_loaded_line(line_id, 1, f"2026-03-{loaded_at}", sale)

    def process_batch(*lines):
        return [row[2:] for row in to_sorted_tuples(job.catch_up(source.after(*lines)))]

    # The closing time falls in the daylight saving gap of the session time zone.
    early_lines = [make_sale(1, "05 12:00"), make_sale(2, "05 12:00", sale_day=30)]
    future_day_totals = (1, 1, 2, 0, 0, False)
    assert process_batch(*early_lines) == [(1, 1, 1, 0, 0, False), future_day_totals]
    on_time_lines = [
        make_sale(4, "07 12:00"),
        make_sale(8, "08 02:29:59.999999", order_number=2, is_return=True),
    ]
    assert process_batch(*on_time_lines) == [(3, 1, 13, 0, 0, False), future_day_totals]
    late_line = make_sale(16, "08 02:30")
    assert process_batch(late_line) == [(3, 1, 13, 1, 16, True), future_day_totals]

    closed_day_files = set((tmp_path / "job/closed_days").rglob("*.parquet"))
    out_of_order_line = make_sale(32, "07 13:00", order_number=3)
    assert process_batch(out_of_order_line) == [
        (3, 1, 13, 2, 48, True),
        future_day_totals,
    ]
    assert set((tmp_path / "job/closed_days").rglob("*.parquet")) == closed_day_files
    late_rows = (
        job.late_lines().select(*LOADED_LINES.names).orderBy("line_id").collect()
    )
    assert [row.asDict() for row in late_rows] == [late_line, out_of_order_line]
    assert job.stale_dates() == [day("2026-03-07")]
    assert job.stale_dates(after_batch=99) == []
    with pytest.raises(ValueError, match="grace 2:30:00"):
        DayClosing(spark, job.folder)


def test_state_is_bounded_and_rows_dropped_by_watermark_count_as_late(spark, tmp_path):
    source = StreamingFileSource(spark, tmp_path, "loaded_lines")
    job = DayClosing(spark, str(tmp_path / "job"))

    def make_daily_lines(days, first_id=0):
        sales = ((f"2026-03-{n:02} 10:00", store) for n in days for store in "ABC")
        return [
            make_loaded_line(first_id + i, 1, time, line(time, store_name=store))
            for i, (time, store) in enumerate(sales)
        ]

    def run_and_get_state_metrics(lines):
        query = job.start(source.after(*lines))
        query.awaitTermination()
        return [progress.stateOperators[0] for progress in query.recentProgress]

    for start_day in (1, 10, 19):
        assert (
            run_and_get_state_metrics(
                make_daily_lines(range(start_day, start_day + 9), 100 * start_day)
            )[-1].numRowsTotal
            == 9
        )
        assert spark.read.parquet(f"{job.folder}/open_days/rows").count() <= 12
    assert (
        sum(
            metrics.numRowsDroppedByWatermark
            for metrics in run_and_get_state_metrics(make_daily_lines([2]))
        )
        == 3
    )
    assert to_sorted_tuples(job.read().groupBy().sum("line_count", "late_lines")) == [
        (81, 3)
    ]


def test_closed_days_are_unaffected_by_batching_and_restarts(
    spark, sample_dir, tmp_path
):
    rows = run_sql(sample_dir, "FROM loaded_lines ORDER BY loaded_at").to_pylist()
    source = StreamingFileSource(spark, tmp_path, "loaded_lines")
    job = DayClosing(spark, str(tmp_path / "job"))
    failures = (
        stopped_while_writing("closed_days"),
        stopped_while_writing("late_lines"),
        stopped_at(Handover, "leave", after=True),
    )
    batch_size = len(rows) // len(failures) + 1
    for start, failure in zip(range(0, len(rows), batch_size), failures):
        stream = source.after(*rows[start : start + batch_size])
        with failure:
            job.catch_up(stream)
        result_df = job.catch_up(stream)
    assert_same_rows(result_df, run_sql(sample_dir, streams_sql.CLOSED_DAYS))
