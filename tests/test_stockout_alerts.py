"""Tests that stock-out alerts shuffle typical store days once and split only skewed ones."""

from datetime import timedelta
from random import Random

import pytest

from tests.builders import at, day, line, to_sorted_tuples
from tests.inbox import StreamingFileSource
from tests.plans import executed_plans, get_executed_plan
from tillbook.config import AnomalyThresholds
from tillbook.operators import gaps
from tillbook.schemas import DATE, BOOLEAN, TIMESTAMP_NTZ, LONG, STRING, make_struct
from tillbook.streaming.alerts import StockoutAlerts

EVENT_SCHEMA = make_struct(
    store=STRING, date=DATE, datetime=TIMESTAMP_NTZ, kopecks=LONG, is_marked=BOOLEAN
)
MONDAY = day("2026-03-02")


def minute(offset):
    return at("2026-03-02 08:00") + timedelta(minutes=offset)


@pytest.fixture(scope="module")
def moments(spark):
    """Generate 10 to 69 events per store day, with positive, zero and negative amounts."""
    rng = Random(3)
    amounts = (-30_000, 0, 10_000, 50_000, 100_000)
    rows = [
        (
            f"Store {event_count}",
            MONDAY,
            minute(n),
            rng.choice(amounts),
            rng.random() < 0.2,
        )
        for event_count in range(10, 70)
        for n in rng.sample(range(0, 720, 5), event_count)
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_unskewed_store_days_are_shuffled_once(moments):
    alerts_df = gaps.stockout_alerts(moments)
    assert alerts_df.collect()
    assert (
        get_executed_plan(alerts_df)
        .split("== Initial Plan ==")[0]
        .count("Exchange hashpartitioning")
        == 1
    )


@pytest.mark.parametrize(("minutes", "revenue"), [(60, 1000), (10, 0)])
def test_alerts_are_independent_of_split_threshold(moments, minutes, revenue):
    thresholds = AnomalyThresholds(
        stockout_minutes=minutes, stockout_min_revenue=revenue
    )
    split, mixed, unsplit = (
        to_sorted_tuples(gaps.stockout_alerts(moments, thresholds, n))
        for n in (0, 40, 70)
    )
    assert split and split == mixed == unsplit


@pytest.mark.parametrize("max_sorted_moments", [0, 10])
def test_null_keys_timestamps_and_amounts_do_not_trigger_alerts(
    spark, max_sorted_moments
):
    def make_gap_events(store, date, *sales):
        marked_event = (store, date, minute(0), 100, True)
        return [
            marked_event,
            *((store, date, time, kopecks, None) for time, kopecks in sales),
        ]

    rows = [
        *make_gap_events(None, MONDAY, (minute(60), 100_000)),
        *make_gap_events("A", None, (minute(60), 100_000)),
        *make_gap_events("B", MONDAY, (None, 100_000), (minute(60), 100)),
        *make_gap_events(
            "C", MONDAY, (minute(30), 100_000), (minute(60), None), (minute(90), 100)
        ),
    ]
    events_df = spark.createDataFrame(rows, EVENT_SCHEMA)
    alerts_df = gaps.stockout_alerts(events_df, max_sorted_moments=max_sorted_moments)
    assert to_sorted_tuples(alerts_df) == [
        ("C", MONDAY, minute(0), minute(90), 1001, None)
    ]
    assert gaps.stockout_alerts(
        events_df.limit(0), max_sorted_moments=max_sorted_moments
    ).isEmpty()


def test_batch_is_joined_only_for_dates_with_existing_aggregates(spark, tmp_path):
    source = StreamingFileSource(spark, tmp_path)
    job = StockoutAlerts(spark, str(tmp_path / "job"))

    def make_sales(day_of_month, store):
        tapioca_line = line(
            f"2026-03-0{day_of_month} 10:00", product="Тапиока", store_name=store
        )
        return [
            tapioca_line,
            *[line(f"2026-03-0{day_of_month} 11:00", 500, store_name=store)] * 2,
        ]

    def batch_triggers_join(*rows):
        with executed_plans(spark) as plans:
            job.catch_up(source.after(*rows))
        return any("Join [_key" in plan for plan in plans)

    assert not batch_triggers_join(*make_sales(2, "A"))
    assert batch_triggers_join(*make_sales(2, "B"), *make_sales(3, "A"))
    alerts_df = job.read().selectExpr("store", "day(date)", "revenue_at_alert")
    assert to_sorted_tuples(alerts_df) == [
        ("A", 2, 1000),
        ("A", 3, 1000),
        ("B", 2, 1000),
    ]
