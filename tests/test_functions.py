"""Column expressions, on cases worked out by hand and against Python's exact arithmetic."""

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import at, day
from tillbook.functions import calendar, display, labels, text
from tillbook.functions.amounts import (
    Ratio,
    ceil_div,
    exact_sum,
    round_to_integer,
    truncate_to_integer,
)

KOPECKS = st.integers(-(10**12), 10**12)


@pytest.fixture
def check(spark):
    """Assert that a column function maps each tuple of arguments to its expected value."""

    def run(function, cases):
        arguments = [case if isinstance(case, tuple) else (case,) for case in cases]
        columns = [function(*map(F.lit, values)) for values in arguments]
        assert dict(zip(cases, spark.range(1).select(*columns).first())) == cases

    return run


def test_money_is_shown_in_whole_roubles(check):
    check(
        display.money_text,
        {
            155815: "₽155,815",
            2.5: "₽2",
            3.5: "₽4",
            -1080.2: "₽-1,080",
            -0.4: "₽0",
            None: "₽0",
        },
    )


def test_a_change_is_shown_with_its_sign(check):
    check(
        display.change_text,
        {
            (155815, 130845): "+₽24,970",
            (39008, 51755): "-₽12,747",
            (100.9, 100): "₽0",
            (None, 100): "–",
        },
    )


def test_a_trend_is_shown_with_an_arrow(check):
    check(
        display.trend_text,
        {
            (120, 100): "↑ 20.0%",
            (80, 100): "↓ 20.0%",
            (100, 100): "→ 0.0%",
            (10025, 10000): "↑ 0.2%",
            (10035, 10000): "↑ 0.4%",
            (50, -100): "↓ 150.0%",
            (5000, 10): "↑ 49900.0%",
            (100, 0): "–",
        },
    )


def test_percentages_are_rounded_half_to_even(check):
    check(display.percent_text, {12.34: "12.3%", 0.25: "0.2%", 7: "7.0%", None: "0.0%"})
    check(display.signed_percent_text, {1.5: "+150%", -0.583: "-58%", 0.0: "+0%"})


def test_every_trend_status_can_be_reached(check):
    check(
        lambda week, prior, average: labels.trend_status(week, prior, average * 4),
        {
            (999, 5000, 5000): "Inactive",
            (1000, 0, 0): "New / Baseline",
            (120_000, 100_000, 100_000): "Breakout",
            (105_000, 105_000, 100_000): "Breakout",
            (120_000, 80_000, 140_000): "Rebound",
            (80_000, 90_000, 100_000): "Underperforming",
            (95_000, 95_000, 100_000): "Underperforming",
            (90_000, 89_000, 100_000): "Action Needed",
            (103_000, 110_000, 100_000): "Normalizing",
            (102_000, 100_000, 100_000): "Core",
            (93_000, 92_000, 100_000): "Stable",
        },
    )


def with_percent_inputs(verdict):
    return lambda first, second: verdict(
        Ratio.of(first, F.lit(100)), Ratio.of(second, F.lit(100))
    )


def test_the_cause_of_a_change_is_named(check):
    check(
        with_percent_inputs(labels.change_cause),
        {
            (6, 4): "Traffic & Ticket",
            (5, 4): "Traffic",
            (2, 2): "Traffic",
            (-9, 1): "Ticket",
            (-6, -6): "Traffic & Ticket Slump",
            (-6, -5): "Traffic Slump",
            (0, -1): "Ticket Drop",
        },
    )


def test_the_pattern_of_a_week_is_named(check):
    check(
        with_percent_inputs(labels.day_pattern),
        {
            (6, 6): "Full Growth",
            (4, -6): "Weekend Drag",
            (-6, 4): "Weekday Weakness",
            (-6, -6): "Full Slump",
            (5, 6): "Balanced",
            (3, -6): "Balanced",
        },
    )


def test_white_space_and_case_follow_unicode(check):
    check(text.trim, {"\u00a0 Чай\t\u2003": "Чай", " a  b ": "a  b"})
    check(text.collapse, {"\u00a0Чай \u00a0\n Луна ": "Чай Луна"})
    check(
        lambda name: text.contains_any(name, ["тапиок", "a.c"]),
        {"ТАПИОКА": True, "abc": False},
    )
    check(
        lambda name: text.equals_any(name, ["без льда"]),
        {"Без Льда": True, "без льда\n": False},
    )
    check(lambda name: text.contains_any(name, []), {"": False, "Чай": False})
    check(
        lambda name: text.remove_phrases(name, ["(без шариков)"]),
        {"Чай\u00a0(БЕЗ ШАРИКОВ) XL ": "Чай XL", "(без шариков)": ""},
    )


def test_only_real_times_in_the_one_format_are_read(check):
    check(
        calendar.parse_local_time,
        {
            "2026-03-08 02:30:00": at("2026-03-08 02:30"),
            "2026-03-08 10:00:00.25": at("2026-03-08 10:00:00.250"),
            "2026-02-30 10:00:00": None,
            "2026-03-08T10:00:00": None,
            "2026-03-08 10:00:00+03": None,
            "2026-03-08": None,
        },
    )
    check(
        calendar.parse_day_first_date,
        {" 1.2.2026\u00a0": day("2026-02-01"), "31.04.2026": None, "2026-02-01": None},
    )


def test_a_clock_change_in_the_session_zone_does_not_move_local_times(spark):
    start, end = (
        F.lit(f"2026-03-08 0{hour}:30:00").cast("timestamp_ntz") for hour in (1, 2)
    )
    row = spark.range(1).select(
        calendar.seconds_between(start, end), calendar.format_time_of_day(end)
    )
    assert tuple(row.first()) == (3600, "02:30")


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(KOPECKS, min_size=1, max_size=50))
def test_sums_and_their_rounding_are_exact(spark, kopecks):
    total = exact_sum("amount")
    rows = spark.createDataFrame([(count / 100,) for count in kopecks], "amount double")
    found = rows.agg(total, round_to_integer(total), truncate_to_integer(total)).first()
    expected = Decimal(sum(kopecks)) / 100
    assert tuple(found) == (expected, round(expected), int(expected))


def test_ratios_compare_and_round_like_fractions(spark):
    pairs = [
        (part, whole) for part in range(-25, 130) for whole in (1, 7, 20, 100, 400)
    ]
    ratio = Ratio.of("part", "whole")
    found = spark.createDataFrame(pairs, "part long, whole long").select(
        ratio >= 1.05,
        ratio < -0.05,
        ratio - Ratio.of(F.lit(1), F.lit(10)) <= 0.2,
        (ratio * 100).to_one_decimal(),
        ceil_div(F.col("part"), F.col("whole")),
    )
    expected = [
        (
            exact >= Fraction(105, 100),
            exact < Fraction(-5, 100),
            exact <= Fraction(3, 10),
            float(round(exact * 100, 1)),
            -(-exact // 1),
        )
        for exact in (Fraction(*pair) for pair in pairs)
    ]
    assert list(map(tuple, found.collect())) == expected
