"""Weekly revenue by store, channel and day type, from rows with the daily table's schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import display
from tillbook.functions.amounts import (
    Ratio,
    exact_sum,
    percent_of,
    cast_decimals_to_double,
)
from tillbook.functions.calendar import FRIDAY, WEEK, is_weekend
from tillbook.functions.labels import BASELINE_WEEKS, day_pattern, trend_status
from tillbook.functions.lines import is_placeholder
from tillbook.operators.periods import compare_periods
from tillbook.operators.ranking import top_n_per_period, with_rank
from tillbook.scratch import materialize

TOP_GROWTH_STORES = 3
STATUSES_NEEDING_ACTION = ("Underperforming", "Action Needed")

_WEEKLY_COLUMN_RENAMES = {"revenue": "this_week", "prior_revenue": "prior_week"}


def _aggregate_weekly(daily: DataFrame, *keys: str) -> DataFrame:
    """Sum total, Mon-Thu and Fri-Sun revenue per week and key, skipping null dates and stores."""
    on_weekend = is_weekend(starts_on=FRIDAY)
    return (
        daily.select("*", WEEK.of())
        .filter(F.col("week_start").isNotNull() & F.col("store").isNotNull())
        .groupBy("week_start", *keys)
        .agg(
            exact_sum("revenue").alias("revenue"),
            exact_sum("revenue", where=~on_weekend).alias("weekdays"),
            exact_sum("revenue", where=on_weekend).alias("weekend"),
        )
    )


def _compare_weeks(daily: DataFrame, *keys: str, lookback: int = 1) -> DataFrame:
    compared = compare_periods(
        _aggregate_weekly(daily, *keys), WEEK, keys, ["revenue"], lookback
    )
    return compared.withColumnsRenamed(_WEEKLY_COLUMN_RENAMES)


def _share_of(total_col: str) -> Column:
    return Ratio.of("this_week", total_col, otherwise=0).percent.alias("share_pct")


def _net_change() -> Column:
    return (F.col("this_week") - F.col("prior_week")).alias("net_change")


def _is_idle() -> Column:
    return (F.col("this_week") == 0) & (F.col("prior_week") == 0)


def _baseline_average() -> Column:
    return (F.col("trailing_revenue") / BASELINE_WEEKS).alias("avg_4w")


def _status() -> Column:
    status = trend_status(
        F.col("this_week"), F.col("prior_week"), F.col("trailing_revenue")
    )
    return status.alias("status")


def chain_trend(daily: DataFrame) -> DataFrame:
    """Classify chain-wide weekly revenue against the prior week and the four-week average."""
    return cast_decimals_to_double(
        _compare_weeks(daily, lookback=BASELINE_WEEKS).select(
            "week_start",
            "this_week",
            "prior_week",
            _baseline_average(),
            _net_change(),
            _status(),
        )
    )


def store_matrix(daily: DataFrame) -> DataFrame:
    """Classify each store's weekly revenue against its prior week and its four-week average."""
    stores = _compare_weeks(daily, "store", lookback=BASELINE_WEEKS)
    return cast_decimals_to_double(
        stores.filter(~(is_placeholder() & _is_idle())).select(
            "week_start",
            "store",
            "this_week",
            "prior_week",
            _baseline_average(),
            _share_of("total_revenue"),
            _status(),
        )
    )


def select_store_callouts(matrix: DataFrame) -> DataFrame:
    """Select the largest growing stores and declining ones needing action from ``store_matrix``."""
    this_week = F.col("this_week")
    prior_week = F.col("prior_week")
    growing = top_n_per_period(
        matrix.filter(this_week > prior_week),
        WEEK,
        [this_week.desc(), "store"],
        TOP_GROWTH_STORES,
    )
    declining = with_rank(
        matrix.filter(
            (this_week < prior_week) & F.col("status").isin(*STATUSES_NEEDING_ACTION)
        ),
        WEEK,
        [this_week, "store"],
    )
    return (
        growing.withColumn("callout", F.lit("top_growth"))
        .unionByName(declining.withColumn("callout", F.lit("action_needed")))
        .select("week_start", "callout", "rank", "store", "this_week", "prior_week")
    )


def compute_day_type_split(daily: DataFrame) -> DataFrame:
    """Compare each store's weekday (Mon-Thu) and weekend (Fri-Sun) revenue with the prior week."""
    stores = compare_periods(
        _aggregate_weekly(daily, "store"), WEEK, ["store"], ["weekdays", "weekend"]
    )
    weekdays = F.col("weekdays")
    weekend = F.col("weekend")
    pattern = day_pattern(
        Ratio.change(weekdays, "prior_weekdays", otherwise=0),
        Ratio.change(weekend, "prior_weekend", otherwise=0),
    )
    return cast_decimals_to_double(
        stores.filter(~(is_placeholder() & (weekdays == 0) & (weekend == 0))).select(
            "week_start",
            "store",
            weekdays.alias("weekday_revenue"),
            F.col("prior_weekdays").alias("weekday_prior"),
            weekend.alias("weekend_revenue"),
            F.col("prior_weekend").alias("weekend_prior"),
            Ratio.of(weekend, weekdays + weekend, otherwise=0).percent.alias(
                "weekend_share_pct"
            ),
            pattern.alias("pattern"),
        )
    )


def compute_channel_mix(daily: DataFrame) -> DataFrame:
    """Compute chain-wide revenue per payment channel. Null channels count only in the total."""
    channels = _compare_weeks(daily, "payment_type").filter(
        F.col("payment_type").isNotNull()
    )
    return cast_decimals_to_double(
        channels.select(
            "week_start",
            "payment_type",
            "this_week",
            "prior_week",
            _net_change(),
            percent_of(_net_change(), "prior_week").alias("change_pct"),
            _share_of("total_revenue"),
        )
    )


def build_store_channel_grid(daily: DataFrame) -> DataFrame:
    """Build a zero-filled grid of active, known stores by the channels the chain used each week."""
    store_channel_sales = materialize(_compare_weeks(daily, "store", "payment_type"))
    stores = (
        store_channel_sales.groupBy("week_start", "store")
        .agg(*(F.sum(name).alias(name) for name in _WEEKLY_COLUMN_RENAMES.values()))
        .filter(~is_placeholder() & ~_is_idle())
        .select("week_start", "store", F.col("this_week").alias("store_total"))
    )
    channels = (
        store_channel_sales.filter("is_current")
        .select("week_start", "payment_type")
        .dropna()
        .distinct()
    )
    grid = (
        stores.join(channels, "week_start")
        .join(store_channel_sales, ["week_start", "store", "payment_type"], "left")
        .withColumns(
            {name: F.zeroifnull(name) for name in _WEEKLY_COLUMN_RENAMES.values()}
        )
    )
    return cast_decimals_to_double(
        grid.select(
            "week_start",
            "store",
            F.col("payment_type").alias("channel"),
            "this_week",
            "prior_week",
            _net_change(),
            _share_of("store_total"),
        )
    )


def format_store_metrics(daily: DataFrame) -> DataFrame:
    """Format each trading store's weekly report metrics as currency, percent and arrow strings."""
    share = F.when(F.col("this_week") > 0, _share_of("total_revenue"))
    return (
        _compare_weeks(daily, "store")
        .filter("is_current")
        .select(
            "week_start",
            "store",
            display.money_text("this_week").alias("revenue_text"),
            display.change_text("this_week", "prior_week").alias("change_text"),
            display.trend_text("this_week", "prior_week").alias("trend_text"),
            display.percent_text(share).alias("share_text"),
        )
    )
