"""Daily revenue and tapioca demand forecasts, evaluated on a holdout of the most recent days.

Both use the same model: an exponentially weighted level times a per-series weekday factor, which is
shrunk toward the chain-wide factor when observations are few. The model is fitted to cube roots,
which make sales roughly symmetric, so outliers have little effect and the fit is near the median.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.amounts import sum_where
from tillbook.functions.calendar import DateRange, latest_date
from tillbook.operators.ranking import percentile

HALF_LIFE_DAYS = 21

# Prior weight of the chain-wide weekday factor, in days of the series' own data.
CHAIN_WEIGHT_DAYS = 6

# Number of backtest folds used to estimate forecast error. Folds start one week apart.
BACKTEST_FOLDS = 3

_SLOT_KEY = ("store", "slot")


def _cube_root(value_col: str) -> Column:
    return F.cbrt(F.greatest(F.col(value_col), F.lit(0.0)))


def with_fit(
    series: DataFrame, keys: Sequence[str], value_col: str, cutoff: date
) -> DataFrame:
    """Add ``fit``, the expected cube root of ``value_col``, trained on rows before ``cutoff``.

    ``fit`` is null for a series with no training rows.
    """
    series = series.withColumn("weekday", F.weekday("date"))
    is_train = F.col("date") < cutoff
    weight = F.pow(0.5, F.datediff(F.lit(cutoff), "date") / HALF_LIFE_DAYS)
    series_window = Window.partitionBy(*keys)
    mean_root = F.try_divide(
        F.sum("roots").over(series_window), F.sum("days").over(series_window)
    )
    weekday_stats = (
        series.groupBy(*keys, "weekday")
        .agg(
            F.count_if(is_train).alias("days"),
            sum_where(is_train, _cube_root(value_col)).alias("roots"),
            sum_where(is_train, weight).alias("weight"),
            sum_where(is_train, weight * _cube_root(value_col)).alias("weighted_roots"),
        )
        .withColumn("relative", F.coalesce(F.try_divide("roots", mean_root), "days"))
    )
    # Seven rows, so it is safe to broadcast.
    chain_factors = weekday_stats.groupBy("weekday").agg(
        ((F.sum("relative") + 1) / (F.sum("days") + 1)).alias("chain_factor")
    )
    weighted_prior = F.col("chain_factor") * CHAIN_WEIGHT_DAYS
    level = F.try_divide(
        F.sum("weighted_roots").over(series_window),
        F.sum(F.col("weight") * F.col("factor")).over(series_window),
    )
    fits = (
        weekday_stats.join(F.broadcast(chain_factors), "weekday")
        .withColumn(
            "factor",
            (F.col("relative") + weighted_prior) / (F.col("days") + CHAIN_WEIGHT_DAYS),
        )
        .select(*keys, "weekday", (level * F.col("factor")).alias("fit"))
    )
    return series.join(fits, [*keys, "weekday"])


def forecast_revenue(
    store_days: DataFrame, end_date: date, test_days: int = 7
) -> DataFrame:
    """Forecast revenue for the ``test_days`` ending on ``end_date``, training on earlier days.

    A ``naive`` forecast is included for comparison: the store's latest training revenue for the
    same weekday, falling back to its mean daily revenue.
    """
    cutoff = end_date - timedelta(days=test_days - 1)
    train_revenue = F.when(F.col("date") < cutoff, F.col("revenue"))
    weekday_window = Window.partitionBy("store", "weekday").orderBy("date")
    naive = F.coalesce(
        F.last(train_revenue, ignorenulls=True).over(weekday_window),
        F.avg(train_revenue).over(Window.partitionBy("store")),
    )
    forecast = F.coalesce(F.pow("fit", 3), F.greatest("naive", F.lit(0.0)))
    return (
        with_fit(store_days, ["store"], "revenue", cutoff)
        .withColumn("naive", naive)
        .filter(F.col("date").between(cutoff, end_date) & F.col("naive").isNotNull())
        .select("store", "date", "revenue", "naive", forecast.alias("forecast"))
    )


def _calibrate_safety_margin(
    history: DataFrame, cutoff: date, horizon_days: int, coverage: float
) -> float:
    """Backtest the model to find the margin to add to the fit to reach the target ``coverage``.

    Each weekly fold forecasts the days from its start using earlier data only. The margin is the
    ``coverage`` quantile of the residuals from all folds, or zero if there are none.
    """

    def run_backtest_fold(weeks_back: int) -> DataFrame:
        start = cutoff - timedelta(weeks=weeks_back)
        horizon = DateRange(start, start + timedelta(days=horizon_days - 1))
        return with_fit(history, _SLOT_KEY, "demand", start).filter(horizon.covers())

    backtests = reduce(
        DataFrame.unionByName, map(run_backtest_fold, range(1, BACKTEST_FOLDS + 1))
    )
    return percentile(backtests, _cube_root("demand") - F.col("fit"), coverage) or 0.0


def forecast_demand(
    demand: DataFrame, test_days: int = 14, coverage: float = 0.9
) -> DataFrame:
    """Forecast the portions per slot needed to meet demand with probability ``coverage``.

    The forecast spans the last ``test_days`` days. Slots with no history fall back to the
    ``coverage`` quantile of all earlier demand.
    """
    cutoff = latest_date(demand) - timedelta(days=test_days - 1)
    history = demand.filter(F.col("date") < cutoff)
    margin = _calibrate_safety_margin(history, cutoff, test_days, coverage)
    pooled_quantile = F.lit(percentile(history, _cube_root("demand"), coverage))
    forecast_root = F.greatest(
        F.coalesce(F.col("fit") + margin, pooled_quantile), F.lit(0.0)
    )
    return (
        with_fit(demand, _SLOT_KEY, "demand", cutoff)
        .filter(F.col("date") >= cutoff)
        .select(
            "store", "date", "slot", "demand", F.pow(forecast_root, 3).alias("forecast")
        )
    )
