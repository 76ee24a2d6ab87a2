"""Tapioca cooking plans: demand per slot, recommendations at five safety levels, and backtests.

Demand is stored as integer hundredths of a portion, so percentiles are exact and rounding errors
never add an extra portion to a plan. Each store has one demand value per slot and date, so the size
of the arrays sorted here is bounded by the number of dates.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import TAPIOCA, CookingSettings, Ingredient
from tillbook.functions.amounts import Ratio, ceil_div, to_hundredths, sum_where
from tillbook.functions.calendar import WEEK, is_weekend
from tillbook.functions.lines import is_fiscal, mentions_ingredient

# The times at which a batch is cooked.
SLOTS = ("9:30 AM", "2:00 PM", "6:00 PM")
DAY_TYPES = ("Weekday", "Weekend")
LEVELS = ("avg", "p75", "p90", "p95", "max")

PLAN_KEY = ("store", "slot", "day_type")
BACKTEST_METRICS = (
    "recommended",
    "total_days",
    "days_under",
    "pct_under",
    "avg_shortfall",
    "max_shortfall",
)


def filter_ingredient_lines(
    lines: DataFrame, ingredient: Ingredient = TAPIOCA
) -> DataFrame:
    return lines.filter(mentions_ingredient(ingredient))


def get_slot_portions(ingredient_lines: DataFrame) -> DataFrame:
    """Return fiscal lines with their ``store``, ``slot`` and signed hundredths of a portion.

    Write-offs do not count as demand. The first batch covers sales until 16:00, the second until
    20:00 and the third until 2:00.
    """
    hour = F.hour("datetime")
    slot = F.when(hour.between(2, 15), SLOTS[0]).when(hour.between(16, 19), SLOTS[1])
    portions = F.abs(to_hundredths("qty")) * F.when(F.col("is_return"), -1).otherwise(1)
    return ingredient_lines.filter(is_fiscal()).withColumns(
        {
            "store": F.col("store_name"),
            "slot": slot.otherwise(SLOTS[2]),
            "centi": portions,
        }
    )


def aggregate_slot_demand(ingredient_lines: DataFrame) -> DataFrame:
    """Aggregate net portions per store, date and slot as the input for plans and backtests.

    ``demand`` is in portions and ``centi`` is in hundredths of a portion.
    """
    slots = get_slot_portions(ingredient_lines).groupBy("store", "date", "slot")
    return to_slot_demand(
        slots.agg(F.sum("centi").alias("centi"), F.count("*").alias("line_count"))
    )


def to_slot_demand(slot_totals: DataFrame) -> DataFrame:
    """Convert aggregated ``get_slot_portions`` rows to the ``aggregate_slot_demand`` schema."""
    return slot_totals.select(
        "store",
        "date",
        "slot",
        F.when(is_weekend(), DAY_TYPES[1]).otherwise(DAY_TYPES[0]).alias("day_type"),
        (F.col("centi") / 100).alias("demand"),
        "line_count",
        "centi",
    )


def percentile_portions(sorted_hundredths: Column, percentile: int) -> Column:
    """Return the linearly interpolated demand percentile, rounded up to whole portions."""
    position = (F.array_size(sorted_hundredths) - 1) * percentile
    lower = F.get(sorted_hundredths, F.floor(position / 100).cast("int"))
    upper = F.get(sorted_hundredths, F.ceil(position / 100).cast("int"))
    return ceil_div(lower * 100 + (upper - lower) * (position % 100), 100 * 100)


def _collect_demand_histories(demand: DataFrame) -> DataFrame:
    return demand.groupBy(*PLAN_KEY).agg(
        F.sort_array(F.collect_list("centi")).alias("history"),
        F.sum("centi").alias("centi"),
    )


def build_percentile_plan(demand: DataFrame, percentile: int) -> DataFrame:
    """Compute ``planned`` portions per store, slot and day type as a percentile of all demand."""
    planned = percentile_portions(F.col("history"), percentile)
    return _collect_demand_histories(demand).select(*PLAN_KEY, planned.alias("planned"))


def overruns(demand: DataFrame, plan: DataFrame) -> DataFrame:
    """Return demand rows exceeding a ``build_percentile_plan`` result; missing plans count as 0."""
    excess = F.col("centi") - F.col("planned") * 100
    return (
        demand.join(plan, list(PLAN_KEY), "left")
        .fillna({"planned": 0})
        .filter(excess > 0)
        .withColumn("shortfall", excess / 100)
        .select("store", "date", "slot", "day_type", "demand", "planned", "shortfall")
    )


def recommend_portions(demand: DataFrame, window_days: int) -> DataFrame:
    """Compute ``recommended`` portions per level over a window ending on the latest demand date."""
    window_start = demand.agg(F.date_sub(F.max("date"), window_days)).scalar()
    history = F.col("history")
    level_exprs = (
        ceil_div(F.col("centi"), F.size(history) * 100),
        *(percentile_portions(history, percentile) for percentile in (75, 90, 95, 100)),
    )
    return (
        _collect_demand_histories(demand.filter(F.col("date") >= window_start))
        .withColumns(dict(zip(LEVELS, level_exprs)))
        .unpivot(list(PLAN_KEY), list(LEVELS), "level", "recommended")
    )


def cooking_plan(
    demand: DataFrame, settings: CookingSettings = CookingSettings()
) -> DataFrame:
    """Return portions and grams for every store, slot, day type and level.

    Combinations with no recent demand get 0 portions and null grams.
    """
    grid = demand.select("store").distinct()
    for name, values in (("slot", SLOTS), ("day_type", DAY_TYPES), ("level", LEVELS)):
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    recommended = F.col("recommended")
    return (
        grid.join(
            recommend_portions(demand, settings.window_days), grid.columns, "left"
        )
        .fillna({"recommended": 0})
        .withColumn(
            "grams", F.when(recommended > 0, recommended * settings.grams_per_portion)
        )
    )


def backtest(
    demand: DataFrame, settings: CookingSettings = CookingSettings()
) -> DataFrame:
    """Measure each recommendation's shortfall frequency and size against all historical demand."""
    excess = F.col("centi") - F.col("recommended") * 100
    days_under = F.count_if(excess > 0)
    mean_shortfall = ceil_div(
        sum_where(excess > 0, excess), F.greatest(days_under, F.lit(1)) * 100
    )
    metrics = (
        demand.join(recommend_portions(demand, settings.window_days), list(PLAN_KEY))
        .groupBy(*PLAN_KEY, "level", "recommended")
        .agg(
            F.count("*").alias("total_days"),
            days_under.alias("days_under"),
            (Ratio.of(days_under, F.count("*")) * 100)
            .to_one_decimal()
            .alias("pct_under"),
            mean_shortfall.alias("avg_shortfall"),
            F.floor(F.greatest(F.max(excess), F.lit(0)) / 100).alias("max_shortfall"),
        )
    )
    pct_under = F.col("pct_under")
    severity = (
        F.when(pct_under >= 30, "high")
        .when(pct_under >= 15, "med")
        .when(pct_under > 0, "low")
    )
    return metrics.withColumn("severity", severity)


def run_walk_forward_backtest(
    demand: DataFrame,
    percentile: int = 90,
    settings: CookingSettings = CookingSettings(),
) -> DataFrame:
    """Plan each week from the lookback window before its Monday, then sum shortfall and surplus."""
    weeks = demand.groupBy(*PLAN_KEY, WEEK.of()).agg(
        F.collect_list(F.struct("date", "centi")).alias("days")
    )
    weeks_back = math.ceil(settings.window_days / 7)
    lookback = (
        Window.partitionBy(*PLAN_KEY)
        .orderBy(WEEK.ordinal())
        .rangeBetween(-weeks_back, -1)
    )
    window_start = F.date_sub("week_start", settings.window_days)
    days_in_window = F.filter("earlier_days", lambda day: day["date"] >= window_start)
    test_days = (
        weeks.withColumn(
            "earlier_days", F.flatten(F.collect_list("days").over(lookback))
        )
        .withColumn("history", F.sort_array(days_in_window["centi"]))
        .withColumn("planned", percentile_portions(F.col("history"), percentile))
        .select(
            *PLAN_KEY, "planned", F.inline(F.when(F.size("history") > 0, F.col("days")))
        )
    )
    excess = F.col("centi") - F.col("planned") * 100
    return test_days.groupBy(*PLAN_KEY).agg(
        F.count("*").alias("tested_days"),
        F.count_if(excess > 0).alias("days_under"),
        (sum_where(excess > 0, excess) / 100).alias("shortfall"),
        (sum_where(excess < 0, -excess) / 100).alias("surplus"),
    )


def _build_nested_struct(get_value: Callable[[str], Column]) -> Column:
    """Nest ``get_value("slot/day type/level")`` in a struct by slot, day type and level."""

    def nest_levels(slot: str, day_type: str) -> Column:
        return F.struct(
            *(get_value(f"{slot}/{day_type}/{level}").alias(level) for level in LEVELS)
        )

    def nest_day_types(slot: str) -> Column:
        return F.struct(
            *(nest_levels(slot, day_type).alias(day_type) for day_type in DAY_TYPES)
        )

    return F.struct(*(nest_day_types(slot).alias(slot) for slot in SLOTS))


def _documents(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    path = F.concat_ws("/", "slot", "day_type", "level")
    entries = F.map_from_entries(F.collect_list(F.struct(path, value)))
    stores = df.groupBy("store").agg(entries.alias("entries"))
    return stores.select(
        "store", _build_nested_struct(F.col("entries").getItem).alias(output_col)
    )


def build_plan_documents(plan: DataFrame) -> DataFrame:
    """Nest each store's ``cooking_plan`` rows in a ``plan`` struct by slot, day type and level."""
    return _documents(plan, F.col("recommended"), "plan")


def build_backtest_documents(backtest_results: DataFrame) -> DataFrame:
    """Nest each store's ``backtest`` metrics like its plan, with null for no recommendation."""
    return _documents(backtest_results, F.struct(*BACKTEST_METRICS), "backtest")
