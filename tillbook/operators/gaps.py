"""Detect gaps in sales activity and intervals with no sales of a given ingredient.

Sorting all sales of a store day would put a busy store in a single task. Two sales in the same
time bucket are always less than one bucket width apart, so every gap runs from the last sale of one
bucket to the first of a later one. Buckets are aggregated first, and only the aggregates are sorted.

Sales are rows of the transaction table with a ``store`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.config import AnomalyThresholds, Ingredient
from tillbook.functions import text
from tillbook.functions.amounts import (
    Ratio,
    from_hundredths,
    to_hundredths,
    round_to_integer,
    sum_where,
)
from tillbook.functions.calendar import (
    format_time_of_day,
    minutes,
    seconds_between,
    time_bucket,
)
from tillbook.functions.lines import is_fiscal, is_sale, mentions_ingredient
from tillbook.scratch import materialize

STORE_DAY_KEY = ("store", "date")

# Maximum time span of a busy store's sales that a single task has to sort.
_MAX_SORTED_MINUTES = 15

# A store day with at most this many sale events takes a few megabytes and can be sorted in one task.
_MAX_SORTED_MOMENTS = 100_000


def get_store_sales(lines: DataFrame, trim_names: bool = False) -> DataFrame:
    """Filter out returns and add the store name as ``store``."""
    store_name = text.trim("store_name") if trim_names else F.col("store_name")
    return lines.filter(is_sale()).withColumn("store", store_name)


def aggregate_activity_buckets(
    sales: DataFrame, pause_minutes: int, *measures: Column
) -> DataFrame:
    """Aggregate ``first_at``, ``last_at`` and ``measures`` per store day and time bucket."""
    return (
        sales.withColumn("bucket", time_bucket("datetime", pause_minutes))
        .groupBy(*STORE_DAY_KEY, "bucket")
        .agg(
            F.min("datetime").alias("first_at"),
            F.max("datetime").alias("last_at"),
            *measures,
        )
        .drop("bucket")
    )


def with_pauses(buckets: DataFrame, pause_minutes: int) -> DataFrame:
    """Add ``paused_since``, the time of the day's previous sale, to buckets that follow a pause."""
    previous_sale_at = F.lag("last_at").over(
        Window.partitionBy(*STORE_DAY_KEY).orderBy("first_at")
    )
    is_pause = F.col("first_at") - F.col("paused_since") >= minutes(pause_minutes)
    return buckets.withColumn("paused_since", previous_sale_at).withColumn(
        "paused_since", F.when(is_pause, F.col("paused_since"))
    )


def _length_in_minutes() -> Column:
    return seconds_between("gap_start", "gap_end") / 60


def sales_gaps(sales: DataFrame, pause_minutes: int) -> DataFrame:
    """Find gaps between consecutive sales of a store day, which may indicate an unstaffed till."""
    return (
        with_pauses(aggregate_activity_buckets(sales, pause_minutes), pause_minutes)
        .withColumnsRenamed({"paused_since": "gap_start", "first_at": "gap_end"})
        .filter(F.col("gap_start").isNotNull())
        .select(
            *STORE_DAY_KEY,
            "gap_start",
            "gap_end",
            format_time_of_day("gap_start").alias("start_label"),
            format_time_of_day("gap_end").alias("end_label"),
            _length_in_minutes().cast("long").alias("gap_minutes"),
        )
    )


def build_partial_sessions(sales: DataFrame, pause_minutes: int) -> DataFrame:
    """Aggregate sales into one partial session per store and bucket, for ``merge_sessions``."""
    measures = (
        F.count("*").alias("line_count"),
        F.sum(to_hundredths("revenue")).alias("kopecks"),
    )
    return aggregate_activity_buckets(sales, pause_minutes, *measures)


def merge_sessions(
    sessions: DataFrame, pause_minutes: int, keys: Sequence[str] = ("store",)
) -> DataFrame:
    """Merge sessions with the same ``keys`` that overlap or are less than ``pause_minutes`` apart.

    The result can be merged again with new output of ``build_partial_sessions``. Each has at most
    one row per store and bucket, so the date range bounds the number of rows a task has to sort.
    """
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        F.col("first_at") - max_previous_end < minutes(pause_minutes)
    ).eqNullSafe(True)
    return (
        sessions.withColumn("opens_at", F.when(~is_continuation, F.col("first_at")))
        .withColumn("first_at", F.max("opens_at").over(window))
        .groupBy(*keys, "first_at")
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("line_count").alias("line_count"),
            F.sum("kopecks").alias("kopecks"),
        )
    )


def find_inactivity_gaps(
    sessions: DataFrame, pause_minutes: int, now: Column
) -> DataFrame:
    """Return the gap after each session as of ``now``, given merged sessions of whole store days.

    ``status`` is ``resumed`` if another session follows, null while the gap is below the threshold,
    and then ``open`` until the day has ended. ``due_at`` is when it will change if nothing is sold.
    """
    resumed_at = F.lead("first_at").over(
        Window.partitionBy(*STORE_DAY_KEY).orderBy("first_at")
    )
    gaps = sessions.select(
        *STORE_DAY_KEY,
        F.col("last_at").alias("last_sale"),
        (F.col("last_at") + minutes(pause_minutes)).alias("alert_at"),
        resumed_at.alias("resumed_at"),
    )
    midnight = F.date_add("date", 1).cast("timestamp_ntz")
    has_resumed = F.col("resumed_at").isNotNull()
    is_alert_due = F.col("alert_at") <= now
    inactive_status = F.when(midnight <= now, "day_ended").otherwise("open")
    next_change_at = F.when(~is_alert_due, F.col("alert_at")).when(
        midnight > now, midnight
    )
    return gaps.withColumns(
        {
            "status": F.when(has_resumed, "resumed").when(
                is_alert_due, inactive_status
            ),
            "silent_minutes": (seconds_between("last_sale", "resumed_at") / 60).cast(
                "long"
            ),
            "due_at": F.when(~has_resumed, next_change_at),
        }
    )


def get_inactivity_timers(
    sessions: DataFrame, pause_minutes: int, now: Column
) -> DataFrame:
    """Return store days whose inactivity gap has a ``due_at``. Only recent sessions can have one."""
    is_recent = F.col("last_at") > now - minutes(pause_minutes)
    recent_sessions = sessions.filter(is_recent | (F.col("date") >= now.cast("date")))
    timers = find_inactivity_gaps(recent_sessions, pause_minutes, now).select(
        *STORE_DAY_KEY, "due_at"
    )
    return timers.dropna(subset=["due_at"])


def indicates_stock(ingredient: Ingredient) -> Column:
    """Check whether a line shows the ingredient was in stock, i.e. was sold or written off."""
    return ((F.col("qty") > 0) | ~is_fiscal()) & mentions_ingredient(ingredient)


def is_portion_sold(ingredient: Ingredient) -> Column:
    """Check whether a line is a sale of the ingredient as a topping."""
    return F.col("is_topping") & (F.col("qty") > 0) & mentions_ingredient(ingredient)


def aggregate_sale_events(sales: DataFrame, marker: Column) -> DataFrame:
    """Sum ``kopecks`` per store and timestamp, and flag events where any line matches ``marker``."""
    return merge_sale_events(
        sales.withColumns({"kopecks": to_hundredths("revenue"), "is_marked": marker})
    )


def merge_sale_events(partial_events: DataFrame) -> DataFrame:
    """Merge sale events that were aggregated from separate batches."""
    return partial_events.groupBy(*STORE_DAY_KEY, "datetime").agg(
        F.sum("kopecks").alias("kopecks"), F.bool_or("is_marked").alias("is_marked")
    )


def _bucket_window() -> WindowSpec:
    return Window.partitionBy(*STORE_DAY_KEY, "bucket")


def _with_buckets(sale_events: DataFrame, gap_minutes: int) -> DataFrame:
    """Add each event's time bucket and that bucket's first and last marker timestamps."""
    marked_at = F.when(F.col("is_marked"), F.col("datetime"))
    bucket = time_bucket("datetime", min(gap_minutes, _MAX_SORTED_MINUTES))
    return sale_events.withColumn("bucket", bucket).withColumns(
        {
            "first_mark": F.min(marked_at).over(_bucket_window()),
            "last_mark": F.max(marked_at).over(_bucket_window()),
        }
    )


def _is_before_first_marker() -> Column:
    return F.col("first_mark").isNull() | (F.col("datetime") < F.col("first_mark"))


def _summarise_buckets(bucketed_events: DataFrame) -> DataFrame:
    """Aggregate to one row per bucket, with revenue split at the store day's marker events.

    ``previous_mark`` is the last marker before the bucket, and ``carried`` is the revenue from then
    to the bucket's start. ``head`` is the bucket's revenue before its own first marker, and
    ``gains`` is an upper bound on its running total up to ``last_at``.
    """
    buckets = bucketed_events.groupBy(
        *STORE_DAY_KEY, "bucket", "first_mark", "last_mark"
    ).agg(
        F.sum("kopecks").alias("kopecks"),
        sum_where(_is_before_first_marker(), "kopecks").alias("head"),
        sum_where(F.col("datetime") > F.col("last_mark"), "kopecks").alias("tail"),
        sum_where(F.col("kopecks") > 0, "kopecks").alias("gains"),
        F.max("datetime").alias("last_at"),
    )
    day_window = Window.partitionBy(*STORE_DAY_KEY).orderBy("bucket")
    preceding = day_window.rowsBetween(Window.unboundedPreceding, -1)
    running_total = F.col("so_far")
    total_at_marker = F.when(
        F.col("last_mark").isNotNull(), running_total - F.col("tail")
    )
    return buckets.withColumn("so_far", F.sum("kopecks").over(day_window)).withColumns(
        {
            "previous_mark": F.max("last_mark").over(preceding),
            "carried": running_total
            - F.col("kopecks")
            - F.last(total_at_marker, True).over(preceding),
        }
    )


def find_marker_gaps(sale_events: DataFrame, gap_minutes: int) -> DataFrame:
    """Find long gaps between marker events, with each gap's ``revenue`` (endpoints excluded)."""
    return (
        _summarise_buckets(_with_buckets(sale_events, gap_minutes))
        .filter(F.col("first_mark") - F.col("previous_mark") >= minutes(gap_minutes))
        .select(
            *STORE_DAY_KEY,
            F.col("previous_mark").alias("gap_start"),
            F.col("first_mark").alias("gap_end"),
            from_hundredths(F.col("carried") + F.col("head")).alias("revenue"),
        )
    )


def find_unmarked_intervals(sale_events: DataFrame, gap_minutes: int) -> DataFrame:
    """Find marker gaps, including intervals that run ``from_opening``, ``until_closing`` or both.

    Sentinel markers are added just before each store day's first sale and just after its last.
    """
    epsilon = F.expr("INTERVAL 1 MICROSECOND")
    trading_hours = sale_events.groupBy(*STORE_DAY_KEY).agg(
        F.min("datetime").alias("opening"), F.max("datetime").alias("closing")
    )
    sentinels = trading_hours.select(
        *STORE_DAY_KEY,
        F.explode(
            F.array(F.col("opening") - epsilon, F.col("closing") + epsilon)
        ).alias("datetime"),
        F.lit(0).alias("kopecks"),
        F.lit(True).alias("is_marked"),
    )
    intervals = find_marker_gaps(sale_events.unionByName(sentinels), gap_minutes)
    return intervals.join(trading_hours, list(STORE_DAY_KEY)).select(
        *STORE_DAY_KEY,
        F.greatest("gap_start", "opening").alias("gap_start"),
        F.least("gap_end", "closing").alias("gap_end"),
        _length_in_minutes().cast("long").alias("gap_minutes"),
        (F.col("gap_start") < F.col("opening")).alias("from_opening"),
        (F.col("gap_end") > F.col("closing")).alias("until_closing"),
        "revenue",
    )


def stockout_gaps(
    sales: DataFrame,
    limits: AnomalyThresholds = AnomalyThresholds(),
    in_stock_col: str | None = None,
) -> DataFrame:
    """Find likely stock-outs: long gaps without the ingredient while the store kept selling.

    Pre-aggregated sales have no product names; ``in_stock_col`` holds ``indicates_stock`` instead.
    """
    marker = F.col(in_stock_col) if in_stock_col else indicates_stock(limits.ingredient)
    gaps = find_marker_gaps(
        aggregate_sale_events(sales, marker), limits.stockout_minutes
    )
    return gaps.filter(F.col("revenue") >= limits.stockout_min_revenue).select(
        *STORE_DAY_KEY,
        "gap_start",
        "gap_end",
        _length_in_minutes().cast("long").alias("gap_minutes"),
        round_to_integer(F.col("revenue")).alias("revenue_in_gap"),
    )


def find_portion_gaps(
    sales: DataFrame, ingredient: Ingredient, gap_minutes: int = 60
) -> DataFrame:
    """Find all long gaps between sales of a topping, with no minimum revenue threshold."""
    return find_marker_gaps(
        aggregate_sale_events(sales, is_portion_sold(ingredient)), gap_minutes
    ).select(
        *STORE_DAY_KEY,
        "gap_start",
        "gap_end",
        round_to_integer(_length_in_minutes()).alias("gap_minutes"),
        round_to_integer(F.col("revenue")).alias("revenue_during_gap"),
    )


def matched_products(sales: DataFrame, ingredient: Ingredient) -> DataFrame:
    """List the products that ``find_portion_gaps`` matches as the topping, to validate a keyword."""
    return (
        sales.filter(is_portion_sold(ingredient))
        .groupBy("product")
        .agg(
            F.count("*").alias("line_count"),
            (F.sum(to_hundredths("qty")) / 100).alias("portions"),
        )
    )


def summarise_gaps(gaps: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_portion_gaps`` into count, duration and revenue per store."""

    def mean(column: str) -> Column:
        return Ratio.of(F.sum(column), F.count("*")).to_one_decimal()

    return gaps.groupBy("store").agg(
        F.count("*").alias("total_gaps"),
        mean("gap_minutes").alias("avg_gap_minutes"),
        F.max("gap_minutes").alias("max_gap_minutes"),
        F.sum("revenue_during_gap").alias("total_revenue"),
        mean("revenue_during_gap").alias("avg_revenue"),
    )


def stockout_alerts(
    sale_events: DataFrame,
    limits: AnomalyThresholds = AnomalyThresholds(),
    max_sorted_moments: int = _MAX_SORTED_MOMENTS,
) -> DataFrame:
    """Find when each interval without the ingredient, open or resolved, triggered an alert.

    An alert triggers at the first sale that meets both the duration and the revenue threshold.
    A typical store day is shuffled once and sorted in full. Days too large for a single task are
    processed by time bucket, as are days with null amounts, which suppress alerts per bucket.
    """
    needs_bucketing = (F.count("*") > max_sorted_moments) | (
        F.count("kopecks") < F.count("*")
    )
    store_days = sale_events.groupBy(*STORE_DAY_KEY).agg(
        needs_bucketing.alias("is_unusual")
    )
    bucketed_days = materialize(store_days.filter("is_unusual").select(*STORE_DAY_KEY))
    day_alerts = _find_alerts_by_day(
        sale_events.join(bucketed_days, list(STORE_DAY_KEY), "left_anti"), limits
    )
    bucket_alerts = _find_alerts_by_bucket(
        sale_events.join(bucketed_days, list(STORE_DAY_KEY), "left_semi"), limits
    )
    return day_alerts.unionByName(bucket_alerts)


def _find_alerts_by_day(sale_events: DataFrame, limits: AnomalyThresholds) -> DataFrame:
    """Find alerts in one pass per store day. A marker event belongs to the interval it closes."""
    day_window = Window.partitionBy(*STORE_DAY_KEY).orderBy("datetime")
    preceding = day_window.rowsBetween(Window.unboundedPreceding, -1)
    marked_at = F.when(F.col("is_marked"), F.col("datetime"))
    total_at_marker = F.when(F.col("is_marked"), F.col("running"))
    triggers_alert = marked_at.isNull() & _is_suspected_stockout(
        "datetime", "running", limits
    )
    triggered_at = F.when(triggers_alert, F.col("datetime"))
    return (
        sale_events.dropna(subset=[*STORE_DAY_KEY, "datetime"])
        .withColumn("running", F.sum("kopecks").over(day_window))
        .withColumns(
            {
                "previous_mark": F.max(marked_at).over(preceding),
                "carried": -F.last(total_at_marker, True).over(preceding),
            }
        )
        .filter(_is_overdue("datetime", limits))
        .groupBy(*STORE_DAY_KEY, F.col("previous_mark").alias("last_tapioca"))
        .agg(
            F.min(triggered_at).alias("alert_at"),
            F.min_by(_revenue_since_marker("running"), triggered_at).alias(
                "revenue_at_alert"
            ),
            F.min(marked_at).alias("resolved_at"),
        )
        .dropna(subset=["alert_at"])
    )


def _find_alerts_by_bucket(
    sale_events: DataFrame, limits: AnomalyThresholds
) -> DataFrame:
    """Find alerts by scanning individual sales only in buckets that could trigger one."""
    bucketed_events = _with_buckets(sale_events, limits.stockout_minutes)
    reverse_window = Window.partitionBy(*STORE_DAY_KEY).orderBy(F.desc("bucket"))
    candidate_buckets = (
        _summarise_buckets(bucketed_events)
        .withColumn("resolved_at", F.min("first_mark").over(reverse_window))
        .filter(_is_suspected_stockout("last_at", "gains", limits))
        .drop("kopecks")
    )
    return (
        bucketed_events.select(*STORE_DAY_KEY, "bucket", "datetime", "kopecks")
        .join(candidate_buckets, [*STORE_DAY_KEY, "bucket"])
        .filter(_is_before_first_marker())
        .withColumn(
            "running", F.sum("kopecks").over(_bucket_window().orderBy("datetime"))
        )
        .filter(_is_suspected_stockout("datetime", "running", limits))
        .groupBy(*STORE_DAY_KEY, F.col("previous_mark").alias("last_tapioca"))
        .agg(
            F.min("datetime").alias("alert_at"),
            F.min_by(_revenue_since_marker("running"), "datetime").alias(
                "revenue_at_alert"
            ),
            F.min("resolved_at").alias("resolved_at"),
        )
    )


def _is_overdue(time_col: str, limits: AnomalyThresholds) -> Column:
    return F.col(time_col) - F.col("previous_mark") >= minutes(limits.stockout_minutes)


def _is_suspected_stockout(
    time_col: str, total_col: str, limits: AnomalyThresholds
) -> Column:
    return _is_overdue(time_col, limits) & (
        _revenue_since_marker(total_col) >= limits.stockout_min_revenue
    )


def _revenue_since_marker(total_col: str) -> Column:
    """Return revenue in roubles since the previous marker: a running total offset by ``carried``."""
    return (F.col("carried") + F.col(total_col)) / 100
