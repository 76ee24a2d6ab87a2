"""Streaming alerts on transaction lines. Later lines can update or retract any alert."""

from __future__ import annotations

from collections.abc import Set
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.config import SEVERE_CASH_DROPS, AnomalyThresholds
from tillbook.functions.amounts import exact_sum, from_hundredths, to_hundredths
from tillbook.functions.calendar import DateRange
from tillbook.functions.lines import is_cash
from tillbook.operators import anomalies, cooking, gaps
from tillbook.operators.gaps import STORE_DAY_KEY
from tillbook.operators.joins import join_summary
from tillbook.schemas import DATE, DOUBLE, TIMESTAMP_NTZ, LONG, STRING, make_struct
from tillbook.scratch import materialize, releasing
from tillbook.sources.evolving import FileArrivalStream
from tillbook.streaming.live_table import Handover, RunningTotals
from tillbook.streaming.sales import TradingSpells


class CashAlerts(RunningTotals):
    """Flag store days whose running cash ratio is far below the store's daily-table baseline."""

    keys, amounts = STORE_DAY_KEY, ("revenue", "cash")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        daily_history: DataFrame,
        limits: AnomalyThresholds = SEVERE_CASH_DROPS,
    ) -> None:
        super().__init__(spark, folder)
        self._limits = limits
        self._baselines = self._fixed(
            "baselines",
            daily_history.groupBy("store").agg(
                exact_sum("revenue").alias("usual_revenue"),
                exact_sum("revenue", where=F.col("payment_type") == "cash").alias(
                    "usual_cash"
                ),
            ),
        )
        self._alerts = self._table(
            "alerts",
            make_struct(
                store=STRING,
                date=DATE,
                total=DOUBLE,
                cash_ratio=DOUBLE,
                baseline_ratio=DOUBLE,
            ),
        )

    def entries(self, lines: DataFrame) -> DataFrame:
        kopecks = to_hundredths("revenue")
        amounts = {"cash": F.when(is_cash(), kopecks).otherwise(0), "revenue": kopecks}
        return gaps.get_store_sales(lines).withColumns(amounts)

    def assess(self, batch_df: DataFrame, days: set[str]) -> None:
        rouble_amounts = {name: from_hundredths(name) for name in self.amounts}
        metrics_df = (
            self.totals(days).withColumns(rouble_amounts).join(self._baselines, "store")
        )
        existing_partitions = self._alerts.partitions() & days
        self._alerts.replace(
            anomalies.cash_drops(metrics_df, self._limits), existing_partitions
        )

    def read(self) -> DataFrame:
        return self._alerts.read_or_empty()


class PlanOverruns(RunningTotals):
    """Flag cooking slots whose tapioca demand exceeds the plan.

    Monitoring covers the last ``monitored_days`` of ``lines`` as of the first run, and all later
    dates. The plan is built once, from the dates before that period.
    """

    keys, amounts = (*STORE_DAY_KEY, "slot"), ("centi",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lines: DataFrame,
        monitored_days: int = 28,
        percentile: int = 75,
    ) -> None:
        super().__init__(spark, folder)
        start_date = F.date_sub(
            F.coalesce(F.max("date"), F.current_date()), monitored_days - 1
        )
        (self._first_day,) = self._fixed(
            "first_day", lines.agg(start_date.alias("date"))
        ).first()
        history_df = cooking.filter_ingredient_lines(
            lines.filter(F.col("date") < self._first_day)
        )
        plan_df = cooking.build_percentile_plan(
            cooking.aggregate_slot_demand(history_df), percentile
        )
        self._plan = self._fixed("plan", plan_df)
        self._overruns = self._table(
            "overruns",
            make_struct(
                store=STRING,
                date=DATE,
                slot=STRING,
                day_type=STRING,
                demand=DOUBLE,
                planned=LONG,
                shortfall=DOUBLE,
            ),
        )

    def start(
        self, stream: DataFrame | FileArrivalStream, every: str | None = None
    ) -> StreamingQuery:
        return super().start(stream.filter(F.col("date") >= self._first_day), every)

    def entries(self, lines: DataFrame) -> DataFrame:
        return cooking.get_slot_portions(cooking.filter_ingredient_lines(lines))

    def assess(self, batch_df: DataFrame, days: set[str]) -> None:
        overruns_df = cooking.overruns(
            cooking.to_slot_demand(self.totals(days)), self._plan
        )
        self._overruns.replace(overruns_df, self._overruns.partitions() & days)

    def read(self) -> DataFrame:
        return self._overruns.read_or_empty()


class StockoutAlerts(RunningTotals):
    """Flag periods in which a store has sales but none with tapioca, while still ongoing.

    An alert depends on every sale of its day, so totals are stored per store and sale timestamp.
    Alerts are recomputed from those totals for each store day affected by a batch.
    """

    keys, amounts = (*STORE_DAY_KEY, "datetime"), ("kopecks", "marks")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limits: AnomalyThresholds = AnomalyThresholds(),
    ) -> None:
        self._limits = limits
        super().__init__(spark, folder)
        self._alerts = self._table(
            "alerts",
            make_struct(
                store=STRING,
                date=DATE,
                last_tapioca=TIMESTAMP_NTZ,
                alert_at=TIMESTAMP_NTZ,
                revenue_at_alert=DOUBLE,
                resolved_at=TIMESTAMP_NTZ,
            ),
        )

    def entries(self, lines: DataFrame) -> DataFrame:
        in_stock_flag = F.when(
            gaps.indicates_stock(self._limits.ingredient), 1
        ).otherwise(0)
        amounts = {"kopecks": to_hundredths("revenue"), "marks": in_stock_flag}
        return gaps.get_store_sales(lines).withColumns(amounts)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_partitions = self._totals.partitions()
        days = self.add(batch_df, batch_id)
        self.assess(batch_df, days, days - existing_partitions)

    def assess(
        self, batch_df: DataFrame, days: set[str], new_days: Set[str] = frozenset()
    ) -> None:
        """Recompute alerts for the store days in the batch.

        All totals for ``new_days`` come from this batch, so only the other days need filtering.
        """
        affected_keys_df = batch_df.select(*STORE_DAY_KEY).distinct()
        updated_totals_df = join_summary(
            self.totals(days - new_days), affected_keys_df, STORE_DAY_KEY, "left_semi"
        )
        with releasing():
            totals_df = self.totals(days & new_days).unionByName(
                materialize(updated_totals_df)
            )
            events_df = totals_df.withColumn("is_marked", F.col("marks") > 0)
            self._alerts.merge(
                gaps.stockout_alerts(events_df, self._limits), affected_keys_df
            )

    def read(self) -> DataFrame:
        return self._alerts.read_or_empty()


class SilentTills(TradingSpells):
    """Alert once a store has had no sales for ``pause_minutes``, without waiting for the next sale.

    An inactive till emits no lines, so each store day that may still change has a timer. The
    event-time clock is the latest sale across all stores. Each batch recomputes alerts from the
    sessions of days that have new lines or an expired timer. An alert stays ``open`` until its
    status becomes ``resumed`` or ``day_ended``, and a late line can shift, split or retract it.

    On a change feed, retracting a sale can expose an inactivity gap. Retracting the latest sale
    also rewinds the clock, so that a mistyped future date does not mark all upcoming days as ended.

    Spark's built-in timers rely on a watermark, which would drop late lines and cannot be rewound.
    """

    trims_names = True

    def __init__(
        self, spark: SparkSession, folder: str, pause_minutes: int = 60
    ) -> None:
        super().__init__(spark, folder, pause_minutes)
        timestamp_fields = dict.fromkeys(
            ("last_sale", "alert_at", "resumed_at"), TIMESTAMP_NTZ
        )
        alert_schema = make_struct(
            store=STRING,
            date=DATE,
            **timestamp_fields,
            status=STRING,
            silent_minutes=LONG,
        )
        self._alerts = self._table("alerts", alert_schema)
        timer_schema = make_struct(store=STRING, date=DATE, due_at=TIMESTAMP_NTZ)
        self._timers = Handover(spark, f"{folder}/timers", timer_schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_days = self._update_spells(batch_df, batch_id)
        clock_time, reopened_days = self._set_clock(batch_df, batch_id)
        now = F.lit(clock_time).cast(TIMESTAMP_NTZ)
        timers_df = self._timers.waiting(batch_id - 1)
        expired_timer_days = self._spells.partitions_of(
            timers_df.filter(F.col("due_at") <= now)
        )
        days = changed_days | reopened_days | expired_timer_days
        sessions_df = self._spells.read_partitions(days).dropna(
            subset=list(STORE_DAY_KEY)
        )
        alerts_df = gaps.find_inactivity_gaps(
            sessions_df, self._pause_minutes, now
        ).dropna(subset=["status"])
        self._alerts.prepare()
        self._alerts.replace(alerts_df, self._alerts.partitions() & days)
        updated_timers_df = gaps.get_inactivity_timers(
            sessions_df, self._pause_minutes, now
        )
        unchanged_timers_df = timers_df.filter(
            ~F.col("date").cast("string").isin(sorted(days))
        )
        self._timers.leave(
            batch_id, clock_time, unchanged_timers_df.unionByName(updated_timers_df)
        )

    def timers(self) -> DataFrame:
        """Return the store days with a pending timer and their expiry time, ``due_at``."""
        return self._timers.waiting(self._timers.last_batch())

    def read(self) -> DataFrame:
        return self._alerts.read_or_empty()

    def _set_clock(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[str | None, set[str]]:
        """Return the clock time after a batch, and the days to recompute if it was rewound."""
        if not self._sale_times:
            return self._timers.time_after(batch_df, batch_id, "last_at"), set()
        max_event_time = F.max("last_at")
        clock_exprs = (
            max_event_time.cast("string"),
            max_event_time < self._timers.clock(batch_id - 1),
        )
        for day in sorted(self._spells.partitions(DateRange(date.min)), reverse=True):
            clock_time, was_rewound = (
                self._spells.read_partitions([day]).agg(*clock_exprs).first()
            )
            if was_rewound:
                # Earlier days are unaffected: even at the rewound time, they have ended and their
                # gaps have reached the inactivity threshold.
                lookback = timedelta(days=1, minutes=self._pause_minutes)
                return clock_time, self._spells.partitions(
                    DateRange(date.fromisoformat(day) - lookback)
                )
            if clock_time:
                return clock_time, set()
        return None, set()
