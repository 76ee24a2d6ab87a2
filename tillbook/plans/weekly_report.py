"""Weekly report on sales, baskets, products and anomalies for one Monday-to-Sunday week."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import (
    SEVERE_CASH_DROPS,
    AnomalyThresholds,
    SignalThresholds,
    UpsellSettings,
)
from tillbook.functions import display
from tillbook.functions.amounts import to_hundredths, sum_where, exact_value_sum
from tillbook.functions.calendar import WEEK, DateRange
from tillbook.functions.labels import BASELINE_WEEKS
from tillbook.operators import (
    anomalies,
    baskets,
    gaps,
    rollups,
    sales,
    staffing,
    traffic,
    weekly_products,
)
from tillbook.operators.gaps import STORE_DAY_KEY
from tillbook.operators.menu import Menu
from tillbook.plans.inputs import load_menu, load_schedule
from tillbook.scratch import materialize, materialize_all, release_materialized
from tillbook.session import memoize_step, run_concurrently
from tillbook.sinks.exports import read_sorted_section, write_sections
from tillbook.sources.warehouse import Warehouse

Sections = dict[str, DataFrame]

# Report sections in display order, mapped to their sort keys.
SECTION_ORDER = {
    "snapshot": ("order_key",),
    "chain_trend": ("this_week",),
    "store_matrix": ("-this_week", "store"),
    "callouts": ("-callout", "rank"),
    "traffic_ticket": ("-order_count", "store"),
    "day_types": ("-this_week", "store"),
    "channels": ("-this_week", "payment_type"),
    "store_channels": ("store", "-this_week", "channel"),
    "chain_basket": ("order_key",),
    "basket_size": ("basket_rank",),
    "attach_rates": ("-drink_orders", "store"),
    "upsell_gap": ("-drink_orders", "store"),
    "categories": ("-revenue", "category"),
    "subcategories": ("category", "subcategory", "-featured"),
    "products": ("category", "subcategory", "-featured", "-revenue", "display_name"),
    "menu_signals": ("action", "-revenue", "name"),
    "low_sales": ("store", "date"),
    "cash_drops": ("store", "date"),
    "sales_gaps": ("store", "gap_start"),
    "stockout_gaps": ("store", "gap_start"),
}


@dataclass(frozen=True)
class WeeklySettings:
    anomalies: AnomalyThresholds = SEVERE_CASH_DROPS
    upsell: UpsellSettings = UpsellSettings()
    signals: SignalThresholds = SignalThresholds()


@dataclass(frozen=True)
class _OrderAggregates:
    stores: DataFrame
    chain: DataFrame
    attach_counts: DataFrame


def last_complete_week(today: date) -> date:
    """Return the Monday of the last week that ended before ``today``."""
    return WEEK.first_day(today) - timedelta(weeks=1)


def read_section(
    spark: SparkSession, report_dir: str, section: str, week_start: date
) -> DataFrame:
    """Read a report section from ``report_dir``, sorted in display order."""
    sort_keys = SECTION_ORDER[section]
    return read_sorted_section(
        spark, f"{report_dir}/{section}", WEEK, week_start, sort_keys
    )


def _with_trend_arrows(df: DataFrame, **column_pairs: tuple[str, str]) -> DataFrame:
    """Add a ``<name>_trend`` column for each (current week, prior week) column pair."""
    trend_cols = {
        f"{name}_trend": display.trend_text(*pair)
        for name, pair in column_pairs.items()
    }
    return df.withColumns(trend_cols)


def _with_trend(
    df: DataFrame, current_col: str = "this_week", prior_col: str = "prior_week"
) -> DataFrame:
    """Add formatted week-over-week change columns for a monetary metric."""
    return df.withColumns(
        {
            "trend": display.trend_text(current_col, prior_col),
            "net_impact": display.change_text(current_col, prior_col),
        }
    )


def _format_weekly_amount(amount_col: str) -> Column:
    return F.format_string("+%s / wk", display.money_text(amount_col))


class WeeklyReport:
    """Report sections for one week, defaulting to the last complete week in the data.

    Reads only the report week and the four preceding weeks, in two scans. The first aggregates
    lines by sale timestamp and by product. The second uses the product classification to
    aggregate them by order.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        week_start: date | None = None,
        settings: WeeklySettings = WeeklySettings(),
        menu: Menu | None = None,
        live_schedule: DataFrame | None = None,
    ) -> None:
        self.week_start = week_start or last_complete_week(warehouse.latest_date())
        if self.week_start.weekday() != 0:
            raise ValueError(
                f"A week starts on a Monday, which {self.week_start} is not"
            )
        self._warehouse = warehouse
        self._settings = settings
        self._live_rota = live_schedule
        self._menu = menu or load_menu(warehouse)
        self._times, self._products = self._times_and_products()
        self._daily = memoize_step(
            lambda: materialize(rollups.aggregate_daily_sales(self._times))
        )
        self._orders = memoize_step(self._order_totals)

    def _order_totals(self) -> _OrderAggregates:
        orders = materialize(
            baskets.aggregate_weekly_orders(self._lines(1), self._menu, self._products)
        )
        totals = materialize_all(
            traffic.aggregate_weekly_store_orders(orders),
            traffic.aggregate_weekly_chain_orders(orders),
            baskets.attach_counts(baskets.select_order_profiles(orders)),
        )
        release_materialized(orders)
        return _OrderAggregates(*totals)

    def _times_and_products(self) -> tuple[DataFrame, DataFrame]:
        """Pre-aggregate lines at two grains: (store, payment method, timestamp) and (date, product).

        The three earliest weeks are only used as a baseline, so their timestamps and products
        are dropped.
        """
        is_recent = self._dates(1).covers()
        derived_cols = {
            "in_stock": is_recent
            & gaps.indicates_stock(self._settings.anomalies.ingredient),
            "has_earned": weekly_products.has_earned(),
            **{
                name: F.when(is_recent, F.col(name)) for name in ("datetime", "product")
            },
        }
        time_keys = [
            "date",
            "store_name",
            "transaction_type",
            "online",
            "is_return",
            "datetime",
        ]
        product_keys = ["date", "is_return", "product", "has_earned"]
        aggregates = materialize(
            self._lines(BASELINE_WEEKS)
            .withColumns(derived_cols)
            .groupingSets(
                [time_keys, product_keys], *dict.fromkeys(time_keys + product_keys)
            )
            .agg(
                exact_value_sum("revenue").cast("double").alias("revenue"),
                (F.sum(to_hundredths("qty")) / 100).alias("qty"),
                F.bool_or("in_stock").alias("in_stock"),
                (F.grouping("product") == 0).alias("is_by_product"),
            )
        )
        return aggregates.filter(~F.col("is_by_product")), aggregates.filter(
            F.col("is_by_product") & is_recent
        )

    def _dates(self, lookback_weeks: int) -> DateRange:
        monday = self.week_start
        return DateRange(
            monday - timedelta(weeks=lookback_weeks), monday + timedelta(days=6)
        )

    def _lines(self, lookback_weeks: int) -> DataFrame:
        return self._warehouse.lines(self._dates(lookback_weeks))

    def _of_week(self, **sections: DataFrame) -> Sections:
        is_report_week = F.col("week_start") == self.week_start
        return {name: df.filter(is_report_week) for name, df in sections.items()}

    def sales_sections(self) -> Sections:
        daily = self._daily()
        matrix = materialize(sales.store_matrix(daily))
        baseline = F.when(F.col("avg_4w") > 0, F.col("avg_4w"))
        baseline_cols = {"baseline_trend": display.trend_text("this_week", baseline)}
        weekly_revenue = F.col("weekday_revenue") + F.col("weekend_revenue")
        return self._of_week(
            snapshot=traffic.build_executive_snapshot(daily, self._orders().chain),
            chain_trend=_with_trend(sales.chain_trend(daily)).withColumns(
                baseline_cols
            ),
            store_matrix=_with_trend(matrix).withColumns(baseline_cols),
            callouts=sales.select_store_callouts(matrix),
            traffic_ticket=_with_trend_arrows(
                traffic.classify_revenue_drivers(self._orders().stores),
                order=("order_count", "prior_order_count"),
                ticket=("ticket", "prior_ticket"),
            ),
            day_types=_with_trend_arrows(
                sales.compute_day_type_split(daily).withColumn(
                    "this_week", weekly_revenue
                ),
                weekday=("weekday_revenue", "weekday_prior"),
                weekend=("weekend_revenue", "weekend_prior"),
            ),
            channels=_with_trend(sales.compute_channel_mix(daily)),
            store_channels=_with_trend(sales.build_store_channel_grid(daily)),
        )

    def basket_sections(self) -> Sections:
        settings = self._settings.upsell
        attach_counts = self._orders().attach_counts
        is_notable = F.col("network_gap") > settings.notable_network_gap
        opportunity_cols = {
            "opportunity": F.when(F.col("top_tier"), "Top Tier").otherwise(
                _format_weekly_amount("upsell_gap")
            ),
            "network_opportunity": F.when(
                is_notable, _format_weekly_amount("network_gap")
            ),
        }
        basket_sizes = traffic.basket_size(self._orders().stores)
        return self._of_week(
            chain_basket=_with_trend(
                traffic.chain_basket(self._orders().chain), "avg_basket", "prior_basket"
            ),
            basket_size=_with_trend(basket_sizes, "avg_basket", "prior_basket"),
            attach_rates=_with_trend_arrows(
                baskets.attach_rates(attach_counts),
                food=("food_attach_pct", "prior_food_attach_pct"),
                topping=("topping_attach_pct", "prior_topping_attach_pct"),
            ),
            upsell_gap=baskets.estimate_upsell_gaps(
                attach_counts, settings
            ).withColumns(opportunity_cols),
        )

    def product_sections(self) -> Sections:
        weekly_totals = materialize(
            weekly_products.aggregate_weekly_products(self._products, self._menu)
        )
        mixes = (
            weekly_products.category_mix(weekly_totals),
            weekly_products.compute_product_mix(weekly_totals),
        )
        category_mix, products = (
            _with_trend(mix, "revenue", "prior_revenue")
            for mix in materialize_all(*mixes)
        )
        products = products.withColumns(
            {
                "group_label": display.group_label(),
                "display_name": display.display_name(),
            }
        )
        signals = weekly_products.menu_signals(products, self._settings.signals)
        return self._of_week(
            categories=category_mix.filter(F.col("level") == "category"),
            subcategories=category_mix.filter(F.col("level") == "subcategory"),
            products=products,
            menu_signals=signals.withColumn("rationale", weekly_products.rationale()),
        )

    def anomaly_sections(self) -> Sections:
        """Return the week's anomalies, each joined to the staff on duty that day."""
        thresholds = self._settings.anomalies
        warehouse = self._warehouse
        week = self._dates(0)
        store_days = materialize(
            anomalies.store_days(rollups.preaggregate_lines(self._times), thresholds)
        )
        staff = materialize(
            staffing.lookup_on_duty_staff(
                store_days.filter(week.covers()),
                load_schedule(warehouse, week, self._live_rota),
                warehouse.read_or_empty("store_aliases"),
            )
        )

        def join_staff(anomalies_df: DataFrame) -> DataFrame:
            return anomalies_df.join(staff, list(STORE_DAY_KEY), "left").select(
                WEEK.of(), "*"
            )

        store_sales = gaps.get_store_sales(
            self._times.filter(week.covers()), trim_names=True
        )
        return self._of_week(
            low_sales=join_staff(anomalies.find_low_sales_days(store_days, thresholds)),
            cash_drops=join_staff(anomalies.find_cash_drops(store_days, thresholds)),
            sales_gaps=join_staff(
                gaps.sales_gaps(store_sales, thresholds.sales_gap_minutes)
            ),
            stockout_gaps=join_staff(
                gaps.stockout_gaps(store_sales, thresholds, "in_stock")
            ),
        )

    def write(self, output_dir: str) -> dict[str, int]:
        """Write sections to ``<output_dir>/<section>/week_start=<Monday>``; return row counts."""

        def write_group(builder: Callable[[], Sections]) -> dict[str, int]:
            return write_sections(builder(), output_dir, WEEK, [self.week_start])

        section_builders = (
            self.sales_sections,
            self.basket_sections,
            self.product_sections,
            self.anomaly_sections,
        )
        steps = {builder: partial(write_group, builder) for builder in section_builders}
        row_counts = run_concurrently(self._warehouse.spark, steps).values()
        return {
            name: count
            for group_counts in row_counts
            for name, count in group_counts.items()
        }

    def headline(self) -> DataFrame:
        """Return current and prior week KPIs: revenue by store and channel, orders and sales gaps."""
        daily = self._daily().select("*", WEEK.of())
        store_sales = gaps.get_store_sales(self._times.filter(self._dates(1).covers()))
        daily_gaps = anomalies.aggregate_days_with_pauses(
            store_sales, self._settings.anomalies.sales_gap_minutes
        )

        def select_metric(
            section: str, df: DataFrame, dimension_col: str, metric_col: str
        ) -> DataFrame:
            return df.select(
                "week_start",
                F.lit(section).alias("section"),
                F.col(dimension_col).alias("subject"),
                F.col(metric_col).cast("long").alias("figure"),
            )

        stores_with_orders = self._orders().stores.filter(F.col("order_count") > 0)
        is_report_week = F.col("week_start") == self.week_start
        return (
            select_metric("store", daily, "store", "revenue")
            .union(select_metric("channel", daily, "payment_type", "revenue"))
            .union(select_metric("orders", stores_with_orders, "store", "order_count"))
            .union(
                select_metric(
                    "sales_gaps",
                    daily_gaps.select("*", WEEK.of()),
                    "store",
                    "gap_count",
                )
            )
            .filter(self._dates(1).covers("week_start"))
            .groupBy("section", "subject")
            .agg(
                sum_where(is_report_week, "figure").cast("double").alias("this_week"),
                sum_where(~is_report_week, "figure").cast("double").alias("prior_week"),
            )
            .select(F.lit(self.week_start).alias("week_start"), "*")
        )
