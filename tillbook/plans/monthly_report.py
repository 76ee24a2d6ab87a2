"""Monthly product health report, including promote, demote and cut candidates."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import MonthlyThresholds
from tillbook.functions import display
from tillbook.functions.calendar import MONTH, NO_DATES, DateRange, add_months
from tillbook.operators import monthly_products
from tillbook.operators.menu import Menu
from tillbook.plans.inputs import load_menu
from tillbook.scratch import materialize, materialize_all
from tillbook.sinks.exports import read_sorted_section, write_sections
from tillbook.sources.warehouse import Warehouse

# Report sections in display order, mapped to their sort keys.
SECTION_ORDER = {
    "summary": ("revenue",),
    "categories": ("-revenue", "category"),
    "subcategories": ("category", "subcategory", "-featured"),
    "products": ("category", "subcategory", "-featured", "-revenue", "display_name"),
    "promote": ("-revenue", "display_name"),
    "demote": ("revenue", "display_name"),
    "cut": ("revenue", "display_name"),
}


def read_section(
    spark: SparkSession, report_dir: str, section: str, month: date
) -> DataFrame:
    """Read a report section from ``report_dir``, sorted in display order."""
    sort_keys = SECTION_ORDER[section]
    return read_sorted_section(
        spark, f"{report_dir}/{section}", MONTH, MONTH.first_day(month), sort_keys
    )


def _get_required_date_range(months: list[date]) -> DateRange:
    if not months:
        return NO_DATES
    return DateRange(
        add_months(months[0], -1), add_months(months[-1], 1) - timedelta(days=1)
    )


class MonthlyReport:
    """Report for any number of months, defaulting to the last complete month in the data."""

    def __init__(
        self,
        warehouse: Warehouse,
        months: Collection[date] | None = None,
        limits: MonthlyThresholds = MonthlyThresholds(),
        menu: Menu | None = None,
        weeks: DataFrame | None = None,
    ) -> None:
        if months is None:
            months = [add_months(warehouse.latest_date(), -1)]
        self.months = sorted({MONTH.first_day(month) for month in months})
        self._limits = limits
        lines = warehouse.lines(_get_required_date_range(self.months))
        self._weeks = (
            materialize(monthly_products.count_trading_weeks(lines))
            if weeks is None
            else weeks
        )
        self._totals = materialize(
            monthly_products.aggregate_monthly_products(
                lines, menu or load_menu(warehouse)
            )
        )

    @classmethod
    def of_completed_months(cls, warehouse: Warehouse) -> MonthlyReport:
        """Build the report for every month with data except the latest, which is in progress."""
        weeks = materialize(monthly_products.count_trading_weeks(warehouse.lines()))
        return cls(
            warehouse,
            sorted(row.month_start for row in weeks.collect())[:-1],
            weeks=weeks,
        )

    def _of_months(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("month_start").isin(self.months))

    def summary(self) -> DataFrame:
        """Return revenue, items sold and active products per month."""
        return self._of_months(
            monthly_products.summarise_months(self._totals, self._weeks)
        )

    def sections(self) -> dict[str, DataFrame]:
        category_mix, products = materialize_all(
            monthly_products.compute_category_mix(self._totals),
            monthly_products.compare_products_to_peers(self._totals),
        )
        label_cols = {
            "group_label": display.group_label(),
            "display_name": display.display_name(),
        }

        def with_display_columns(df: DataFrame) -> DataFrame:
            return monthly_products.with_weekly_average(df, self._weeks).withColumns(
                label_cols
            )

        is_category = F.col("level") == "category"
        sections = {
            "summary": self.summary(),
            "categories": category_mix.filter(is_category),
            "subcategories": category_mix.filter(~is_category).withColumn(
                "group_label", display.group_label()
            ),
            "products": with_display_columns(
                monthly_products.compute_product_performance(products)
            ),
            "promote": with_display_columns(
                monthly_products.find_promote_candidates(products, self._limits)
            ),
            "demote": with_display_columns(
                monthly_products.find_demote_candidates(products, self._limits)
            ),
            "cut": with_display_columns(
                monthly_products.find_cut_candidates(products, self._limits)
            ),
        }
        trend = display.trend_text("revenue", "prior_revenue")
        return {
            name: self._of_months(df).withColumn("trend", trend)
            for name, df in sections.items()
        }

    def write(self, output_dir: str) -> dict[str, int]:
        """Write sections to ``<output_dir>/<section>/month_start=<first day>``; return row counts."""
        return write_sections(self.sections(), output_dir, MONTH, self.months)
