"""Product queries: name mapping, weekly and monthly sales, and promote/cut recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import catalogue, identity, monthly_products, weekly_products
from tillbook.operators.menu import enrich_lines
from tillbook.plans.inputs import load_menu, load_rules
from tillbook.plans.monthly_report import MonthlyReport
from tillbook.plans.studies import export_catalogue
from tillbook.scratch import materialize, new_scratch_path
from tillbook.sources.warehouse import Warehouse


def _weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return materialize(
        weekly_products.aggregate_weekly_products(
            warehouse.lines(), load_menu(warehouse)
        )
    )


def _load_monthly_products(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return materialize(
        monthly_products.aggregate_monthly_products(
            warehouse.lines(), load_menu(warehouse)
        )
    )


def _load_products_with_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_products.compare_products_to_peers(
        _load_monthly_products(spark, data_dir)
    )


def enrich_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich product line items with normalized name, category, English name and featured flag."""
    warehouse = Warehouse(spark, data_dir)
    return enrich_lines(warehouse.lines(), load_menu(warehouse))


def product_catalogue_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all sold product names to a mapping sheet and return the exported rows."""
    return export_catalogue(
        Warehouse(spark, data_dir), new_scratch_path(spark, "catalogue")
    )


def product_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sold product names with missing or conflicting mappings in the product sheet."""
    warehouse = Warehouse(spark, data_dir)
    return catalogue.find_mapping_problems(warehouse.lines(), load_menu(warehouse))


def product_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar product names and map each to its most frequent spelling."""
    warehouse = Warehouse(spark, data_dir)
    return identity.cluster_product_names(warehouse.lines(), load_rules(warehouse))


def weekly_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales per category and subcategory, compared with the prior week."""
    return weekly_products.category_mix(_weeks(spark, data_dir))


def weekly_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales per product, with prior-week revenue and category share."""
    return weekly_products.compute_product_mix(_weeks(spark, data_dir)).drop("featured")


def weekly_menu_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products to promote, review or cut for each week."""
    signals = weekly_products.menu_signals(
        weekly_products.compute_product_changes(_weeks(spark, data_dir))
    )
    return signals.select(
        "week_start", "name", "category", "action", "revenue", "change"
    )


def monthly_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for every completed month and return the monthly summaries."""
    report = MonthlyReport.of_completed_months(Warehouse(spark, data_dir))
    report.write(new_scratch_path(spark, "monthly_report"))
    return report.summary()


def monthly_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per category and subcategory, compared with the prior month."""
    return monthly_products.compute_category_mix(
        _load_monthly_products(spark, data_dir)
    )


def monthly_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per product, with average weekly revenue and subcategory share."""
    return monthly_products.with_weekly_average(
        monthly_products.compute_product_performance(
            _load_products_with_peers(spark, data_dir)
        ),
        monthly_products.count_trading_weeks(Warehouse(spark, data_dir).lines()),
    )


def monthly_promote_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's non-featured products that meet the revenue thresholds for promotion."""
    return monthly_products.find_promote_candidates(
        _load_products_with_peers(spark, data_dir)
    ).select(
        "month_start",
        "name",
        "product_en",
        "category",
        "subcategory",
        "revenue",
        "featured_avg",
    )


def monthly_demote_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's featured products that underperform their subcategory or fell sharply."""
    detail_cols = ("revenue", "subcategory_avg", "change", "reason")
    candidates = monthly_products.find_demote_candidates(
        _load_products_with_peers(spark, data_dir)
    )
    return candidates.select(
        "month_start", "name", "category", "subcategory", *detail_cols
    )


def monthly_cut_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's low-revenue, non-featured products that are declining or new."""
    return monthly_products.find_cut_candidates(
        _load_products_with_peers(spark, data_dir)
    ).select(
        "month_start",
        "product_en",
        "name",
        "category",
        "revenue",
        "prior_revenue",
        "change",
    )
