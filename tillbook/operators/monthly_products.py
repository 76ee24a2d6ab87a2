"""The sections of the monthly product health report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import MonthlyThresholds
from tillbook.functions.amounts import (
    Ratio,
    percent_of,
    sum_where,
    cast_decimals_to_double,
    truncate_to_integer,
)
from tillbook.functions.calendar import MONTH
from tillbook.functions.lines import is_sale
from tillbook.operators.joins import with_group_aggregates
from tillbook.operators.menu import UNCATEGORISED, Menu
from tillbook.operators.periods import join_period_aggregates
from tillbook.operators.product_mix import (
    compare_groups,
    compare_products,
    aggregate_by_product_name,
)

_PRODUCT_COLUMNS = (
    "month_start",
    "product_en",
    "name",
    "category",
    "subcategory",
    "featured",
    "qty",
    "revenue",
    "prior_revenue",
)


def aggregate_monthly_products(lines: DataFrame, menu: Menu) -> DataFrame:
    """Build this module's base table: monthly totals per product name, excluding returns."""
    return aggregate_by_product_name(
        lines.filter(is_sale()), MONTH, menu.describe_strictly
    )


def count_trading_weeks(lines: DataFrame) -> DataFrame:
    """Count the ISO ``weeks`` with at least one line in each month."""
    dates = lines.select("date").distinct()
    week_count = F.size(F.collect_set(F.weekofyear("date")))
    return dates.groupBy(MONTH.of()).agg(week_count.alias("weeks"))


def summarise_months(monthly_totals: DataFrame, trading_weeks: DataFrame) -> DataFrame:
    """Compute revenue, items sold and active products for each month in ``trading_weeks``."""
    products = (
        monthly_totals.filter("is_product")
        .groupBy("month_start", "product_en")
        .agg(F.sum("revenue").alias("revenue"), F.sum("qty").alias("qty"))
    )
    totals = products.groupBy("month_start").agg(
        F.sum("revenue").cast("double").alias("revenue"),
        truncate_to_integer(F.sum("qty")).alias("items_sold"),
        F.count_if(F.col("revenue") > 0).alias("active_products"),
    )
    prior = totals.select(
        MONTH.shifted(F.lit(1)).alias("month_start"),
        F.col("revenue").alias("prior_revenue"),
        F.col("items_sold").alias("prior_items_sold"),
    )
    current = join_period_aggregates(trading_weeks, totals, MONTH, "left")
    return (
        join_period_aggregates(current, prior, MONTH, "left")
        .fillna(0)
        .select(
            "month_start",
            "revenue",
            "prior_revenue",
            "items_sold",
            "prior_items_sold",
            "active_products",
            "weeks",
        )
    )


def compute_category_mix(monthly_totals: DataFrame) -> DataFrame:
    """Compute monthly revenue, quantity and share per category and per subcategory."""
    return cast_decimals_to_double(compare_groups(monthly_totals, MONTH))


def _is_featured() -> Column:
    return F.col("featured") == 1


def _revenue_change() -> Ratio:
    return Ratio.change("revenue", "prior_revenue")


def compare_products_to_peers(monthly_totals: DataFrame) -> DataFrame:
    """Build the input to the product lists: monthly product totals with subcategory aggregates."""
    return with_group_aggregates(
        compare_products(monthly_totals, MONTH, (UNCATEGORISED, UNCATEGORISED)),
        ["month_start", "category", "subcategory"],
        peer_revenue=F.sum("revenue"),
        peers=F.count("*"),
        featured_revenue=sum_where(_is_featured(), "revenue"),
        featured_peers=F.count_if(_is_featured()),
    )


def _select_product_metrics(products: DataFrame, **extra_metrics: Column) -> DataFrame:
    metrics = {
        "subcategory_share_pct": percent_of("revenue", "peer_revenue"),
        **extra_metrics,
    }
    return cast_decimals_to_double(
        products.select(*_PRODUCT_COLUMNS, *(v.alias(k) for k, v in metrics.items()))
    )


def with_weekly_average(products: DataFrame, trading_weeks: DataFrame) -> DataFrame:
    """Add ``weekly_avg`` to a product list: revenue divided by the month's trading week count."""
    weekly_avg = (F.col("revenue") / F.col("weeks")).alias("weekly_avg")
    metric_cols = products.columns[len(_PRODUCT_COLUMNS) :]
    return join_period_aggregates(products, trading_weeks, MONTH).select(
        *_PRODUCT_COLUMNS, weekly_avg, *metric_cols
    )


def compute_product_performance(products: DataFrame) -> DataFrame:
    """Return each product's monthly totals, prior-month revenue and subcategory share."""
    return _select_product_metrics(products)


def find_promote_candidates(
    products: DataFrame, limits: MonthlyThresholds = MonthlyThresholds()
) -> DataFrame:
    """Find unfeatured products with high revenue, both absolute and relative to featured peers."""
    featured_avg = Ratio.of("featured_revenue", "featured_peers", otherwise=0)
    meets_peer_threshold = featured_avg * limits.promote_share_of_featured <= F.col(
        "revenue"
    )
    meets_min_revenue = F.col("revenue") >= limits.promote_min_revenue
    candidates = products.filter(
        (F.col("featured") == 0) & meets_min_revenue & meets_peer_threshold
    )
    return _select_product_metrics(candidates, featured_avg=featured_avg.value)


def find_demote_candidates(
    products: DataFrame, limits: MonthlyThresholds = MonthlyThresholds()
) -> DataFrame:
    """Find featured products that underperform their peers or fell sharply, with the ``reason``."""
    peer_avg = Ratio.of("peer_revenue", "peers")
    is_underperforming = peer_avg * limits.demote_share_of_subcategory >= F.col(
        "revenue"
    )
    has_declined = _revenue_change() <= limits.demote_change
    return _select_product_metrics(
        products.filter(_is_featured() & (is_underperforming | has_declined)),
        subcategory_avg=peer_avg.value,
        change=_revenue_change().value,
        reason=F.concat_ws(
            " + ",
            F.when(is_underperforming, "low revenue"),
            F.when(has_declined, "MoM"),
        ),
    )


def find_cut_candidates(
    products: DataFrame, limits: MonthlyThresholds = MonthlyThresholds()
) -> DataFrame:
    """Find unfeatured, low-revenue products that are declining or had no prior-month sales."""
    is_marginal = (F.col("featured") == 0) & (
        F.col("revenue") <= limits.cut_max_revenue
    )
    is_new_or_declining = (F.col("prior_revenue") <= 0) | (
        _revenue_change() <= limits.cut_change
    )
    return _select_product_metrics(
        products.filter(is_marginal & is_new_or_declining),
        change=_revenue_change().value,
    )
