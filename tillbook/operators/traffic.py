"""Weekly order counts and average tickets of in-store sales.

Returns reduce revenue but are not counted as orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import (
    Ratio,
    exact_sum,
    from_hundredths,
    to_hundredths,
    sum_where,
    cast_decimals_to_double,
)
from tillbook.functions.calendar import WEEK
from tillbook.functions.labels import BASELINE_WEEKS, change_cause
from tillbook.functions.lines import (
    has_order_number,
    is_in_store,
    is_placeholder,
    is_sale,
)
from tillbook.operators.periods import compare_periods, trailing_sum
from tillbook.operators.ranking import with_rank

# The chain's ticket must exceed this multiple of the prior one to count as an upselling success.
UPSELL_WIN_RATIO = 1.03

# Order numbers collide across stores, so chain metrics are computed for two keys: ``number`` counts
# distinct order numbers, as legacy reports did, and ``store_number`` counts the actual orders.
ORDER_KEYS = ["number", "store_number"]


def aggregate_weekly_store_orders(lines: DataFrame) -> DataFrame:
    """Aggregate order count and revenue per week and store, as input to the store metrics."""
    return (
        lines.filter(is_in_store())
        .groupBy(WEEK.of(), F.col("store_name").alias("store"))
        .agg(
            F.count_distinct(F.when(is_sale(), F.col("order_number"))).alias(
                "order_count"
            ),
            exact_sum("revenue").alias("revenue"),
            exact_sum("revenue", where=has_order_number()).alias("numbered_revenue"),
            F.bool_or(has_order_number()).alias("has_numbered_lines"),
        )
    )


def _average_tickets(revenue_col: str) -> tuple[Ratio, Ratio]:
    """Return revenue per order for the current and prior week, or 0 for a week without orders."""
    return (
        Ratio.of(revenue_col, "order_count", otherwise=0),
        Ratio.of(f"prior_{revenue_col}", "prior_order_count", otherwise=0),
    )


def classify_revenue_drivers(store_weeks: DataFrame) -> DataFrame:
    """Attribute each store's weekly change to order count or ticket size. Needs order numbers."""
    comparison = compare_periods(
        store_weeks.filter("has_numbered_lines"),
        WEEK,
        ["store"],
        ["order_count", "numbered_revenue"],
    )
    ticket, prior_ticket = _average_tickets("numbered_revenue")
    cross_multiplied_tickets = {
        "ticket_now": ticket.numerator * prior_ticket.denominator,
        "ticket_before": prior_ticket.numerator * ticket.denominator,
    }
    order_change = Ratio.change("order_count", "prior_order_count", otherwise=0)
    ticket_change = Ratio.change("ticket_now", "ticket_before", otherwise=0)
    return (
        comparison.filter(~(is_placeholder() & (F.col("order_count") == 0)))
        .withColumns(cross_multiplied_tickets)
        .select(
            "week_start",
            "store",
            "order_count",
            "prior_order_count",
            ticket.value.alias("ticket"),
            prior_ticket.value.alias("prior_ticket"),
            order_change.value.alias("order_change"),
            ticket_change.value.alias("ticket_change"),
            change_cause(order_change, ticket_change).alias("driver"),
        )
    )


def basket_size(store_weeks: DataFrame) -> DataFrame:
    """Compute each store's current and prior-week average basket, ranked within the week."""
    comparison = compare_periods(
        store_weeks, WEEK, ["store"], ["order_count", "revenue"]
    )
    basket, prior_basket = _average_tickets("revenue")
    has_no_orders = (F.col("order_count") == 0) & (F.col("prior_order_count") == 0)
    baskets = comparison.filter(~(is_placeholder() & has_no_orders)).select(
        "week_start",
        "store",
        "order_count",
        "prior_order_count",
        basket.value.alias("avg_basket"),
        prior_basket.value.alias("prior_basket"),
    )
    return with_rank(baskets, WEEK, [F.desc("avg_basket"), "store"], "basket_rank")


def aggregate_weekly_chain_orders(lines: DataFrame) -> DataFrame:
    """Aggregate weekly revenue and order counts by both ``ORDER_KEYS``, for the chain metrics."""
    orders = (
        lines.filter(is_in_store())
        .groupBy(WEEK.of(), "order_number", "store_name")
        .agg(
            F.bool_or(is_sale()).alias("was_sold"),
            F.sum(to_hundredths("revenue")).alias("kopecks"),
        )
    )
    order_number_totals = orders.groupBy("week_start", "order_number").agg(
        F.count_if(F.col("was_sold") & has_order_number()).alias("stores"),
        F.sum("kopecks").alias("kopecks"),
    )
    return order_number_totals.groupBy("week_start").agg(
        F.count_if(F.col("stores") > 0).alias("number"),
        F.sum("stores").alias("store_number"),
        from_hundredths(sum_where(has_order_number(), "kopecks")).alias(
            "order_revenue"
        ),
        from_hundredths(F.sum("kopecks")).alias("in_store_revenue"),
    )


def chain_basket(chain_weeks: DataFrame) -> DataFrame:
    """Compare the chain's average basket week over week, including revenue of unnumbered lines."""
    weekly_totals = chain_weeks.withColumnRenamed(
        "in_store_revenue", "revenue"
    ).unpivot(["week_start", "revenue"], ORDER_KEYS, "order_key", "order_count")
    prior_columns = {
        f"prior_{measure}": trailing_sum(measure, WEEK, ["order_key"])
        for measure in ("revenue", "order_count")
    }
    basket, prior_basket = (ticket.value for ticket in _average_tickets("revenue"))
    return weekly_totals.withColumns(prior_columns).select(
        "week_start",
        "order_key",
        "order_count",
        F.col("revenue").cast("double"),
        basket.alias("avg_basket"),
        prior_basket.alias("prior_basket"),
        (basket - prior_basket).alias("net_change"),
        (F.try_divide(basket - prior_basket, prior_basket) * 100).alias("change_pct"),
    )


def build_executive_snapshot(
    daily_sales: DataFrame, chain_weeks: DataFrame
) -> DataFrame:
    """Report weekly chain revenue, orders and ticket, with prior-week and four-week baselines."""
    weekly_totals = (
        daily_sales.dropna(subset=["date", "store"])
        .groupBy(WEEK.of())
        .agg(exact_sum("revenue").alias("revenue"))
        .join(chain_weeks, "week_start", "left")
        .fillna(0, ORDER_KEYS)
        .unpivot(
            ["week_start", "revenue", "order_revenue"],
            ORDER_KEYS,
            "order_key",
            "order_count",
        )
    )
    prior_columns = {
        f"prior_{measure}": trailing_sum(measure, WEEK, ["order_key"])
        for measure in ("revenue", "order_revenue", "order_count")
    }
    baseline = (
        trailing_sum("revenue", WEEK, ["order_key"], BASELINE_WEEKS) / BASELINE_WEEKS
    )

    ticket, prior_ticket = _average_tickets("order_revenue")
    order_growth = Ratio.of("order_count", "prior_order_count")
    revenue_growth = Ratio.of("revenue", "prior_revenue", otherwise=1)
    traffic_status = F.when(order_growth > revenue_growth, "Traffic-Led").otherwise(
        "Traffic"
    )
    ticket_status = F.when(
        ticket > prior_ticket * UPSELL_WIN_RATIO, "Upsell Win"
    ).otherwise("Stable")
    is_comparable = (F.col("order_count") > 0) & (F.col("prior_order_count") > 0)
    return cast_decimals_to_double(
        weekly_totals.withColumns({**prior_columns, "avg_4w": baseline}).select(
            "week_start",
            "order_key",
            "revenue",
            "prior_revenue",
            "avg_4w",
            "order_count",
            "prior_order_count",
            ticket.value.alias("ticket"),
            prior_ticket.value.alias("prior_ticket"),
            F.when(is_comparable, traffic_status).alias("traffic_status"),
            F.when(is_comparable, ticket_status).alias("ticket_status"),
        )
    )
