"""Daily and product roll-ups of the transaction table, and reconciliation of stored roll-ups.

Lines are summed at their full four-decimal precision; only the total is rounded or truncated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.amounts import (
    exact_sum,
    from_hundredths,
    from_ten_thousandths,
    to_hundredths,
    round_to_integer,
    cast_decimals_to_double,
    truncate_to_integer,
    exact_value_sum,
    to_ten_thousandths,
)
from tillbook.functions.bitmaps import bitmap_word_agg, bitmap_word_index
from tillbook.functions.calendar import WEEK, DateRange, seconds_between
from tillbook.functions.lines import (
    CHANNELS,
    has_order_number,
    is_basket_line,
    is_sale,
    payment_channel,
)

DAILY_SALES_KEY = ("date", "store", "payment_type")

# Number of 64-bit words in each store-day's bitmap of the most frequent product names.
_NAME_BITMAP_WORDS = 12


def preaggregate_lines(lines: DataFrame) -> DataFrame:
    """Pre-aggregate by store, date and payment method, to replace raw lines in daily metrics."""
    grouped = lines.groupBy(
        "date", "store_name", "transaction_type", "online", "is_return"
    )
    return grouped.agg((F.sum(to_hundredths("revenue")) / 100).alias("revenue"))


def aggregate_daily_sales(lines: DataFrame) -> DataFrame:
    """Aggregate line count and revenue, rounded to whole roubles, per date, store and channel."""
    return lines.groupBy(
        "date",
        F.col("store_name").alias("store"),
        payment_channel().alias("payment_type"),
    ).agg(
        F.count("*").alias("line_count"),
        round_to_integer(exact_value_sum("revenue")).cast("double").alias("revenue"),
    )


def densify_daily_sales(daily_sales: DataFrame) -> DataFrame:
    """Zero-fill the output of ``aggregate_daily_sales`` for every date, store and channel.

    Missing trading dates are appended to each store's array of days, which avoids a join. Both
    arrays are bounded by the number of calendar days.
    """
    by_channel = daily_sales.groupBy("store", "date").agg(
        *(
            F.sum(F.when(F.col("payment_type") == c, F.col("revenue"))).alias(c)
            for c in CHANNELS
        )
    )
    stores = by_channel.groupBy("store").agg(
        F.collect_list(F.struct("date", *CHANNELS)).alias("days")
    )
    trading_dates = daily_sales.agg(F.collect_set("date")).scalar()
    zero_filled_days = F.transform(
        "idle_dates",
        lambda day: F.struct(
            day.alias("date"), *(F.lit(0.0).alias(c) for c in CHANNELS)
        ),
    )
    return (
        stores.withColumn("idle_dates", F.array_except(trading_dates, "days.date"))
        .select("store", F.inline(F.concat("days", zero_filled_days)))
        .unpivot(["date", "store"], list(CHANNELS), "payment_type", "revenue")
        .fillna({"revenue": 0.0})
    )


def product_sales(lines: DataFrame) -> DataFrame:
    """Sum quantity and revenue (truncated to roubles) per date, store and raw product name."""
    return (
        lines.filter(F.col("product").isNotNull())
        .groupBy("date", F.col("store_name").alias("store"), "product")
        .agg(
            exact_sum("qty").cast("double").alias("qty"),
            truncate_to_integer(exact_value_sum("revenue"))
            .cast("double")
            .alias("revenue"),
        )
    )


def _index_frequent_names(lines: DataFrame) -> DataFrame:
    """Map a fixed number of the most frequent product names to a bitmap ``word`` and ``bit``."""
    name_counts = lines.dropna(subset=["product"]).groupBy("product").count()
    top_names = name_counts.orderBy(F.desc("count"), "product").limit(
        64 * _NAME_BITMAP_WORDS
    )
    names = top_names.agg(F.sort_array(F.collect_list("product")).alias("names"))
    indexed = names.select(F.posexplode("names").alias("number", "product"))
    indexed = indexed.withColumn("number", F.col("number").cast("long"))
    return indexed.groupBy("product", bitmap_word_index("number")).agg(
        bitmap_word_agg("number").alias("bit")
    )


def aggregate_store_days(lines: DataFrame) -> DataFrame:
    """Aggregate line count, quantity, unrounded revenue and distinct product count per store-day.

    A store sells most products once or twice a day, so grouping by name would shuffle nearly a row
    per line. Instead, frequent names share one bitmap row, and only rare names get their own rows.
    """
    word_cols = [f"word_{n}" for n in range(_NAME_BITMAP_WORDS)]
    bitmasks = (
        F.when(F.col("word") == n, F.col("bit")).otherwise(0)
        for n in range(_NAME_BITMAP_WORDS)
    )
    rare_name = F.when(F.col("word").isNull(), F.col("product")).alias("rare_name")
    partial_aggregates = (
        lines.select(
            "date", F.col("store_name").alias("store"), "product", "qty", "revenue"
        )
        .join(F.broadcast(_index_frequent_names(lines)), "product", "left")
        .groupBy("date", "store", rare_name)
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.zeroifnull(to_hundredths("qty"))).alias("centi"),
            F.sum(to_ten_thousandths("revenue")).alias("value"),
            *(F.bit_or(mask).alias(word) for word, mask in zip(word_cols, bitmasks)),
        )
    )
    frequent_name_count = F.sum(sum(F.bit_count(word) for word in word_cols))
    return cast_decimals_to_double(
        partial_aggregates.groupBy("date", "store").agg(
            F.sum("line_count").alias("line_count"),
            from_hundredths(F.sum("centi")).alias("qty"),
            from_ten_thousandths(F.sum("value")).alias("revenue"),
            (frequent_name_count + F.count("rare_name")).alias("product_rows"),
        )
    )


def aggregate_store_weeks(lines: DataFrame) -> DataFrame:
    """Aggregate line counts, quantity, revenue, last sale and in-store orders per store-week."""
    return cast_decimals_to_double(
        lines.groupBy(WEEK.of(), "store_name").agg(
            F.count("*").alias("line_count"),
            F.count_if("is_return").alias("return_lines"),
            F.count_if("online").alias("online_lines"),
            exact_sum("qty").alias("qty"),
            exact_value_sum("revenue").alias("revenue"),
            F.max("datetime").alias("last_sale"),
            F.count_distinct(F.when(is_basket_line(), F.col("order_number"))).alias(
                "order_count"
            ),
        )
    )


def store_day_profiles(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute line count, revenue, trading hours, longest gap and order metrics per store-day.

    Returns count only towards line count and revenue. Each store-day is sorted in one task, so the
    input should already be bucketed by the ``within`` columns, which must not split a store-day.
    """
    day_keys = (*within, "store_name", "date")
    window = Window.partitionBy(*day_keys, "is_return").orderBy("datetime")
    gap_seconds = seconds_between(F.lag("datetime").over(window), "datetime")
    is_order = is_sale() & has_order_number()
    return (
        lines.withColumn("pause", F.nullifzero(gap_seconds))
        .groupBy(*day_keys, "is_return", "order_number")
        .agg(
            F.count("*").alias("lines"),
            exact_value_sum("revenue").alias("revenue"),
            F.min("datetime").alias("first_at"),
            F.max("datetime").alias("last_at"),
            F.floor(F.floor(F.max("pause")) / 60).cast("long").alias("minutes"),
        )
        .groupBy(*day_keys)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("revenue").cast("double").alias("revenue"),
            F.min(F.when(is_sale(), F.col("first_at"))).alias("first_sale"),
            F.max(F.when(is_sale(), F.col("last_at"))).alias("last_sale"),
            F.max(F.when(is_sale(), F.col("minutes"))).alias("longest_pause_minutes"),
            F.count_if(is_order).alias("order_count"),
            F.max(F.when(is_order, F.col("lines")).otherwise(0)).alias(
                "largest_order_lines"
            ),
        )
        .drop(*within)
    )


def build_refresh_summary(
    lines: DataFrame, daily: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarise row counts and totals of the three tables per date and store."""
    combined = (
        lines.select("date", F.col("store_name").alias("store"), "qty", "revenue")
        .unionByName(daily.select("date", "store", F.lit(1).alias("daily_row")), True)
        .unionByName(
            products.select("date", "store", F.col("revenue").alias("of_product")), True
        )
    )
    return cast_decimals_to_double(
        combined.groupBy("date", "store").agg(
            F.count("revenue").alias("line_count"),
            exact_sum("qty").alias("qty"),
            exact_value_sum("revenue").alias("revenue"),
            F.count("daily_row").alias("daily_rows"),
            F.count("of_product").alias("product_rows"),
            exact_sum("of_product").alias("product_revenue"),
        )
    )


def reconcile_daily_sales(expected: DataFrame, daily: DataFrame) -> DataFrame:
    """Find duplicate, missing or mismatched ``daily`` rows in the date range of ``expected``."""
    stored = daily.filter(DateRange.spanning(expected).covers()).dropna(
        subset=list(DAILY_SALES_KEY)
    )
    combined = expected.select(
        *DAILY_SALES_KEY, F.col("revenue").alias("expected")
    ).unionByName(
        stored.select(*DAILY_SALES_KEY, F.col("revenue").alias("stored")),
        allowMissingColumns=True,
    )
    compared = combined.groupBy(*DAILY_SALES_KEY).agg(
        exact_sum("expected").alias("expected"),
        exact_sum("stored").alias("stored"),
        F.count("stored").alias("stored_rows"),
    )
    row_count = F.col("stored_rows")
    is_mismatch = F.col("expected") != F.col("stored")
    finding = (
        F.when(row_count > 1, "repeated")
        .when(row_count == 0, "missing")
        .otherwise("differs")
    )
    return cast_decimals_to_double(
        compared.filter((row_count > 1) | is_mismatch).select(
            *DAILY_SALES_KEY,
            finding.alias("finding"),
            "expected",
            "stored",
            "stored_rows",
        )
    )
