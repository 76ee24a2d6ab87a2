"""Exact distinct order counts for any period, computed from daily store summaries.

Daily counts are not additive: order numbers can recur on other days and collide across stores.
Each summary therefore stores the day's numbers as a mergeable bitmap (see ``functions.bitmaps``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import to_ten_thousandths
from tillbook.functions.bitmaps import (
    bitmap_word_agg,
    bitmap_cardinality,
    bitmap_word_index,
)
from tillbook.functions.calendar import MONTH, WEEK, DateRange
from tillbook.functions.lines import is_in_store, is_sale
from tillbook.operators.flatten import VALUE_UNITS
from tillbook.schemas import DATE, BOOLEAN, LONG, STRING, make_struct

# ``numbers`` is the order number bitmap for all lines, and ``sold`` excludes returns. ``word`` is
# null for lines without an order number. ``value`` is the revenue in ``VALUE_UNITS``.
SUMMARY_SCHEMA = make_struct(
    date=DATE,
    store=STRING,
    rnm=STRING,
    is_in_store=BOOLEAN,
    word=LONG,
    numbers=LONG,
    sold=LONG,
    line_count=LONG,
    value=LONG,
)

_PERIOD_COLUMNS = ["period", "first_date", "last_date"]


def summarise_orders(lines: DataFrame) -> DataFrame:
    """Aggregate lines into order summaries matching ``SUMMARY_SCHEMA``."""
    store = F.col("store_name").alias("store")
    in_store = is_in_store().alias("is_in_store")
    return lines.groupBy(
        "date", store, "rnm", in_store, bitmap_word_index("order_number")
    ).agg(
        bitmap_word_agg("order_number").alias("numbers"),
        bitmap_word_agg("order_number", where=is_sale()).alias("sold"),
        F.count("*").alias("line_count"),
        F.sum(to_ten_thousandths("revenue")).alias("value"),
    )


def _period(name: str, start: Column, end: Column) -> Column:
    return F.struct(
        *(
            value.alias(key)
            for key, value in zip(_PERIOD_COLUMNS, (F.lit(name), start, end))
        )
    )


def _fixed_period(name: str, date_range: DateRange) -> Column:
    return _period(name, F.lit(date_range.first), F.lit(date_range.last))


def _filter_countable_orders(summaries: DataFrame) -> DataFrame:
    return summaries.filter(F.col("is_in_store") & F.col("word").isNotNull())


def _count_orders_by_period(summaries: DataFrame, *periods: Column) -> DataFrame:
    """Count orders per store and chain-wide for each of the ``periods`` that has data.

    The summaries are shuffled once, before they are exploded by period. Partitioning by bitmap
    word as well as store distributes a busy store across tasks.
    """
    store_words = (
        _filter_countable_orders(summaries)
        .repartition("store", "word")
        .select("store", "word", "sold", "value", F.inline(F.array(*periods)))
        .groupBy(*_PERIOD_COLUMNS, "store", "word")
        .agg(
            F.bit_or("sold").alias("sold"),
            F.sum("value").cast("decimal(28,0)").alias("value"),
        )
    )
    stores_and_chain_words = store_words.groupingSets(
        [[*_PERIOD_COLUMNS, "store"], [*_PERIOD_COLUMNS, "word"]],
        *_PERIOD_COLUMNS,
        "store",
        "word",
    ).agg(
        (F.grouping("store") == 1).alias("is_chain"),
        bitmap_cardinality("sold").alias("orders"),
        F.bit_or("sold").alias("sold"),
        F.sum("value").alias("value"),
    )
    order_count = F.sum("orders")
    revenue = (F.sum("value") / VALUE_UNITS).cast("double")
    return (
        stores_and_chain_words.groupBy(*_PERIOD_COLUMNS, "store", "is_chain")
        .agg(
            order_count.alias("order_count"),
            F.when(F.col("is_chain"), bitmap_cardinality("sold"))
            .otherwise(order_count)
            .alias("number_count"),
            revenue.alias("revenue"),
            F.zeroifnull(F.try_divide(revenue, order_count)).alias("avg_ticket"),
        )
        .drop("is_chain")
    )


def count_orders_in_range(summaries: DataFrame, date_range: DateRange) -> DataFrame:
    """Compute in-store orders, revenue and average ticket for an inclusive date range.

    Returns one row per store and a chain-wide row with a null ``store``, all with period ``range``.
    ``order_count`` counts distinct (store, order number) pairs, and ``number_count`` counts distinct
    order numbers. Returns are included in revenue but not in the counts.
    """
    if not (date_range.first and date_range.last):
        raise ValueError("The range to count needs a first and a last date.")
    return _count_orders_by_period(
        summaries.filter(date_range.covers()), _fixed_period("range", date_range)
    )


def calendar_order_counts(summaries: DataFrame) -> DataFrame:
    """Compute order metrics per ``week``, ``four_weeks`` from each Monday, ``month`` and ``all``."""
    monday = WEEK.start("date")
    return _count_orders_by_period(
        summaries,
        _period("week", monday, monday + 6),
        *(
            _period("four_weeks", monday - offset, monday - offset + 27)
            for offset in (0, 7, 14, 21)
        ),
        _period("month", MONTH.start("date"), F.last_day("date")),
        _fixed_period("all", DateRange.spanning(_filter_countable_orders(summaries))),
    )


def count_by_terminal(summaries: DataFrame) -> DataFrame:
    """Count all orders and lines per terminal and store, for ``terminals.resolve_terminal_names``."""
    return (
        summaries.groupBy("rnm", F.col("store").alias("store_name"), "word")
        .agg(
            F.bit_or("numbers").alias("numbers"),
            F.sum("line_count").alias("line_count"),
        )
        .groupBy("rnm", "store_name")
        .agg(
            bitmap_cardinality("numbers").alias("order_count"),
            F.sum("line_count").alias("line_count"),
        )
    )
