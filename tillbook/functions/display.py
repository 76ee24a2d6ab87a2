"""Format metrics as display strings for reports, using half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.amounts import as_column, round_to_integer

NO_COMPARISON = "–"


def _format_whole_roubles(amount: Column) -> Column:
    return F.concat(F.lit("₽"), F.format_number(round_to_integer(amount), 0))


def _to_millionths(value: Column | str) -> Column:
    """Scale a value to whole millionths so that quotients are exact at rounding ties."""
    return F.rint(as_column(value).cast("double") * 1e6)


def money_text(amount: Column | str) -> Column:
    """Format an amount as ``₽12,345``; null becomes ``₽0``."""
    return _format_whole_roubles(F.zeroifnull(amount))


def change_text(now: Column | str, before: Column | str) -> Column:
    """Format a difference as ``+₽1,200`` or ``-₽35``; less than one rouble becomes ``₽0``."""
    difference = as_column(now) - as_column(before)
    sign = F.when(difference > 0, "+").otherwise("-")
    return (
        F.when(difference.isNull(), NO_COMPARISON)
        .when(F.abs(difference) < 1, "₽0")
        .otherwise(F.concat(sign, _format_whole_roubles(F.abs(difference))))
    )


def percent_text(percent: Column | str) -> Column:
    """Format a percentage as ``7.5%``; null becomes ``0.0%``."""
    rounded = F.bround(F.zeroifnull(percent), 1).cast("decimal(38,1)")
    return F.concat(rounded.cast("string"), F.lit("%"))


def signed_percent_text(fraction: Column | str) -> Column:
    """Format a relative change as ``+12%`` or ``-8%``."""
    return F.format_string("%+d%%", round_to_integer(as_column(fraction) * 100))


def trend_text(now: Column | str, before: Column | str) -> Column:
    """Format a relative change as ``↑ 20.0%``, ``↓ 7.5%`` or ``→ 0.0%``; a dash if undefined."""
    baseline = _to_millionths(before)
    percent = F.try_divide((_to_millionths(now) - baseline) * 100, baseline)
    arrow = F.when(percent > 0, "↑ ").when(percent < 0, "↓ ").when(percent == 0, "→ ")
    return F.coalesce(
        F.concat(arrow, percent_text(F.abs(percent))), F.lit(NO_COMPARISON)
    )


def group_label() -> Column:
    """Return the subcategory, with a star appended for featured products."""
    return F.concat("subcategory", F.when(F.col("featured") == 1, " ★").otherwise(""))


def display_name() -> Column:
    """Return ``name / English name``, or a single name if they are equal or one is null."""
    name = F.col("name")
    return F.concat_ws(" / ", name, F.nullif(F.col("product_en"), name))
