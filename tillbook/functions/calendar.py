"""Dates, local timestamps and reporting periods, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import as_column
from tillbook.functions.text import trim

FRIDAY = 4
SATURDAY = 5

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d\z"
_ISO_TIME_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{{1,6}})?\z"
_DAY_FIRST_DATE_PATTERN = rf"\A(\d\d?)\.(\d\d?)\.({_YEAR_PATTERN})\z"


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range, optionally limited to the dates in ``only``.

    If ``first`` or ``last`` is missing, that side is unbounded.
    """

    first: date | None = None
    last: date | None = None
    only: frozenset[date] | None = None

    @classmethod
    def of(cls, days: Iterable[date]) -> DateRange:
        """Build a range of exactly the given dates, excluding any gaps between them."""
        days = frozenset(days)
        return cls(min(days), max(days), days) if days else NO_DATES

    @classmethod
    def found_in(cls, df: DataFrame) -> DateRange:
        """Collect the distinct ``date`` values of ``df``. Safe, as dates have low cardinality."""
        return cls.of(df.agg(F.collect_set("date")).first()[0])

    @classmethod
    def day(cls, day: date) -> DateRange:
        return cls(day, day)

    @classmethod
    def spanning(cls, df: DataFrame) -> DateRange:
        """Return the range from the min to the max ``date`` in ``df``; empty if it has no dates."""
        first, last = df.agg(F.min("date"), F.max("date")).first()
        return cls(first, last) if first else NO_DATES

    @classmethod
    def from_json(cls, iso_dates: Sequence[str | None]) -> DateRange:
        first, last, *only = (text and date.fromisoformat(text) for text in iso_dates)
        return cls(first, last, frozenset(only) or None)

    def as_json(self) -> list[str | None]:
        return [
            day and str(day)
            for day in (self.first, self.last, *sorted(self.only or ()))
        ]

    def closed_by(self, df: DataFrame) -> DateRange:
        """Fill missing bounds with the min and max ``date`` of ``df`` within this range."""
        if self.first and self.last:
            return self
        span = DateRange.spanning(df.filter(self.covers()))
        if span == NO_DATES:
            return span
        return DateRange(self.first or span.first, self.last or span.last)

    def covers(self, column: Column | str = "date") -> Column:
        """Build an in-range predicate; null for a null date unless the range is fully unbounded."""
        predicate = F.lit(True)
        if self.first and self.first > date.min:
            predicate &= as_column(column) >= self.first
        if self.last:
            predicate &= as_column(column) <= self.last
        if self.only:
            predicate &= as_column(column).isin(sorted(self.only))
        return predicate

    def __contains__(self, day: date) -> bool:
        if self.only:
            return day in self.only
        return (self.first or date.min) <= day <= (self.last or date.max)


ALL_DATES = DateRange()
NO_DATES = DateRange(date(2000, 2, 1), date(2000, 1, 1))


def latest_date(df: DataFrame) -> date:
    """Return the latest ``date`` in ``df``, or today if there is none."""
    return df.agg(F.max("date")).first()[0] or date.today()


def add_months(month: date, offset: int) -> date:
    """Return the first day of the month ``offset`` months after ``month``."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


@dataclass(frozen=True)
class Period:
    """A calendar granularity. Each period is keyed by its start date, stored in ``column``."""

    column: str
    first_day: Callable[[date], date]
    start: Callable[[Column | str], Column]
    shifted: Callable[[Column], Column]
    ordinal: Callable[[], Column]

    def of(self, day: Column | str = "date") -> Column:
        """Truncate ``day`` to the start of its period, aliased to the period's column name."""
        return self.start(day).alias(self.column)

    def days(self, start_date: date) -> Iterator[date]:
        """Iterate over the dates of the period that begins on ``start_date``."""
        candidates = map(
            date.fromordinal, range(start_date.toordinal(), date.max.toordinal() + 1)
        )
        return takewhile(lambda day: self.first_day(day) == start_date, candidates)


DAY = Period(
    column="date",
    first_day=lambda day: day,
    start=as_column,
    shifted=lambda offset: F.date_add("date", offset),
    ordinal=lambda: F.unix_date("date"),
)
WEEK = Period(
    column="week_start",
    first_day=lambda day: day - timedelta(days=day.weekday()),
    start=lambda day: F.trunc(day, "week"),
    shifted=lambda offset: F.date_add("week_start", offset * 7),
    ordinal=lambda: F.floor(F.unix_date("week_start") / 7),
)
MONTH = Period(
    column="month_start",
    first_day=lambda day: day.replace(day=1),
    start=lambda day: F.trunc(day, "month"),
    shifted=lambda offset: F.add_months("month_start", offset),
    ordinal=lambda: F.year("month_start") * 12 + F.month("month_start"),
)


def is_weekend(day: Column | str = "date", starts_on: int = SATURDAY) -> Column:
    return F.weekday(day) >= starts_on


def format_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(as_column(day).cast("string"), 1, 7)


def format_time_of_day(timestamp: Column | str) -> Column:
    """Format a local timestamp as 24-hour ``HH:mm``."""
    return F.substring(as_column(timestamp).cast("string"), 12, 5)


def minutes(num_minutes: int) -> Column:
    """Build an interval in minutes, for comparison with the difference of two local timestamps."""
    return F.make_dt_interval(mins=F.lit(num_minutes))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds elapsed between two local timestamps, as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def as_utc_timestamp(timestamp: Column | str) -> Column:
    """Interpret a local timestamp or date as UTC, since watermarks need a time-zone-aware type."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(
        seconds_between(epoch, as_column(timestamp).cast("timestamp_ntz"))
    )


def time_bucket(timestamp: Column | str, width_minutes: int) -> Column:
    """Return the start of the tumbling window that contains a local timestamp."""
    return F.window(timestamp, f"{width_minutes} minutes")["start"]


def parse_local_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits; null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date; null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day_first_date(text: Column | str) -> Column:
    """Trim and parse a ``day.month.year`` spreadsheet date; null for any other input."""
    text = trim(text)
    year_first = F.regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return F.when(text.rlike(_DAY_FIRST_DATE_PATTERN), year_first.try_cast("date"))
