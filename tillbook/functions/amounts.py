"""Exact arithmetic on money and quantities.

Tables store two-decimal amounts as doubles. Floating-point sums depend on row order, and their
rounding errors can flip threshold comparisons, so amounts are summed as integer hundredths and
ratios are compared by cross-multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(18, 2)
_WIDE_AMOUNT_TYPE = "decimal(28,2)"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_hundredths(amount: Column | str) -> Column:
    """Convert a double with two decimal places to integer hundredths."""
    return F.rint(as_column(amount) * 100).cast("long")


def from_hundredths(hundredths: Column | str) -> Column:
    """Convert integer hundredths to a decimal amount."""
    return (as_column(hundredths).cast("decimal(18,0)") * Decimal("0.01")).cast(
        AMOUNT_TYPE.simpleString()
    )


def exact_sum(amount: Column | str, where: Column | None = None) -> Column:
    """Sum doubles as integer hundredths and return a decimal; 0 if no row matches ``where``."""
    hundredths = to_hundredths(amount)
    return from_hundredths(
        F.sum(F.zeroifnull(hundredths if where is None else F.when(where, hundredths)))
    )


def to_ten_thousandths(value: Column | str) -> Column:
    """Convert a four-decimal value (price times quantity) to integer ten-thousandths."""
    return F.zeroifnull(F.rint(as_column(value) * 10_000).cast("long"))


def from_ten_thousandths(ten_thousandths: Column | str) -> Column:
    return as_column(ten_thousandths).cast("decimal(19,0)") * Decimal("0.0001")


def exact_value_sum(value: Column | str) -> Column:
    """Sum like ``exact_sum``, but with the four decimal places needed for price times quantity."""
    return from_ten_thousandths(F.sum(to_ten_thousandths(value)))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum an integer or decimal column over the rows matching ``condition``; 0 if none match."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))


def round_to_integer(amount: Column) -> Column:
    """Round an amount to an integer using half-even rounding."""
    return F.bround(amount).cast("long")


def truncate_to_integer(amount: Column) -> Column:
    """Truncate an amount toward zero to an integer."""
    return amount.cast("long")


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding up. The divisor must be positive."""
    return F.call_function("div", dividend + F.pmod(-dividend, divisor), F.lit(divisor))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast the decimal columns of a final result to double."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


@dataclass(frozen=True, eq=False)
class Ratio:
    """A fraction of two exact columns that compares without rounding. The denominator is positive.

    ``Ratio.change("revenue", "prior_revenue") >= 0.05`` is always true for 105 versus 100.
    """

    numerator: Column
    denominator: Column

    @classmethod
    def of(
        cls, part: Column | str, total: Column | str, otherwise: int | None = None
    ) -> Ratio:
        """Return ``part / total`` if ``total`` is positive, else ``otherwise``."""
        part, total = as_column(part), as_column(total)
        is_defined = total > 0
        return cls(
            F.when(is_defined, part).otherwise(otherwise).cast(_WIDE_AMOUNT_TYPE),
            F.when(is_defined, total).otherwise(1).cast(_WIDE_AMOUNT_TYPE),
        )

    @classmethod
    def change(
        cls, current: Column | str, prior: Column | str, otherwise: int | None = None
    ) -> Ratio:
        """Return the relative change from ``prior`` if ``prior`` is positive, else ``otherwise``."""
        return cls.of(as_column(current) - as_column(prior), prior, otherwise)

    @property
    def value(self) -> Column:
        """The nearest double. Terms are scaled to integers so equal ratios give equal doubles."""
        return (self.numerator * 100).cast("double") / (self.denominator * 100).cast(
            "double"
        )

    @property
    def percent(self) -> Column:
        return (self * 100).value

    def to_one_decimal(self) -> Column:
        """Round the exact value to one decimal place using half-even rounding."""
        return F.rint((self * 10).value) / 10 + 0.0

    def __mul__(self, factor: Number) -> Ratio:
        numerator, denominator = _to_fraction(factor)
        return Ratio(
            _times(self.numerator, numerator), _times(self.denominator, denominator)
        )

    def __sub__(self, other: Ratio) -> Ratio:
        left, right = self._cross(other)
        return Ratio(left - right, self.denominator * other.denominator)

    def __lt__(self, other: Number) -> Column:
        left, right = self._cross(other)
        return left < right

    def __gt__(self, other: Number) -> Column:
        left, right = self._cross(other)
        return left > right

    def __le__(self, other: Number) -> Column:
        return ~(self > other)

    def __ge__(self, other: Number) -> Column:
        return ~(self < other)

    def _cross(self, other: Number) -> tuple[Column, Column]:
        numerator, denominator = _to_fraction(other)
        return _times(self.numerator, denominator), _times(self.denominator, numerator)


Number = Ratio | Column | float


def _to_fraction(number: Number) -> tuple[Column | int, Column | int]:
    """Return ``(numerator, denominator)``, converting a float via its decimal representation."""
    if isinstance(number, Column):
        return number, 1
    fraction = number if isinstance(number, Ratio) else Fraction(str(number))
    return fraction.numerator, fraction.denominator


def _times(amount: Column, factor: Column | int) -> Column:
    return amount if isinstance(factor, int) and factor == 1 else amount * factor


def percent_of(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, allowing negatives; null if ``total`` is 0."""
    part = as_column(part) * Decimal(10_000)
    total = as_column(total) * Decimal(100)
    return F.try_divide(part.cast("double"), total.cast("double")) + 0.0
