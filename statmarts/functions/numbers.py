"""Exact integer arithmetic: division, rounding and bucketing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two integers, truncating towards zero."""
    return F.call_function("div", dividend, divisor)


def floor_to_multiple(value: ColumnOrName, step: Column | int) -> Column:
    """Round an integer down to a multiple of ``step``, which must be positive."""
    return as_column(value) - F.pmod(value, F.lit(step))


def decade(year: ColumnOrName = "yearid") -> Column:
    """Round a year down to the start of its decade."""
    return floor_to_multiple(year, 10)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Divide two integers and round to ``decimals`` places, with ties away from zero.

    Rounding uses integer arithmetic, so floating-point error cannot affect a tie such as 23/80.
    The result is null if either operand is null or the denominator is zero.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    rounding_offset = F.when(numerator < 0, -1).otherwise(1) * F.abs(denominator)
    scaled = integer_divide(
        numerator * (2 * 10**decimals) + rounding_offset, denominator * 2
    )
    return F.when(denominator != 0, scaled) / 10**decimals


def to_millions(dollars: ColumnOrName) -> Column:
    """Convert an amount to millions, rounded to two decimal places."""
    return F.round(as_column(dollars) / 1e6, 2)
