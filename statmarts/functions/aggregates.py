"""Aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(*columns: str, **aliased: Column | str) -> list[Column]:
    """Sum ``columns`` under their own names, then ``aliased``, passed as ``alias="column"``."""
    columns_by_alias = {**{column: column for column in columns}, **aliased}
    return [F.sum(column).alias(alias) for alias, column in columns_by_alias.items()]


def sum_or_zero(column: str) -> Column:
    """Sum a column, returning 0 instead of null when all values are null."""
    return F.coalesce(F.sum(column), F.lit(0))


def bit_mask(value: Column, start: int) -> Column:
    """Return a 64-bit mask of the integers from ``start`` to ``start + 63`` present in a group."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (value - start).cast("int")
    )
    return F.bit_or(F.when(value.between(start, start + 63), bit).otherwise(0))


def latest_value(column: str, by: str) -> Column:
    """Return ``column``, even if null, from the row with the highest ``by``; the max on ties."""
    return F.max(F.struct(by, column))[column]
