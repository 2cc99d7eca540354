"""Filter predicates."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Sequence[str]) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to Parquet scans."""
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def is_in_null_safe(column: str, values: Iterable[object]) -> Column:
    """Check whether a column's value is in ``values``, where ``None`` matches null."""
    values = set(values)
    in_values = F.col(column).isin(sorted(values - {None}))
    return in_values | F.col(column).isNull() if None in values else in_values
