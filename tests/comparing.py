"""Assertion helpers that compare Spark results with expected rows or DuckDB query results."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from statmarts.schemas import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string"}


def rows_of(frame: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert equal rows in any order, including duplicates. Floats are compared with tolerance."""
    actual, expected = (
        sorted(rows_of(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        rows_match = found == wanted or (
            len(found) == len(wanted) and all(map(_values_match, found, wanted))
        )
        assert rows_match, f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, source: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'"
            )
        return connection.execute(sql).fetchall()


def assert_matches_sql(frame: DataFrame, sql: str, source: str) -> None:
    sql_schema = run_sql(f"DESCRIBE FROM ({sql})", source)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in sql_schema
    ]
    assert frame.dtypes == expected_dtypes, f"{frame.dtypes} != {expected_dtypes}"
    assert_same_rows(frame, run_sql(sql, source))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row: tuple) -> list[tuple]:
    """Sort by non-float values first, so floating-point error cannot change the order."""
    exact_keys = [
        (1, 0) if isinstance(v, float) else (0, 0) if v is None else (2, v) for v in row
    ]
    return exact_keys + [
        (1, float(f"{value:.9g}")) for value in row if isinstance(value, float)
    ]
