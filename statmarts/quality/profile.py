"""Exact column profiling, to detect placeholder values and skewed keys before building marts."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from statmarts.operators.joins import union_by_name
from statmarts.schemas import quoted

_VALUE_TYPES = {"text": "string", "whole": "bigint", "real": "double"}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return statistics on non-null values, one row per ``table_name`` and ``column_name``.

    ``value_count``, ``distinct_count`` and ``top_count`` count all values, distinct values and
    occurrences of the mode. The mode (lowest value on ties) is in ``top_text`` or ``top_number``.
    ``min_value`` and ``max_value`` give the range of numeric values or of string lengths. Other
    types are profiled as strings.

    Each table is scanned once. Values are partially aggregated before the shuffle, so frequent
    values cause no skew. All tables share that shuffle, which distributes their distinct values
    evenly across tasks, and the final aggregation needs no sort.
    """
    spark = next(iter(tables.values())).sparkSession
    qualified_names = [
        (table, column) for table, df in tables.items() for column in df.columns
    ]
    columns_df = spark.createDataFrame(
        [(column_index, *name) for column_index, name in enumerate(qualified_names)],
        "place int, table_name string, column_name string",
    )
    column_offsets = accumulate((len(df.columns) for df in tables.values()), initial=0)
    numeric_value = F.coalesce("real", "whole")
    value_or_length = F.coalesce(numeric_value, F.length("text"))
    top_value = F.min(
        F.struct(
            (-F.col("count")).alias("rarity"),
            *_VALUE_TYPES,
            numeric_value.alias("number")
        )
    )
    profiles = (
        union_by_name(*map(_unpivot_columns, tables.values(), column_offsets))
        .groupBy("place", *_VALUE_TYPES)
        .count()
        .groupBy(F.col("place").alias("group"))
        .agg(
            # min() of a struct triggers a sort-based aggregate; adding mode() avoids the sort.
            F.mode("place").alias("place"),
            F.sum("count").alias("value_count"),
            F.count("*").alias("distinct_count"),
            F.max("count").alias("top_count"),
            top_value["text"].alias("top_text"),
            top_value["number"].alias("top_number"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )
    count_columns = ["value_count", "distinct_count", "top_count"]
    profiled_df = columns_df.join(F.broadcast(profiles), "place", "left")
    return profiled_df.drop("place", "group").fillna(0, count_columns)


def _unpivot_columns(rows: DataFrame, first_place: int) -> DataFrame:
    cells = F.array(
        *(
            _cell(column_index, field)
            for column_index, field in enumerate(rows.schema, first_place)
        )
    )
    return rows.select(F.inline(cells)).dropna("all", subset=list(_VALUE_TYPES))


def _cell(column_index: int, field: StructField) -> Column:
    """Build a struct with the value in the field for its type. Integers keep 64-bit precision."""
    is_numeric, is_integral = (
        isinstance(field.dataType, t) for t in (NumericType, IntegralType)
    )
    value_by_field = {
        "whole" if is_integral else "real" if is_numeric else "text": F.col(
            quoted(field.name)
        )
    }
    typed_fields = (
        value_by_field.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in _VALUE_TYPES.items()
    )
    return F.struct(F.lit(column_index).alias("place"), *typed_fields)
