"""Row and null counts for a set of tables, each computed in a single Spark query."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.operators.joins import union_by_name
from statmarts.schemas import quoted


def union_with_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending a ``table_name`` column that identifies each row's source."""
    return union_by_name(
        *(
            df.select(F.lit(name).alias("table_name"), "*")
            for name, df in tables.items()
        )
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, with 0 for an empty table."""
    return union_with_table_name(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()}
    )


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``column_name``, ``row_count`` and ``null_count``, in one scan per table."""
    return union_with_table_name(
        {name: _count_table_nulls(df) for name, df in tables.items()}
    )


def _count_table_nulls(df: DataFrame) -> DataFrame:
    non_null_counts = F.array(*(F.count(quoted(column)) for column in df.columns))
    return (
        df.agg(
            F.count("*").alias("row_count"),
            F.map_from_arrays(F.lit(df.columns), non_null_counts).alias("filled"),
        )
        .select(F.explode("filled").alias("column_name", "values"), "row_count")
        .withColumn("null_count", F.col("row_count") - F.col("values"))
        .drop("values")
    )
