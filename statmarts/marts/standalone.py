"""Compute marts directly from a source, without staging its tables first."""

from pyspark.sql import DataFrame, SparkSession

from statmarts.marts.batting import aggregate_batting_careers
from statmarts.marts.definitions import (
    CAREER_INPUT_TABLES,
    FunctionMart,
    get_marts_sharing_career_aggregate,
)
from statmarts.runtime.scratch import materialize
from statmarts.sources import read_tables
from statmarts.storage.warehouse import MART, Warehouse


def compute_marts(
    spark: SparkSession, source: str, *marts: FunctionMart
) -> list[DataFrame]:
    """Return the marts as lazy DataFrames, so that Spark can prune unused columns.

    If several marts share the batting aggregate, it is eagerly materialized once.
    """
    table_names = sorted({name for mart in marts for name in mart.reads})
    tables = dict(zip(table_names, read_tables(spark, source, *table_names)))
    if marts_sharing_aggregate := get_marts_sharing_career_aggregate(marts):
        careers = materialize(
            aggregate_batting_careers(*map(tables.get, CAREER_INPUT_TABLES)), "careers"
        )
    return [
        (
            mart.query_careers(careers, tables.get)
            if mart in marts_sharing_aggregate
            else mart.compute(*map(tables.get, mart.reads))
        )
        for mart in marts
    ]


def materialize_and_load_mart(
    mart: FunctionMart, source: str, warehouse: Warehouse
) -> DataFrame:
    """Overwrite one mart in the warehouse and read it back in its sort order."""
    (mart_df,) = compute_marts(warehouse.spark, source, mart)
    warehouse.write(mart.name, mart_df, MART, mart.order_by)
    warehouse.publish()
    return warehouse.read_ordered(mart.name)
