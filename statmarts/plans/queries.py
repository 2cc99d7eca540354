"""One-off runs of the warehouse jobs. Each uses new scratch directories and returns its output."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmarts.marts.definitions import (
    BUILT_IN_MARTS,
    CAREER_BATTING,
    CAREER_PITCHING,
    TEAM_WINS_BY_DECADE,
)
from statmarts.marts.standalone import compute_marts, materialize_and_load_mart
from statmarts.operators.counting import count_nulls, count_rows
from statmarts.operators.joins import union_by_name
from statmarts.operators.ranking import sort_keys
from statmarts.plans.custom_marts import ScriptMart, SqlMart
from statmarts.plans.dashboard import read_chart_points, refresh_dashboard
from statmarts.plans.refresh import (
    build_inventory,
    rebuild,
    refresh,
    build_refresh_report,
)
from statmarts.plans.registry import register_mart
from statmarts.plans.staging import (
    DELIVERED_BATTING,
    REJECTED_LINES,
    stage,
    stage_deliveries,
)
from statmarts.runtime.scratch import new_scratch_path
from statmarts.runtime.session import run_concurrently
from statmarts.schemas import CORE_TABLES, SCHEMAS
from statmarts.sources import open_source, read_table, read_tables
from statmarts.sources.deliveries import OK, split_csv_lines
from statmarts.storage import csv_export
from statmarts.storage.warehouse import MART, Warehouse, create_scratch_warehouse

EXAMPLE_MARTS = resources.files(__package__) / "examples"

_MART_INPUTS = sorted({table for mart in BUILT_IN_MARTS for table in mart.reads})


def warehouse_full_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Stage the core tables, build and export all marts, and count stored and exported rows."""
    warehouse = create_scratch_warehouse(spark)
    export_dir = new_scratch_path(spark, "exports")
    refresh(open_source(spark, source), warehouse, export_dir, tables=CORE_TABLES)
    return build_refresh_report(warehouse, export_dir)


def stage_tables(spark: SparkSession, source: str) -> DataFrame:
    """Stage the source's baseball tables and return row and null counts for each stored column."""
    warehouse = create_scratch_warehouse(spark)
    data_source = open_source(spark, source)
    tables = [
        name
        for name in SCHEMAS
        if name in CORE_TABLES or name in data_source.table_names()
    ]
    stage(data_source, warehouse, tables)
    return count_nulls({name: warehouse.read(name) for name in tables})


def scan_source_table(
    spark: SparkSession, source: str, table: str = "batting"
) -> DataFrame:
    """Read a full source table with the warehouse's column names and types."""
    return read_table(spark, source, table)


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return row counts for the core tables and built-in marts without storing them."""
    names = [*CORE_TABLES, *(mart.name for mart in BUILT_IN_MARTS)]
    tables = read_tables(spark, source, *CORE_TABLES)
    marts = compute_marts(spark, source, *BUILT_IN_MARTS)
    return count_rows(dict(zip(names, tables + marts)))


def build_marts(spark: SparkSession, source: str) -> DataFrame:
    """Stage the input tables, build every mart in dependency order, and return mart row counts."""
    warehouse = create_scratch_warehouse(spark)
    rebuild(open_source(spark, source), warehouse, tables=_MART_INPUTS)
    return count_rows(
        {name: warehouse.read(name) for name in warehouse.table_names(MART)}
    )


def materialize_mart(spark: SparkSession, source: str) -> DataFrame:
    """Materialize the team-wins-by-decade mart and return the warehouse inventory."""
    warehouse = create_scratch_warehouse(spark)
    materialize_and_load_mart(TEAM_WINS_BY_DECADE, source, warehouse)
    return build_inventory(warehouse)


def load_mart(spark: SparkSession, source: str) -> DataFrame:
    """Publish the career pitching mart and load it by name from a separate Warehouse instance."""
    writer = create_scratch_warehouse(spark)
    materialize_and_load_mart(CAREER_PITCHING, source, writer)
    return Warehouse(spark, writer.location).read(CAREER_PITCHING.name)


def export_csv(spark: SparkSession, source: str, table: str = "people") -> DataFrame:
    """Export a source table as CSV and read it back."""
    df = read_table(spark, source, table)
    export_dir = new_scratch_path(spark, "exports")
    csv_export.export_csv(df, export_dir, table)
    return csv_export.read_export(spark, export_dir, table, df.schema)


def export_marts_csv(spark: SparkSession, source: str) -> DataFrame:
    """Export all marts as sorted CSV and read career batting back, numbered in file order."""
    export_dir = new_scratch_path(spark, "exports")
    marts = {
        mart.name: df.orderBy(*sort_keys(mart.order_by))
        for mart, df in zip(
            BUILT_IN_MARTS, compute_marts(spark, source, *BUILT_IN_MARTS)
        )
    }
    run_concurrently(
        spark, lambda name: csv_export.export_csv(marts[name], export_dir, name), marts
    )
    name = CAREER_BATTING.name
    return csv_export.read_export_with_row_numbers(
        spark, export_dir, name, marts[name].schema
    ).select("row_no", "playerid", "player_name", "at_bats", "home_runs", "batting_avg")


def ingest_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """Stage the delivered CSV files and return each staged or rejected line with its status."""
    warehouse = create_scratch_warehouse(spark)
    stage_deliveries(
        split_csv_lines(read_table(spark, source, "batting_files")), warehouse
    )
    staged = warehouse.read(DELIVERED_BATTING).withColumn("status", F.lit(OK))
    return union_by_name(staged, warehouse.read(REJECTED_LINES)).select(
        "file_name",
        "line_no",
        "status",
        "playerid",
        "yearid",
        "ab",
        "h",
        "h2b",
        "h3b",
        "hr",
    )


def custom_sql_mart(spark: SparkSession, source: str) -> DataFrame:
    """Run a refresh with the example custom SQL mart (power by country) and return that mart."""
    warehouse = create_scratch_warehouse(spark)
    export_dir = new_scratch_path(spark, "exports")
    register_mart(warehouse, *SqlMart.from_folder(EXAMPLE_MARTS / "queries"))
    refresh(
        open_source(spark, source),
        warehouse,
        export_dir,
        [CAREER_BATTING],
        CAREER_BATTING.reads,
    )
    return warehouse.read_ordered("mart_power_by_country")


def custom_mart_scripts(spark: SparkSession, source: str) -> DataFrame:
    """Run a refresh with the example SQLite script marts and count stored and exported rows."""
    warehouse = create_scratch_warehouse(spark)
    export_dir = new_scratch_path(spark, "exports")
    marts = ScriptMart.from_folder(EXAMPLE_MARTS / "scripts")
    refresh(
        open_source(spark, source), warehouse, export_dir, marts, tables=CORE_TABLES
    )
    return build_refresh_report(warehouse, export_dir)


def dashboard_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Build a warehouse, write the dashboard data from it, and return the chart points."""
    warehouse = create_scratch_warehouse(spark)
    output_dir = new_scratch_path(spark, "dashboard")
    rebuild(open_source(spark, source), warehouse, tables=_MART_INPUTS)
    refresh_dashboard(Warehouse(spark, warehouse.location), output_dir)
    return read_chart_points(spark, output_dir)
