"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmarts.catalog import get_all_queries
from statmarts.errors import InputError
from statmarts.maintenance.backfill import PartitionedSalaryMart
from statmarts.maintenance.compaction import ROWS_PER_FILE, compact
from statmarts.maintenance.corrections import merge_corrections
from statmarts.maintenance.editions import split_by_edition
from statmarts.maintenance.incremental import IncrementalCareerBatting
from statmarts.maintenance.restatements import clean_batting
from statmarts.marts.definitions import BUILT_IN_MARTS, Mart
from statmarts.plans.custom_marts import ScriptMart, SqlMart
from statmarts.plans.dashboard import DATASETS, refresh_dashboard
from statmarts.plans.refresh import (
    export_marts,
    rebuild_marts,
    refresh,
    build_refresh_report,
    find_stale_exports,
    summary,
)
from statmarts.plans.registry import (
    register_mart,
    load_registered_marts,
    unregister_mart,
)
from statmarts.plans.staging import stage, stage_deliveries
from statmarts.quality.audit import audit
from statmarts.runtime.scratch import released_afterwards
from statmarts.runtime.session import build_session, create_isolated_session
from statmarts.schemas import CORE_TABLES
from statmarts.sources import open_source, read_table, read_tables
from statmarts.sources.deliveries import read_deliveries
from statmarts.storage.warehouse import Warehouse
from statmarts.streaming.careers import LiveCareerPitching, LiveHrLeaders
from statmarts.streaming.corrections import LiveCorrectedLines, LiveCorrectionActivity
from statmarts.streaming.salaries import LivePayAndPerformance, LiveSalaryByYear
from statmarts.streaming.staging import BattingStager

Arguments = argparse.Namespace

STREAMING_JOBS = {
    "batting": BattingStager,
    "hr-leaders": LiveHrLeaders,
    "career-pitching": LiveCareerPitching,
    "salary-by-year": LiveSalaryByYear,
    "pay-and-performance": LivePayAndPerformance,
    "corrected-lines": LiveCorrectedLines,
    "correction-activity": LiveCorrectionActivity,
}

_MAX_SHOW_ROWS = 2**31 - 2

# Argument definitions shared by all subcommands.
_ARGUMENT_SPECS = {
    "source": {
        "help": "a folder of Parquet or CSV tables, SQLite files (a glob) or a warehouse"
    },
    "warehouse": {"help": "the warehouse folder"},
    "exports": {"help": "the folder for the CSV exports"},
    "folder": {"help": "the folder in which the job keeps its result"},
    "files": {"help": "a folder or glob of CSV files"},
    "feeds": {"help": "a folder with one folder of arriving Parquet files per table"},
    "stream": {
        "choices": STREAMING_JOBS,
        "metavar": "stream",
        "help": "one of: %(choices)s",
    },
    "name": {"help": "a query that the list command shows"},
    "statement": {"help": "a Spark SQL query"},
    "number": {
        "type": int,
        "help": "the load's number, higher than that of every earlier load",
    },
    "table": {"help": "a table of the warehouse"},
    "file": {"type": Path, "help": "a file <mart>.sql with a Spark SQL query"},
    "mart": {"help": "the name of a registered mart"},
    "--script": {
        "action": "store_true",
        "help": "the file is an SQLite script instead",
    },
    "--rows": {
        "type": int,
        "default": 100,
        "help": "show this many rows (%(default)s); 0 for all",
    },
    "--rows-per-file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "the size to aim for",
    },
    "--exports": {
        "help": "also list the exports in this folder that no mart has any more"
    },
    "--tables": {"nargs": "+", "help": "stage only these tables instead of all"},
    "--by-year": {
        "action": "store_true",
        "help": "partition the staged tables by year",
    },
    "--sql-marts": {
        "type": Path,
        "help": "register this folder of Spark SQL <mart>.sql files",
    },
    "--script-marts": {
        "type": Path,
        "help": "register this folder of SQLite <mart>.sql scripts",
    },
    "--run-id": {
        "help": "a retry with the same id keeps the tables that were finished"
    },
    "--after-edition": {
        "type": int,
        "help": "rebuild only the years that later editions touch",
    },
    "--every": {
        "help": "keep running and look for files at this interval, such as '1 minute'"
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        spark = build_session()
        with released_afterwards(spark):
            arguments.run(spark, arguments)
    except (InputError, OSError) as error:
        print(
            f"error: {error}",
            *getattr(error, "__notes__", []),
            sep="\n",
            file=sys.stderr,
        )
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "statmarts", description="A warehouse of baseball records."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str, run: Callable[[SparkSession, Arguments], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENT_SPECS[argument])

    stage_flags = ("--tables", "--by-year", "--run-id")
    mart_flags = ("--sql-marts", "--script-marts")
    add_command(
        "refresh", _refresh, "source", "warehouse", "exports", *stage_flags, *mart_flags
    )
    add_command("stage", _stage, "source", "warehouse", *stage_flags)
    add_command("marts", _marts, "warehouse", "exports", *mart_flags)
    add_command("register", _register, "warehouse", "file", "--script")
    add_command("unregister", _unregister, "warehouse", "mart")
    add_command("registered", _registered, "warehouse")
    add_command("dashboard", _dashboard, "warehouse", "folder")
    add_command("audit", _audit, "warehouse")
    add_command("clean", _clean, "warehouse")
    add_command("correct", _correct, "source", "warehouse", "--by-year")
    add_command("ingest", _ingest, "files", "warehouse")
    add_command("append", _append, "source", "warehouse", "table", "--by-year")
    add_command("compact", _compact, "warehouse", "table", "--rows-per-file")
    add_command("load", _load, "number", "source", "folder", "--rows")
    add_command("backfill", _backfill, "source", "folder", "--after-edition")
    add_command("follow", _follow, "stream", "feeds", "folder", "--every", "--rows")
    add_command("tables", _tables, "warehouse")
    add_command("superseded", _superseded, "warehouse", "--exports")
    add_command("sql", _sql, "warehouse", "statement", "--output", "--rows")
    add_command("query", _query, "name", "source", "--output", "--rows")
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Stage a source, rebuild all marts and export them as CSV."""
    warehouse = Warehouse(
        spark, arguments.warehouse, arguments.run_id, arguments.by_year
    )
    source = open_source(spark, arguments.source)
    refresh(
        source,
        warehouse,
        arguments.exports,
        _get_all_marts(arguments),
        arguments.tables,
    )
    _show_summary(warehouse, arguments.exports)


def _stage(spark: SparkSession, arguments: Arguments) -> None:
    """Replace the warehouse with a validated snapshot of a source."""
    warehouse = Warehouse(
        spark, arguments.warehouse, arguments.run_id, arguments.by_year
    )
    stage(open_source(spark, arguments.source), warehouse, arguments.tables)


def _marts(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild and export all marts from the staged tables."""
    warehouse = Warehouse(spark, arguments.warehouse)
    rebuild_marts(warehouse, _get_all_marts(arguments))
    export_marts(warehouse, arguments.exports)
    _show_summary(warehouse, arguments.exports)


def _register(spark: SparkSession, arguments: Arguments) -> None:
    """Register a custom mart to be built and exported on every refresh."""
    mart_cls = ScriptMart if arguments.script else SqlMart
    path = arguments.file
    register_mart(
        Warehouse(spark, arguments.warehouse),
        mart_cls(path.stem, path.read_text("utf-8")),
    )


def _unregister(spark: SparkSession, arguments: Arguments) -> None:
    """Unregister a custom mart so that it is no longer built."""
    unregister_mart(Warehouse(spark, arguments.warehouse), arguments.mart)


def _registered(spark: SparkSession, arguments: Arguments) -> None:
    """Show the registered marts with their SQL."""
    for mart in load_registered_marts(Warehouse(spark, arguments.warehouse)):
        print(f"-- {mart.name}", mart.sql, sep="\n")


def _dashboard(spark: SparkSession, arguments: Arguments) -> None:
    """Write the dashboard datasets from a refreshed warehouse."""
    refresh_dashboard(Warehouse(spark, arguments.warehouse), arguments.folder)
    print(*(f"{arguments.folder}/{name}" for name in DATASETS), sep="\n")


def _audit(spark: SparkSession, arguments: Arguments) -> None:
    """Run data quality checks on the staged tables and quarantine failing rows."""
    warehouse = Warehouse(spark, arguments.warehouse)
    tables = {name: warehouse.read(name) for name in CORE_TABLES}
    _show(audit(tables, warehouse).orderBy("table_name", "rule"))


def _clean(spark: SparkSession, arguments: Arguments) -> None:
    """Deduplicate the staged batting table and store the current row for each key."""
    warehouse = Warehouse(spark, arguments.warehouse)
    clean_batting(warehouse.read("batting"), warehouse)


def _correct(spark: SparkSession, arguments: Arguments) -> None:
    """Merge a source's batting corrections into the staged batting table."""
    corrections = read_table(spark, arguments.source, "batting_corrections")
    merge_corrections(
        Warehouse(spark, arguments.warehouse, by_year=arguments.by_year), corrections
    )


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Stage incoming batting CSV files and quarantine invalid rows."""
    deliveries = read_deliveries(spark, arguments.files)
    stage_deliveries(deliveries, Warehouse(spark, arguments.warehouse))


def _append(spark: SparkSession, arguments: Arguments) -> None:
    """Append a source table to the staged table of the same name."""
    warehouse = Warehouse(spark, arguments.warehouse, by_year=arguments.by_year)
    warehouse.append(
        arguments.table, read_table(spark, arguments.source, arguments.table)
    )
    warehouse.publish()


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the small files of a table partitioned by year."""
    years = compact(
        Warehouse(spark, arguments.warehouse), arguments.table, arguments.rows_per_file
    )
    print(f"rewrote {len(years)} years")


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Apply a batch of new batting rows to the incremental career batting mart."""
    mart = IncrementalCareerBatting(spark, arguments.folder)
    mart.apply_load(
        arguments.number, *read_tables(spark, arguments.source, "batting", "people")
    )
    _show(mart.read().filter(F.col("last_load") == arguments.number), arguments.rows)


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Build the year-partitioned salary mart, or backfill partitions with late-arriving rows."""
    mart = PartitionedSalaryMart(spark, arguments.folder)
    salaries = read_table(spark, arguments.source, "salaries")
    if arguments.after_edition is None:
        mart.build(salaries)
    else:
        mart.backfill(*split_by_edition(salaries, [arguments.after_edition]))
    _show(mart.read().orderBy("yearid"))


def _follow(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job over the files that have arrived since it last ran."""
    job = STREAMING_JOBS[arguments.stream](spark, arguments.folder, arguments.every)
    job.follow(arguments.feeds).awaitTermination()
    _show(job.read(), arguments.rows)


def _tables(spark: SparkSession, arguments: Arguments) -> None:
    """List the published tables with their layer, row count and folders."""
    warehouse = Warehouse(spark, arguments.warehouse)
    for table in warehouse.tables():
        folders = (f"{warehouse.location}/{table.name}/{part}" for part in table.parts)
        print(f"{table.name:28} {table.layer:10} {table.row_count:>17,} ", *folders)


def _superseded(spark: SparkSession, arguments: Arguments) -> None:
    """List the warehouse folders that no published table references."""
    warehouse = Warehouse(spark, arguments.warehouse)
    stale_exports = (
        find_stale_exports(warehouse, arguments.exports) if arguments.exports else []
    )
    for folder in warehouse.superseded_folders() + stale_exports:
        print(folder)


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a Spark SQL query over the warehouse's tables."""
    session = create_isolated_session(spark)
    Warehouse(spark, arguments.warehouse).create_views(session)
    _write_or_show(session.sql(arguments.statement), arguments)


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named query over a source."""
    query = get_all_queries().get(arguments.name)
    if query is None:
        raise InputError(f"there is no query {arguments.name}; see the list command")
    _write_or_show(query(spark, arguments.source), arguments)


def _get_all_marts(arguments: Arguments) -> list[Mart]:
    marts = list(BUILT_IN_MARTS)
    if arguments.sql_marts:
        marts += SqlMart.from_folder(arguments.sql_marts)
    if arguments.script_marts:
        marts += ScriptMart.from_folder(arguments.script_marts)
    return marts


def _write_or_show(df: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        _show(df, arguments.rows)


def _show(df: DataFrame, max_rows: int = 0) -> None:
    df.show(max_rows or _MAX_SHOW_ROWS, truncate=False)


def _show_summary(warehouse: Warehouse, export_dir: str) -> None:
    _show(build_refresh_report(warehouse, export_dir).orderBy("layer", "table_name"))
    for summary_df in summary(warehouse).values():
        _show(summary_df)
