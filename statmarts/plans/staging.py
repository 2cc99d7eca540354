"""Ingestion of raw records into the warehouse's staging layer."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.errors import InvalidSourceError, MissingTableError
from statmarts.runtime.scratch import Scratch
from statmarts.runtime.session import run_concurrently
from statmarts.schemas import CORE_TABLES
from statmarts.sources import Source
from statmarts.sources.deliveries import OK, parse_batting_lines
from statmarts.storage.warehouse import QUARANTINE, STAGED, StoredTable, Warehouse

DELIVERED_BATTING = "delivered_batting"
REJECTED_LINES = "rejected_batting_lines"


def stage(
    source: Source, warehouse: Warehouse, tables: Sequence[str] | None = None
) -> None:
    """Replace all warehouse tables with a validated snapshot of the source."""
    write_snapshot(source, warehouse, tables)
    warehouse.publish()


def write_snapshot(
    source: Source, warehouse: Warehouse, tables: Sequence[str] | None
) -> None:
    """Copy and validate source tables, keeping all rows and columns, without publishing them.

    Defaults to every table in the source, which must then include the core tables.
    """
    available = source.table_names()
    missing = [name for name in tables or CORE_TABLES if name not in available]
    if missing:
        raise MissingTableError(missing, source.location)

    def copy_and_validate(name: str) -> StoredTable:
        warehouse.write(name, source.read(name), STAGED)
        if name == "people":
            _check_unique_ids(warehouse.read(name))
        return warehouse.table(name)

    def stage_table(name: str) -> None:
        get_fingerprint = partial(source.fingerprint, name)
        build = partial(copy_and_validate, name)
        warehouse.replace(warehouse.resumable(name, get_fingerprint, build))

    warehouse.clear()
    run_concurrently(warehouse.spark, stage_table, tables or available)


def stage_deliveries(raw_lines: DataFrame, warehouse: Warehouse) -> None:
    """Stage the valid lines of delivered CSV files and quarantine the rest with their raw text.

    Both tables are overwritten, so pass the lines of all files received to date.
    """
    is_valid = F.col("status") == OK
    with Scratch(warehouse.spark, "deliveries") as scratch:
        parsed_df = scratch.cache(parse_batting_lines(raw_lines))
        valid_df = parsed_df.filter(is_valid).drop("status", "raw_text")
        rejected_df = parsed_df.filter(~is_valid).select(
            "file_name", "line_no", "status", "raw_text"
        )
        warehouse.write(DELIVERED_BATTING, valid_df, STAGED)
        warehouse.write(REJECTED_LINES, rejected_df, QUARANTINE)
    warehouse.publish()


def _check_unique_ids(people: DataFrame) -> None:
    """Raise on a duplicate ``playerid``, which would list that player twice in every mart."""
    duplicate = (
        people.groupBy("playerid").count().dropna().filter(F.col("count") > 1).first()
    )
    if duplicate:
        raise InvalidSourceError(f"people repeats playerid {duplicate.playerid!r}")
