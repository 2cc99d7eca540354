"""A warehouse of versioned Parquet tables, updated by writing new versions and publishing them.

    <location>/<table>/<version>/    one immutable folder per write
    <location>/_catalog/<n>.json     table folders and user-defined marts; the highest n is current
    <location>/_attempts/            checkpoints of the tables completed by each run attempt

Publishing is atomic: readers see none of a job's changes before it and all of them after it. A job
that fails partway leaves the previous tables available and needs no cleanup.
"""

import dataclasses
import hashlib
import json
import logging
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmarts import __version__
from statmarts.errors import InputError, MissingTableError
from statmarts.functions.predicates import is_in_null_safe
from statmarts.operators.joins import union_by_name
from statmarts.operators.ranking import sort_keys
from statmarts.runtime import files
from statmarts.runtime.scratch import new_scratch_path
from statmarts.runtime.session import create_isolated_session
from statmarts.schemas import quoted

log = logging.getLogger(__name__)

# Warehouse layers: raw source rows, one current row per key, aggregates, and rejected rows.
STAGED = "staged"
CLEANED = "cleaned"
MART = "mart"
QUARANTINE = "quarantine"

CATALOG_FOLDER = "_catalog"

# Boolean column that flags the rows Warehouse.take_out removes from a table.
REMOVED = "taken_out"

_POSITION_COLUMN = "_position"
_CATALOG_FILE_PATTERN = re.compile(r"(\d+)\.json")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Limit each task that copies year partitions to a few input files, with one open writer per year.
# Spark would otherwise sort the task's rows by year before writing, which spills for large files.
_COPY_SETTINGS = {
    "spark.sql.files.openCostInBytes": "32m",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Pass as order_by to preserve the input order when it may not be derivable from the columns.
WRITE_ORDER = (_POSITION_COLUMN,)

Years = Collection[int | None]


@dataclass(frozen=True)
class StoredTable:
    """A catalog entry describing one snapshot of a table.

    ``parts`` is keyed by the table's data folders. If the table is partitioned ``by_year``, each
    folder maps to its year partitions that are still active.
    """

    name: str
    layer: str
    parts: dict[str, list[int | None]]
    by_year: bool
    schema: dict
    order_by: Sequence[str]
    row_count: int


class Warehouse:
    """A snapshot of the tables published at ``location``, plus this instance's own writes.

    Jobs with the same ``run_id`` are treated as attempts of one run; see :meth:`resumable`.

    With ``by_year``, staged tables are partitioned by year. This costs a shuffle on write, but
    enables partition pruning for later queries and updates.

    ``mart_definitions`` holds the user-registered marts and is published with the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        run_id: str | None = None,
        by_year: bool = False,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._run_id = run_id
        self._by_year = by_year
        self._own_folders: set[str] = set()
        self._catalogs = f"{self.location}/{CATALOG_FOLDER}"
        matches = map(
            _CATALOG_FILE_PATTERN.fullmatch, files.list_names(spark, self._catalogs)
        )
        self._published = max((int(match[1]) for match in matches if match), default=0)
        catalog = {"tables": [], "marts": {}}
        if self._published:
            catalog = json.loads(
                files.read_text(spark, self._catalog_file(self._published))
            )
        if isinstance(catalog, list):
            catalog = {"tables": list(map(_upgrade_legacy_entry, catalog)), "marts": {}}
        self._tables = {
            table["name"]: StoredTable(**table) for table in catalog["tables"]
        }
        self.mart_definitions: dict[str, dict] = catalog["marts"]

    def tables(self) -> list[StoredTable]:
        """Return the catalog entries in the order the tables were first stored."""
        return list(self._tables.values())

    def table(self, name: str) -> StoredTable:
        self.require([name])
        return self._tables[name]

    def table_names(self, layer: str | None = None) -> list[str]:
        """Return the sorted table names, optionally filtered by layer."""
        return sorted(
            name for name, table in self._tables.items() if layer in (None, table.layer)
        )

    def require(self, names: Iterable[str]) -> None:
        """Raise ``MissingTableError`` listing any of the given tables that do not exist."""
        missing = [name for name in names if name not in self._tables]
        if missing:
            raise MissingTableError(missing, self.location)

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, for tools that read Parquet directly."""
        table = self.table(name)
        return [
            folder for part in table.parts for folder in self._folders_of(table, part)
        ]

    def fingerprint(self, name: str) -> str:
        """Return a string that changes whenever the table changes."""
        return json.dumps(self.table(name).parts)

    def read(self, name: str, years: Years | None = None) -> DataFrame:
        """Read a table, optionally filtered to ``years``. Row order is not guaranteed."""
        return self._read(name, years, self.spark)

    def read_ordered(self, name: str) -> DataFrame:
        """Read a table sorted by its stored ``order_by`` keys."""
        table = self.table(name)
        df = self._scan(table, self.spark)
        return (
            df.orderBy(*sort_keys(table.order_by)).drop(_POSITION_COLUMN)
            if table.order_by
            else df
        )

    def read_with_files(self, name: str) -> DataFrame:
        """Read a table with each row's file path (``_file``) and index in that file (``_row``)."""
        metadata_exprs = "_metadata.file_path AS _file", "_metadata.row_index AS _row"
        return self._scan(self.table(name), self.spark, *metadata_exprs)

    def create_views(
        self, session: SparkSession, names: Iterable[str] | None = None
    ) -> None:
        """Register the given tables (all by default) as temporary views in ``session``."""
        for name in self._tables if names is None else names:
            df = self._scan(self.table(name), session)
            df.drop(_POSITION_COLUMN).createOrReplaceTempView(quoted(name))

    def write(
        self, name: str, df: DataFrame, layer: str, order_by: Sequence[str] = ()
    ) -> None:
        """Write a new version of a table, replacing the current one."""
        self.replace(self.prepare(name, df, layer, order_by))

    def prepare(
        self, name: str, df: DataFrame, layer: str, order_by: Sequence[str] = ()
    ) -> StoredTable:
        """Write a new version without activating it. ``order_by`` applies only to ordered reads."""
        if tuple(order_by) == WRITE_ORDER:
            df = df.withColumn(_POSITION_COLUMN, F.monotonically_increasing_id())
        by_year = (
            self._by_year and layer == STAGED and ("yearid", "bigint") in df.dtypes
        )
        empty_table = StoredTable(
            name, layer, {}, by_year, df.schema.jsonValue(), list(order_by), 0
        )
        return self._extended(empty_table, _rebalance_for_write(df, by_year))[0]

    def resumable(
        self,
        name: str,
        get_lineage: Callable[[], object],
        build: Callable[[], StoredTable],
    ) -> StoredTable:
        """Reuse a table from an earlier attempt, or call ``build`` to prepare and validate it.

        ``get_lineage`` describes all of the table's inputs, or returns ``None`` if unknown. A table
        is reused only within a run, if its lineage is unchanged and nothing was published since.
        """
        if not self._run_id or (lineage := get_lineage()) is None:
            return build()
        cache_key = [
            self._run_id,
            self._published,
            __version__,
            self._by_year,
            name,
            lineage,
        ]
        digest = hashlib.sha256(json.dumps(cache_key).encode()).hexdigest()
        checkpoint_prefix = f"{self.location}/_attempts/{digest}"
        for checkpoint in files.glob_paths(
            self.spark, f"{files.escape_glob(checkpoint_prefix)}-*.json"
        ):
            table = StoredTable(**json.loads(files.read_text(self.spark, checkpoint)))
            success_markers = (
                f"{self.location}/{name}/{p}/{files.SUCCESS_MARKER}"
                for p in table.parts
            )
            if all(files.exists(self.spark, marker) for marker in success_markers):
                return table
        table = build()
        files.create_text_atomically(
            self.spark,
            f"{files.unique(checkpoint_prefix)}.json",
            json.dumps(asdict(table)),
        )
        return table

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, creating a staged table if needed. New columns are null in existing rows."""
        if name not in self._tables:
            return self.write(name, df, STAGED)
        table = self.table(name)
        self.replace(self._extended(table, _rebalance_for_write(df, table.by_year))[0])

    def replace_years(
        self, name: str, years: Years, df: DataFrame, rows_per_file: int
    ) -> None:
        """Overwrite the given years. Each partition of ``df`` is written to separate files."""
        self.replace(self._extended(self._without(name, years), df, rows_per_file)[0])

    def take_out(
        self,
        name: str,
        years: Years,
        flag_rows: Callable[..., DataFrame],
        split: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None,
    ) -> DataFrame:
        """Delete the rows that ``flag_rows`` flags as :data:`REMOVED`, and return them.

        Flagged rows must fall within ``years``; if the table is partitioned by year, no other
        partitions are read or written. Retained and deleted rows are written in a single pass.
        ``split`` optionally separates the candidates for ``flag_rows`` from the unaffected rows,
        which already have the right layout and are copied without a shuffle.
        """
        by_year = self.table(name).by_year
        years_to_rewrite = years if by_year else None
        session = (
            create_isolated_session(self.spark, _COPY_SETTINGS)
            if by_year
            else self.spark
        )
        df = self._read(name, years_to_rewrite, session)
        table = self._without(name, years_to_rewrite)
        if split:
            df, unaffected_df = split(df)
            table, _ = self._extended(table, unaffected_df)
        table, removed_table = self._extended(
            table, _rebalance_for_write(flag_rows(df), by_year), has_flag=True
        )
        self.replace(table)
        return self._scan(removed_table, self.spark)

    def replace(self, table: StoredTable) -> None:
        """Make a prepared version current. Other readers see it once it is published."""
        if self._tables.get(table.name) != table:
            self._tables[table.name] = table
            log.info("stored %s: %s rows", table.name, f"{table.row_count:,}")

    def clear(self, layer: str | None = None) -> None:
        """Drop all current tables, or those in ``layer``, from the next published catalog."""
        for name in self.table_names(layer):
            del self._tables[name]

    def publish(self) -> None:
        """Commit the catalog, exposing writes to readers. Fails if another job published first."""
        catalog = {
            "tables": list(map(asdict, self.tables())),
            "marts": self.mart_definitions,
        }
        files.create_text_atomically(
            self.spark, self._catalog_file(self._published + 1), json.dumps(catalog)
        )
        self._published += 1

    def superseded_folders(self) -> list[str]:
        """List unreferenced versions and year partitions for a retention policy to clean up."""
        if not self._published:
            raise InputError(
                f"{self.location} is not a warehouse: nothing was published there"
            )
        active_versions = {
            part.partition("/")[0] for table in self.tables() for part in table.parts
        }
        pattern = files.escape_glob(self.location) + "/*/{run,version}-*"
        superseded = [
            p
            for p in files.glob_paths(self.spark, pattern)
            if p.split("/")[-1] not in active_versions
        ]
        for table in self.tables():
            for part, years in table.parts.items() if table.by_year else ():
                folder = files.escape_glob(f"{self.location}/{table.name}/{part}")
                partition_paths = files.glob_paths(self.spark, f"{folder}/yearid=*")
                superseded += [
                    path
                    for path in partition_paths
                    if _parse_partition_year(path) not in years
                ]
        return superseded

    def release(self) -> None:
        """Delete the folders written by this instance that no table references anymore."""
        snapshots = self, Warehouse(self.spark, self.location)
        active_paths = {
            path
            for snapshot in snapshots
            for t in snapshot.table_names()
            for path in snapshot.folders(t)
        }
        for folder in sorted(self._own_folders):
            if not any(f"{path}/".startswith(f"{folder}/") for path in active_paths):
                files.remove_owned_folder(self.spark, folder)
                self._own_folders.remove(folder)

    def _read(self, name: str, years: Years | None, session: SparkSession) -> DataFrame:
        df = self._scan(self.table(name), session).drop(_POSITION_COLUMN)
        return df if years is None else df.filter(is_in_null_safe("yearid", years))

    def _without(self, name: str, years: Years | None) -> StoredTable:
        """Return the catalog entry with ``years`` excluded, or emptied if ``years`` is ``None``."""
        table = self.table(name)
        if years is None:
            return dataclasses.replace(table, parts={}, row_count=0)
        remaining = {
            part: [y for y in part_years if y not in years]
            for part, part_years in table.parts.items()
        }
        parts = {
            part: part_years for part, part_years in remaining.items() if part_years
        }
        row_count = table.row_count - self.read(name, years).count()
        return dataclasses.replace(table, parts=parts, row_count=row_count)

    def _extended(
        self,
        table: StoredTable,
        df: DataFrame,
        rows_per_file: int = 0,
        has_flag: bool = False,
    ) -> tuple[StoredTable, StoredTable]:
        """Write ``df`` as a new part of the table, counting its rows in the same pass.

        Return the updated catalog entry and a separate entry for the rows flagged as removed.
        """
        schema = df.drop(REMOVED).schema if has_flag else df.schema
        input_fields = {(field.name, field.dataType.simpleString()) for field in schema}
        for field in StructType.fromJson(table.schema):
            if (field.name, field.dataType.simpleString()) not in input_fields:
                raise InputError(
                    f"the rows for {table.name} lack {field.simpleString()}"
                )
        version = files.unique("version")
        observation = Observation()
        root = files.safe_join(self.location, table.name)
        count_expr = F.count_if(~F.col(REMOVED)) if has_flag else F.count("*")
        partition_by = [REMOVED] * has_flag + ["yearid"] * table.by_year
        observed_df = df.observe(observation, count_expr.alias("rows"))
        files.write_parquet(
            observed_df, f"{root}/{version}", partition_by, rows_per_file
        )

        def discover_partitions(part: str) -> dict[str, list[int | None]]:
            if not table.by_year:
                return {part: []} if files.exists(self.spark, f"{root}/{part}") else {}
            names = files.list_names(self.spark, f"{root}/{part}")
            return {
                part: [
                    _parse_partition_year(name)
                    for name in names
                    if name.startswith("yearid=")
                ]
            }

        added_parts = discover_partitions(
            f"{version}/{REMOVED}=false" if has_flag else version
        )
        flagged_parts = (
            discover_partitions(f"{version}/{REMOVED}=true") if has_flag else {}
        )
        row_count = table.row_count + observation.get["rows"]
        table = dataclasses.replace(
            table,
            parts=table.parts | added_parts,
            schema=schema.jsonValue(),
            row_count=row_count,
        )
        data_folders = [
            folder for part in added_parts for folder in self._folders_of(table, part)
        ]
        self._own_folders.update([f"{root}/{version}", *data_folders])
        return table, dataclasses.replace(table, parts=flagged_parts)

    def _folders_of(self, table: StoredTable, part: str) -> list[str]:
        folder = f"{self.location}/{table.name}/{part}"
        if not table.by_year:
            return [folder]
        return [
            f"{folder}/yearid={_NULL_PARTITION if y is None else y}"
            for y in table.parts[part]
        ]

    def _scan(
        self, table: StoredTable, session: SparkSession, *extra_exprs: str
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)

        def read_folders(folders: list[str]) -> DataFrame:
            options = (
                {"basePath": folders[0].rpartition("/")[0]}
                if folders and table.by_year
                else {}
            )
            df = session.read.schema(schema).options(**options).parquet(*folders)
            columns_match = df.columns == schema.names and not extra_exprs
            return (
                df
                if columns_match
                else df.selectExpr(*map(quoted, schema.names), *extra_exprs)
            )

        folder_groups = filter(
            None, (self._folders_of(table, part) for part in table.parts)
        )
        return union_by_name(*map(read_folders, list(folder_groups) or [[]]))

    def _catalog_file(self, version: int) -> str:
        return f"{self._catalogs}/{version:08d}.json"


def create_scratch_warehouse(spark: SparkSession, by_year: bool = False) -> Warehouse:
    """Create an empty warehouse in the cluster's checkpoint directory, for one-off runs."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), by_year=by_year)


def _rebalance_for_write(df: DataFrame, by_year: bool) -> DataFrame:
    """If ``by_year``, rebalance so a small year gets one file and a large one spans many tasks."""
    return df.hint("rebalance", "yearid") if by_year else df


def _parse_partition_year(folder: str) -> int | None:
    year = folder.rpartition("=")[2]
    return None if year == _NULL_PARTITION else int(year)


def _upgrade_legacy_entry(table: dict) -> dict:
    """Convert an entry from the legacy catalog format, a list of single-folder tables."""
    return {"parts": {table.pop("version"): []}, "by_year": False, **table}
