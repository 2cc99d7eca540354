"""The main job: stage a source, rebuild the marts, and export them with the summary tables."""

import logging
import threading
from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.errors import InvalidMartError
from statmarts.marts.batting import aggregate_batting_careers
from statmarts.marts.definitions import (
    BUILT_IN_MARTS,
    CAREER_INPUT_TABLES,
    HR_LEADERS,
    SALARY_BY_YEAR,
    Mart,
    get_marts_sharing_career_aggregate,
)
from statmarts.operators.counting import union_with_table_name, count_rows
from statmarts.operators.joins import union_by_name
from statmarts.plans.registry import load_registered_marts, register_on_publish
from statmarts.plans.staging import write_snapshot
from statmarts.reports.summary import salaries_in_years, top_home_runs
from statmarts.runtime import files
from statmarts.runtime.scratch import Scratch
from statmarts.runtime.session import run_concurrently
from statmarts.sources import Source
from statmarts.storage.csv_export import count_records, export_csv
from statmarts.storage.warehouse import MART, STAGED, StoredTable, Warehouse

log = logging.getLogger(__name__)

_SUMMARIES = {
    "summary_top_hr": (top_home_runs, HR_LEADERS.name),
    "summary_salary_years": (salaries_in_years, SALARY_BY_YEAR.name),
}


def refresh(
    source: Source,
    warehouse: Warehouse,
    export_dir: str,
    marts: Sequence[Mart] = BUILT_IN_MARTS,
    tables: Sequence[str] | None = None,
) -> None:
    """Rebuild the warehouse from the source, then export every mart and summary table as CSV.

    Registered marts are built along with ``marts``, and SQL-defined entries in ``marts`` become
    registered. The job is idempotent: to recover from a failure at any point, rerun it.
    """
    rebuild(source, warehouse, marts, tables)
    export_marts(warehouse, export_dir)


def rebuild(
    source: Source,
    warehouse: Warehouse,
    marts: Sequence[Mart] = BUILT_IN_MARTS,
    tables: Sequence[str] | None = None,
) -> None:
    """Replace the staged tables and the marts, and publish them atomically.

    Readers therefore never see marts and staged tables from different versions.
    """
    groups = _plan_build(warehouse, marts)
    write_snapshot(source, warehouse, tables)
    _write_marts(warehouse, groups)
    warehouse.publish()


def rebuild_marts(warehouse: Warehouse, marts: Sequence[Mart] = BUILT_IN_MARTS) -> None:
    """Rebuild the marts from the already staged tables, as required after applying corrections.

    Marts that are neither listed nor registered are dropped so that they do not go stale.
    """
    groups = _plan_build(warehouse, marts)
    warehouse.clear(MART)
    _write_marts(warehouse, groups)
    warehouse.publish()


def export_marts(warehouse: Warehouse, export_dir: str) -> None:
    """Write each sorted mart and each summary table as a CSV directory under ``export_dir``."""
    datasets = {
        name: warehouse.read_ordered(name) for name in warehouse.table_names(MART)
    }
    datasets |= summary(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda name: export_csv(datasets[name], export_dir, name),
        datasets,
    )
    log.info("exported %s to %s", ", ".join(datasets), export_dir)
    for folder in find_stale_exports(warehouse, export_dir):
        log.warning("%s belongs to no current mart", folder)


def find_stale_exports(warehouse: Warehouse, export_dir: str) -> list[str]:
    """Return the export directories of dropped marts. Deleting them is left to the user."""
    current_names = {*warehouse.table_names(MART), *summary(warehouse)}
    pattern = f"{files.escape_glob(export_dir)}/*/{files.SUCCESS_MARKER}"
    folders = [
        marker.rpartition("/")[0]
        for marker in files.glob_paths(warehouse.spark, pattern)
    ]
    return [
        folder for folder in folders if folder.rpartition("/")[2] not in current_names
    ]


def resolve_build_order(marts: Sequence[Mart]) -> list[list[Mart]]:
    """Sort the marts topologically, keeping the listed order where dependencies allow.

    Marts are replaced in this order. The result is split into groups of independent marts that
    can be computed concurrently. If two marts share a name, the later definition takes precedence.
    """
    pending = {mart.name: mart for mart in marts}
    groups: list[list[Mart]] = []
    while pending:
        ready = [
            m
            for m in pending.values()
            if not (pending.keys() - {m.name}) & set(m.reads)
        ]
        if not ready:
            raise InvalidMartError(
                f"these marts wait for each other: {', '.join(pending)}"
            )
        mart = pending.pop(ready[0].name)
        if not groups or any(scheduled.name in mart.reads for scheduled in groups[-1]):
            groups.append([])
        groups[-1].append(mart)
    return groups


def summary(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the summary tables by name, skipping any whose input mart is not in the warehouse."""
    return {
        name: build_report(warehouse.read(mart_name))
        for name, (build_report, mart_name) in _SUMMARIES.items()
        if mart_name in warehouse.table_names(MART)
    }


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name``, ``layer`` and stored ``row_count`` for every staged table and mart."""
    counts = (
        count_rows({name: warehouse.read(name)}).withColumn("layer", F.lit(layer))
        for layer in (STAGED, MART)
        for name in warehouse.table_names(layer)
    )
    return union_by_name(*counts).select("table_name", "layer", "row_count")


def build_refresh_report(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Return :func:`build_inventory` plus ``exported_rows``, each mart's CSV record count."""
    export_counts = {
        name: count_records(
            warehouse.spark, export_dir, name, warehouse.read(name).schema
        )
        for name in warehouse.table_names(MART)
    }
    return build_inventory(warehouse).join(
        union_with_table_name(export_counts), "table_name", "left"
    )


def _plan_build(warehouse: Warehouse, marts: Sequence[Mart]) -> list[list[Mart]]:
    register_on_publish(warehouse, marts)
    return resolve_build_order([*marts, *load_registered_marts(warehouse)])


def _write_marts(warehouse: Warehouse, groups: list[list[Mart]]) -> None:
    """Write the marts group by group.

    The shared career aggregate is materialized on first use, without blocking unrelated marts.
    """
    career_marts = get_marts_sharing_career_aggregate(sum(groups, []))
    careers_lock = threading.Lock()
    with Scratch(warehouse.spark, "careers") as scratch:
        get_careers = cache(
            lambda: scratch.save(
                aggregate_batting_careers(*map(warehouse.read, CAREER_INPUT_TABLES))
            )
        )

        def query_mart(mart: Mart) -> DataFrame:
            if mart not in career_marts:
                return mart.query(warehouse)
            with careers_lock:
                return mart.query_careers(get_careers(), warehouse.read)

        prepare = partial(_write_mart, warehouse, query_mart)
        for group in groups:
            for table in run_concurrently(warehouse.spark, prepare, group):
                warehouse.replace(table)


def _write_mart(
    warehouse: Warehouse, rows_of: Callable[[Mart], DataFrame], mart: Mart
) -> StoredTable:
    def get_fingerprint() -> list | None:
        input_fingerprints = [
            warehouse.fingerprint(t) for t in warehouse.table_names() if t in mart.reads
        ]
        return (
            [mart.definition, mart.order_by, input_fingerprints]
            if mart.definition
            else None
        )

    def build() -> StoredTable:
        return warehouse.prepare(mart.name, rows_of(mart), MART, mart.order_by)

    try:
        return warehouse.resumable(mart.name, get_fingerprint, build)
    except Exception as error:
        error.add_note(f"The refresh stopped at {mart.name}; nothing was published.")
        raise
