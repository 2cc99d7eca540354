"""Tests for table maintenance jobs: what they retain, quarantine and leave unmodified."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from statmarts.maintenance.backfill import PartitionedSalaryMart
from statmarts.maintenance.compaction import compact, summarize_files_by_year
from statmarts.maintenance.corrections import (
    INVALID_CORRECTIONS_TABLE,
    merge_corrections,
)
from statmarts.maintenance.editions import split_by_edition
from statmarts.maintenance.incremental import IncrementalCareerBatting
from statmarts.maintenance.restatements import (
    CURRENT_BATTING_TABLE,
    KEYLESS_BATTING_TABLE,
    clean_batting,
    get_latest_records,
)
from statmarts.marts.batting import career_batting
from statmarts.marts.salaries import salary_by_year
from statmarts.operators.joins import union_by_name
from statmarts.plans.staging import stage
from statmarts.quality.audit import OFFENDING_ROWS_TABLE, audit
from statmarts.schemas import CORE_TABLES, STINT_KEY
from statmarts.sources import open_source, read_table, read_tables
from statmarts.storage.warehouse import Warehouse
from tests.comparing import assert_same_rows, rows_of
from tests.sample_data import read_rows


def test_deduplication_reconciles_counts_and_is_deterministic(
    spark, tmp_path, awkward_source
):
    batting_df = read_table(spark, awkward_source, "batting")
    warehouse = Warehouse(spark, str(tmp_path))
    clean_batting(batting_df, warehouse)
    current_df = warehouse.read(CURRENT_BATTING_TABLE)
    keyless_df = warehouse.read(KEYLESS_BATTING_TABLE)
    assert (
        current_df.agg(F.sum("versions")).first()[0] + keyless_df.count()
        == batting_df.count()
    )
    assert current_df.drop("versions").subtract(batting_df).isEmpty()
    assert_same_rows(
        get_latest_records(batting_df.orderBy(F.rand(1)).repartition(5)), current_df
    )
    assert_same_rows(
        get_latest_records(current_df).drop("versions"), current_df.drop("versions")
    )


def test_merge_is_atomic_and_idempotent(spark, tmp_path, awkward_source, monkeypatch):
    source = open_source(spark, awkward_source)
    root = str(tmp_path)
    corrections_df = source.read("batting_corrections")
    stage(source, Warehouse(spark, root), ["batting"])

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "publish", lambda self: 1 / 0)
        merge_corrections(Warehouse(spark, root), corrections_df)
    assert_same_rows(Warehouse(spark, root).read("batting"), source.read("batting"))

    merge_corrections(Warehouse(spark, root), corrections_df)
    first_merge_df = Warehouse(spark, root).read("batting")
    merge_corrections(Warehouse(spark, root), corrections_df)
    assert first_merge_df.columns == [*source.read("batting").columns, "origin"]
    assert_same_rows(Warehouse(spark, root).read("batting"), first_merge_df)

    invalid_ids = {
        (row["change_id"],)
        for row in read_rows(awkward_source, "batting_corrections")
        if row["op"] not in ("upsert", "delete")
        or None in map(row.get, [*STINT_KEY, "issued_at"])
    }
    assert_same_rows(
        Warehouse(spark, root).read(INVALID_CORRECTIONS_TABLE).select("change_id"),
        invalid_ids,
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, table):
    rows = [
        {"playerid": "a", "yearid": y, "teamid": "T", "stint": 1, "hr": 1}
        for y in (1, 2, 3)
    ]
    change = {"change_id": 1, "issued_at": datetime(2020, 1, 1), "hr": 9}
    corrections = [
        rows[1] | change | {"op": "upsert"},
        rows[2] | change | {"op": "delete"},
    ]
    warehouse = Warehouse(spark, str(tmp_path), by_year=True)
    warehouse.append("batting", table("batting", [*rows, *rows, {"hr": 5}]))
    unaffected_partition = warehouse.folders("batting")[0]
    merge_corrections(warehouse, table("batting_corrections", corrections))
    expected = [(1, 1, None), (1, 1, None), (2, 9, "updated"), (None, 5, None)]
    assert_same_rows(
        warehouse.read("batting").select("yearid", "hr", "origin"), expected
    )
    assert warehouse.table("batting").row_count == 4
    assert unaffected_partition.endswith(
        "yearid=1"
    ) and unaffected_partition in warehouse.folders("batting")


def test_repeated_partitioned_merge_adds_no_rows_or_files(spark, tmp_path, table):
    base_row = {"teamid": "T", "stint": 1, "hr": 1}
    rows = [
        base_row | {"playerid": p, "yearid": y}
        for p in ("a", "b", None)
        for y in (1, 2, None)
    ]
    change = {"issued_at": datetime(2020, 1, 1), "op": "upsert", "hr": 9}
    corrections_df = table(
        "batting_corrections", [rows[n] | change | {"change_id": n} for n in (0, 1)]
    )
    unchanged_rows = [(row["playerid"], row["yearid"], 1, None) for row in rows[2:]]
    expected = [
        ("a", 1, 9, "updated"),
        ("a", 2, 9, "updated"),
        *unchanged_rows,
        *unchanged_rows,
    ]
    warehouse = Warehouse(spark, str(tmp_path), by_year=True)
    warehouse.append("batting", table("batting", [*rows, *rows]))
    for _ in range(3):
        merge_corrections(warehouse, corrections_df)
        merged_df = warehouse.read("batting")
        assert_same_rows(
            merged_df.select("playerid", "yearid", "hr", "origin"), expected
        )
        assert warehouse.table("batting").row_count == len(expected)
        assert len(merged_df.inputFiles()) == 5


def test_compaction_preserves_rows_and_skips_compact_partitions(
    spark, tmp_path, monkeypatch
):
    root = str(tmp_path)
    warehouse = Warehouse(spark, root, by_year=True)
    for load_number in range(4):
        years = [None, 2000, 2000] + [2001] * 70 + [1990] * (load_number == 0)
        batch_df = spark.createDataFrame(
            [(year, 7) for year in years], "yearid long, n long"
        )
        warehouse.append("lines", batch_df)
    warehouse.publish()
    expected, (unaffected_file,) = rows_of(warehouse.read("lines")), tmp_path.glob(
        "*/*/yearid=1990/part-*"
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "publish", lambda self: 1 / 0)
        compact(Warehouse(spark, root), "lines", rows_per_file=20)
    assert_same_rows(Warehouse(spark, root).read("lines"), expected)

    assert set(compact(warehouse, "lines", rows_per_file=20)) == {None, 2000, 2001}
    assert not compact(Warehouse(spark, root), "lines", rows_per_file=20)
    assert_same_rows(Warehouse(spark, root).read("lines"), expected)
    file_counts = {
        year: n
        for year, _, n in rows_of(
            summarize_files_by_year(warehouse.read_with_files("lines"))
        )
    }
    assert 14 <= file_counts.pop(2001) < 28 and file_counts == {
        None: 1,
        1990: 1,
        2000: 1,
    }
    # Only the aborted run's output is left orphaned, because a different run wrote it.
    assert unaffected_file.exists() and len(warehouse.superseded_folders()) == 1


def test_incremental_mart_matches_full_rebuild_after_each_load(
    spark, tmp_path, awkward_source
):
    batting_df, people_df = read_tables(spark, awkward_source, "batting", "people")
    batches = split_by_edition(batting_df, [2016, 2017, 2018])
    for load_number, batch_df in enumerate(batches):
        for _ in ("delivered", "delivered again"):
            mart = IncrementalCareerBatting(spark, str(tmp_path))
            mart.apply_load(load_number, batch_df, people_df)
        rebuilt_df = career_batting(
            union_by_name(*batches[: load_number + 1]), people_df
        )
        assert_same_rows(mart.read().drop("last_load"), rebuilt_df)


def test_incremental_load_writes_only_affected_players(spark, table, tmp_path):
    rows = [{"playerid": player_id, "yearid": 2000, "ab": 600} for player_id in "abc"]
    people_df = table("people", rows)
    mart = IncrementalCareerBatting(spark, str(tmp_path))
    mart.apply_load(0, table("batting", rows), people_df)
    existing_paths = set(tmp_path.iterdir())
    mart.apply_load(5, table("batting", rows[:1]), people_df)
    (new_path,) = set(tmp_path.iterdir()) - existing_paths
    assert rows_of(spark.read.parquet(str(new_path)).select("playerid")) == [("a",)]
    assert rows_of(mart.read().select("playerid", "seasons", "last_load")) == [
        ("a", 1, 5)
    ]
    with pytest.raises(ValueError, match="higher number"):
        mart.apply_load(3, table("batting", rows), people_df)


def test_backfill_rewrites_only_affected_partitions(spark, table, tmp_path):
    def make_salaries(*years):
        return table(
            "salaries", [{"yearid": y, "playerid": "a", "salary": 9.0} for y in years]
        )

    existing_df = make_salaries(2000, 2001, None)
    late_df = make_salaries(2001, 2002, None).withColumn("salary", F.lit(2.0))
    mart = PartitionedSalaryMart(spark, str(tmp_path))
    mart.build(existing_df)
    unaffected_files = set(Path(mart.path, "yearid=2000").iterdir())
    for batch_df in (late_df, late_df, make_salaries()):
        PartitionedSalaryMart(spark, str(tmp_path)).backfill(existing_df, batch_df)
        assert_same_rows(
            mart.read().drop("late_rows"),
            salary_by_year(union_by_name(existing_df, late_df)),
        )
        assert_same_rows(
            mart.read().select("yearid", "late_rows"),
            [(2000, 0), (2001, 1), (2002, 1), (None, 1)],
        )
    assert set(Path(mart.path, "yearid=2000").iterdir()) == unaffected_files


def test_audit_quarantines_full_row_for_each_violated_rule(spark, table, tmp_path):
    valid_row = {
        "playerid": "a",
        "yearid": 2000,
        "teamid": "T",
        "stint": 1,
        "ab": 4,
        "h": 1,
    }
    overrides = [{}, {"stint": 2}, {"stint": 2, "h": 2}, {"playerid": "A", "ab": -1}]
    rows = [valid_row | override for override in overrides]
    tables = {name: table(name, []) for name in CORE_TABLES}
    tables |= {
        "batting": table("batting", rows),
        "people": table("people", [valid_row]),
    }
    report_df = audit(tables, Warehouse(spark, str(tmp_path)))
    assert report_df.agg(F.count("*"), F.sum("violations")).first() == (20, 4)

    quarantined_rows = (
        Warehouse(spark, str(tmp_path)).read(OFFENDING_ROWS_TABLE).collect()
    )
    violations = [(row.rule, json.loads(row.record)) for row in quarantined_rows]
    assert sorted(
        (rule, record["playerid"], record["h"]) for rule, record in violations
    ) == [
        ("hits_over_at_bats", "A", 1),
        ("negative_value", "A", 1),
        ("repeated_key", "a", 1),
        ("repeated_key", "a", 2),
        ("unknown_player", "A", 1),
    ]
