"""Tests for the warehouse, incremental tables, scratch storage and CSV exports."""

import csv
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from statmarts.errors import InputError, MissingTableError
from statmarts.runtime.scratch import (
    Scratch,
    materialize,
    new_scratch_path,
    released_afterwards,
)
from statmarts.runtime.session import run_concurrently
from statmarts.storage.csv_export import (
    count_records,
    export_csv,
    read_export_with_row_numbers,
)
from statmarts.storage.warehouse import MART, Warehouse
from tests.comparing import assert_same_rows, rows_of
from tests.sample_data import EDGE_CASE_STRINGS


def read_exported_records(export_dir: Path) -> list[list[str]]:
    """Read an export's part files in name order with Python's CSV reader, skipping headers."""
    records = []
    for part in sorted(export_dir.glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            records += list(csv.reader(file))[1:]
    return records


def test_table_is_visible_to_readers_only_after_publish(spark, tmp_path):
    writer = Warehouse(spark, str(tmp_path))
    writer.write("numbers", spark.range(3), MART, ["id desc"])
    with pytest.raises(MissingTableError, match="numbers"):
        Warehouse(spark, str(tmp_path)).read("numbers")
    writer.publish()

    reader = Warehouse(spark, str(tmp_path))
    writer.write("numbers", writer.read("numbers").filter("id > 1"), MART)
    writer.publish()
    assert rows_of(reader.read_ordered("numbers")) == [(2,), (1,), (0,)]
    assert rows_of(Warehouse(spark, str(tmp_path)).read("numbers")) == [(2,)]
    assert writer.superseded_folders() == [f"file:{reader.folders('numbers')[0]}"]


def test_superseded_folders_rejects_non_warehouse_directory(spark, tmp_path):
    (tmp_path / "thesis" / "version-1").mkdir(parents=True)
    with pytest.raises(InputError, match="not a warehouse"):
        Warehouse(spark, str(tmp_path)).superseded_folders()


def test_second_concurrent_writer_fails_to_publish(spark, tmp_path):
    first = Warehouse(spark, str(tmp_path))
    second = Warehouse(spark, str(tmp_path))
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()


@pytest.mark.parametrize("name", ["", "..", "a/b", "_catalog", "*"])
def test_rejects_unsafe_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not usable"):
        Warehouse(spark, str(tmp_path)).write(name, spark.range(1), MART)
    with pytest.raises(ValueError, match="not usable"):
        export_csv(spark.range(1), str(tmp_path), name)


def test_scratch_cleans_up_only_its_own_directory(spark):
    with Scratch(spark, "outer") as outer:
        outer_df = outer.save(spark.range(3))
        with Scratch(spark, "inner") as inner:
            inner_df, counts = inner.save_counting(spark.range(5), F.col("id") > 2)
            file = Path(inner_df.inputFiles()[0].removeprefix("file:"))
            assert counts == [2] and file.exists()
        assert not file.exists() and outer_df.count() == 3


def test_scope_releases_only_tables_materialized_inside_it(spark):
    outer_df = materialize(spark.range(3), "earlier")
    with released_afterwards(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda n: materialize(spark.range(n), "made"), [5]
        )
        file = Path(scoped_df.inputFiles()[0].removeprefix("file:"))
        assert scoped_df.count() == 5
    assert not file.exists() and outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "job")
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert new_scratch_path(session, "job").startswith("hdfs:///shared/statmarts-job-")


def test_export_preserves_text_and_row_order_across_part_files(
    spark, tmp_path, settings
):
    rows = [(text, n) for n, text in enumerate(EDGE_CASE_STRINGS * 20)]
    df = spark.createDataFrame(rows[::-1], "text string, n long")
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_csv(df.orderBy("n"), str(tmp_path), "texts")
    assert len(list((tmp_path / "texts").glob("part-*"))) > 1
    assert read_exported_records(tmp_path / "texts") == [
        [text or "", str(n)] for text, n in rows
    ]
    numbered_df = read_export_with_row_numbers(spark, str(tmp_path), "texts", df.schema)
    assert_same_rows(numbered_df, [(n + 1, text, n) for text, n in rows])
    assert rows_of(count_records(spark, str(tmp_path), "texts", df.schema)) == [
        (len(rows),)
    ]


def test_export_avoids_scientific_notation(spark, tmp_path):
    values = [3.3e7, 1e-7, -1.2345678912345e25, 0.1 + 0.2, 5e-324]
    rows = [(value, Decimal("1E-10"), [1, 2]) for value in values]
    df = spark.createDataFrame(rows, "x double, `y.z` decimal(20, 10), list array<int>")
    export_csv(df, str(tmp_path), "numbers")
    records = read_exported_records(tmp_path / "numbers")
    assert [float(record[0]) for record in records] == values
    assert not any("e" in record[0].lower() for record in records)
    assert records[0] == ["33000000.0", "0.0000000001", "[1,2]"]


def test_export_preserves_single_column_null_row(spark, tmp_path):
    df = spark.createDataFrame([(1,), (None,)], "x long")
    export_csv(df, str(tmp_path), "one")
    assert read_exported_records(tmp_path / "one") == [["1"], [""]]
    assert rows_of(count_records(spark, str(tmp_path), "one", df.schema)) == [(2,)]


def test_export_overwrites_previous_export_but_not_unrelated_files(spark, tmp_path):
    export_csv(spark.range(50), str(tmp_path), "numbers")
    export_csv(spark.range(0), str(tmp_path), "numbers")
    assert [part.read_text() for part in (tmp_path / "numbers").glob("part-*")] == [
        "id\n"
    ]

    (tmp_path / "numbers" / "thesis.txt").write_text("precious")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        export_csv(spark.range(1), str(tmp_path), "numbers")
    assert (tmp_path / "numbers" / "thesis.txt").exists()
