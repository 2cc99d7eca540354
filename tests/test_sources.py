"""Tests for Parquet, CSV and SQLite sources."""

import gzip
import sqlite3
from contextlib import closing

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from statmarts.errors import InvalidSourceError, MissingTableError
from statmarts.runtime.session import create_isolated_session
from statmarts.schemas import CORE_TABLES
from statmarts.sources import open_source, read_table
from statmarts.sources.sqlite import SqliteSource, _list_columns
from tests import sample_data
from tests.comparing import assert_same_rows, rows_of


def create_sqlite_database(path, script):
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)
    return str(path)


def test_csv_tables_are_normalized_to_warehouse_schema(spark, tmp_path):
    (tmp_path / "Batting.csv").write_text(
        'playerID,2B,HR,GIDP\n a1,3, ,7\n"b,1",,-1,\n'
    )
    (tmp_path / "People.csv").write_text(
        'playerID,nameLast\na1,"two\nlines ""x"""\n', "utf-8-sig"
    )
    (tmp_path / "readme.txt").write_text("not a table")
    source = open_source(spark, str(tmp_path))
    batting = source.read("batting")
    assert source.table_names() == ["batting", "people"]
    expected_fields = "playerid:string,h2b:bigint,hr:bigint,gidp:string"
    assert batting.schema.simpleString() == f"struct<{expected_fields}>"
    assert rows_of(batting) == [(" a1", 3, None, "7"), ("b,1", None, -1, None)]
    assert source.read("people").columns == ["playerid", "namelast"]
    assert rows_of(source.read("people")) == [("a1", 'two\nlines "x"')]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("bad", ["'n/a'", "'1.5'", "1.5D"])
def test_invalid_or_lossy_cast_fails_on_read(spark, tmp_path, settings, ansi, bad):
    spark.sql(f"SELECT 7 AS G, 2D AS H, {bad} AS HR").write.parquet(
        str(tmp_path / "batting")
    )
    with settings({"spark.sql.ansi.enabled": ansi}):
        batting = read_table(spark, str(tmp_path), "batting")
        assert rows_of(batting.drop("hr")) == [(7, 2)]
        with pytest.raises(PySparkException, match="batting.hr is not a bigint"):
            batting.collect()


def test_missing_or_duplicate_table_raises(spark, tmp_path):
    (tmp_path / "teams.csv").touch()
    (tmp_path / "teams.parquet").touch()
    with pytest.raises(MissingTableError, match="batting"):
        read_table(spark, str(tmp_path), "batting")
    with pytest.raises(InvalidSourceError, match="teams twice"):
        read_table(spark, str(tmp_path), "teams")


def test_sqlite_round_trip_preserves_schema_and_rows(spark, tmp_path, awkward_source):
    tables = {name: sample_data.read_rows(awkward_source, name) for name in CORE_TABLES}
    db_dir = tmp_path / "odd name 100%"
    db_dir.mkdir()
    sample_data.write_sqlite(
        db_dir / "a.sqlite", tables | {"batting": tables["batting"][:900]}
    )
    sample_data.write_sqlite(
        db_dir / "b.sqlite", {"batting": tables["batting"][900:], "teams": []}
    )
    original_bytes = {file: file.read_bytes() for file in db_dir.iterdir()}

    source = SqliteSource(spark, f"{db_dir}/*.sqlite", rows_per_range=100)
    assert source.table_names() == sorted(CORE_TABLES)
    for name in ("batting", "people", "teams", "salaries"):
        staged_df = source.read(name)
        original_df = read_table(spark, awkward_source, name)
        assert staged_df.dtypes == original_df.dtypes
        assert_same_rows(staged_df, original_df)
    assert source.read("pitching").select(F.spark_partition_id()).distinct().count() > 1
    assert {file: file.read_bytes() for file in db_dir.iterdir()} == original_bytes


def test_reads_sqlite_tables_with_edge_case_schemas(spark, tmp_path):
    path = create_sqlite_database(
        tmp_path / "odd.db",
        """CREATE TABLE Parks (id INTEGER PRIMARY KEY, "Park Name" VARCHAR(9), size REAL, misc);
           INSERT INTO Parks VALUES (-9223372036854775808, 'a', 1, 5),
                                    (9223372036854775807, '', '', 'x');
           CREATE TABLE codes (code TEXT PRIMARY KEY, logo BLOB) WITHOUT ROWID;
           INSERT INTO codes VALUES ('c', x'00'), ('a', NULL), ('b', x'ff');""",
    )
    source = SqliteSource(spark, path, rows_per_range=2)
    parks = source.read("parks")
    assert parks.columns == ["id", "park name", "size", "misc"]
    assert_same_rows(parks, [(-(2**63), "a", 1.0, "5"), (2**63 - 1, "", None, "x")])
    assert_same_rows(
        source.read("codes"), [("a", None), ("b", b"\xff"), ("c", b"\x00")]
    )


@pytest.mark.parametrize("cell", ["'n/a'", "' '", "'12'", "1.5"])
def test_non_integer_value_in_sqlite_integer_column_raises(spark, tmp_path, cell):
    script = (
        f"CREATE TABLE batting (hr); INSERT INTO batting VALUES (1), (''), ({cell});"
    )
    with pytest.raises(
        PySparkException, match="batting.hr in .*bad.db is not a bigint"
    ):
        read_table(
            spark, create_sqlite_database(tmp_path / "bad.db", script), "batting"
        ).collect()


def test_views_are_unioned_across_files_and_invalid_view_is_reported(spark, tmp_path):
    views = """CREATE VIEW totals AS SELECT id, SUM(n) AS n, AVG(n) AS mean FROM lines GROUP BY id;
               CREATE VIEW Large AS SELECT id || '!' AS label, n / 2, mean FROM totals WHERE n > 2;
               CREATE VIEW broken AS SELECT * FROM missing;"""
    for name, values in {"a": "('a', 1), ('a', 2)", "b": "('b', 2), ('c', 8)"}.items():
        table_sql = (
            f"CREATE TABLE lines (id TEXT, n INT); INSERT INTO lines VALUES {values};"
        )
        create_sqlite_database(tmp_path / f"{name}.db", table_sql + views)
    source = SqliteSource(spark, f"{tmp_path}/*.db")
    assert source.table_names() == ["broken", "large", "lines", "totals"]
    assert [dtype for _, dtype in source.read("large").dtypes] == [
        "string",
        "bigint",
        "double",
    ]
    assert_same_rows(source.read("large"), [("a!", 1, 1.5), ("c!", 4, 8.0)])
    with pytest.raises(PySparkException, match="broken in .* cannot be staged"):
        source.read("broken")


def test_type_inference_for_join_view_avoids_cartesian_product(tmp_path, monkeypatch):
    path = create_sqlite_database(
        tmp_path / "a.db",
        """CREATE TABLE lines (id TEXT, year INTEGER, n INTEGER);
           CREATE TABLE owners (id TEXT, hand TEXT);
           WITH RECURSIVE ids(i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM ids WHERE i < 3000)
           INSERT INTO owners SELECT i, 'L' FROM ids;
           INSERT INTO lines SELECT id, 2000, iif(id = '999', 1.5, 7) FROM owners;
           CREATE VIEW totals AS SELECT id, year, SUM(n) AS n FROM lines GROUP BY id, year;
           CREATE VIEW owned AS
           SELECT t.*, hand, year / 10 AS era FROM totals t JOIN owners USING (id) WHERE n >= 1;""",
    )
    original_connect = sqlite3.connect

    def connect_with_step_limit(*args, **kwargs):
        connection = original_connect(*args, **kwargs)
        connection.set_progress_handler(lambda: True, 10**6)
        return connection

    monkeypatch.setattr(sqlite3, "connect", connect_with_step_limit)
    (columns,) = _list_columns("owned", set(), [pa.record_batch({"path": [path]})])
    assert {c["type"] for c in columns.to_pylist() if c["name"] == "n"} == {
        "",
        "INTEGER",
        "REAL",
    }


def test_without_rowid_table_is_partitioned_by_key_range(spark, tmp_path):
    keys = [(text, n) for text in ("it's", "a", "Z") for n in range(7)]
    path = create_sqlite_database(
        tmp_path / "a.db", "CREATE TABLE t (a, b, PRIMARY KEY (a, b)) WITHOUT ROWID"
    )
    source = SqliteSource(spark, path, rows_per_range=4)
    initial_fingerprint = source.fingerprint("t")
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.executemany("INSERT INTO t VALUES (?, ?)", keys)
    assert_same_rows(source.read("t"), keys)
    assert source.read("t").select(F.spark_partition_id()).distinct().count() > 1
    assert source.fingerprint("t") != initial_fingerprint


def test_rejects_sqlite_files_on_non_local_filesystem(spark, tmp_path):
    create_sqlite_database(tmp_path / "far.db", "CREATE TABLE batting (hr INT)")
    mount_conf = {"fs.viewfs.mounttable.store.link./records": tmp_path.as_uri()}
    with pytest.raises(InvalidSourceError, match="shared mount"):
        open_source(
            create_isolated_session(spark, mount_conf), "viewfs://store/records/far.db"
        )


def test_table_discovery_lists_all_data_files_and_ignores_other_files(spark, tmp_path):
    (tmp_path / "Parks.csv.gz").write_bytes(gzip.compress(b"Park\nOld Field\n"))
    for name in ("LICENSE", "notes.md", "parks.v2.csv", "umpires.csv.zip"):
        (tmp_path / name).write_text("id\n7\n")
    source = open_source(spark, str(tmp_path))
    assert source.table_names() == ["parks", "parks_v2", "umpires_csv_zip"]
    assert rows_of(source.read("parks")) == [("Old Field",)]
    with pytest.raises(InvalidSourceError, match="umpires.csv.zip"):
        source.read("umpires_csv_zip")
