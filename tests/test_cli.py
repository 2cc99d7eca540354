"""End-to-end CLI tests, from a SQLite source to exports and dashboard data."""

from datetime import datetime

from statmarts.cli import main
from statmarts.schemas import CORE_TABLES
from tests import sample_data


def test_refresh_then_dashboard(spark, tmp_path, capsys):
    tables = {name: sample_data.worked().get(name, []) for name in CORE_TABLES}
    source = sample_data.write_sqlite(tmp_path / "records.sqlite", tables)
    warehouse, exports, scripts_dir = (
        tmp_path / name for name in ("warehouse", "exports", "own")
    )
    scripts_dir.mkdir()
    (scripts_dir / "mart_halves.sql").write_text(
        "DROP TABLE IF EXISTS mart_halves; CREATE TABLE mart_halves AS "
        "SELECT seasons / 2 AS half FROM mart_hr_leaders WHERE rank = 1"
    )
    assert (
        main(
            [
                "refresh",
                source,
                str(warehouse),
                str(exports),
                "--script-marts",
                str(scripts_dir),
            ]
        )
        == 0
    )
    output = capsys.readouterr().out
    assert "Bo Baker Jr." in output and "$0.58M" in output and "mart_halves" in output
    assert [part.read_text() for part in exports.glob("mart_halves/part-*")] == [
        "half\n1\n"
    ]

    assert main(["dashboard", str(warehouse), str(tmp_path / "dashboard")]) == 0
    assert (
        spark.read.parquet(str(tmp_path / "dashboard" / "panel_hr_leaders")).count()
        == 4
    )
    assert main(["audit", str(warehouse)]) == 0
    assert "unknown_player" in capsys.readouterr().out


def test_failure_prints_error_and_returns_nonzero_exit_code(spark, tmp_path, capsys):
    assert main(["dashboard", str(tmp_path), str(tmp_path / "dashboard")]) == 1
    assert "has no table batting" in capsys.readouterr().err


def test_named_queries_can_be_listed_and_run(spark, worked_source, capsys):
    assert main(["list"]) == 0
    assert "top_franchises" in capsys.readouterr().out
    assert main(["query", "top_franchises", worked_source]) == 0
    assert "AAA" in capsys.readouterr().out
    assert main(["query", "no_such_query", worked_source]) == 1


def test_corrections_propagate_to_marts_without_restaging(spark, tmp_path, capsys):
    record = {
        "playerid": "a1",
        "yearid": 2000,
        "teamid": "T",
        "stint": 1,
        "ab": 500,
        "hr": 7,
    }
    correction = record | {
        "change_id": 1,
        "issued_at": datetime(2020, 1, 1),
        "op": "upsert",
        "hr": 731,
    }
    tables = {
        "people": [record],
        "batting": [record, record],
        "batting_corrections": [correction],
    }
    source = sample_data.write_parquet_source(tmp_path / "source", tables)
    warehouse = str(tmp_path / "warehouse")
    exports = str(tmp_path / "exports")
    (tmp_path / "final.csv").write_text("playerID,HR\na1,2\n")

    def run_cli(*command):
        assert main(command) == 0
        return capsys.readouterr().out

    run_cli("stage", source, warehouse)
    run_cli("clean", warehouse)
    run_cli("ingest", f"{tmp_path}/*.csv", warehouse)
    (tmp_path / "own.sql").write_text(
        "SELECT sum(career_hr) AS total FROM mart_hr_leaders"
    )
    run_cli("register", warehouse, str(tmp_path / "own.sql"))
    run_cli("correct", source, warehouse)
    assert "731" in run_cli("marts", warehouse, exports)
    assert [part.read_text() for part in tmp_path.glob("exports/own/part-*")] == [
        "total\n731\n"
    ]
    assert "AS total" in run_cli("registered", warehouse)
    run_cli("unregister", warehouse, "own")
    assert not run_cli("registered", warehouse)
    assert "|299|" in run_cli(
        "sql", warehouse, "SELECT * FROM range(300)", "--rows", "0"
    )
    assert "732" in run_cli(
        "sql", warehouse, "SELECT career_hr + 1 FROM mart_hr_leaders"
    )
    assert "731" in run_cli("query", "summary_top_hr", warehouse)
    listing = [row.split()[:3] for row in run_cli("tables", warehouse).splitlines()]
    assert ["batting", "staged", "1"] in listing and [
        "current_batting",
        "cleaned",
        "1",
    ] in listing
    assert ["delivered_batting", "staged", "1"] in listing
    superseded_folders = run_cli("superseded", warehouse).splitlines()
    assert [spark.read.parquet(folder).count() for folder in superseded_folders] == [
        2,
        2,
    ]


def test_jobs_with_dedicated_output_directories(spark, tmp_path, worked_source, capsys):
    for command, expected in [
        (["load", "0", worked_source, f"{tmp_path}/careers"], "Ann Able"),
        (["backfill", worked_source, f"{tmp_path}/pay"], "1325000"),
        (
            ["backfill", worked_source, f"{tmp_path}/pay", "--after-edition", "2016"],
            "1325000",
        ),
        (["append", worked_source, f"{tmp_path}/loads", "salaries", "--by-year"], ""),
        (["append", worked_source, f"{tmp_path}/loads", "salaries"], ""),
        (["compact", f"{tmp_path}/loads", "salaries"], "rewrote 2 years"),
        (
            ["follow", "hr-leaders", worked_source, f"{tmp_path}/leaders"],
            "Bo Baker Jr.",
        ),
    ]:
        assert main(command) == 0
        assert expected in capsys.readouterr().out
