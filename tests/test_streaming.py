"""Tests for streaming jobs across multiple micro-batches and restarts."""

import random
import time

import pyarrow.parquet as pq
import pytest
from statmarts.sources import read_table
from statmarts.streaming.base import read_parquet_stream
from statmarts.streaming.careers import LiveHrLeaders
from statmarts.streaming.staging import BattingStager
from tests.comparing import assert_same_rows, rows_of
from tests.sample_data import build_arrow_table, read_rows


def write_inbox_file(inbox, table_name, rows):
    """Atomically add a Parquet file to a table's inbox by writing a hidden file and renaming it."""
    table_dir = inbox / table_name
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(build_arrow_table(table_name, rows), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def test_leaderboard_updates_when_leader_totals_decrease(spark, table, tmp_path):
    hitters = [{"playerid": f"p{n:02}", "ab": 500, "hr": 100 - n} for n in range(52)]
    job = LiveHrLeaders(spark, str(tmp_path / "job"))

    def ingest_and_get_last_ranked(*rows):
        write_inbox_file(tmp_path, "batting", list(rows))
        stream_df = read_parquet_stream(spark, str(tmp_path / "batting"), "batting")
        job.start(stream_df, table("people", hitters)).awaitTermination()
        return rows_of(job.read().select("rank", "playerid"))[-1]

    assert ingest_and_get_last_ranked(*hitters) == (50, "p49")
    assert ingest_and_get_last_ranked({"playerid": "p49", "hr": -9}) == (50, "p50")
    assert ingest_and_get_last_ranked({"playerid": "p00", "ab": -1}) == (50, "p51")
    assert ingest_and_get_last_ranked(
        {"playerid": "p49", "hr": 90}, {"playerid": "p01"}
    ) == (50, "p50")


def test_job_with_trigger_interval_processes_new_files(spark, tmp_path):
    row = {"playerid": "a", "yearid": 2000}
    write_inbox_file(tmp_path, "batting", [row])
    job = BattingStager(spark, str(tmp_path / "job"), interval="200 milliseconds")
    query = job.start(read_parquet_stream(spark, str(tmp_path / "batting"), "batting"))
    try:
        query.processAllAvailable()
        write_inbox_file(tmp_path, "batting", [row, row | {"hr": 1}])
        deadline = time.monotonic() + 60
        while job.read().count() < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read().select("hr"), [(None,), (1,)])
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
