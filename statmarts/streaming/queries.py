"""Queries that run a streaming job once over a source's Parquet files and return its output."""

from pyspark.sql import DataFrame, SparkSession

from statmarts.runtime.scratch import new_scratch_path
from statmarts.schemas import STINT_KEY
from statmarts.streaming.base import StreamJob
from statmarts.streaming.careers import LiveCareerPitching, LiveHrLeaders
from statmarts.streaming.corrections import LiveCorrectedLines, LiveCorrectionActivity
from statmarts.streaming.staging import BattingStager, summarize_ingestion_by_year


def stream_stage_batting(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate and stage the batting stream, then summarize it by year."""
    return summarize_ingestion_by_year(_run_once(BattingStager, spark, source))


def stream_hr_leaders(spark: SparkSession, source: str) -> DataFrame:
    """Build the home-run leaderboard from the batting stream."""
    return _run_once(LiveHrLeaders, spark, source)


def stream_career_pitching(spark: SparkSession, source: str) -> DataFrame:
    """Build career statistics for qualified pitchers from the pitching stream."""
    return _run_once(LiveCareerPitching, spark, source).select(
        "playerid", "debut_year", "final_year", "seasons", "wins", "ip_outs", "era"
    )


def stream_batting_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest state of each batting line in the corrections stream."""
    return _run_once(LiveCorrectedLines, spark, source).select(
        *STINT_KEY, "change_id", "is_deleted", "ab", "h", "hr", "corrections"
    )


def stream_correction_activity(spark: SparkSession, source: str) -> DataFrame:
    """Return the daily volume and late-arrival counts of the corrections stream."""
    return _run_once(LiveCorrectionActivity, spark, source)


def _run_once(
    job_class: type[StreamJob], spark: SparkSession, source: str
) -> DataFrame:
    job = job_class(spark, new_scratch_path(spark, "stream"))
    job.follow(source).awaitTermination()
    return job.read()
