"""Entry points that compute one built-in mart from a source, write it and read it back sorted."""

from pyspark.sql import DataFrame, SparkSession

from statmarts.marts import definitions
from statmarts.marts.standalone import materialize_and_load_mart
from statmarts.storage.warehouse import create_scratch_warehouse


def mart_career_batting(spark: SparkSession, source: str) -> DataFrame:
    """Return career totals and rates for hitters with at least 1000 at-bats since 1950."""
    return materialize_and_load_mart(
        definitions.CAREER_BATTING, source, create_scratch_warehouse(spark)
    )


def mart_hr_leaders(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 50 all-time home-run leaders."""
    return materialize_and_load_mart(
        definitions.HR_LEADERS, source, create_scratch_warehouse(spark)
    )


def mart_salary_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Return the player count and the average, minimum and maximum salary per year."""
    return materialize_and_load_mart(
        definitions.SALARY_BY_YEAR, source, create_scratch_warehouse(spark)
    )


def mart_top_salaries(spark: SparkSession, source: str) -> DataFrame:
    """Return the 25 highest single-season salaries."""
    return materialize_and_load_mart(
        definitions.TOP_SALARIES, source, create_scratch_warehouse(spark)
    )


def mart_team_wins_by_decade(spark: SparkSession, source: str) -> DataFrame:
    """Return the win-loss record and titles per franchise and decade since 1900."""
    return materialize_and_load_mart(
        definitions.TEAM_WINS_BY_DECADE, source, create_scratch_warehouse(spark)
    )


def mart_hof_batters(spark: SparkSession, source: str) -> DataFrame:
    """Return career batting statistics for Hall of Fame players."""
    return materialize_and_load_mart(
        definitions.HOF_BATTERS, source, create_scratch_warehouse(spark)
    )


def mart_career_pitching(spark: SparkSession, source: str) -> DataFrame:
    """Return career totals and ERA for pitchers with at least 1000 innings since 1920."""
    return materialize_and_load_mart(
        definitions.CAREER_PITCHING, source, create_scratch_warehouse(spark)
    )
