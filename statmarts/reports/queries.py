"""Standalone entry points that compute each report directly from a source."""

from pyspark.sql import DataFrame, SparkSession

from statmarts.marts.batting import aggregate_batting_careers
from statmarts.marts.definitions import (
    CAREER_PITCHING,
    HOF_BATTERS,
    HR_LEADERS,
    SALARY_BY_YEAR,
    TEAM_WINS_BY_DECADE,
)
from statmarts.marts.standalone import compute_marts
from statmarts.reports import headlines, panels, summary
from statmarts.sources import read_tables


def summary_top_hr(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five home-run hitters."""
    return summary.top_home_runs(*compute_marts(spark, source, HR_LEADERS))


def summary_salary_years(spark: SparkSession, source: str) -> DataFrame:
    """Return the average salary for the four summary years."""
    return summary.salaries_in_years(*compute_marts(spark, source, SALARY_BY_YEAR))


def panel_salary_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return the average salary by year, annotated with labour events."""
    return panels.salary_growth(*compute_marts(spark, source, SALARY_BY_YEAR))


def panel_hr_leaders(spark: SparkSession, source: str) -> DataFrame:
    """Return bar chart data for the top 15 home-run hitters."""
    return panels.hr_leader_bars(*compute_marts(spark, source, HR_LEADERS))


def panel_era_leaders(spark: SparkSession, source: str) -> DataFrame:
    """Return bar chart data for the 20 lowest career earned run averages."""
    return panels.era_leader_bars(*compute_marts(spark, source, CAREER_PITCHING))


def panel_hof_scatter(spark: SparkSession, source: str) -> DataFrame:
    """Return home runs vs. batting average for Hall of Fame hitters."""
    return panels.hof_points(*compute_marts(spark, source, HOF_BATTERS))


def top_franchises(spark: SparkSession, source: str) -> DataFrame:
    """Return the five franchises with the most wins since 1950."""
    leaders = panels.get_top_franchises(
        *compute_marts(spark, source, TEAM_WINS_BY_DECADE)
    )
    return leaders.drop("label")


def panel_franchise_wins(spark: SparkSession, source: str) -> DataFrame:
    """Return win percentage by decade for the top five franchises."""
    return panels.franchise_trends(*compute_marts(spark, source, TEAM_WINS_BY_DECADE))


def panel_stat_cards(spark: SparkSession, source: str) -> DataFrame:
    """Return the six headline metrics."""
    table_names = "batting", "people", "halloffame", "salaries", "pitching"
    batting, people, halloffame, salaries, pitching = read_tables(
        spark, source, *table_names
    )
    return headlines.stat_cards_from_careers(
        aggregate_batting_careers(batting, people),
        halloffame,
        SALARY_BY_YEAR.compute(salaries),
        CAREER_PITCHING.compute(pitching, people),
    )


def dataset_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return the year range and row counts of the batting and pitching data."""
    return headlines.coverage(*read_tables(spark, source, "batting", "pitching"))
