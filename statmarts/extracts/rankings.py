"""Full rankings and top-N leaderboards."""

from pyspark.sql import DataFrame, SparkSession

from statmarts.functions.aggregates import sum_columns
from statmarts.marts.definitions import (
    CAREER_BATTING,
    CAREER_PITCHING,
    TEAM_WINS_BY_DECADE,
    TOP_SALARIES,
)
from statmarts.marts.salaries import SALARY_ORDER
from statmarts.marts.standalone import compute_marts
from statmarts.operators.ranking import top_n, add_row_numbers, top_n_with_rank
from statmarts.schemas import STINT_KEY
from statmarts.sources import read_table


def strikeout_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank all pitchers by career strikeouts."""
    careers = (
        read_table(spark, source, "pitching")
        .groupBy("playerid")
        .agg(*sum_columns(strikeouts="so"))
    )
    return add_row_numbers(careers, ["strikeouts desc", "playerid"])


def salary_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank all salary rows by salary."""
    salaries = read_table(spark, source, "salaries")
    return add_row_numbers(
        salaries.select("playerid", "yearid", "teamid", "salary"), SALARY_ORDER
    )


def pitchers_by_era(spark: SparkSession, source: str) -> DataFrame:
    """Rank qualified pitchers using the career pitching mart's sort order."""
    (careers,) = compute_marts(spark, source, CAREER_PITCHING)
    return add_row_numbers(
        careers.select("playerid", "era"), CAREER_PITCHING.order_by, "row_no"
    )


def decade_standings(spark: SparkSession, source: str) -> DataFrame:
    """Rank franchise-decade rows by decade, then by wins, both descending."""
    (decade_wins,) = compute_marts(spark, source, TEAM_WINS_BY_DECADE)
    standings = decade_wins.select("decade", "franchid", "total_wins")
    return add_row_numbers(standings, TEAM_WINS_BY_DECADE.order_by, "row_no")


def best_home_run_lines(spark: SparkSession, source: str, n: int = 25) -> DataFrame:
    """Return the top N batting rows by home runs."""
    batting = read_table(spark, source, "batting").select(*STINT_KEY, "hr")
    return top_n_with_rank(batting, ["hr desc", *STINT_KEY], n)


def career_batting_preview(spark: SparkSession, source: str, n: int = 15) -> DataFrame:
    """Return the first N rows of the career batting mart in its sort order."""
    (careers,) = compute_marts(spark, source, CAREER_BATTING)
    preview = careers.select("playerid", "player_name", "home_runs")
    return top_n_with_rank(preview, CAREER_BATTING.order_by, n, "row_no")


def top_salary_bars(spark: SparkSession, source: str, n: int = 15) -> DataFrame:
    """Return the top N salaries, numbered from lowest to highest for a bar chart."""
    (salaries,) = compute_marts(spark, source, TOP_SALARIES)
    top_salaries = top_n(
        salaries.select("rank", "player_name", "salary_millions"), ["rank"], n
    )
    return top_n_with_rank(top_salaries, ["rank desc"], n, "row_no")


def highest_earners(spark: SparkSession, source: str, n: int = 25) -> DataFrame:
    """Return the top N player IDs by career earnings."""
    salaries = read_table(spark, source, "salaries")
    careers = salaries.groupBy("playerid").agg(*sum_columns(earnings="salary"))
    return top_n_with_rank(careers, ["earnings desc", "playerid"], n)


def era_leader(spark: SparkSession, source: str) -> DataFrame:
    """Return the top-ranked pitcher in the career pitching mart."""
    (careers,) = compute_marts(spark, source, CAREER_PITCHING)
    return top_n(careers, CAREER_PITCHING.order_by, 1).select(
        "playerid", "player_name", "era"
    )
