"""Row-level extracts of source tables, some joined to related tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmarts.functions.metrics import earned_run_average
from statmarts.functions.predicates import all_not_null
from statmarts.marts.batting import MODERN_BATTING_START_YEAR
from statmarts.marts.players import inductees, inductions, join_player_names
from statmarts.marts.teams import team_wins_by_decade
from statmarts.operators.joins import skew_join_aggregate, union_by_name
from statmarts.reports.panels import era_band, event_of_year, get_top_franchises
from statmarts.reports.summary import SUMMARY_YEARS
from statmarts.schemas import STINT_KEY
from statmarts.sources import read_table, read_tables

_SALARY_COLUMNS = ["playerid", "yearid", "teamid", "salary"]


def extra_base_hits(spark: SparkSession, source: str) -> DataFrame:
    """Return doubles, triples, home runs and their sum for each batting row."""
    return read_table(spark, source, "batting").select(
        *STINT_KEY,
        F.col("h2b").alias("doubles"),
        F.col("h3b").alias("triples"),
        F.col("hr").alias("home_runs"),
        (F.col("h2b") + F.col("h3b") + F.col("hr")).alias("extra_base_hits"),
    )


def modern_home_run_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return modern-era batting rows with at least one home run."""
    batting = read_table(spark, source, "batting")
    has_modern_hr = (F.col("yearid") >= MODERN_BATTING_START_YEAR) & (F.col("hr") > 0)
    return batting.filter(has_modern_hr).select(*STINT_KEY, "hr")


def player_inductions(spark: SparkSession, source: str) -> DataFrame:
    """Return the Hall of Fame ballots that resulted in a player's induction."""
    ballots = read_table(spark, source, "halloffame")
    return inductions(ballots).select("playerid", "yearid", "votedby")


def summary_year_salaries(spark: SparkSession, source: str) -> DataFrame:
    """Return the salary rows for the years in the summary report."""
    salaries = read_table(spark, source, "salaries")
    return salaries.filter(F.col("yearid").isin(*SUMMARY_YEARS)).select(
        *_SALARY_COLUMNS
    )


def plottable_batting_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return batting rows with non-null at-bats, hits and home runs."""
    stat_columns = ["ab", "h", "hr"]
    batting = read_table(spark, source, "batting")
    return batting.filter(all_not_null(stat_columns)).select(*STINT_KEY, *stat_columns)


def pitching_line_bands(spark: SparkSession, source: str) -> DataFrame:
    """Return the earned run average and dashboard ERA band for each pitching row."""
    era = earned_run_average("er", "ipouts").alias("era")
    pitching = read_table(spark, source, "pitching")
    return pitching.select(*STINT_KEY, era).withColumn("band", era_band())


def named_salaries(spark: SparkSession, source: str) -> DataFrame:
    """Return salary rows with player names, excluding IDs missing from the people table."""
    return join_player_names(*read_tables(spark, source, "salaries", "people")).select(
        *_SALARY_COLUMNS, "player_name"
    )


def inductee_batting_lines(spark: SparkSession, source: str) -> DataFrame:
    """Left join the inductees found in the people table to their batting rows."""
    halloffame, people, batting = read_tables(
        spark, source, "halloffame", "people", "batting"
    )
    named_inductees = join_player_names(inductees(halloffame), people)
    # An outer join could not split a skewed player key, so union an inner join and an anti join.
    never_batted = named_inductees.join(
        batting.select("playerid").distinct(), "playerid", "left_anti"
    )
    return union_by_name(
        skew_join_aggregate(batting, named_inductees, "playerid"), never_batted
    ).select("playerid", "player_name", "inducted_year", "yearid", "ab", "h", "hr")


def leading_franchise_seasons(spark: SparkSession, source: str) -> DataFrame:
    """Return all seasons of the top franchises shown on the dashboard."""
    teams = read_table(spark, source, "teams")
    top_franchises = get_top_franchises(team_wins_by_decade(teams))
    seasons = teams.join(F.broadcast(top_franchises), "franchid", "left_semi")
    return seasons.select("franchid", "yearid", "name", "w", "l")


def salaries_with_events(spark: SparkSession, source: str) -> DataFrame:
    """Return each salary row with that year's labour event, if any."""
    return read_table(spark, source, "salaries").select(
        *_SALARY_COLUMNS, event_of_year()
    )
