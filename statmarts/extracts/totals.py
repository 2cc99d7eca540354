"""Aggregates by player, team, franchise and year, without the marts' thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmarts.functions.aggregates import latest_value, sum_or_zero, sum_columns
from statmarts.functions.numbers import decade
from statmarts.marts.batting import BATTING_TOTALS, LEADERBOARD_MIN_AT_BATS
from statmarts.marts.teams import team_wins_by_decade
from statmarts.sources import read_table


def batting_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return career batting totals per player ID, including IDs missing from the people table."""
    return (
        read_table(spark, source, "batting")
        .groupBy("playerid")
        .agg(*sum_columns(**BATTING_TOTALS))
    )


def leaderboard_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Return career home runs for player IDs that meet the leaderboard's at-bat minimum."""
    batting = read_table(spark, source, "batting")
    careers = batting.groupBy("playerid").agg(*sum_columns("ab", career_hr="hr"))
    return careers.filter(F.col("ab") >= LEADERBOARD_MIN_AT_BATS).drop("ab")


def pay_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Return each player's first and last salary year and minimum and maximum salary."""
    by_player = read_table(spark, source, "salaries").groupBy("playerid")
    return by_player.agg(
        F.min("yearid").alias("first_year"),
        F.max("yearid").alias("last_year"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


def team_mean_salaries(spark: SparkSession, source: str) -> DataFrame:
    """Return the average salary per team and season."""
    by_team_season = read_table(spark, source, "salaries").groupBy("teamid", "yearid")
    return by_team_season.agg(F.avg("salary").alias("avg_salary"))


def batting_lines_per_year(spark: SparkSession, source: str) -> DataFrame:
    """Count batting rows per year."""
    return (
        read_table(spark, source, "batting")
        .groupBy("yearid")
        .agg(F.count("*").alias("lines"))
    )


def seasons_batted(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct seasons and batting rows per player."""
    by_player = read_table(spark, source, "batting").groupBy("playerid")
    return by_player.agg(
        F.count_distinct("yearid").alias("seasons"), F.count("*").alias("lines")
    )


def franchise_titles(spark: SparkSession, source: str) -> DataFrame:
    """Count the team rows with a World Series win per franchise."""
    titles = F.count_if(F.col("wswin") == "Y").alias("world_series_wins")
    return read_table(spark, source, "teams").groupBy("franchid").agg(titles)


def league_games_by_decade(spark: SparkSession, source: str) -> DataFrame:
    """Return total team games and runs per league and decade."""
    grouped = read_table(spark, source, "teams").groupBy(
        decade().alias("decade"), "lgid"
    )
    return grouped.agg(*sum_columns(games="g", runs="r"))


def franchise_decade_names(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest team name per franchise and decade."""
    grouped = read_table(spark, source, "teams").groupBy(
        "franchid", decade().alias("decade")
    )
    return grouped.agg(latest_value("name", by="yearid").alias("team_name"))


def franchise_total_wins(spark: SparkSession, source: str) -> DataFrame:
    """Return total wins per franchise, rolled up from the decade mart."""
    decade_wins = team_wins_by_decade(read_table(spark, source, "teams"))
    return decade_wins.groupBy("franchid").agg(
        sum_or_zero("total_wins").alias("total_wins")
    )


def current_franchise_names(spark: SparkSession, source: str) -> DataFrame:
    """Return each franchise's latest decade and team name from the decade mart."""
    by_franchise = team_wins_by_decade(read_table(spark, source, "teams")).groupBy(
        "franchid"
    )
    return by_franchise.agg(
        F.max("decade").alias("decade"),
        latest_value("team_name", by="decade").alias("team_name"),
    )
