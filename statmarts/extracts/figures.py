"""Mart metrics and labels for every player, team or row, without qualification thresholds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmarts.functions import metrics
from statmarts.functions.numbers import decade, to_millions
from statmarts.functions.text import format_count, last_word, format_millions
from statmarts.marts.players import names
from statmarts.schemas import STINT_KEY, TEAM_SEASON_KEY
from statmarts.sources import read_table


def player_names(spark: SparkSession, source: str) -> DataFrame:
    """Return each player's display name as used in the marts."""
    return names(read_table(spark, source, "people"))


def player_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return each player's chart label, the last word of their name."""
    return player_names(spark, source).select(
        "playerid", last_word("player_name").alias("label")
    )


def batting_averages(spark: SparkSession, source: str) -> DataFrame:
    """Return the career batting average for each player ID."""
    rate = metrics.batting_average(*map(F.sum, ("h", "ab")))
    return _aggregate_by_player(spark, source, "batting", rate.alias("batting_avg"))


def on_base_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return the career on-base percentage for each player ID."""
    rate = metrics.on_base_rate(*map(F.sum, ("h", "bb", "ab")))
    return _aggregate_by_player(spark, source, "batting", rate.alias("obp"))


def slugging_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return the career slugging percentage for each player ID."""
    rate = metrics.slugging(*map(F.sum, ("h", "h2b", "h3b", "hr", "ab")))
    return _aggregate_by_player(spark, source, "batting", rate.alias("slg"))


def hits_per_game(spark: SparkSession, source: str) -> DataFrame:
    """Return unrounded career hits per game for each player ID."""
    rate = F.try_divide(F.sum("h").cast("double"), F.sum("g"))
    return _aggregate_by_player(spark, source, "batting", rate.alias("hits_per_game"))


def earned_run_averages(spark: SparkSession, source: str) -> DataFrame:
    """Return the career earned run average for each player ID."""
    rate = metrics.earned_run_average(*map(F.sum, ("er", "ipouts")))
    return _aggregate_by_player(spark, source, "pitching", rate.alias("era"))


def innings_pitched(spark: SparkSession, source: str) -> DataFrame:
    """Return career innings pitched for each player ID."""
    innings = metrics.innings(F.sum("ipouts"))
    return _aggregate_by_player(
        spark, source, "pitching", innings.alias("innings_pitched")
    )


def at_bats_per_home_run(spark: SparkSession, source: str) -> DataFrame:
    """Return at-bats per home run for each batting row, or null if it has no home runs."""
    rate = F.try_divide("ab", "hr").alias("at_bats_per_hr")
    return read_table(spark, source, "batting").select(*STINT_KEY, rate)


def season_win_shares(spark: SparkSession, source: str) -> DataFrame:
    """Return the winning percentage for each team row."""
    win_pct = metrics.win_percentage("w", "l").alias("win_pct")
    return read_table(spark, source, "teams").select(*TEAM_SEASON_KEY, win_pct)


def season_decades(spark: SparkSession, source: str) -> DataFrame:
    """Return the decade of each team row."""
    return read_table(spark, source, "teams").select(
        *TEAM_SEASON_KEY, decade().alias("decade")
    )


def salaries_in_dollars(spark: SparkSession, source: str) -> DataFrame:
    """Return each salary rounded to the nearest dollar."""
    dollars = F.round("salary").alias("dollars")
    return read_table(spark, source, "salaries").select(
        "playerid", *TEAM_SEASON_KEY, dollars
    )


def salaries_in_millions(spark: SparkSession, source: str) -> DataFrame:
    """Return each salary in millions of dollars."""
    amount = to_millions("salary").alias("salary_millions")
    return read_table(spark, source, "salaries").select(
        "playerid", *TEAM_SEASON_KEY, amount
    )


def yearly_payroll_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the salary row count and total payroll per year, formatted for display."""
    by_year = read_table(spark, source, "salaries").groupBy("yearid")
    return by_year.agg(
        format_count(F.count("*")).alias("salary_rows"),
        format_millions(to_millions(F.sum("salary"))).alias("payroll"),
    )


def _aggregate_by_player(
    spark: SparkSession, source: str, table: str, metric: Column
) -> DataFrame:
    return read_table(spark, source, table).groupBy("playerid").agg(metric)
