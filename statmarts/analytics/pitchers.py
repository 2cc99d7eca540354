"""Pitching metrics not included in the career mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.functions.aggregates import sum_columns
from statmarts.functions.numbers import rounded_ratio
from statmarts.marts.pitching import MIN_CAREER_OUTS, MODERN_PITCHING_START_YEAR
from statmarts.marts.players import registered, join_player_names
from statmarts.operators.joins import skew_join_aggregate
from statmarts.schemas import LEAGUE_SEASON_KEY


def adjusted_era(
    pitching: DataFrame,
    people: DataFrame,
    since: int = MODERN_PITCHING_START_YEAR,
    min_outs: int = MIN_CAREER_OUTS,
) -> DataFrame:
    """Compare each pitcher's earned runs with the league-average expectation for the same seasons.

    An ``era_index`` above 100 is better than league average. Rows with no outs or null earned runs
    are excluded. Rows for pitchers missing from ``people`` still count towards the league rate.
    """
    valid_pitching = pitching.filter(
        (F.col("yearid") >= since) & (F.col("ipouts") > 0) & (F.col("er") >= 0)
    )
    league_rates = valid_pitching.groupBy(*LEAGUE_SEASON_KEY).agg(
        (F.sum("er") / F.sum("ipouts")).alias("league_rate")
    )
    career_totals = (
        skew_join_aggregate(valid_pitching, league_rates, LEAGUE_SEASON_KEY)
        .groupBy("playerid")
        .agg(
            *sum_columns(ip_outs="ipouts", earned_runs="er"),
            F.sum(F.col("ipouts") * F.col("league_rate")).alias("expected_runs"),
        )
        .filter(F.col("ip_outs") >= min_outs)
    )
    era_index = F.try_divide(100 * F.col("expected_runs"), "earned_runs")
    return registered(career_totals, people).withColumn("era_index", era_index)


def compute_starter_strikeout_walk_ratio(
    pitching: DataFrame,
    people: DataFrame,
    since: int = MODERN_PITCHING_START_YEAR,
    min_outs: int = MIN_CAREER_OUTS,
) -> DataFrame:
    """Compute the strikeout-to-walk ratio for qualified pitchers who started at least half their games."""
    stat_columns = {
        "games": "g",
        "starts": "gs",
        "ip_outs": "ipouts",
        "strikeouts": "so",
        "walks": "bb",
    }
    starters = (
        pitching.filter(F.col("yearid") >= since)
        .groupBy("playerid")
        .agg(*sum_columns(**stat_columns))
        .filter(
            (F.col("ip_outs") >= min_outs) & (2 * F.col("starts") >= F.col("games"))
        )
    )
    k_bb_ratio = rounded_ratio("strikeouts", "walks", 2).alias("k_bb")
    return join_player_names(starters, people).select(
        "playerid", "player_name", *stat_columns, k_bb_ratio
    )
