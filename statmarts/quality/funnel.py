"""Filter funnels showing how many source rows reach each career mart and why others do not."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.marts.batting import CAREER_MIN_AT_BATS, MODERN_BATTING_START_YEAR
from statmarts.marts.definitions import CAREER_BATTING, CAREER_PITCHING
from statmarts.marts.pitching import MIN_CAREER_OUTS, MODERN_PITCHING_START_YEAR
from statmarts.operators.counting import union_with_table_name


def build_career_funnels(
    batting: DataFrame, pitching: DataFrame, people: DataFrame
) -> DataFrame:
    """Return the number of ``source_rows`` per filter outcome (``fate``) for both career marts."""
    batting_funnel = count_filter_outcomes(
        batting, people, MODERN_BATTING_START_YEAR, "ab", CAREER_MIN_AT_BATS
    )
    pitching_funnel = count_filter_outcomes(
        pitching, people, MODERN_PITCHING_START_YEAR, "ipouts", MIN_CAREER_OUTS
    )
    return union_with_table_name(
        {CAREER_BATTING.name: batting_funnel, CAREER_PITCHING.name: pitching_funnel}
    )


def count_filter_outcomes(
    df: DataFrame, people: DataFrame, start_year: int, stat_column: str, min_total: int
) -> DataFrame:
    """Count rows by the first filter that excludes them from a mart; counts sum to the row total.

    The outcomes are ``no_year``, ``too_early``, ``no_player``, ``unknown_player``, ``short_career``
    if the player's ``stat_column`` total does not reach ``min_total``, and otherwise ``counted``.
    """
    year = F.col("yearid")
    player_totals = df.groupBy("playerid").agg(
        F.count_if(year.isNull()).alias("undated"),
        F.count_if(year < start_year).alias("early"),
        F.count_if(year >= start_year).alias("modern"),
        F.sum(F.when(year >= start_year, F.col(stat_column))).alias("work"),
    )
    known_players = people.select("playerid", F.lit(True).alias("is_registered"))
    career_outcome = (
        F.when(F.col("playerid").isNull(), "no_player")
        .when(F.col("is_registered").isNull(), "unknown_player")
        .when(F.col("work") >= min_total, "counted")
        .otherwise("short_career")
    )
    outcomes = F.array(F.lit("no_year"), F.lit("too_early"), career_outcome)
    counts_by_outcome = F.map_from_arrays(
        outcomes, F.array("undated", "early", "modern")
    )
    return (
        player_totals.join(known_players, "playerid", "left")
        .select(F.explode(counts_by_outcome).alias("fate", "lines"))
        .filter(F.col("lines") > 0)
        .groupBy("fate")
        .agg(F.sum("lines").alias("source_rows"))
    )
