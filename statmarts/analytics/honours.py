"""Hall of Fame and annual award analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmarts.analytics.seasons import aggregate_season_totals
from statmarts.functions.aggregates import sum_or_zero, sum_columns
from statmarts.functions.numbers import decade
from statmarts.functions.predicates import all_not_null
from statmarts.marts.batting import LEADERBOARD_MIN_AT_BATS
from statmarts.marts.players import add_inducted_flag, join_player_names
from statmarts.operators.joins import skew_join_aggregate, split_by_keys, union_by_name
from statmarts.runtime.scratch import materialize
from statmarts.schemas import PLAYER_SEASON_KEY


def summarize_ballot_history(
    halloffame: DataFrame, batting: DataFrame, pitching: DataFrame
) -> DataFrame:
    """Summarize each player candidate's years on the ballot, best vote share and years to induction."""
    vote_share = F.when(F.col("ballots") > 0, F.col("votes") / F.col("ballots"))
    candidates = (
        halloffame.filter(
            (F.col("category") == "Player") & F.col("playerid").isNotNull()
        )
        .groupBy("playerid")
        .agg(
            F.count_distinct("yearid").alias("ballot_years"),
            F.min("yearid").alias("first_ballot"),
            F.max(vote_share).alias("best_share"),
            F.min(F.when(F.col("inducted") == "Y", F.col("yearid"))).alias(
                "inducted_year"
            ),
        )
    )
    last_seasons = (
        union_by_name(
            batting.select(*PLAYER_SEASON_KEY), pitching.select(*PLAYER_SEASON_KEY)
        )
        .groupBy("playerid")
        .agg(F.max("yearid").alias("last_season"))
    )
    years_waited = F.col("inducted_year") - F.col("last_season")
    return candidates.join(last_seasons, "playerid", "left").withColumn(
        "years_waited", years_waited
    )


def find_overlooked_batters(
    batting: DataFrame,
    people: DataFrame,
    halloffame: DataFrame,
    min_at_bats: int = LEADERBOARD_MIN_AT_BATS,
) -> DataFrame:
    """Find non-inductees whose hits and home runs exceed the inductee mean for their retirement decade."""
    career_totals = (
        batting.groupBy("playerid")
        .agg(
            decade(F.max("yearid")).alias("final_decade"),
            sum_or_zero("h").alias("career_hits"),
            sum_or_zero("hr").alias("career_hr"),
            *sum_columns("ab"),
        )
        .filter(F.col("ab") >= min_at_bats)
    )
    hitters = materialize(
        add_inducted_flag(join_player_names(career_totals, people), halloffame),
        "hitters",
    )
    inductee_means = (
        hitters.filter("inducted")
        .groupBy("final_decade")
        .agg(
            F.avg("career_hits").alias("hof_mean_hits"),
            F.avg("career_hr").alias("hof_mean_hr"),
        )
    )
    return (
        hitters.filter(~F.col("inducted"))
        .join(
            F.broadcast(inductee_means), "final_decade"
        )  # Safe to broadcast: one row per decade.
        .filter(F.col("career_hits") > F.col("hof_mean_hits"))
        .filter(F.col("career_hr") > F.col("hof_mean_hr"))
        .select(
            "playerid",
            "player_name",
            "final_decade",
            "career_hits",
            "career_hr",
            "hof_mean_hits",
            "hof_mean_hr",
        )
    )


def match_awards_to_seasons(awardsplayers: DataFrame, batting: DataFrame) -> DataFrame:
    """As-of join each distinct award to the winner's latest batting season in or before the award year.

    Nearly all batting rows for players without an award are filtered out at the scan, before aggregation.
    """
    award_key = ["playerid", "awardid", "yearid"]
    times_won = F.row_number().over(
        Window.partitionBy("playerid", "awardid").orderBy("yearid")
    )
    awards = awardsplayers.select(*award_key).filter(all_not_null(award_key))
    stat_columns = {"at_bats": "ab", "hits": "h", "home_runs": "hr"}
    prefiltered_batting, _ = split_by_keys(batting, awards, ["playerid"])
    winner_seasons = (
        aggregate_season_totals(prefiltered_batting, *sum_columns(**stat_columns))
        .join(awards.select("playerid").distinct(), "playerid", "left_semi")
        .groupBy("playerid")
        .agg(
            F.collect_list(
                F.struct(F.col("yearid").alias("season"), *stat_columns)
            ).alias("seasons")
        )
    )
    latest_season = F.array_max(
        F.filter("seasons", lambda stats: stats.season <= F.col("yearid"))
    )
    numbered_awards = awards.distinct().withColumn("times_won", times_won.cast("long"))
    return (
        skew_join_aggregate(numbered_awards, winner_seasons, "playerid", "left")
        .withColumn("behind", latest_season)
        .select(*award_key, "times_won", "behind.*")
    )
