"""Career analytics: player profiles and current and historical all-time home run rankings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmarts.analytics.seasons import aggregate_season_totals
from statmarts.functions.aggregates import sum_or_zero, sum_columns
from statmarts.functions.numbers import floor_to_multiple, integer_divide
from statmarts.marts.batting import (
    CAREER_MIN_AT_BATS,
    LEADERBOARD_MIN_AT_BATS,
    LEADERBOARD_ORDER,
)
from statmarts.marts.players import (
    names,
    registered,
    add_inducted_flag,
    join_player_names,
)
from statmarts.operators.joins import skew_join_aggregate, union_by_name
from statmarts.operators.ranking import add_row_numbers, top_n_per_group
from statmarts.schemas import PLAYER_SEASON_KEY

# Career milestone thresholds: two batting stats, then two pitching stats.
MILESTONE_THRESHOLDS = {
    "hits": (1000, 2000, 3000),
    "home_runs": (100, 300, 500, 700),
    "wins": (100, 200, 300),
    "strikeouts": (1000, 2000, 3000),
}


def get_qualified_hitters(
    batting: DataFrame, people: DataFrame, min_at_bats: int, *agg_exprs: Column
) -> DataFrame:
    """Return career ``at_bats`` and ``agg_exprs`` for players in ``people`` who meet ``min_at_bats``."""
    career_totals = batting.groupBy("playerid").agg(
        *sum_columns(at_bats="ab"), *agg_exprs
    )
    return registered(career_totals.filter(F.col("at_bats") >= min_at_bats), people)


def build_career_profiles(
    people: DataFrame,
    batting: DataFrame,
    pitching: DataFrame,
    salaries: DataFrame,
    awardsplayers: DataFrame,
    halloffame: DataFrame,
) -> DataFrame:
    """Return one row per person with batting, pitching, salary and award totals and first induction year.

    The five fact tables are unioned and aggregated once to avoid join fan-out.
    """
    inductions = halloffame.filter(F.col("inducted") == "Y")
    facts = union_by_name(
        batting.select("playerid", "ab", "hr"),
        pitching.select("playerid", "ipouts", "w"),
        salaries.select("playerid", "salary"),
        awardsplayers.select("playerid", F.lit(1).alias("award")),
        inductions.select("playerid", F.col("yearid").alias("inducted_year")),
    )
    career_totals = facts.groupBy("playerid").agg(
        *sum_columns(
            at_bats="ab",
            home_runs="hr",
            ip_outs="ipouts",
            pitching_wins="w",
            earnings="salary",
        ),
        F.count("award").alias("awards"),
        F.min("inducted_year").alias("inducted_year"),
    )
    return names(people).join(career_totals, "playerid", "left").fillna(0, "awards")


def rank_by_home_runs(
    batting: DataFrame, people: DataFrame, min_at_bats: int = LEADERBOARD_MIN_AT_BATS
) -> DataFrame:
    """Rank all qualified hitters by career home runs.

    ``rank`` breaks ties by player ID, ``shared_rank`` is equal for tied players, and ``share_below``
    is the fraction of hitters with fewer home runs. Null totals rank last.
    """
    hitters = get_qualified_hitters(
        batting, people, min_at_bats, *sum_columns(career_hr="hr")
    )
    # Wrap the join key in a struct to make the join null-safe.
    ranked = add_row_numbers(hitters.drop("at_bats"), LEADERBOARD_ORDER).withColumn(
        "tie", F.struct("career_hr")
    )
    hitter_count = F.max("last").over(Window.partitionBy())
    tie_groups = (
        ranked.groupBy("tie")
        .agg(F.min("rank").alias("shared_rank"), F.max("rank").alias("last"))
        .withColumn("share_below", (hitter_count - F.col("last")) / hitter_count)
    )
    return skew_join_aggregate(ranked, tie_groups, "tie").select(
        "playerid", "career_hr", "rank", "shared_rank", "share_below"
    )


def compute_home_run_leaders_by_year(
    batting: DataFrame, people: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top ``top_n`` career home run leaders as of each season, including retired players.

    A player's running total is valid from one of their seasons until their next. Only the top
    ``top_n`` totals per validity interval can make a leaderboard, so the candidate count is bounded
    by the number of intervals rather than players. Only these candidates are exploded by year.
    """
    player_window = Window.partitionBy("playerid").orderBy("yearid")
    running_totals = registered(
        aggregate_season_totals(batting, sum_or_zero("hr").alias("hr")), people
    ).select(
        "playerid",
        F.sum("hr").over(player_window).alias("career_hr"),
        F.col("yearid").alias("since"),
        F.lead("yearid").over(player_window).alias("until"),
    )
    candidates = top_n_per_group(
        running_totals, ["since", "until"], LEADERBOARD_ORDER, top_n
    ).drop("rank")

    def is_valid_in_year(year: Column) -> Column:
        return (year >= F.col("since")) & (
            F.col("until").isNull() | (year < F.col("until"))
        )

    yearly_candidates = (
        candidates.withColumn(
            "years", F.collect_set("since").over(Window.partitionBy())
        )
        .filter(F.col("career_hr") > 0)
        .select(
            F.explode(F.filter("years", is_valid_in_year)).alias("yearid"),
            "playerid",
            "career_hr",
        )
    )
    leaders = top_n_per_group(yearly_candidates, ["yearid"], LEADERBOARD_ORDER, top_n)
    return leaders.select("yearid", "rank", "playerid", "career_hr")


def find_milestone_seasons(
    batting: DataFrame,
    pitching: DataFrame,
    people: DataFrame,
    milestones: Mapping[str, Sequence[int]] = MILESTONE_THRESHOLDS,
) -> DataFrame:
    """Find the first season each player in ``people`` ended at or above each career milestone."""
    player_stats = union_by_name(
        batting.select(
            *PLAYER_SEASON_KEY, F.col("h").alias("hits"), F.col("hr").alias("home_runs")
        ),
        pitching.select(
            *PLAYER_SEASON_KEY,
            F.col("w").alias("wins"),
            F.col("so").alias("strikeouts"),
        ),
    )
    player_window = Window.partitionBy("playerid").orderBy("yearid")
    running_totals = aggregate_season_totals(
        player_stats, *sum_columns(*milestones)
    ).select(
        *PLAYER_SEASON_KEY,
        *(F.sum(stat).over(player_window).alias(stat) for stat in milestones),
    )
    milestone_structs = [
        F.struct(
            F.lit(stat).alias("stat"),
            F.lit(threshold).cast("long").alias("milestone"),
            F.min(F.when(F.col(stat) >= threshold, F.col("yearid"))).alias("yearid"),
        )
        for stat, thresholds in milestones.items()
        for threshold in thresholds
    ]
    reached_milestones = (
        running_totals.groupBy("playerid")
        .agg(F.array(*milestone_structs).alias("firsts"))
        .select("playerid", F.inline("firsts"))
        .filter(F.col("yearid").isNotNull())
    )
    with_names = join_player_names(reached_milestones, people)
    return with_names.select("playerid", "player_name", "stat", "milestone", "yearid")


def find_peak_years(
    batting: DataFrame,
    people: DataFrame,
    window_years: int = 5,
    min_at_bats: int = CAREER_MIN_AT_BATS,
) -> DataFrame:
    """Find each qualified hitter's calendar-year window with the most home runs, earliest on ties."""
    season_totals = aggregate_season_totals(
        batting, sum_or_zero("hr").alias("hr"), sum_or_zero("ab").alias("ab")
    )
    forward_window = (
        Window.partitionBy("playerid")
        .orderBy("yearid")
        .rangeBetween(0, window_years - 1)
    )
    window_stats = F.struct(
        (-F.sum("hr").over(forward_window)).alias("negated_hr"),
        F.col("yearid").alias("start_year"),
        F.count("*").over(forward_window).alias("peak_seasons"),
        F.sum("ab").over(forward_window).alias("peak_at_bats"),
    )
    career_peaks = (
        season_totals.withColumn("stretch", window_stats)
        .groupBy("playerid")
        .agg(F.min("stretch").alias("peak"), *sum_columns("hr", "ab"))
    )
    peak_hr = -F.col("peak.negated_hr")
    return registered(career_peaks.filter(F.col("ab") >= min_at_bats), people).select(
        "playerid",
        "peak.start_year",
        "peak.peak_seasons",
        peak_hr.alias("peak_hr"),
        "peak.peak_at_bats",
        F.try_divide(peak_hr, "hr").alias("career_share"),
    )


def build_scatter_grid(
    batting: DataFrame,
    people: DataFrame,
    halloffame: DataFrame,
    min_at_bats: int = LEADERBOARD_MIN_AT_BATS,
    hr_bin_width: int = 25,
    avg_bin_width: int = 10,
) -> DataFrame:
    """Bin qualified hitters into a 2D grid by career home runs and batting average (in thousandths)."""
    hitters = get_qualified_hitters(
        batting, people, min_at_bats, *sum_columns("h", "hr")
    ).filter((F.col("hr") > 0) & F.col("h").isNotNull())
    avg_thousandths = integer_divide(
        floor_to_multiple(1000 * F.col("h"), F.col("at_bats")), "at_bats"
    )
    return (
        add_inducted_flag(hitters, halloffame)
        .groupBy(
            floor_to_multiple("hr", hr_bin_width).alias("hr_from"),
            floor_to_multiple(avg_thousandths, avg_bin_width).alias("avg_from"),
        )
        .agg(
            F.count("*").alias("players"),
            F.count_if(F.col("inducted")).alias("inductees"),
            F.avg("h").alias("mean_hits"),
        )
    )
