"""Season-level batting analytics by player, by league and overall."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmarts.functions.aggregates import sum_columns
from statmarts.functions.metrics import batting_average, slash_line
from statmarts.functions.numbers import decade
from statmarts.functions.predicates import all_not_null
from statmarts.marts.players import join_player_names
from statmarts.operators.joins import union_by_name
from statmarts.operators.ranking import top_n_per_group
from statmarts.schemas import LEAGUE_SEASON_KEY, PLAYER_SEASON_KEY

LEADER_STATS = ("hr", "h", "rbi", "sb")


def aggregate_season_totals(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate by player and year, excluding rows where either key is null."""
    return (
        df.filter(all_not_null(PLAYER_SEASON_KEY))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(*agg_exprs)
    )


def build_player_seasons(batting: DataFrame) -> DataFrame:
    """Aggregate batting stints by player and year, adding rate stats and cumulative home runs."""
    season_totals = aggregate_season_totals(
        batting,
        F.count_distinct("teamid").alias("team_count"),
        *sum_columns(
            at_bats="ab",
            hits="h",
            home_runs="hr",
            walks="bb",
            doubles="h2b",
            triples="h3b",
        ),
    )
    player_window = Window.partitionBy("playerid").orderBy("yearid")
    return (
        season_totals.withColumns(slash_line())
        .withColumn("career_hr", F.sum("home_runs").over(player_window))
        .drop("walks", "doubles", "triples")
    )


def rank_league_leaders(
    batting: DataFrame,
    people: DataFrame,
    stats: Sequence[str] = LEADER_STATS,
    top_n: int = 3,
) -> DataFrame:
    """Return the top ``top_n`` players per stat and league season. Ties share a rank and are all kept."""
    player_totals = (
        batting.filter(all_not_null(LEAGUE_SEASON_KEY))
        .groupBy(*LEAGUE_SEASON_KEY, "playerid")
        .agg(*sum_columns(*stats))
    )
    unpivoted = (
        join_player_names(player_totals, people)
        .unpivot(
            [*LEAGUE_SEASON_KEY, "playerid", "player_name"],
            list(stats),
            "stat",
            "total",
        )
        .filter(F.col("total") > 0)
    )
    leaders = top_n_per_group(
        unpivoted, [*LEAGUE_SEASON_KEY, "stat"], ["total desc"], top_n, ties=True
    )
    return leaders.select(
        *LEAGUE_SEASON_KEY, "stat", "playerid", "player_name", "total", "rank"
    )


def compute_batting_trends(batting: DataFrame) -> DataFrame:
    """Roll up batting stats and exact distinct player counts by league season, year, decade and overall.

    A naive rollup would shuffle every row four times. Instead, sums are rolled up from league season
    totals, and distinct counts from each player's first appearance per year, per decade and overall.
    """
    valid_batting = batting.filter(F.col("yearid").isNotNull())
    stat_columns = ("at_bats", "hits", "home_runs")
    league_totals = valid_batting.groupBy("yearid", "lgid").agg(
        F.count_distinct("playerid").alias("new_in_league"),
        *sum_columns(at_bats="ab", hits="h", home_runs="hr"),
    )
    previous_year = F.get("years", F.col("nth") - 1)
    first_appearances = (
        _collect_active_years(valid_batting)
        .select("years", F.posexplode("years").alias("nth", "yearid"))
        .groupBy("yearid")
        .agg(
            F.count("*").alias("new_in_year"),
            F.count_if(~decade(previous_year).eqNullSafe(decade())).alias(
                "new_in_decade"
            ),
            F.count_if(previous_year.isNull()).alias("new_in_all"),
        )
    )
    grains = ("league", "year", "decade", "all")
    rollup_level = F.bit_count(F.grouping_id())
    player_counts = F.array(*(F.sum(f"new_in_{grain}") for grain in grains))
    return (
        union_by_name(league_totals, first_appearances)
        .withColumn("decade", decade())
        .rollup("decade", "yearid", "lgid")
        .agg(
            F.lit(list(grains))[rollup_level].alias("grain"),
            F.coalesce(player_counts[rollup_level], F.lit(0)).alias("players"),
            *sum_columns(*stat_columns),
            F.count("new_in_league").alias("league_seasons"),
        )
        .filter(F.col("league_seasons") > 0)
        .select("grain", "decade", "yearid", "lgid", "players", *stat_columns)
        .withColumn("batting_avg", batting_average())
    )


def compute_aging_curve(
    batting: DataFrame,
    people: DataFrame,
    min_at_bats: int = 100,
    age_range: tuple[int, int] = (18, 45),
) -> DataFrame:
    """Compute the mean year-over-year change in batting average and home run rate by age.

    Only consecutive qualifying seasons of the same hitter are compared, to limit survivorship bias
    from which players are still active at each age.
    """
    player_window = Window.partitionBy("playerid").orderBy("yearid")

    def diff_from_previous(column: Column) -> Column:
        return column - F.lag(column).over(player_window)

    season_deltas = (
        aggregate_season_totals(batting, *sum_columns("ab", "h", "hr"))
        .filter((F.col("ab") >= min_at_bats) & all_not_null(["h", "hr"]))
        .select(
            *PLAYER_SEASON_KEY,
            diff_from_previous(F.col("yearid")).alias("years"),
            diff_from_previous(F.try_divide("h", "ab")).alias("avg_change"),
            diff_from_previous(F.try_divide("hr", "ab")).alias("hr_rate_change"),
        )
    )
    return (
        season_deltas.filter(F.col("years") == 1)
        .join(people.select("playerid", "birthyear"), "playerid")
        .withColumn("age", F.col("yearid") - F.col("birthyear"))
        .filter(F.col("age").between(*age_range))
        .groupBy("age")
        .agg(
            F.count("*").alias("pairs"),
            F.avg("avg_change").alias("avg_change"),
            F.avg("hr_rate_change").alias("hr_rate_change"),
        )
    )


def compute_cohort_retention(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Compute the fraction of each debut cohort that is active, by years since debut."""
    cohorts = (
        _collect_active_years(
            union_by_name(
                batting.select(*PLAYER_SEASON_KEY), pitching.select(*PLAYER_SEASON_KEY)
            )
        )
        .select(
            F.col("years")[0].alias("debut_year"), F.explode("years").alias("yearid")
        )
        .groupBy(
            "debut_year", (F.col("yearid") - F.col("debut_year")).alias("years_since")
        )
        .agg(F.count("*").alias("active_players"))
    )
    # Every player is active in their debut year, so the maximum active count is the cohort size.
    cohort_size = F.max("active_players").over(Window.partitionBy("debut_year"))
    return cohorts.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("active_players") / cohort_size}
    )


def _collect_active_years(df: DataFrame) -> DataFrame:
    """Collect each player's distinct years into a sorted ``years`` array."""
    years = F.sort_array(F.collect_set("yearid")).alias("years")
    return df.filter(all_not_null(PLAYER_SEASON_KEY)).groupBy("playerid").agg(years)
