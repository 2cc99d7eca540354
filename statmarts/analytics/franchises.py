"""Franchise analytics: name history, titles, roster continuity and player movement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmarts.functions.aggregates import sum_or_zero
from statmarts.functions.predicates import all_not_null
from statmarts.operators.joins import skew_join_aggregate
from statmarts.operators.ranking import top_n_per_group
from statmarts.schemas import LEAGUE_SEASON_KEY, PLAYER_SEASON_KEY, TEAM_SEASON_KEY

_FRANCHISE_SEASON_KEY = ["franchid", "yearid"]


def build_name_history(teams: DataFrame) -> DataFrame:
    """Return one row per run of consecutive seasons that a franchise played under the same name.

    Missing years do not end a run; reverting to an earlier name starts a new one. If a season has
    multiple names, the lexicographically greatest is used.
    """
    franchise_window = Window.partitionBy("franchid").orderBy("yearid")
    return (
        teams.filter(all_not_null([*_FRANCHISE_SEASON_KEY, "name"]))
        .groupBy(*_FRANCHISE_SEASON_KEY)
        .agg(F.max("name").alias("team_name"))
        .withColumn(
            "renamed", F.col("team_name") != F.lag("team_name").over(franchise_window)
        )
        .withColumn("is_last", F.lead("yearid").over(franchise_window).isNull())
        .withColumn("run", F.count_if("renamed").over(franchise_window))
        .groupBy("franchid", "run", "team_name")
        .agg(
            F.min("yearid").alias("first_year"),
            F.max("yearid").alias("last_year"),
            F.count("*").alias("seasons"),
            F.max("is_last").alias("is_current"),
        )
        .drop("run")
    )


def compute_title_droughts(teams: DataFrame) -> DataFrame:
    """Compute each franchise's title count and its longest and current title droughts, in seasons."""
    franchise_window = Window.partitionBy("franchid").orderBy("yearid")
    drought_year = F.when(~F.col("title"), F.col("yearid"))
    # Group by running title count: each group is a title season and the drought that follows it,
    # or the seasons before the first title.
    droughts = (
        teams.filter(all_not_null(_FRANCHISE_SEASON_KEY))
        .groupBy(*_FRANCHISE_SEASON_KEY)
        .agg((F.count_if(F.col("wswin") == "Y") > 0).alias("title"))
        .withColumn("titles", F.count_if("title").over(franchise_window))
        .groupBy("franchid", "titles")
        .agg(
            F.count("*").alias("seasons"),
            F.count(drought_year).alias("length"),
            F.min(drought_year).alias("start"),
            F.max(drought_year).alias("end"),
        )
    )
    longest_then_earliest = F.struct("length", -F.col("titles"))
    return droughts.groupBy("franchid").agg(
        F.sum("seasons").alias("seasons"),
        F.max("titles").alias("titles"),
        F.max("length").alias("longest_drought"),
        F.max_by("start", longest_then_earliest).alias("drought_start"),
        F.max_by("end", longest_then_earliest).alias("drought_end"),
        F.max_by("length", "titles").alias("current_drought"),
    )


def player_moves(batting: DataFrame, teams: DataFrame) -> DataFrame:
    """Count player moves from one franchise to another between successive seasons played.

    Each player season is assigned to the franchise the player played the most games for.
    """
    franchise_lookup = (
        teams.filter(F.col("franchid").isNotNull())
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.min("franchid").alias("to_franchid"))
    )
    games_by_franchise = (
        skew_join_aggregate(
            batting.filter(F.col("playerid").isNotNull()),
            franchise_lookup,
            TEAM_SEASON_KEY,
        )
        .groupBy(*PLAYER_SEASON_KEY, "to_franchid")
        .agg(sum_or_zero("g").alias("games"))
    )
    player_window = Window.partitionBy("playerid").orderBy("yearid")
    return (
        top_n_per_group(
            games_by_franchise, PLAYER_SEASON_KEY, ["games desc", "to_franchid"], 1
        )
        .withColumn("from_franchid", F.lag("to_franchid").over(player_window))
        .filter(F.col("from_franchid") != F.col("to_franchid"))
        .groupBy("from_franchid", "to_franchid")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("playerid").alias("players"),
            F.min("yearid").alias("first_year"),
            F.max("yearid").alias("last_year"),
        )
    )


def returning_players(batting: DataFrame) -> DataFrame:
    """Count each team season's players and how many also played for the team the previous year.

    ``continuity`` is the returning players' share of the team's at-bats.
    """
    player_team_window = Window.partitionBy("playerid", "teamid").orderBy("yearid")
    is_returning = F.col("is_returning")
    return (
        batting.filter(all_not_null(["playerid", *TEAM_SEASON_KEY]))
        .groupBy("playerid", *TEAM_SEASON_KEY)
        .agg(sum_or_zero("ab").alias("ab"))
        .withColumn(
            "is_returning",
            F.lag("yearid").over(player_team_window) + 1 == F.col("yearid"),
        )
        .withColumn("returning_ab", F.when(is_returning, F.col("ab")).otherwise(0))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("players"),
            F.count_if(is_returning).alias("returning_players"),
            F.try_divide(F.sum("returning_ab"), F.sum("ab")).alias("continuity"),
        )
    )


def compute_competitive_balance(teams: DataFrame) -> DataFrame:
    """Compute the Noll-Scully competitive balance ratio for each league season.

    ``imbalance`` is the standard deviation of team win percentages divided by the standard deviation
    expected if all teams were equally strong. Duplicate team seasons are merged using the maximum
    wins and losses. Team seasons with no wins or losses are excluded.
    """
    games = F.col("w") + F.col("l")
    win_pct_stddev = F.stddev_pop(F.col("w") / games)
    return (
        teams.filter(all_not_null([*LEAGUE_SEASON_KEY, "teamid"]))
        .groupBy(*LEAGUE_SEASON_KEY, "teamid")
        .agg(F.max("w").alias("w"), F.max("l").alias("l"))
        .filter((F.least("w", "l") >= 0) & (games > 0))
        .groupBy(*LEAGUE_SEASON_KEY)
        .agg(
            F.count("*").alias("teams"),
            win_pct_stddev.alias("win_pct_spread"),
            (2 * win_pct_stddev * F.sqrt(F.avg(games))).alias("imbalance"),
        )
    )
