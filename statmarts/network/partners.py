"""Pairs of players who spent many team seasons together."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmarts.network.memberships import build_memberships
from statmarts.operators.joins import repartition_by_size, union_by_name
from statmarts.operators.pairs import salted_join
from statmarts.runtime.scratch import Scratch, materialize
from statmarts.schemas import TEAM_SEASON_KEY

# A player with more team seasons than this is a hot key and is never collected into one row.
MAX_COLLECTED_SEASONS = 128


def find_long_time_teammates(
    batting: DataFrame, min_shared: int = 5, max_listed: int = MAX_COLLECTED_SEASONS
) -> DataFrame:
    """Return all player pairs sharing at least ``min_shared`` team seasons. The result is exact."""
    with Scratch(batting.sparkSession, "teammates") as scratch:
        edges = scratch.save(build_memberships(batting))
        roster_sizes = edges.groupBy(*TEAM_SEASON_KEY).agg(F.count("*").alias("size"))
        rosters = scratch.save(
            roster_sizes.withColumn("roster", F.monotonically_increasing_id())
        )
        season_counts = edges.groupBy("playerid").count()
        hot_keys = scratch.save(season_counts.filter(F.col("count") > max_listed))
        normal_edges = edges.join(hot_keys, "playerid", "left_anti").join(
            rosters, TEAM_SEASON_KEY
        )
        hot_edges = edges.join(hot_keys, "playerid", "left_semi")
        edge_count = edges.count()
        pairs = union_by_name(
            _find_pairs_by_prefix(normal_edges, edge_count, min_shared),
            _find_hot_key_pairs(hot_edges, edges, edge_count, min_shared),
        )
        return materialize(pairs, "teammate-pairs")


def _find_pairs_by_prefix(
    edges: DataFrame, edge_count: int, min_shared: int
) -> DataFrame:
    """Find teammate pairs using prefix filtering (Chaudhuri et al., ICDE 2006).

    With each player's rosters sorted by ascending size, the first roster that a qualifying pair
    shares cannot be among the last ``min_shared - 1`` of either list. Players are therefore joined
    only on the remaining prefix, and short careers are skipped. Each pair is emitted only for its
    first shared roster, which avoids a shuffle to deduplicate the candidates.

    A player's arrays are shuffled once per prefix roster, so they hold only numbers: each team id
    is encoded as the position of its first occurrence in that player's list.
    """
    seasons = F.sort_array(F.collect_list(F.struct("size", "roster", *TEAM_SEASON_KEY)))
    prefix = F.slice(
        "seasons", 1, F.greatest(F.size("seasons") - min_shared + 1, F.lit(0))
    )
    encoded_teams = F.transform(
        "teamids", lambda team: F.array_position("teamids", team).cast("int")
    )
    prefix_rows = (
        repartition_by_size(edges, edge_count, "playerid")
        .groupBy("playerid")
        .agg(seasons.alias("seasons"))
        .filter(F.size("seasons") >= min_shared)
        .selectExpr(
            "*",
            "seasons.roster rosters",
            "seasons.teamid teamids",
            "seasons.yearid years",
        )
        .withColumn("teams", encoded_teams)
        .select("playerid", "rosters", "teams", "years", F.inline(prefix))
    )
    left = prefix_rows.withColumnRenamed("playerid", "playerid_a")
    right = prefix_rows.selectExpr(
        "roster", "size", "rosters AS others", "playerid AS playerid_b"
    )
    shared_rosters = F.array_intersect("rosters", "others")

    def filter_to_shared(array_col: str) -> Column:
        return F.filter(
            array_col, lambda _, i: F.array_contains("others", F.get("rosters", i))
        )

    return (
        salted_join(left, right, ["roster"], "size", "playerid_a", edge_count)
        .filter(F.col("playerid_a") < F.col("playerid_b"))
        .filter(
            (F.size(shared_rosters) >= min_shared)
            & (F.get(shared_rosters, 0) == F.col("roster"))
        )
        .withColumns(
            {"teams": filter_to_shared("teams"), "years": filter_to_shared("years")}
        )
        .select(
            "playerid_a",
            "playerid_b",
            F.size("years").cast("long").alias("shared_seasons"),
            F.size(F.array_distinct("teams")).cast("long").alias("shared_teams"),
            F.array_min("years").alias("first_year"),
            F.array_max("years").alias("last_year"),
        )
    )


def _find_hot_key_pairs(
    hot_edges: DataFrame, edges: DataFrame, edge_count: int, min_shared: int
) -> DataFrame:
    """Find pairs involving hot keys: the few ids on very many rosters, such as the catch-all id."""
    partners = hot_edges.withColumnRenamed("playerid", "partner")
    co_occurrences = edges.join(partners, TEAM_SEASON_KEY).filter(
        F.col("playerid") != F.col("partner")
    )
    return (
        repartition_by_size(co_occurrences, edge_count, "playerid", "partner")
        .groupBy("playerid", "partner")
        .agg(
            F.count("*").alias("shared_seasons"),
            F.count_distinct("teamid").alias("shared_teams"),
            F.min("yearid").alias("first_year"),
            F.max("yearid").alias("last_year"),
        )
        .filter(F.col("shared_seasons") >= min_shared)
        .withColumn("playerid_a", F.least("playerid", "partner"))
        .withColumn("playerid_b", F.greatest("playerid", "partner"))
        .drop("playerid", "partner")
        .distinct()
    )
