"""Connected components and shortest-path distances in the teammate graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.marts.players import inductees
from statmarts.network.memberships import select_appearances, build_memberships
from statmarts.operators.components import connected_components
from statmarts.operators.joins import skew_join_aggregate, union_by_name
from statmarts.operators.relay import MAX_EDGES_PER_KEY, PartitionedEdges
from statmarts.runtime.scratch import Scratch, materialize
from statmarts.schemas import TEAM_SEASON_KEY


def compute_player_components(batting: DataFrame) -> DataFrame:
    """Return each player's ``component``, labelled by its minimum id, and its number of players.

    The graph is contracted first: each roster is represented by its minimum player id (``head``),
    and each player is mapped to the minimum representative of their rosters (``node``). Connected
    components then runs on the much smaller graph of representatives.
    """
    edges = select_appearances(batting)
    with Scratch(batting.sparkSession, "components") as scratch:
        roster_reps = scratch.save(
            edges.groupBy(*TEAM_SEASON_KEY).agg(F.min("playerid").alias("head"))
        )
        player_reps = scratch.save(
            edges.join(roster_reps, TEAM_SEASON_KEY)
            .select("playerid", "head")
            .distinct()
        )
        player_nodes = scratch.save(
            player_reps.groupBy("playerid").agg(F.min("head").alias("node"))
        )
        contracted_edges = player_reps.join(player_nodes, "playerid").select(
            "head", "node"
        )
        nodes = scratch.save(
            player_nodes.groupBy("node")
            .count()
            .join(connected_components(contracted_edges, scratch), "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
        )
        component_sizes = nodes.groupBy("component").agg(
            F.sum("count").alias("component_size")
        )
        players = skew_join_aggregate(
            player_nodes.join(nodes, "node"), component_sizes, "component"
        )
        return materialize(
            players.select("playerid", "component", "component_size"), "components"
        )


def compute_inductee_distances(
    batting: DataFrame, halloffame: DataFrame, max_together: int = MAX_EDGES_PER_KEY
) -> DataFrame:
    """Return each player's nearest inductee and the distance to them in teammate hops.

    Ties go to the lowest inductee id; both columns are null if no inductee is reachable. The edges
    are saved once, then partitioned once by player and once by roster. A multi-source breadth-first
    search from all inductees advances one hop per iteration, shuffling and writing only the rosters
    and players reached in that iteration.
    """
    nearest_inductee = F.min("nearest_inductee").alias("nearest_inductee")
    with Scratch(batting.sparkSession, "distances") as scratch:
        edges = scratch.save(build_memberships(batting))
        edges_by_player = PartitionedEdges(edges, ["playerid"], scratch, max_together)
        edges_by_roster = PartitionedEdges(
            edges, TEAM_SEASON_KEY, scratch, max_together
        )
        next_frontier = inductees(halloffame).selectExpr(
            "playerid", "playerid AS nearest_inductee"
        )
        frontiers, prev_rosters = [], None
        while True:
            frontier, (frontier_size,) = scratch.save_counting(
                next_frontier, F.lit(True)
            )
            frontiers.append(
                frontier.withColumn("distance", F.lit(len(frontiers)).cast("long"))
            )
            if not frontier_size:
                break
            rosters = scratch.save(
                edges_by_player.join(frontier)
                .groupBy(*TEAM_SEASON_KEY)
                .agg(nearest_inductee)
            )
            # Any of these rosters that was already visited was visited in the previous iteration.
            new_rosters = (
                rosters
                if prev_rosters is None
                else rosters.join(prev_rosters, TEAM_SEASON_KEY, "left_anti")
            )
            teammates, prev_rosters = (
                edges_by_roster.join(new_rosters).groupBy("playerid"),
                rosters,
            )
            # A visited teammate is at most one hop closer, so check only the last two frontiers.
            next_frontier = teammates.agg(nearest_inductee).join(
                union_by_name(*frontiers[-2:]), "playerid", "left_anti"
            )
        players = edges_by_player.keys().join(
            union_by_name(*frontiers), "playerid", "left"
        )
        return materialize(
            players.select("playerid", "distance", "nearest_inductee"), "distances"
        )
