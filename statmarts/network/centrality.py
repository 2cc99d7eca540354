"""Player centrality in the graph of shared team seasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmarts.network.memberships import build_memberships
from statmarts.operators.relay import MAX_EDGES_PER_KEY, BipartiteGraph
from statmarts.runtime.scratch import Scratch, materialize
from statmarts.schemas import TEAM_SEASON_KEY


def compute_player_centrality(
    batting: DataFrame,
    passes: int = 10,
    damping: float = 0.85,
    max_together: int = MAX_EDGES_PER_KEY,
) -> DataFrame:
    """Compute PageRank over players and team seasons; the scores sum to 1.

    In each iteration, a player's score is split among their team seasons, and each team season's
    total is split among its members. Only that contribution per team season is carried between
    iterations. Scores have a mean of 1 until they are normalised by the player count at the end.
    """
    sum_exprs = {"team_seasons": F.lit(1), "received": F.col("share")}
    score = (1 - damping) + damping * F.col("received")
    # Players who change teams tend to stay in their league, so co-locate players by league.
    locality_cols = ["lgid"] if "lgid" in batting.columns else []
    with Scratch(batting.sparkSession, "centrality") as scratch:
        edges = scratch.save(build_memberships(batting, *locality_cols))
        graph = BipartiteGraph(
            edges,
            "playerid",
            TEAM_SEASON_KEY,
            scratch,
            max_together,
            near=locality_cols,
        )

        def compute_contributions(edges: DataFrame, score: Column | int) -> DataFrame:
            contribution = F.avg(score / F.col("team_seasons")).alias("share")
            return scratch.save(edges.groupBy(*TEAM_SEASON_KEY).agg(contribution))

        contributions = compute_contributions(
            graph.echo(None, team_seasons=F.lit(1)), 1
        )
        for _ in range(passes - 1):
            contributions = compute_contributions(
                graph.echo(contributions, **sum_exprs), score
            )
        players = materialize(graph.gather(contributions, **sum_exprs), "centrality")
    return players.select(
        "playerid", "team_seasons", (score / players.count()).alias("score")
    )
