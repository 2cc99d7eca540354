"""Entry points that read from a source and run each network job with default settings."""

from pyspark.sql import DataFrame, SparkSession

from statmarts.network.centrality import compute_player_centrality
from statmarts.network.partners import find_long_time_teammates
from statmarts.network.reach import (
    compute_inductee_distances,
    compute_player_components,
)
from statmarts.sources import read_table, read_tables


def teammate_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return pairs of players who shared at least five team seasons."""
    return find_long_time_teammates(read_table(spark, source, "batting"))


def teammate_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each player's connected component in the teammate graph."""
    return compute_player_components(read_table(spark, source, "batting"))


def hof_teammate_distance(spark: SparkSession, source: str) -> DataFrame:
    """Return each player's degrees of separation from the nearest Hall of Fame inductee."""
    return compute_inductee_distances(
        *read_tables(spark, source, "batting", "halloffame")
    )


def teammate_centrality(spark: SparkSession, source: str) -> DataFrame:
    """Return each player's PageRank centrality in the graph of shared team seasons."""
    return compute_player_centrality(read_table(spark, source, "batting"))
