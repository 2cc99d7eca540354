"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The iteration count
grows with the logarithm of a component's size rather than with its diameter, and the number of
edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.operators.joins import skew_join_aggregate
from statmarts.runtime.scratch import Scratch


def connected_components(edge_list: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` of a two-column edge list with ``component``, its minimum connected node.

    The minimum node of each component has no row of its own in the result.
    """
    src, dst = map(F.col, edge_list.columns)
    edges = scratch.save(
        edge_list.filter(src != dst)
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct()
    )
    while True:
        edges, (changed_count,) = scratch.save_counting(
            _small_star(_large_star(edges)), F.col("moved")
        )
        if not changed_count:
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join_aggregate(edges, min_neighbours, "low", "left").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    is_min_edge = F.col("low") == F.col("lowest")
    high = F.when(is_min_edge, F.col("high")).otherwise(F.col("low"))
    return (
        skew_join_aggregate(edges, _min_neighbours(edges), "high")
        .select(
            high.alias("high"), "lowest", (F.col("moved") | ~is_min_edge).alias("moved")
        )
        .groupBy("high", F.col("lowest").alias("low"))
        .agg(F.max("moved").alias("moved"))
    )
