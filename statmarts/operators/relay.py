"""Message passing over the edges of a bipartite graph of members and groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmarts.functions.aggregates import sum_columns
from statmarts.operators.joins import (
    skew_join_aggregate,
    repartition_by_size,
    union_by_name,
    estimate_num_partitions,
)
from statmarts.runtime.scratch import Scratch

# A member or group with more edges than this is a hot key and is spread across partitions.
MAX_EDGES_PER_KEY = 20_000

# Group values are broadcast for up to this many groups (a few tens of megabytes).
MAX_BROADCAST_GROUPS = 500_000

# Blocks are hash partitioned, so each task needs several to balance the load.
BLOCKS_PER_TASK = 4


class BipartiteGraph:
    """Edges partitioned once by member, so that message passing never reshuffles them.

    With few groups, group values are broadcast to the edges. Otherwise members are partitioned
    into blocks, and each block receives one array with the values of its own groups. Members with
    the same first group are co-located, so a value is sent once for many edges. ``near`` lists
    locality columns, such as a region, whose groups also tend to share members; it affects only
    performance. In both cases, the edges of hot members stay spread across all partitions.
    """

    def __init__(
        self,
        edges: DataFrame,
        member_col: str,
        group_cols: Sequence[str],
        scratch: Scratch,
        max_together: int = MAX_EDGES_PER_KEY,
        near: Sequence[str] = (),
    ):
        self._member = member_col
        self._group = list(group_cols)
        distinct_groups = F.approx_count_distinct(F.xxhash64(*group_cols))
        self._size, num_groups = edges.agg(F.count("*"), distinct_groups).first()
        self._has_few_groups = num_groups <= MAX_BROADCAST_GROUPS
        edges, hot_edge_dfs = _split_hot_keys(
            edges, [member_col], max_together, scratch
        )
        self._hot_members = [hot_edges.drop(*near) for hot_edges in hot_edge_dfs]
        if self._has_few_groups:
            self._layout = [member_col]
            edges = edges.drop(*near).repartition(member_col)
        else:
            self._layout = ["_block", member_col]
            edges = self._in_blocks(edges, near, scratch)
        self._ordinary = scratch.cache(edges.sortWithinPartitions(*self._layout))
        if not self._has_few_groups:
            # The planner can use a cached table's partitioning only after it is materialized.
            self._ordinary.count()
            routing_table = self._ordinary.select(
                "_block", "_slot", *group_cols
            ).distinct()
            self._routes, *self._hot_members = (
                scratch.cache(repartition_by_size(df, self._size, *group_cols))
                for df in (routing_table, *self._hot_members)
            )

    def gather(self, group_values: DataFrame | None, **sum_exprs: Column) -> DataFrame:
        """Join group values to the edges and sum each expression, returning one row per member."""
        regular_totals = (
            self._ordinary_with(group_values)
            .groupBy(*self._layout)
            .agg(*sum_columns(**sum_exprs))
        )
        hot_totals = (
            self._hot_totals(edges, group_values, sum_exprs)
            for edges in self._hot_members
        )
        return union_by_name(regular_totals.drop("_block"), *hot_totals)

    def echo(self, group_values: DataFrame | None, **sum_exprs: Column) -> DataFrame:
        """Return every edge with its member's totals, as computed by :meth:`gather`."""
        member_window = Window.partitionBy(*self._layout)
        result = self._ordinary_with(group_values).withColumns(
            {name: F.sum(expr).over(member_window) for name, expr in sum_exprs.items()}
        )
        for hot_edges in self._hot_members:
            totals = self._hot_totals(hot_edges, group_values, sum_exprs)
            result = union_by_name(
                result, skew_join_aggregate(hot_edges, totals, self._member)
            )
        return result.drop("_block", "_slot")

    def _in_blocks(
        self, edges: DataFrame, near: Sequence[str], scratch: Scratch
    ) -> DataFrame:
        """Partition the edges by ``_block`` and add ``_slot``, the group's index within that block.

        Block assignments are materialized, so a recomputed partition gets the same members.
        """
        edge_struct = F.struct(*edges.drop(self._member, *near).columns)
        locality_key = F.min(F.struct(*near, *self._group))
        num_blocks = BLOCKS_PER_TASK * estimate_num_partitions(
            edges.sparkSession, self._size
        )
        members = scratch.save(
            repartition_by_size(edges, self._size, self._member)
            .groupBy(self._member)
            .agg(
                locality_key.alias("_home"), F.collect_list(edge_struct).alias("_links")
            )
            .repartitionByRange(num_blocks, "_home", self._member)
            .select(F.spark_partition_id().alias("_block"), self._member, "_links")
        )
        slot = (
            F.dense_rank().over(Window.partitionBy("_block").orderBy(*self._group)) - 1
        )
        return (
            repartition_by_size(members, self._size, "_block")
            .select("_block", self._member, F.inline("_links"))
            .withColumn("_slot", slot)
        )

    def _ordinary_with(self, group_values: DataFrame | None) -> DataFrame:
        if group_values is None or self._has_few_groups:
            return self._with_values(self._ordinary, group_values)
        value_cols = group_values.drop(*self._group).columns
        routed_values = self._with_values(self._routes, group_values).select(
            "_block", "_slot", *value_cols
        )
        block_values = (
            repartition_by_size(routed_values, self._size, "_block")
            .groupBy("_block")
            .agg(
                F.sort_array(F.collect_list(F.struct("_slot", *value_cols))).alias(
                    "_values"
                )
            )
        )
        slot_values = F.col("_values")[F.col("_slot")]
        return self._ordinary.join(block_values.hint("shuffle_hash"), "_block").select(
            *self._ordinary.columns,
            *(slot_values[name].alias(name) for name in value_cols),
        )

    def _with_values(
        self, rows: DataFrame, group_values: DataFrame | None
    ) -> DataFrame:
        if group_values is None:
            return rows
        join_hint = "broadcast" if self._has_few_groups else "shuffle_hash"
        return rows.join(group_values.hint(join_hint), self._group, "left")

    def _hot_totals(
        self,
        edges: DataFrame,
        group_values: DataFrame | None,
        sum_exprs: dict[str, Column],
    ) -> DataFrame:
        return (
            self._with_values(edges, group_values)
            .groupBy(self._member)
            .agg(*sum_columns(**sum_exprs))
        )


class PartitionedEdges:
    """Edges partitioned once by a join key, so that repeated joins shuffle only the other side.

    Edges of hot keys are stored separately, so Spark can split them across tasks.
    """

    def __init__(
        self,
        edges: DataFrame,
        key: Sequence[str],
        scratch: Scratch,
        max_together: int = MAX_EDGES_PER_KEY,
    ):
        self._key = list(key)
        regular_edges, self._hot = _split_hot_keys(
            edges, self._key, max_together, scratch
        )
        self._ordinary = scratch.cache(
            repartition_by_size(regular_edges, edges.count(), *key)
        )
        # The planner can use a cached table's partitioning only after it is materialized.
        self._ordinary.count()

    def join(self, rows: DataFrame) -> DataFrame:
        """Inner join the edges with ``rows``, which must have one row per key."""
        joined_df = self._ordinary.join(rows.hint("shuffle_hash"), self._key)
        return union_by_name(
            joined_df, *(hot_edges.join(rows, self._key) for hot_edges in self._hot)
        )

    def keys(self) -> DataFrame:
        """Return the distinct keys that have at least one edge."""
        return union_by_name(
            *(df.select(*self._key).distinct() for df in (self._ordinary, *self._hot))
        )


def _split_hot_keys(
    edges: DataFrame, key: list[str], max_together: int, scratch: Scratch
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the edges of regular keys and a list holding the edges of hot keys, empty if none."""
    hot_key_counts = edges.groupBy(*key).count().filter(F.col("count") > max_together)
    hot_keys, (num_hot_keys,) = scratch.save_counting(hot_key_counts, F.lit(True))
    if not num_hot_keys:
        return edges, []
    hot_edges = scratch.save(edges.join(hot_keys, key, "left_semi"))
    return edges.join(hot_keys, key, "left_anti"), [hot_edges]
