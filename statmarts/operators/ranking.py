"""Ranking and row numbering that avoid moving a whole table into a single partition.

A sort order is a sequence of column names, each optionally followed by `` desc``. Nulls sort lowest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmarts.runtime.scratch import materialize
from statmarts.schemas import quoted


def sort_keys(order_by: Sequence[str]) -> list[Column]:
    """Convert a sort order to column expressions for ``orderBy``."""
    return [
        (
            F.desc(quoted(key.removesuffix(" desc")))
            if key.endswith(" desc")
            else F.asc(quoted(key))
        )
        for key in order_by
    ]


def top_n(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` rows. Each task emits at most its local top ``n``."""
    return df.orderBy(*sort_keys(order_by)).limit(n)


def top_n_with_rank(
    df: DataFrame, order_by: Sequence[str], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows with a 1-based row number.

    The limit is applied first, so the unpartitioned window Spark warns about holds only ``n`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*sort_keys(order_by)))
    return top_n(df, order_by, n).select(row_number.cast("long").alias(rank_col), "*")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    n: int,
    ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``; with ``ties``, tied rows share a rank.

    Spark limits each group within each task before the shuffle, so large groups do not cause skew.
    """
    window = Window.partitionBy(*group_cols).orderBy(*sort_keys(order_by))
    ranked_df = df.withColumn(
        "rank", (F.rank() if ties else F.row_number()).over(window)
    )
    return ranked_df.filter(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("long")
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], rank_col: str = "rank"
) -> DataFrame:
    """Add a global 1-based row number by range partitioning and numbering each partition separately."""
    keys = sort_keys(order_by)
    # Using the source partition ID as the last key lets a long run of ties span several partitions.
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys, "_origin")
        .sortWithinPartitions(*keys)
        .drop("_origin")
    )
    return add_row_numbers_by_chunk(sorted_df, F.spark_partition_id(), rank_col)


def add_row_numbers_by_chunk(
    df: DataFrame, chunk_id: Column, rank_col: str
) -> DataFrame:
    """Add a global 1-based row number across ordered chunks, such as files, each read by one task.

    Positions are materialized once, so a retried task cannot number its rows differently. Only one
    offset per chunk is broadcast.
    """
    position_cols = {"_chunk": chunk_id, "_position": F.monotonically_increasing_id()}
    indexed_df = materialize(df.withColumns(position_cols), "positions")
    cumulative_count = F.sum("size").over(Window.orderBy("_chunk"))
    offsets_df = (
        indexed_df.groupBy("_chunk")
        .agg(F.count("*").alias("size"), F.max("_position").alias("last"))
        .select("_chunk", (cumulative_count - F.col("last")).alias("_offset"))
    )
    row_number = (F.col("_position") + F.col("_offset")).alias(rank_col)
    return indexed_df.join(F.broadcast(offsets_df), "_chunk").select(
        row_number, *map(quoted, df.columns)
    )
