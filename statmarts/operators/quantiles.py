"""Exact order statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmarts.operators.joins import skew_join_aggregate

# Log-scale buckets span about 1/256 in relative terms, and each is sorted by a single task.
_BUCKETS_PER_LOG_UNIT = 256


def compute_rank_ranges(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the rank range of each distinct non-null value within its group.

    Alongside the group and value columns, ``first`` and ``last`` are the 1-based ranks of the value's
    first and last occurrence, and ``size`` is the group's row count. Duplicates are counted before
    the shuffle and each bucket of values is sorted separately, so no task holds an entire group.
    """
    bucket = F.floor(F.asinh(value_col) * _BUCKETS_PER_LOG_UNIT)
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("copies"))
        .withColumn("band", bucket)
    )
    group_window = Window.partitionBy(*group_cols)
    bucket_offsets = (
        value_counts.groupBy(*group_cols, "band")
        .agg(F.sum("copies").alias("rows"))
        .withColumn(
            "below", F.sum("rows").over(group_window.orderBy("band")) - F.col("rows")
        )
        .withColumn("size", F.sum("rows").over(group_window))
    )
    rank_in_bucket = F.sum("copies").over(
        Window.partitionBy(*group_cols, "band").orderBy(value_col)
    )
    last_rank = F.col("below") + F.col("in_band")
    return skew_join_aggregate(
        value_counts.withColumn("in_band", rank_in_bucket),
        bucket_offsets,
        [*group_cols, "band"],
    ).select(
        *group_cols,
        value_col,
        (last_rank - F.col("copies") + 1).alias("first"),
        last_rank.alias("last"),
        "size"
    )


def percentile(value_col: str, fraction: float) -> Column:
    """Aggregate the output of :func:`compute_rank_ranges` to a linearly interpolated percentile."""
    target_rank = 1 + fraction * (F.col("size") - 1)

    def value_at(rank: Column) -> Column:
        return F.max(
            F.when(rank.between(F.col("first"), F.col("last")), F.col(value_col))
        )

    lower = value_at(F.floor(target_rank))
    upper = value_at(F.ceil(target_rank))
    return lower + F.max(target_rank - F.floor(target_rank)) * (upper - lower)


def gini(value_col: str) -> Column:
    """Aggregate :func:`compute_rank_ranges` output to the Gini coefficient; null if values sum to 0."""
    value_total = F.col(value_col) * (F.col("last") - F.col("first") + 1)
    mean_weight = F.col("first") + F.col("last") - F.col("size") - 1
    return F.try_divide(
        F.sum(mean_weight * value_total), F.max("size") * F.sum(value_total)
    )
