"""Join, union and partitioning helpers."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum number of hash buckets broadcast by the key prefilter.
PREFILTER_BUCKETS = 2**22

# Maximum number of 64-bit words in a broadcast Bloom filter.
FILTER_WORDS = 2**20

# Maximum number of copies of a row that a task generates per chunk.
COPIES_PER_CHUNK = 100_000

# Number of rows a task can sort or aggregate without spilling.
ROWS_PER_TASK = 500_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join_aggregate(
    rows: DataFrame, aggregated: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a table aggregated by the join key.

    Spark would run such a join in the same stage as the final aggregation, where it can neither
    split a hot key nor see the aggregate's final size. Rebalancing ``aggregated`` gives the join
    its own stage: adaptive query execution (AQE) then broadcasts the aggregate if it turns out to
    be small, and otherwise splits the skewed partitions of ``rows``.
    """
    return rows.join(aggregated.hint("rebalance"), on, how)


def prefilter_by_key(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in ``wanted``, plus false positives, without shuffling them.

    Keys are hashed into a fixed number of buckets, and the occupied buckets are broadcast. The
    false positive rate grows with the number of keys in ``wanted``.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(PREFILTER_BUCKETS))
    occupied_buckets = wanted.select(bucket.alias("_slot")).distinct()
    return rows.join(
        F.broadcast(occupied_buckets), bucket == F.col("_slot"), "left_semi"
    )


def split_by_keys(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose key may be in ``wanted``, and the rest; see :func:`split_by_bloom_filter`."""
    # Cast to the key types of `rows`, since equal values of different types can hash differently.
    cast_keys = (
        F.col(field.name).try_cast(field.dataType) for field in rows.select(*key).schema
    )
    return split_by_bloom_filter(
        rows, wanted.select(F.xxhash64(*cast_keys).alias("hash")), F.xxhash64(*key)
    )


def split_by_bloom_filter(
    rows: DataFrame, wanted: DataFrame, row_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose 64-bit ``row_hash`` may match a ``hash`` in ``wanted``, and the rest.

    Every row is in exactly one output. A Bloom filter of bounded size is broadcast, so ``rows`` is
    not shuffled. False positives in the first output grow with the number of hashes in ``wanted``.
    """

    def get_word_and_mask(digest: Column) -> tuple[Column, Column]:
        offsets = (
            F.shiftright(digest, shift).bitwiseAND(63).cast("int")
            for shift in (40, 48, 56)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), offset)
            for offset in offsets
        )
        return F.pmod(digest, F.lit(FILTER_WORDS)), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    word_index, mask = get_word_and_mask(F.col("hash"))
    bloom_filter = F.broadcast(
        wanted.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    word_index, mask = get_word_and_mask(row_hash)
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def repartition_for_fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows ahead of a join that multiplies them.

    The partition count is explicit, since AQE would otherwise coalesce based on the small input.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the session's shuffle partition count, raised if needed to respect ``ROWS_PER_TASK``."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(row_count / ROWS_PER_TASK))


def repartition_by_size(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``row_count``."""
    return rows.repartition(
        estimate_num_partitions(rows.sparkSession, row_count), *keys
    )


def replicate_rows(rows: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times (must be positive), splitting large counts across tasks."""
    chunk_starts = F.sequence(F.lit(0), num_copies - 1, F.lit(COPIES_PER_CHUNK))
    chunks = rows.withColumn("_done", F.explode(chunk_starts))
    chunk_size = F.least(num_copies - F.col("_done"), F.lit(COPIES_PER_CHUNK)).cast(
        "int"
    )
    repartitioned = repartition_for_fan_out(chunks, *chunks.columns)
    return repartitioned.withColumn(
        "_done", F.explode(F.array_repeat(F.lit(0), chunk_size))
    ).drop("_done")
