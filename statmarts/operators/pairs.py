"""Exact similarity joins that compare only rows sharing a signature required for any match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmarts.operators.joins import repartition_by_size

# Approximate maximum number of left rows per salt value for a single join key.
ROWS_PER_SLICE = 1_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    size: str,
    salt_by: str,
    row_count: int = 0,
) -> DataFrame:
    """Run a many-to-many join, salting hot keys to distribute them across tasks.

    Both sides must have a ``size`` column with the key's left row count. Left rows are salted by
    hashing ``salt_by``, and right rows are replicated for each salt value. Small keys have a single
    salt value. The partition count scales with ``row_count``, the approximate size of one side.
    """
    num_salts = F.ceil(F.col(size) / ROWS_PER_SLICE)
    join_keys = [*on, size, "_slice"]
    salted_left = left.withColumn("_slice", F.pmod(F.xxhash64(salt_by), num_salts))
    replicated_right = right.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    partitioned_left = repartition_by_size(salted_left, row_count, *join_keys)
    return partitioned_left.join(replicated_right.hint("merge"), join_keys).drop(
        "_slice"
    )


def find_one_edit_pairs(
    words: DataFrame, block: Sequence[str], word_col: str
) -> DataFrame:
    """Find pairs of distinct words at Levenshtein distance 1 that share the blocking key ``block``.

    Returns the blocking columns with ``<word_col>_a`` < ``<word_col>_b``. Two such words become
    equal when at most one character is deleted from each, so only words that share a deletion
    variant are compared, regardless of block size. Variants are hashed so that a long word is not
    shuffled once for each of its characters.
    """

    def hash_deletion_variant(position: Column) -> Column:
        return F.xxhash64(*block, F.overlay(word_col, F.lit(""), position, F.lit(1)))

    variants = F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.length(word_col) + 1), hash_deletion_variant)
    )
    hashed = words.select(*block, word_col, F.xxhash64(*block, word_col).alias("hash"))
    signatures = hashed.select("hash", F.explode(variants).alias("variant"))
    candidates = (
        signatures.withColumnRenamed("hash", "hash_a")
        # Spark's size estimate ignores the explode, so force a sort-merge join to avoid a broadcast.
        .join(signatures.withColumnRenamed("hash", "hash_b").hint("merge"), "variant")
        .select("hash_a", "hash_b")
        .distinct()
    )
    col_a, col_b = f"{word_col}_a", f"{word_col}_b"
    return (
        candidates.join(
            hashed.withColumnsRenamed({word_col: col_a, "hash": "hash_a"}), "hash_a"
        )
        .join(
            hashed.withColumnsRenamed({word_col: col_b, "hash": "hash_b"}),
            ["hash_b", *block],
        )
        .filter(
            (F.col(col_a) < F.col(col_b))
            & (F.levenshtein(col_a, col_b, threshold=1) == 1)
        )
        .select(*block, col_a, col_b)
    )
