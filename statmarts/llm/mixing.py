"""Source mixing to target weights by systematic sampling, using only DataFrame operations.

Within each source, documents are sorted by size and assigned consecutive intervals whose lengths
are their expected number of copies. The intervals are shifted by one random offset per source, and
a document is emitted once for each integer in its interval. Its number of copies is therefore the
expected value rounded up or down, and each source's word count differs from its target by at most
the size of its largest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmarts.llm.documents import (
    WORD_PATTERN,
    unique_column_name,
    text_or_empty,
    working_tables,
)
from statmarts.operators.joins import skew_join_aggregate
from statmarts.operators.ranking import add_row_numbers
from statmarts.runtime.scratch import materialize

# Documents with the same source and size are salted into this many cells, each summed separately.
NUM_SALTS = 4096

# Decimal sums are exact, so results do not depend on partitioning.
_DECIMAL_TYPE = "decimal(28, 12)"


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` (all in words) and ``copies`` to the documents.

    ``weights`` has ``source`` and ``weight`` columns. A budget of ``total_share`` times the total
    word count is allocated to sources by weight. Each target is capped at ``max_repeats`` times the
    source's size, and the excess is redistributed to the other sources by weight.

    A null source is treated like any other. Sources without a positive weight get no copies, nor do
    null texts or texts with no words. Duplicate rows are counted and sampled separately. Ties in
    size are broken by a hash of ``seed``, ID and text, so results are deterministic.
    """
    source_col, size_col, salt_col, hash_col = (
        unique_column_name(docs, n) for n in ("source", "size", "salt", "draw")
    )
    salted_df = docs.withColumns(
        {
            source_col: _source_join_key(),
            size_col: F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long"),
            hash_col: F.xxhash64(F.lit(seed), "doc_id", "text"),
        }
    ).withColumn(salt_col, F.pmod(hash_col, F.lit(NUM_SALTS)))
    cell_keys = [source_col, size_col, salt_col]
    with working_tables(docs.sparkSession, "mixing") as scratch:
        cells_df = scratch.save(
            salted_df.groupBy(*cell_keys).count().toDF("source", "size", "salt", "rows")
        )
        sources_df = scratch.save(_join_source_weights(cells_df, weights))
        offsets_df = _compute_cell_offsets(
            cells_df, _allocate_targets(sources_df, total_share, max_repeats), seed
        )
        offsets_df = materialize(offsets_df, "mix-cells")

    stats_col = unique_column_name(docs, "cell")
    expected_copies = F.col(stats_col)["expected"]
    start = F.col(stats_col)["start"] + _exclusive_prefix_sum(
        expected_copies, cell_keys, hash_col
    )
    result_cols = {
        "size": F.col(size_col),
        "source_size": F.col(stats_col)["source_size"],
        "target": F.col(stats_col)["target"],
        "copies": (F.floor(start + expected_copies) - F.floor(start)).cast("long"),
    }
    joined_df = salted_df.join(
        offsets_df.toDF(*cell_keys, stats_col), cell_keys, "left"
    )
    return joined_df.withColumns(result_cols).drop(*cell_keys, hash_col, stats_col)


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each input row, unchanged, once per copy assigned by :func:`plan_mix`."""
    nested_df = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return plan_mix(nested_df, weights, **options).select("row", copies).select("row.*")


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, with null last."""
    sources_df = docs.select(
        "source", F.col("source").isNull().alias("missing")
    ).distinct()
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    weight = F.array(*map(F.lit, cycle))[cycle_index].alias("weight")
    return add_row_numbers(sources_df, ["missing", "source"]).select("source", weight)


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _join_source_weights(cells_df: DataFrame, weights: DataFrame) -> DataFrame:
    sizes_df = cells_df.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size")
    )
    weights = weights.groupBy(_source_join_key().alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    return sizes_df.join(weights, "source", "left").withColumn("weight", weight)


def _allocate_targets(
    sources_df: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Allocate each source's ``target`` word count by water-filling.

    Increase the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    cap = F.col("source_size") * max_repeats
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        remaining_words = F.sum("source_size") * total_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_words_per_weight,) = sources_df.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", F.least(weight * words_per_weight, cap)
            )
        words_per_weight = next_words_per_weight


def _compute_cell_offsets(
    cells_df: DataFrame, sources_df: DataFrame, seed: int
) -> DataFrame:
    """Compute the start offset of each (source, size, salt) cell within its source.

    The prefix sum runs first over each source's distinct sizes and then over the salts of each
    size, so no window partition has to hold all of a source's documents.
    """
    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0)
    random_offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**32)) / 2**32
    interval_length = (F.col("expected") * F.col("rows")).cast(_DECIMAL_TYPE)
    size_offsets_df = (
        cells_df.groupBy("source", "size")
        .agg(F.sum("rows").alias("rows"))
        .join(sources_df, "source")
        .withColumn("expected", sampling_rate.cast("decimal(17, 12)"))
        .withColumn(
            "start",
            random_offset.cast(_DECIMAL_TYPE)
            + _exclusive_prefix_sum(interval_length, ["source"], "size"),
        )
        .drop("rows")
    )
    start = F.col("start") + _exclusive_prefix_sum(
        interval_length, ["source", "size"], "salt"
    )
    cell_stats = F.struct("source_size", "target", "expected", start.alias("start"))
    joined_df = skew_join_aggregate(cells_df, size_offsets_df, ["source", "size"])
    return joined_df.select("source", "size", "salt", cell_stats.alias("facts"))


def _exclusive_prefix_sum(
    value: Column, partition_cols: list[str], order: str
) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0)).cast(_DECIMAL_TYPE)
