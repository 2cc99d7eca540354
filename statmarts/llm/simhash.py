"""Near-duplicate detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within a given Hamming distance if and only if their Hamming balls of half that
radius intersect. Each distinct fingerprint emits every variant in its ball, so shuffling by variant
co-locates all nearby fingerprints. The number of fingerprints per variant is bounded by the ball
size, regardless of how many documents are duplicates.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmarts.llm import arrays
from statmarts.llm.documents import (
    KEY_COLUMNS,
    NULL_ID_SENTINEL,
    join_results,
    key_expressions,
    select_keyed_texts,
    with_arrow_columns,
    working_tables,
)
from statmarts.operators.components import connected_components
from statmarts.operators.joins import skew_join_aggregate, repartition_for_fan_out
from statmarts.runtime.scratch import materialize

_HASH_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Add a SimHash ``fingerprint`` (16 hex digits) and a ``component_id`` to each document.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    ASCII-lowercased word shingles; ties give 0. Fingerprints are connected if they differ in at
    most ``max_distance`` bits, and ``component_id`` is the minimum id in the connected component.

    A text shorter than ``shingle_words`` is a single shingle. A null text or one with no words has
    fingerprint zero and is matched like any other. Duplicate rows get the same result, while rows
    that share only an id are grouped by their own text. A group with only null ids has a null
    ``component_id``.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        *KEY_COLUMNS,
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.nullif(F.col("first.id"), F.lit(NULL_ID_SENTINEL)).alias("component_id"),
    )
    return join_results(docs, groups)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one unchanged row per :func:`group_near_duplicates` group, choosing the minimum id."""
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys = groups.filter(F.struct(*KEY_COLUMNS) == F.col("first")).select(
        *KEY_COLUMNS
    )
    key_columns = [
        expression.alias(name) for name, expression in key_expressions().items()
    ]
    # Spark drops duplicate rows within each task before the shuffle.
    row_number = F.row_number().over(Window.partitionBy(*KEY_COLUMNS).orderBy("id"))
    return (
        docs.select(*key_columns, F.struct("*").alias("row"))
        .withColumn("repeat", row_number)
        .filter(F.col("repeat") == 1)
        .join(canonical_keys, list(KEY_COLUMNS), "left_semi")
        .select("row.*")
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges connecting distinct 64-bit fingerprints within ``max_distance``.

    Every fingerprint that emits a variant is within ``max_distance`` of each fingerprint at most
    ``max_distance // 2`` bits from that variant. Linking to the minimum of those (the hub) gives
    the same connected components as linking all pairs.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_bits in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), num_bits)
    ]
    ball_masks = F.lit(np.array(flip_masks, np.uint64).view(np.int64))
    fingerprint = F.col("fingerprint")
    variants = fingerprints.select(
        fingerprint, F.explode(ball_masks).alias("flip")
    ).select(fingerprint.bitwiseXOR(F.col("flip")).alias("variant"), "flip")
    source_fingerprint = F.col("variant").bitwiseXOR(F.col("flip"))
    hub_candidate = F.when(F.bit_count("flip") <= max_distance // 2, source_fingerprint)
    hub = F.min(hub_candidate).over(Window.partitionBy("variant"))
    return (
        variants.select(source_fingerprint.alias("fingerprint"), hub.alias("hub"))
        .filter(
            F.bit_count(fingerprint.bitwiseXOR(F.col("hub"))).between(1, max_distance)
        )
        .distinct()
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each distinct key with its ``fingerprint`` and its group's minimum key, ``first``."""
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    with working_tables(docs.sparkSession, "simhash") as scratch:
        fingerprints = with_arrow_columns(
            select_keyed_texts(docs), fingerprint_fn, "fingerprint long"
        )
        fingerprints = scratch.save(fingerprints.drop("text").distinct())
        min_key = F.min(F.struct(*KEY_COLUMNS)).alias("first")
        distinct_fingerprints = scratch.save(
            fingerprints.groupBy("fingerprint").agg(min_key)
        )
        edges = find_near_duplicate_edges(
            repartition_for_fan_out(distinct_fingerprints, "fingerprint"), max_distance
        )
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        labelled = distinct_fingerprints.join(
            components, "fingerprint", "left"
        ).withColumn("component", F.coalesce("component", "fingerprint"))
        canonical_keys = labelled.groupBy("component").agg(
            F.min("first").alias("first")
        )
        labelled = skew_join_aggregate(
            labelled.drop("first"), canonical_keys, "component"
        )
        groups = fingerprints.join(labelled, "fingerprint").select(
            *KEY_COLUMNS, "fingerprint", "first"
        )
        return materialize(groups, "simhash-groups")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = arrays.WordSpans(pc.ascii_lower(texts))
    is_first_word = words.remaining == words.counts[words.owners]
    shingle_starts = np.flatnonzero((words.remaining >= shingle_words) | is_first_word)
    shingle_ends = shingle_starts + np.minimum(
        words.remaining[shingle_starts], shingle_words
    )

    word_bytes, offsets = arrays.to_byte_buffer(words.strings)
    joined_words = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes()
    offsets = offsets + np.arange(len(offsets))
    shingle_slices = map(
        slice, offsets[shingle_starts].tolist(), (offsets[shingle_ends] - 1).tolist()
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(joined_words.__getitem__, shingle_slices),
        repeat(_HASH_SEED),
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(shingle_starts)).view(np.uint8).reshape(-1, 8)
    )

    text_indices = words.owners[shingle_starts]
    shingle_counts = np.bincount(text_indices, minlength=len(texts))
    bit_counts = [
        np.bincount(text_indices * 256 + column, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for column in hash_bytes.T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return [np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()]
