"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

All n-grams in the corpus are counted without pruning. The filter is sharded by key and grows with
the corpus. Small filters are broadcast and probed locally. For larger filters, each block of
documents shuffles its distinct keys to the shards for lookup. Both strategies give the same scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.llm import arrays, bloom, packets
from statmarts.llm.documents import (
    KEY_COLUMNS,
    join_results,
    select_keyed_texts,
    store,
    count_text_bytes,
    text_or_empty,
    with_arrow_columns,
)
from statmarts.llm.ngrams import PSEUDOCOUNT, HashedTokens, smoothing_denominator

MAX_BROADCAST_BYTES = 128 << 20

# Each task processes the n-grams of about BLOCK_BYTES / order bytes of text at a time.
BLOCK_BYTES = 8 << 20

_SCORE_SCHEMA = "score double, perplexity double"
_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4"), ("is_token", "?")])
_REQUEST_DTYPE = np.dtype("<u8")
_RESPONSE_DTYPE = np.dtype([("key", "<u8"), ("level", "u1")])


@dataclass(frozen=True)
class NgramModel:
    """A table of Bloom filter ``bits`` per ``shard``, plus the corpus totals used for smoothing."""

    table: DataFrame
    shards: int
    order: int
    size: int
    tokens: int
    types: int


def fit_ngram_model(docs: DataFrame, order: int = 2) -> NgramModel:
    """Count n-grams of up to ``order`` tokens across all rows, including duplicates."""
    block_bytes = BLOCK_BYTES // order
    num_shards = count_text_bytes(docs) // block_bytes + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (texts,) in (batch.columns for batch in batches):
            for chunk in arrays.iter_chunk_slices(texts, block_bytes):
                for context_len, (keys, is_valid) in enumerate(
                    HashedTokens(texts[chunk]).ngrams(order)
                ):
                    keys, counts = np.unique(keys[is_valid], return_counts=True)
                    is_token = np.full(len(keys), context_len == 0)
                    records = np.rec.fromarrays([keys, counts, is_token], _COUNT_DTYPE)
                    yield from packets.pack_records(
                        0, bloom.get_shard_ids(keys, num_shards), records
                    ).to_batches()

    def build_shard_row(shard_key: tuple, count_packets: pa.Table) -> pa.Table:
        _, records = packets.unpack_records(count_packets, _COUNT_DTYPE)
        keys, inverse = arrays.distinct(records["key"])
        counts = np.bincount(inverse, records["count"]).astype(np.int64)
        token_counts = counts[np.unique(inverse[records["is_token"]])]
        shard_row = {"shard": shard_key[0], "bits": bloom.build_shard(keys, counts)}
        totals = {"tokens": token_counts.sum(), "types": len(token_counts)}
        return pa.Table.from_pylist([shard_row | totals])

    counts_by_shard = (
        docs.select(text_or_empty())
        .mapInArrow(count_ngrams, packets.PACKET_SCHEMA)
        .groupBy("receiver")
    )
    shards_df = counts_by_shard.applyInArrow(
        build_shard_row, "shard int, bits binary, tokens long, types long"
    )
    filter_df = store(shards_df.withColumn("size", F.length("bits")), "ngram-filter")
    totals = filter_df.agg(
        *(F.zeroifnull(F.sum(name)) for name in ("size", "tokens", "types"))
    )
    return NgramModel(filter_df, num_shards, order, *totals.first())


def score_texts(docs: DataFrame, model: NgramModel, **smoothing: float) -> DataFrame:
    """Add ``score`` (log10 probability) and per-token ``perplexity`` columns to the documents.

    Null and empty texts are treated as a single end token. Each row is scored independently and
    without truncation. If the model was fitted on no rows, every score is 0. See
    :func:`compute_scores_by_key` for the ``smoothing`` options.
    """
    return join_results(docs, compute_scores_by_key(docs, model, **smoothing))


def compute_scores_by_key(
    docs: DataFrame,
    model: NgramModel,
    max_trust: float = 0.5,
    half_trust_count: float = 20,
) -> DataFrame:
    """Compute the :func:`score_texts` columns for each distinct document key.

    A token's probability starts as its additively smoothed unigram estimate and is interpolated
    with its relative frequency after each longer context. The interpolation weight approaches
    ``max_trust`` as the context count grows, and is half of that at a count of ``half_trust_count``.
    """
    total = smoothing_denominator(model.tokens, model.types)
    score_fn = partial(
        _scores, order=model.order, total=total, trust=(max_trust, half_trust_count)
    )
    if model.size > MAX_BROADCAST_BYTES:
        return store(_score_with_sharded_filter(docs, model, score_fn), "ngram-scores")
    filter_broadcast = docs.sparkSession.sparkContext.broadcast(_collect_filter(model))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return score_fn(
            texts, bloom.LogFrequencyBloomFilter(*filter_broadcast.value).levels
        )

    try:
        scores_df = with_arrow_columns(
            select_keyed_texts(docs), score_batch, _SCORE_SCHEMA
        ).drop("text")
        return store(scores_df.dropDuplicates(list(KEY_COLUMNS)), "ngram-scores")
    finally:
        filter_broadcast.unpersist()


def _scores(
    texts: pa.Array,
    levels_of: Callable,
    order: int,
    total: float,
    trust: tuple[float, float],
) -> list[np.ndarray]:
    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        unique_keys, inverse = arrays.distinct(keys)
        return bloom.dequantize_counts(levels_of(unique_keys))[inverse]

    tokens, (max_trust, half_trust_count) = HashedTokens(texts), trust
    counts = lookup_counts(tokens.hashes)
    probs = np.minimum((counts + PSEUDOCOUNT) / total, 1)
    for keys, is_valid in tokens.ngrams(order)[1:]:
        context_counts = np.roll(counts, 1) * is_valid
        # An n-gram cannot be more frequent than its prefix or suffix. Capping its count at theirs
        # corrects many false positives.
        counts = np.minimum(lookup_counts(keys), np.minimum(counts, context_counts))
        weights = max_trust * context_counts / (context_counts + half_trust_count)
        probs += weights * (counts / np.maximum(context_counts, 1) - probs)
    scores = tokens.sum_by_text(np.log10(probs))
    return [scores, 10 ** (-scores / tokens.counts)]


def _collect_filter(model: NgramModel) -> tuple[np.ndarray, np.ndarray]:
    """Collect all shards to the driver and return their concatenated bits and byte offsets."""
    shard_sizes = dict(model.table.select("shard", "size").collect())
    offsets = arrays.counts_to_offsets(
        [shard_sizes.get(shard, 0) for shard in range(model.shards)]
    )
    bits = np.empty(model.size, np.uint8)
    for shard, shard_bits in model.table.select("shard", "bits").toLocalIterator():
        bits[offsets[shard] : offsets[shard + 1]] = np.frombuffer(shard_bits, np.uint8)
    return bits, offsets


def _score_with_sharded_filter(
    docs: DataFrame, model: NgramModel, score_fn: Callable
) -> DataFrame:
    """Score each distinct document key by shuffling n-gram lookups to the filter's shards."""
    order, num_shards = model.order, model.shards
    num_blocks = packets.choose_num_groups(
        docs.sparkSession, count_text_bytes(docs), BLOCK_BYTES // order
    )
    blocks = (
        select_keyed_texts(docs)
        .withColumn(
            "block", F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(num_blocks)).cast("int")
        )
        .repartition("block")
        .dropDuplicates(["block", *KEY_COLUMNS])
        .groupBy("block")
    )

    def build_requests(block_key: tuple, block_docs: pa.Table) -> pa.Table:
        ngrams = HashedTokens(block_docs["text"].combine_chunks()).ngrams(order)
        keys, _ = arrays.distinct(
            np.concatenate([keys[is_valid] for keys, is_valid in ngrams])
        )
        return packets.pack_records(
            block_key[0].as_py(), bloom.get_shard_ids(keys, num_shards), keys
        )

    def probe_shard(
        shard_key: tuple, shard_table: pa.Table, request_packets: pa.Table
    ) -> pa.Table:
        senders, keys = packets.unpack_records(request_packets, _REQUEST_DTYPE)
        bits = np.frombuffer(b"".join(shard_table["bits"].to_pylist()), np.uint8)
        levels = bloom.LogFrequencyBloomFilter(bits, np.array([0, len(bits)])).levels(
            keys
        )
        responses = np.rec.fromarrays([keys, levels], _RESPONSE_DTYPE)
        return packets.pack_records(
            shard_key[0].as_py(), senders[levels > 0], responses[levels > 0]
        )

    def score_block(block_docs: pa.Table, response_packets: pa.Table) -> pa.Table:
        _, responses = packets.unpack_records(response_packets, _RESPONSE_DTYPE)

        def lookup_levels(keys: np.ndarray) -> np.ndarray:
            indices = pc.index_in(pa.array(keys), pa.array(responses["key"]))
            return pa.array(responses["level"]).take(indices).fill_null(0).to_numpy()

        scores = score_fn(block_docs["text"].combine_chunks(), lookup_levels)
        return pa.table(
            [*block_docs.select(KEY_COLUMNS).columns, *scores],
            [*KEY_COLUMNS, "score", "perplexity"],
        )

    requests_by_shard = blocks.applyInArrow(
        build_requests, packets.PACKET_SCHEMA
    ).groupBy("receiver")
    responses_df = (
        model.table.groupBy("shard")
        .cogroup(requests_by_shard)
        .applyInArrow(probe_shard, packets.PACKET_SCHEMA)
    )
    blocks_with_responses = blocks.cogroup(responses_df.groupBy("receiver"))
    return blocks_with_responses.applyInArrow(
        score_block, f"id long, digest long, {_SCORE_SCHEMA}"
    )
