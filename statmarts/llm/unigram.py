"""Baseline unigram language model: exact token counts and document scoring."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.llm import arrays
from statmarts.llm.documents import (
    KEY_COLUMNS,
    join_results,
    select_keyed_texts,
    limit_arrow_batch_size,
    store,
    text_or_empty,
    with_arrow_columns,
    working_tables,
)
from statmarts.llm.ngrams import PSEUDOCOUNT, HashedTokens, smoothing_denominator
from statmarts.runtime.scratch import materialize

# Tokens with at least this relative frequency are broadcast, which caps them at two million.
COMMON_SHARE = 5e-7


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each hashed ``token`` across all rows, including duplicate rows."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (texts,) in (batch.columns for batch in batches):
            for rows in arrays.iter_chunk_slices(texts, 4 * arrays.CHUNK_BYTES):
                token_counts = np.unique(
                    HashedTokens(texts[rows]).hashes.view(np.int64), return_counts=True
                )
                yield pa.record_batch(list(token_counts), names=["token", "count"])

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_batches, "token long, count long"
    )
    return store(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )


def score_unigrams(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` to each document.

    The score is the text's log10 probability under ``counts`` with additive smoothing. A null or
    empty text is a single end token. If ``counts`` is empty, every token is out of vocabulary and
    has probability 1.
    """
    return join_results(docs, scores_by_key(docs, counts))


def scores_by_key(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the :func:`score_unigrams` columns for each distinct key.

    Common tokens use a broadcast lookup to avoid join skew. Only the remaining tokens are shuffled.
    """
    total_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    common_tokens = (
        counts.filter(F.col("count") >= total_tokens * COMMON_SHARE)
        .toArrow()
        .sort_by("token")
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in common_tokens.columns]
    )

    def score_common_tokens(texts: pa.Array) -> list:
        tokens, (common_hashes, common_counts) = (
            HashedTokens(texts),
            broadcast_counts.value,
        )
        hashes = tokens.hashes.view(np.int64)
        unique_hashes, token_codes = arrays.distinct(hashes)
        positions = np.searchsorted(common_hashes, unique_hashes)
        matched_indices = np.flatnonzero(positions < len(common_hashes))
        matched_indices = matched_indices[
            common_hashes[positions[matched_indices]] == unique_hashes[matched_indices]
        ]
        gains = np.zeros(len(unique_hashes))
        gains[matched_indices] = np.log10(
            1 + common_counts[positions[matched_indices]] / PSEUDOCOUNT
        )
        is_rare = gains[token_codes] == 0
        rare_offsets = arrays.counts_to_offsets(is_rare)[tokens.offsets]
        rare_tokens = pa.ListArray.from_arrays(rare_offsets, hashes[is_rare])
        return [tokens.counts, tokens.sum_by_text(gains[token_codes]), rare_tokens]

    output_schema = "n_tokens long, gain double, rare array<long>"
    with working_tables(
        docs.sparkSession, "unigram"
    ) as scratch, limit_arrow_batch_size(docs.sparkSession):
        common_scores = with_arrow_columns(
            select_keyed_texts(docs), score_common_tokens, output_schema
        )
        common_scores = scratch.save(
            common_scores.drop("text").dropDuplicates(list(KEY_COLUMNS))
        )
        rare_gain = F.sum(F.log10(1 + F.col("count") / PSEUDOCOUNT))
        rare_scores = (
            common_scores.select(*KEY_COLUMNS, F.explode("rare").alias("token"))
            # Spark's size estimate ignores the explode, so force a sort-merge join over a broadcast.
            .join(counts.hint("merge"), "token")
            .groupBy(*KEY_COLUMNS)
            .agg(F.count("*").alias("rare_known"), rare_gain.alias("rare_gain"))
        )
        n_known = F.col("n_tokens") - F.size("rare") + F.zeroifnull("rare_known")
        unknown_score = np.log10(
            PSEUDOCOUNT / smoothing_denominator(total_tokens, vocab_size)
        ).item()
        score = (
            F.col("n_tokens") * unknown_score
            + F.col("gain")
            + F.zeroifnull("rare_gain")
        )
        scores = common_scores.join(rare_scores, list(KEY_COLUMNS), "left").select(
            *KEY_COLUMNS,
            "n_tokens",
            n_known.alias("n_known"),
            F.lit(total_tokens).cast("long").alias("train_tokens"),
            score.alias("base_score"),
        )
        return materialize(scores, "unigram-scores")
