"""Language identification using a bidirectional RNN that labels each byte."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmarts.errors import InputError
from statmarts.llm import arrays
from statmarts.llm.documents import broadcast_model, text_or_empty, with_arrow_columns
from statmarts.llm.recurrent import PADDING_ID, ByteTagger

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Input window size in bytes, used for both training and inference.
WINDOW_BYTES = 64

_TRAINING_BATCH_SIZE = 96
_INFERENCE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageTagger:
    languages: list[str]
    network: ByteTagger


def fit_language_tagger(
    docs: DataFrame,
    max_examples: int = 8000,
    excerpt_bytes: int = 1024,
    steps: int = 300,
    units: int = 16,
    seed: int = 0,
) -> LanguageTagger:
    """Train a tagger on documents with a non-null ``lang`` and at least one letter in ``text``.

    Training samples up to ``max_examples`` documents, roughly balanced across languages, and takes
    ``excerpt_bytes`` from a random offset in each. The result is deterministic regardless of
    partitioning. If no rows qualify, the model has no languages.
    """
    labeled_df = docs.filter(F.col("lang").isNotNull() & _has_letter())
    lang_counts = (
        labeled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    languages = lang_counts["lang"].to_pylist()
    if len(languages) > MAX_LANGUAGES:
        raise InputError(f"lang has more than {MAX_LANGUAGES} values")
    network = ByteTagger(len(languages), units, seed)
    if len(languages) > 1:
        sample = _sample_excerpts(
            labeled_df, lang_counts, max_examples, excerpt_bytes, seed
        )
        labels = np.array(
            [languages.index(lang) for lang in sample["lang"].to_pylist()]
        )
        network.train(
            _iter_training_batches(sample["excerpt"].combine_chunks(), labels, seed),
            steps,
        )
    return LanguageTagger(languages, network)


def identify_language(docs: DataFrame, model: LanguageTagger) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score``, and per-language ``lang_scores``.

    A score is the language's probability averaged over all bytes of the text. For multilingual
    text, it approximates the fraction written in that language. Ties resolve to the first language
    in code point order. The prediction is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Each row is scored independently from its text alone.
    """
    model_broadcast = broadcast_model(docs, model)

    def predict(texts: pa.Array) -> list:
        languages = model_broadcast.value.languages
        lengths = np.diff(arrays.get_offsets(texts))
        if not languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [[]] * len(texts),
            ]
        scores = (
            _sum_probabilities(texts, model_broadcast.value.network)
            / np.maximum(lengths, 1)[:, None]
        )
        scores = scores.clip(0, 1)
        best_indices = np.where(lengths > 0, scores.argmax(axis=1), len(languages))
        lang_scores = [list(zip(languages, row)) for row in scores.tolist()]
        return [
            pa.array([*languages, UNDETERMINED]).take(best_indices),
            scores.max(axis=1),
            lang_scores,
        ]

    output_ddl = "lang_pred string, score double, lang_scores map<string, double>"
    input_text = F.when(_has_letter(), text_or_empty()).otherwise("")
    return with_arrow_columns(docs, predict, output_ddl, [input_text])


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_excerpts(
    labeled_df: DataFrame,
    lang_counts: pa.Table,
    max_examples: int,
    excerpt_bytes: int,
    seed: int,
) -> pa.Table:
    """Collect a stratified sample of up to ``max_examples`` excerpts.

    The ``turn`` column is a document's pseudorandom rank within its language.
    """
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    sample_rank = F.pmod(row_hash, F.col("count"))
    text_bytes = F.col("text").cast("binary")
    num_offsets = F.greatest(F.length(text_bytes) - excerpt_bytes + 1, F.lit(1))
    excerpt = F.substring(
        text_bytes,
        F.pmod(F.xxhash64(row_hash), num_offsets).cast("int") + 1,
        excerpt_bytes,
    )
    return (
        labeled_df.select("doc_id", "text", "lang")
        .join(F.broadcast(labeled_df.sparkSession.createDataFrame(lang_counts)), "lang")
        .select(sample_rank.alias("turn"), "lang", excerpt.alias("excerpt"))
        .filter(F.col("turn") < max_examples / len(lang_counts))
        .orderBy("turn", "lang", "excerpt")
        .limit(max_examples)
        .toArrow()
    )


def _iter_training_batches(
    excerpts: pa.Array, labels: np.ndarray, seed: int
) -> Iterator[tuple]:
    """Yield batches of random windows and their labels indefinitely, sampling languages uniformly."""
    rng = np.random.default_rng(seed)
    data, offsets = arrays.to_byte_buffer(excerpts)
    sample_weights = 1 / np.bincount(labels)[labels]
    while True:
        indices = rng.choice(
            len(labels), _TRAINING_BATCH_SIZE, p=sample_weights / sample_weights.sum()
        )
        starts = offsets[indices]
        ends = offsets[indices + 1]
        starts = rng.integers(starts, np.maximum(ends - WINDOW_BYTES // 4, starts + 1))
        yield _extract_windows(data, starts, ends), labels[indices]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < text_ends, data.take(positions, mode="clip"), np.intp(PADDING_ID)
    )


def _sum_probabilities(texts: pa.Array, network: ByteTagger) -> np.ndarray:
    data, offsets = arrays.to_byte_buffer(texts)
    all_text_indices, window_indices = arrays.expand_group_indices(
        -(-np.diff(offsets) // WINDOW_BYTES)
    )
    sums = np.zeros((len(texts), network.outputs.shape[1]))
    for batch_start in range(0, len(window_indices), _INFERENCE_BATCH_SIZE):
        text_indices = all_text_indices[
            batch_start : batch_start + _INFERENCE_BATCH_SIZE
        ]
        starts = (
            offsets[text_indices]
            + window_indices[batch_start : batch_start + _INFERENCE_BATCH_SIZE]
            * WINDOW_BYTES
        )
        windows = _extract_windows(data, starts, offsets[text_indices + 1])
        probs = network.probabilities(windows)
        probs *= (windows != PADDING_ID).astype(probs.dtype)[:, None]
        np.add.at(sums, text_indices, probs.sum(axis=0).T)
    return sums
