"""Quality filters based on the fraction of a document covered by duplicate n-grams and lines.

Thresholds are taken from Rae et al., "Scaling Language Models: Methods, Analysis & Insights from
Training Gopher", 2021, table A1.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.llm import arrays
from statmarts.llm.documents import unique_column_name, with_arrow_columns

# Maximum fraction of word characters that duplicate n-grams may cover, keyed by n-gram length.
MAX_NGRAM_COVERAGE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_LINE_COVERAGE = 0.20

_SYMBOL_BYTE_MASK = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SHORT_NGRAM_LENGTH = 3


def evaluate_repetition(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_ngram_coverage: Mapping[int, float] = MAX_NGRAM_COVERAGE,
    max_line_coverage: float = MAX_LINE_COVERAGE,
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to each document.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of ``#*$%&|<>``).
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line. ``line_coverage`` is
      the fraction of word characters in those lines.
    - ``n_repeat_words``: words in trigrams that occur more than once in the text.
    - ``coverage_<n>``: the fraction of word characters in n-grams that duplicate an earlier one.
    - ``base_failed``: too few words, or too many words in repeated trigrams.
    - ``kept``: not ``base_failed``, and every coverage is at or below its threshold.

    A null or empty text has zero for every metric and fails the minimum word count. Each row is
    evaluated independently on its full text, so ids, duplicate rows and other columns have no effect.
    """
    lengths = sorted(max_ngram_coverage)
    metrics_schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "line_coverage double" + "".join(f", coverage_{n} double" for n in lengths)
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    passes_filters = ~base_failed & (F.col("line_coverage") <= max_line_coverage)
    for n, threshold in max_ngram_coverage.items():
        passes_filters &= F.col(f"coverage_{n}") <= threshold
    with_metrics = with_arrow_columns(
        docs, partial(_compute_repetition_metrics, lengths=lengths), metrics_schema
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": passes_filters}
    )


def drop_repetitive_documents(docs: DataFrame, **thresholds) -> DataFrame:
    """Return the input rows, unchanged, that pass :func:`evaluate_repetition` at ``thresholds``."""
    row_column = unique_column_name(docs, "row")
    evaluated = evaluate_repetition(
        docs.select(F.struct("*").alias(row_column), "text"), **thresholds
    )
    return evaluated.filter("kept").select(f"{row_column}.*")


def _compute_repetition_metrics(
    texts: pa.Array, lengths: list[int]
) -> list[np.ndarray]:
    words = arrays.WordSpans(texts)
    word_lengths = pc.utf8_length(words.strings.view(pa.string())).to_numpy()
    word_chars = arrays.segment_sum(word_lengths, words.offsets)

    def compute_coverage(is_covered: np.ndarray) -> np.ndarray:
        return arrays.segment_sum(
            word_lengths * is_covered, words.offsets
        ) / np.maximum(word_chars, 1)

    def mark_ngram_words(n: int, include_first: bool) -> np.ndarray:
        starts, is_duplicate = repeated_ngrams[n]
        is_covered = np.zeros(len(words), bool)
        for offset in range(n):
            is_covered[starts[is_duplicate | include_first] + offset] = True
        return is_covered

    symbol_positions = np.flatnonzero(_SYMBOL_BYTE_MASK[words.data])
    duplicate_line_counts, in_duplicate_line = _find_repeated_lines(texts, words)
    repeated_ngrams = dict(
        _iter_repeated_ngrams(words, {_SHORT_NGRAM_LENGTH, *lengths})
    )
    return [
        words.counts,
        word_chars,
        np.diff(np.searchsorted(symbol_positions, words.text_offsets)),
        duplicate_line_counts,
        arrays.segment_sum(
            mark_ngram_words(_SHORT_NGRAM_LENGTH, include_first=True), words.offsets
        ),
        compute_coverage(in_duplicate_line),
        *(compute_coverage(mark_ngram_words(n, include_first=False)) for n in lengths),
    ]


def _find_repeated_lines(
    texts: pa.Array, words: arrays.WordSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of duplicate lines per text and a mask of the words in those lines."""
    lines = pc.split_pattern(texts, "\n")
    text_indices = pc.list_parent_indices(lines).to_numpy()
    _, line_codes = arrays.distinct(
        arrays.hash_strings(lines.flatten()) + arrays.scramble(text_indices)
    )
    start_words, end_words = np.searchsorted(words.starts, words.lines())
    is_duplicate = arrays.mark_duplicates(line_codes) & (end_words > start_words)
    counts = np.bincount(text_indices[is_duplicate], minlength=len(texts))
    return counts, np.repeat(is_duplicate, end_words - start_words)


def _iter_repeated_ngrams(
    words: arrays.WordSpans, lengths: set[int]
) -> Iterator[tuple[int, tuple]]:
    """For each length, yield the starts of n-grams repeated within a text and a duplicate mask.

    The mask marks every occurrence after the first. Hashes are extended one word at a time. An
    n-gram can repeat only if its prefix does, so each length checks only the previous one's repeats.
    """
    starts = np.arange(len(words))
    hashes = arrays.scramble(words.owners)
    for n in range(1, max(lengths) + 1):
        in_bounds = words.remaining[starts] >= n
        starts = starts[in_bounds]
        hashes = (
            hashes[in_bounds] * arrays.HASH_MULTIPLIER + words.hashes[starts + n - 1]
        )
        if n in lengths:
            _, ngram_codes = arrays.distinct(hashes)
            is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
            starts = starts[is_repeated]
            hashes = hashes[is_repeated]
            yield n, (starts, arrays.mark_duplicates(ngram_codes)[is_repeated])
