"""Utilities for grouping, reading and removing byte spans of documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmarts.llm import arrays
from statmarts.llm.documents import (
    KEY_COLUMNS,
    join_results,
    select_keyed_texts,
    text_or_empty,
    with_arrow_columns,
)
from statmarts.operators.joins import skew_join_aggregate, prefilter_by_key

SPAN_COLUMNS = (*KEY_COLUMNS, "start", "end")

_RESULT_SCHEMA = (
    "removed array<struct<start: long, end: long>>, n_removed long, "
    "kept_bytes binary, kept_text string"
)


def group_spans_by_text(
    words: arrays.WordSpans,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    extra_fields: dict,
) -> pa.Array:
    """Return the list of spans for each text in a batch, including their ``extra_fields``."""
    base_offsets = words.text_offsets[text_indices]
    spans = pa.record_batch(
        {"start": starts - base_offsets, "end": ends - base_offsets, **extra_fields}
    )
    offsets = np.searchsorted(text_indices, np.arange(len(words.text_offsets)))
    return pa.ListArray.from_arrays(offsets, spans.to_struct_array())


def read_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the rows of a materialized span table, adding the bytes each covers as ``text``."""
    span_struct = F.struct(*spans.drop(*KEY_COLUMNS).columns)
    spans_by_key = spans.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(span_struct).alias("wanted")
    )
    texts = prefilter_by_key(select_keyed_texts(docs), spans, "id").withColumn(
        "text", F.col("text").cast("binary")
    )

    def add_span_text(span: Column) -> Column:
        start, end = span["start"], span["end"]
        return span.withField("text", F.substring("text", start + 1, end - start))

    exploded_spans = F.inline(F.transform("wanted", add_span_text))
    return skew_join_aggregate(texts, spans_by_key, list(KEY_COLUMNS)).select(
        *KEY_COLUMNS, exploded_spans
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans``, each given by a document key and ``start`` and ``end`` UTF-8 byte offsets.

    Adds ``removed`` (sorted spans, merged where they overlap or touch), ``n_removed`` (in bytes),
    ``kept_bytes`` and ``kept_text``. Partially removed characters are dropped from ``kept_text``.
    """
    spans_by_key = spans.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias("removed")
    )
    sorted_spans = F.sort_array(F.coalesce("removed", F.array()))
    content = text_or_empty().cast("binary")
    # Only serialize texts to the Python worker if they have spans to remove.
    inputs = [F.when(F.col("removed").isNotNull(), content), sorted_spans]
    result = with_arrow_columns(
        join_results(docs, spans_by_key.hint("rebalance")),
        _remove_spans_from_batch,
        _RESULT_SCHEMA,
        inputs,
    )
    return result.withColumns(
        {
            "kept_bytes": F.coalesce("kept_bytes", content),
            "kept_text": F.coalesce("kept_text", text_or_empty()),
        }
    )


def _remove_spans_from_batch(contents: pa.Array, spans: pa.Array) -> list[list]:
    split_indices = np.cumsum(np.diff(arrays.get_offsets(spans)))[:-1]
    starts, ends = (
        np.split(field.to_numpy(), split_indices) for field in spans.flatten().flatten()
    )
    return [
        list(column)
        for column in zip(
            *map(_remove_spans_from_text, contents.to_pylist(), starts, ends)
        )
    ]


def _remove_spans_from_text(
    content: bytes | None, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    if content is None:
        return [], 0, None, None
    ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
    kept_segments = [
        content[start:end] for start, end in zip([0, *ends], [*starts, len(content)])
    ]
    text = "".join(segment.decode(errors="ignore") for segment in kept_segments)
    return (
        list(zip(starts, ends)),
        sum(ends) - sum(starts),
        b"".join(kept_segments),
        text,
    )
