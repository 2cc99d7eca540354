"""Find passages that also appear in an earlier document, regardless of line breaks.

A *window* is a fixed number of consecutive words, and its *anchor* (minimizer) is the minimum hash
of its shorter word n-grams. Equal windows have equal anchors. Adjacent windows usually share an
anchor and are merged into one *anchored span*. Spans with the same anchor are compared by content
hash. Individual windows are compared only where spans differ, such as at the two ends of a pasted
passage.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.llm import arrays
from statmarts.llm.documents import (
    KEY_COLUMNS,
    select_keyed_texts,
    with_arrow_columns,
    working_tables,
)
from statmarts.llm.spans import SPAN_COLUMNS, read_spans, group_spans_by_text
from statmarts.operators.joins import skew_join_aggregate, union_by_name
from statmarts.runtime.scratch import Scratch, materialize

_ANCHORED_SPANS_SCHEMA = (
    "found array<struct<start: long, end: long, anchor: long, content: long>>"
)


def repeated_passages(docs: DataFrame, passage_words: int) -> DataFrame:
    """Return overlapping spans covering exactly the windows seen in a document with a smaller id."""
    with working_tables(docs.sparkSession, "passages") as scratch:
        texts = select_keyed_texts(docs).withColumn("start", F.lit(0))
        spans = scratch.save(
            _extract_anchored_spans(texts, passage_words, passage_words // 3 + 1)
        )
        candidates = scratch.save(
            _filter_shared_anchor_spans(spans, scratch).drop("first_id")
        )
        first_ids = candidates.groupBy("content").agg(F.min("id").alias("first_id"))
        with_first_id = scratch.save(
            skew_join_aggregate(candidates, first_ids, "content")
        )
        is_duplicate = F.col("id") > F.col("first_id")

        originals = with_first_id.filter(~is_duplicate).drop("first_id")
        differing = read_spans(
            docs,
            scratch.save(
                _filter_shared_anchor_spans(originals, scratch).select(*SPAN_COLUMNS)
            ),
        )
        windows = scratch.save(
            _extract_anchored_spans(differing, passage_words, passage_words).drop(
                "content"
            )
        )
        duplicates = union_by_name(
            with_first_id, _filter_shared_anchor_spans(windows, scratch)
        ).filter(is_duplicate)
        return materialize(duplicates.select(*SPAN_COLUMNS), "repeated-passages")


def _filter_shared_anchor_spans(spans: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep spans whose anchor occurs in multiple documents, adding the smallest id as ``first_id``."""
    first_id = F.min("id").alias("first_id")
    last_id = F.max("id").alias("last_id")
    shared_anchors = (
        spans.groupBy("anchor").agg(first_id, last_id).filter("first_id < last_id")
    )
    return spans.join(scratch.save(shared_anchors.drop("last_id")), "anchor")


def _extract_anchored_spans(
    texts: DataFrame, passage_words: int, anchor_words: int
) -> DataFrame:
    """Extract anchored spans from texts that begin at byte offset ``start`` of their documents."""
    find_spans = partial(
        _find_anchored_spans, passage_words=passage_words, anchor_words=anchor_words
    )
    with_spans = with_arrow_columns(
        texts.withColumnRenamed("start", "base"), find_spans, _ANCHORED_SPANS_SCHEMA
    )
    doc_offsets = {name: F.col("base") + F.col(name) for name in ("start", "end")}
    return (
        with_spans.select(*KEY_COLUMNS, "base", F.inline("found"))
        .withColumns(doc_offsets)
        .drop("base")
    )


def _find_anchored_spans(
    texts: pa.Array, passage_words: int, anchor_words: int
) -> list[pa.Array]:
    words = arrays.WordSpans(pc.ascii_lower(texts))
    window_starts = np.flatnonzero(words.remaining >= passage_words)
    ngram_hashes = arrays.rolling_hashes(words.hashes, anchor_words)
    anchors = arrays.rolling_min(ngram_hashes, passage_words - anchor_words + 1)[
        window_starts
    ]
    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (
        np.diff(words.owners[window_starts]) > 0
    )
    first_windows = np.flatnonzero(is_boundary[:-1])
    window_hashes = arrays.scramble(
        arrays.rolling_hashes(words.hashes, passage_words)[window_starts]
    )
    span_fields = {
        "anchor": anchors[first_windows].view(np.int64),
        "content": np.add.reduceat(window_hashes, first_windows).view(np.int64),
    }
    first_words = window_starts[first_windows]
    last_words = window_starts[is_boundary[1:]] + passage_words - 1
    starts = words.starts[first_words]
    ends = words.ends[last_words]
    return [
        group_spans_by_text(words, words.owners[first_words], starts, ends, span_fields)
    ]
