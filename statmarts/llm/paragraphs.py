"""Remove paragraphs that are near-duplicates of one in an earlier document, using MinHash LSH.

A paragraph is a single line. Its words (ASCII-lowercased) and their shingles are compared as 64-bit
hashes. Paragraph similarity misses a passage pasted into the middle of a longer line, so texts are
also matched on the minimum hashes of their passages (see :mod:`~statmarts.llm.passages`).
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
from statmarts.llm.passages import repeated_passages
from statmarts.llm.similarity import Banding, find_similar_components
from statmarts.llm.spans import (
    SPAN_COLUMNS,
    remove_spans,
    read_spans,
    group_spans_by_text,
)
from statmarts.operators.joins import skew_join_aggregate
from statmarts.runtime.scratch import materialize


def remove_similar_paragraphs(
    docs: DataFrame, passage_words: int = 50, **options
) -> DataFrame:
    """Remove paragraphs and passages that already appear in a document with a smaller id.

    A paragraph and its line feed are removed if its class (see :func:`paragraph_classes`, which
    receives ``options``) first appears in such a document. Any run of ``passage_words`` or more
    words found in such a document is also removed, regardless of line breaks. Shorter runs are kept.

    Adds the columns of :func:`~statmarts.llm.spans.remove_spans`. Null text is treated as empty.
    Duplicates within a document, or among rows that share an id, are kept. Null ids sort last.
    """
    duplicates = paragraph_classes(docs, **options).filter(
        F.col("id") > F.col("first_id")
    )
    return remove_spans(
        docs,
        duplicates.select(*SPAN_COLUMNS).union(repeated_passages(docs, passage_words)),
    )


def paragraph_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    min_words: int = 20,
    recall: float = 0.999,
) -> DataFrame:
    """Return each paragraph's key, ``start`` and ``end`` byte offsets, ``class`` and ``first_id``.

    Paragraphs of at least ``min_words`` words share an edge if the Jaccard similarity of their
    shingles is at least ``threshold``. A class is a connected component, and ``first_id`` is its
    smallest document id. Every candidate pair is verified. A pair at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. Exact duplicates are
    always found because they map to the same node.
    """
    banding = Banding.tuned(threshold, recall)
    extract = partial(
        _extract_paragraphs,
        shingle_words=shingle_words,
        min_words=min_words,
        banding=banding,
    )
    schema = (
        "found array<struct<start: long, end: long, node: long, bands: array<long>>>"
    )
    texts = select_keyed_texts(docs)
    with working_tables(docs.sparkSession, "paragraphs") as scratch:
        spans = scratch.save(
            with_arrow_columns(texts, extract, schema).select(
                *KEY_COLUMNS, F.inline("found")
            )
        )
        first_span = F.min(F.struct(*SPAN_COLUMNS, "bands")).alias("first")
        nodes = spans.groupBy("node").agg(F.count("*").alias("copies"), first_span)
        nodes = scratch.save(nodes.select("node", "copies", "first.*"))

        def load_shingles(candidates: DataFrame) -> DataFrame:
            candidate_spans = nodes.join(candidates, "node", "left_semi").select(
                "node", *SPAN_COLUMNS
            )
            lines = read_spans(docs, scratch.save(candidate_spans))
            build_shingles = partial(_build_shingle_lists, shingle_words=shingle_words)
            shingled = with_arrow_columns(lines, build_shingles, "elements array<long>")
            elements = F.array_distinct("elements").alias("elements")
            return shingled.select("node", elements).dropDuplicates(["node"])

        components = find_similar_components(nodes, load_shingles, threshold, scratch)
        clustered = spans.join(components, "node", "left").select(
            *SPAN_COLUMNS, F.coalesce("component", "node").alias("class")
        )
        first_ids = clustered.groupBy("class").agg(F.min("id").alias("first_id"))
        return materialize(
            skew_join_aggregate(clustered, first_ids, "class"), "paragraph-classes"
        )


def _extract_paragraphs(
    texts: pa.Array, shingle_words: int, min_words: int, banding: Banding
) -> list[pa.Array]:
    words = arrays.WordSpans(pc.ascii_lower(texts))
    starts, ends = words.lines()
    first_words, end_words = np.searchsorted(words.starts, (starts, ends))
    is_eligible = end_words - first_words >= max(min_words, shingle_words)
    first_words, counts = (
        first_words[is_eligible],
        (end_words - first_words)[is_eligible] - shingle_words + 1,
    )
    shingles, offsets = _hash_shingles(words, first_words, counts, shingle_words)
    band_keys = banding.keys(shingles, offsets[:-1]).ravel()
    text_indices = words.owners[first_words]
    ends = np.minimum(ends[is_eligible] + 1, words.text_offsets[text_indices + 1])
    span_fields = {
        "node": np.add.reduceat(shingles, offsets[:-1]).view(np.int64),
        "bands": pa.ListArray.from_arrays(
            np.arange(len(offsets)) * banding.bands, band_keys
        ),
    }
    return [
        group_spans_by_text(words, text_indices, starts[is_eligible], ends, span_fields)
    ]


def _build_shingle_lists(paragraphs: pa.Array, shingle_words: int) -> list[pa.Array]:
    words = arrays.WordSpans(pc.ascii_lower(paragraphs))
    counts = words.counts - shingle_words + 1
    shingles, offsets = _hash_shingles(words, words.offsets[:-1], counts, shingle_words)
    return [pa.ListArray.from_arrays(offsets, shingles.view(np.int64))]


def _hash_shingles(
    words: arrays.WordSpans,
    first_words: np.ndarray,
    counts: np.ndarray,
    shingle_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Hash ``counts[i]`` shingles from ``first_words[i]``; return the hashes and group offsets."""
    group_indices, positions = arrays.expand_group_indices(counts)
    hashes = arrays.rolling_hashes(words.hashes, shingle_words)[
        first_words[group_indices] + positions
    ]
    return arrays.scramble(hashes), arrays.counts_to_offsets(counts)
