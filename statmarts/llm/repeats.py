"""Exact substring deduplication across documents, using run-length indexes.

A whole corpus cannot be indexed on one machine, and querying every shard with the full corpus would
be quadratic. Each sliding window of text is therefore routed only to the index that can resolve it:

1. A window's *anchor* is its minimizer: the minimum hash of its shorter substrings. Equal windows
   have equal anchors, and adjacent windows usually share one. The anchor's *source* is the first
   document containing it. Windows whose anchor is unique to one document cannot be duplicates.
2. The remaining windows are merged into passages and shuffled by source. Each shard builds a
   run-length index of the source passages and queries it with passages from later documents. Where
   the matching statistics reach the window length, the window occurs in an earlier document.
3. A window missing from its source may still be duplicated among later documents. These few windows
   are reprocessed, anchored by their full content, until none remain. Each iteration resolves at
   least the source documents' windows.

Hashes are used only for routing. Every removed span is an exact byte match in an index.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.llm import arrays, packets
from statmarts.llm.documents import (
    KEY_COLUMNS,
    select_keyed_texts,
    count_text_bytes,
    working_tables,
)
from statmarts.llm.run_length_index import RunLengthIndex
from statmarts.llm.spans import remove_spans
from statmarts.operators.joins import union_by_name
from statmarts.runtime.scratch import Scratch, materialize

# These limits bound per-task memory usage and do not affect the result.
PIECE_WINDOWS = 1 << 16
ANCHORS_PER_BLOCK = 300_000
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 1 << 20

_HASH_CHUNK_BYTES = 1 << 15

# A chunk is a byte range of a document and represents all windows fully contained in it.
_CHUNK_SCHEMA = "id long, digest long, start long, content binary"
_REQUEST_DTYPE = np.dtype([("anchor", "<u8"), ("first", "<i8"), ("shared", "?")])
_RESPONSE_DTYPE = np.dtype([("anchor", "<u8"), ("source", "<i8")])


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Adds the columns of :func:`~statmarts.llm.spans.remove_spans`. Texts are compared as UTF-8
    bytes, null is treated as empty, and matching uses the original input, before any removal.
    Duplicates within a document, or among rows that share an id, are kept. Null ids sort last.
    """
    return remove_spans(docs, repeated_spans(docs, min_bytes))


def deduplicate_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Apply :func:`remove_duplicate_substrings` to ``text``, preserving the input columns.

    Rows whose text is removed entirely are dropped. Shortened rows have ``n_chars`` recomputed, if
    that column exists. All other rows are unchanged.
    """
    deduplicated = remove_duplicate_substrings(
        docs.select(F.struct("*").alias("row"), "doc_id", "text"), min_bytes
    )
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast(n_chars_type)
        )
    is_unchanged = F.col("n_removed") == 0
    row = F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    return (
        deduplicated.filter(is_unchanged | (F.col("kept_text") != ""))
        .select(row)
        .select("row.*")
    )


def repeated_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return the key, ``start`` and ``end`` of each duplicate span. Spans may overlap."""
    anchor_selector = _AnchorSelector(
        min_bytes, width=max(1, (min_bytes - 1) // 2), seed=0
    )
    chunks = _split_into_chunks(docs, min_bytes)
    span_dfs = []
    size = num_windows = count_text_bytes(docs)
    with working_tables(docs.sparkSession, "repeats") as scratch:
        while True:
            passages = scratch.save(
                _find_shared_passages(chunks, anchor_selector, size, num_windows)
            )
            results = scratch.save(_match_passages(passages, min_bytes, scratch))
            span_dfs.append(
                results.filter(F.col("content").isNull()).select(
                    *KEY_COLUMNS, "start", "end"
                )
            )
            chunks = results.filter(F.col("content").isNotNull())
            num_chunks, size = chunks.agg(
                F.count("*"), F.sum(F.col("end") - F.col("start"))
            ).first()
            if not num_chunks:
                return materialize(union_by_name(*span_dfs), "repeated-spans")
            chunks, num_windows = chunks.drop("end"), size - num_chunks * (
                min_bytes - 1
            )
            anchor_selector = _AnchorSelector(
                min_bytes, width=min_bytes, seed=len(span_dfs)
            )


@dataclass(frozen=True)
class _AnchorSelector:
    """Selects an anchor for each ``window``-byte window from its ``width``-byte substrings."""

    window: int
    width: int
    seed: int

    @property
    def density(self) -> float:
        return 2 / (self.window - self.width + 2)

    def runs(self, contents: pa.Array) -> list[np.ndarray]:
        """Return the start, end and anchor of each run of consecutive windows sharing an anchor."""
        byte_hashes = arrays.scramble(np.arange(256) + 256 * self.seed)
        base_offsets = arrays.to_byte_buffer(contents)[1]
        parts = []
        for rows in arrays.iter_chunk_slices(contents, _HASH_CHUNK_BYTES):
            data, offsets = arrays.to_byte_buffer(contents[rows])
            hashes = arrays.rolling_hashes(byte_hashes[data], self.width)
            anchors = arrays.rolling_min(hashes, self.window - self.width + 1)
            starts, ends = _find_label_runs(anchors, offsets, self.window)
            parts.append(
                (
                    starts + base_offsets[rows.start],
                    ends + base_offsets[rows.start],
                    anchors[starts],
                )
            )
        return [np.concatenate(column) for column in zip(*parts)]


def _find_label_runs(
    labels: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of windows with the same label, within each chunk."""
    chunk_ends = offsets[1:] - window_size + 1
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[1 : len(labels)] = labels[1:] != labels[:-1]
    is_boundary[offsets] = is_boundary[chunk_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    starts, ends = boundaries[:-1], boundaries[1:]
    in_chunk = starts < np.repeat(
        chunk_ends, np.diff(np.searchsorted(boundaries, offsets))
    )
    return starts[in_chunk], ends[in_chunk]


def _split_into_chunks(docs: DataFrame, window_size: int) -> DataFrame:
    """Split documents into overlapping chunks of bounded size, deduplicating rows per batch."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.column_stack([batch[name].to_numpy() for name in KEY_COLUMNS])
            is_first = np.zeros(len(batch), bool)
            is_first[np.unique(keys, axis=0, return_index=True)[1]] = True
            for rows in arrays.iter_chunk_slices(batch["content"], arrays.CHUNK_BYTES):
                offsets = arrays.to_byte_buffer(batch["content"][rows])[1]
                window_counts = (
                    np.maximum(np.diff(offsets) - window_size + 1, 0) * is_first[rows]
                )
                doc_indices, chunk_indices = arrays.expand_group_indices(
                    -(-window_counts // windows_per_chunk)
                )
                starts = offsets[doc_indices] + chunk_indices * windows_per_chunk
                ends = np.minimum(
                    starts + windows_per_chunk + window_size - 1,
                    offsets[doc_indices + 1],
                )
                yield _slice_chunks(batch[rows], starts, ends)

    windows_per_chunk = PIECE_WINDOWS
    content = F.col("text").cast("binary").alias("content")
    return (
        select_keyed_texts(docs)
        .select(*KEY_COLUMNS, F.lit(0).alias("start"), content)
        .mapInArrow(split_batches, _CHUNK_SCHEMA)
    )


def _slice_chunks(
    chunks: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Build new chunks from byte ranges of the input chunks' concatenated content."""
    data, offsets = arrays.to_byte_buffer(chunks["content"])
    rows, data = np.searchsorted(offsets, starts, "right") - 1, data.tobytes()
    contents = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return pa.record_batch(
        {
            **{name: chunks[name].take(rows) for name in KEY_COLUMNS},
            "start": chunks["start"].to_numpy()[rows] + starts - offsets[rows],
            "content": pa.array(contents, pa.binary()),
        }
    )


def _to_record_batch(rows: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        {name: rows[name].combine_chunks() for name in rows.column_names}
    )


def _find_shared_passages(
    chunks: DataFrame, anchor_selector: _AnchorSelector, size: int, num_windows: int
) -> DataFrame:
    """Return the passages whose anchors occur in multiple documents, each with its ``source``.

    Chunks are hash-partitioned into blocks. Each block sends one request per distinct anchor, so a
    passage that occurs in every document costs its bucket only one request per block.
    """
    estimated_blocks = max(
        size / BLOCK_BYTES, num_windows * anchor_selector.density / ANCHORS_PER_BLOCK
    )
    num_groups = packets.choose_num_groups(chunks.sparkSession, estimated_blocks, 1)
    block_id = F.pmod(F.xxhash64(*KEY_COLUMNS, "start"), F.lit(num_groups)).cast("int")
    blocks = chunks.withColumn("block", block_id).groupBy("block")

    def build_requests(key: tuple, block: pa.Table) -> pa.Table:
        block = _to_record_batch(block)
        starts, _, anchors = anchor_selector.runs(block["content"])
        runs_per_chunk = np.diff(
            np.searchsorted(starts, arrays.to_byte_buffer(block["content"])[1])
        )
        anchors, anchor_codes = arrays.distinct(anchors)
        local_sources = _find_anchor_sources(
            anchor_codes, np.repeat(block["id"].to_numpy(), runs_per_chunk), False
        )
        requests = np.rec.fromarrays([anchors, *local_sources], _REQUEST_DTYPE)
        return packets.pack_records(
            key[0].as_py(), arrays.scramble(anchors) % num_groups, requests
        )

    def build_responses(key: tuple, received: pa.Table) -> pa.Table:
        senders, requests = packets.unpack_records(received, _REQUEST_DTYPE)
        _, anchor_codes = arrays.distinct(requests["anchor"])
        sources, is_shared = _find_anchor_sources(
            anchor_codes, requests["first"], requests["shared"]
        )
        responses = np.rec.fromarrays(
            [requests["anchor"], sources[anchor_codes]], _RESPONSE_DTYPE
        )
        return packets.pack_records(
            key[0].as_py(),
            senders[is_shared[anchor_codes]],
            responses[is_shared[anchor_codes]],
        )

    def extract_passages(block: pa.Table, received: pa.Table) -> pa.Table:
        block, (_, responses) = _to_record_batch(block), packets.unpack_records(
            received, _RESPONSE_DTYPE
        )
        starts, ends, anchors = anchor_selector.runs(block["content"])
        response_indices = pc.index_in(pa.array(anchors), pa.array(responses["anchor"]))
        is_shared = response_indices.is_valid().to_numpy(zero_copy_only=False)
        starts, ends = starts[is_shared], ends[is_shared]
        sources = responses["source"][response_indices.drop_null().to_numpy()]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] != ends[:-1]) | (sources[1:] != sources[:-1])
        is_boundary[:-1] |= np.isin(starts, arrays.to_byte_buffer(block["content"])[1])
        passages = _slice_chunks(
            block,
            starts[is_boundary[:-1]],
            ends[is_boundary[1:]] + anchor_selector.window - 1,
        )
        return pa.table(
            passages.append_column("source", pa.array(sources[is_boundary[:-1]]))
        )

    requests = blocks.applyInArrow(build_requests, packets.PACKET_SCHEMA)
    responses = requests.groupBy("receiver").applyInArrow(
        build_responses, packets.PACKET_SCHEMA
    )
    return blocks.cogroup(responses.groupBy("receiver")).applyInArrow(
        extract_passages, f"{_CHUNK_SCHEMA}, source long"
    )


def _find_anchor_sources(
    numbers: np.ndarray, ids: np.ndarray, known_shared: np.ndarray | bool
) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor code in ``numbers``, return its minimum id and whether other ids share it."""
    min_ids = np.full(numbers.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, numbers, np.ascontiguousarray(ids))
    is_shared = np.zeros(len(min_ids), bool)
    is_shared[numbers[(ids != min_ids[numbers]) | known_shared]] = True
    return min_ids, is_shared


def _match_passages(
    passages: DataFrame, window_size: int, scratch: Scratch
) -> DataFrame:
    """Split later documents' passages into matched (null ``content``) and unmatched spans.

    To handle skew, a heavily copied source is indexed in several shards and its copies are salted
    across them.
    """
    is_source = F.col("id") == F.col("source")
    size = F.octet_length("content")
    source_stats = scratch.save(
        passages.groupBy("source").agg(
            F.sum(size).alias("size"),
            F.ceil(F.sum(F.when(~is_source, size)) / SHARD_BYTES).alias("slices"),
        )
    )
    total_bytes = source_stats.agg(F.sum("size")).first()[0] or 0
    num_shards = packets.choose_num_groups(
        passages.sparkSession, total_bytes, SHARD_BYTES
    )
    num_slices = F.coalesce("slices", F.lit(1))
    slice_ids = F.when(is_source, F.sequence(F.lit(0), num_slices - 1)).otherwise(
        F.array(F.pmod(F.xxhash64(*KEY_COLUMNS, "start"), num_slices))
    )
    batch_bytes = 2 * SHARD_BYTES
    return (
        passages.join(
            scratch.save(source_stats.filter(F.col("slices") > 1)), "source", "left"
        )
        .select(*passages.columns, F.explode(slice_ids).alias("slice"))
        .groupBy(
            F.pmod(F.xxhash64("source", "slice"), F.lit(num_shards)).alias("shard")
        )
        .applyInArrow(
            lambda shard: _match_shard(shard, window_size, batch_bytes),
            f"{_CHUNK_SCHEMA}, end long",
        )
    )


def _match_shard(shard: pa.Table, window_size: int, batch_bytes: int) -> pa.Table:
    """Match a shard's candidate duplicates against an index of its source passages.

    An indexed window belongs to its anchor's source, and a queried window to a later document.
    Every match is therefore with an earlier document, even though many sources share the index.
    """
    is_source = pc.equal(shard["id"], shard["source"])
    source_passages = shard["content"].filter(is_source).combine_chunks()
    candidates = _to_record_batch(shard.filter(pc.invert(is_source)))
    offsets = arrays.to_byte_buffer(candidates["content"])[1]
    is_matched = np.zeros(offsets[-1], bool)
    for source_rows in arrays.iter_chunk_slices(source_passages, batch_bytes // 2):
        index = RunLengthIndex(source_passages[source_rows])
        for rows in arrays.iter_chunk_slices(candidates["content"], batch_bytes):
            match_lengths = index.matching_statistics(
                candidates["content"][rows], window_size
            )
            is_matched[offsets[rows.start] : offsets[rows.stop]] |= (
                match_lengths == window_size
            )
    starts, ends = _find_label_runs(is_matched, offsets, window_size)
    spans = pa.table(_slice_chunks(candidates, starts, ends + window_size - 1))
    end = pc.add(spans["start"], pc.binary_length(spans["content"]))
    unmatched_content = pc.if_else(pa.array(is_matched[starts]), None, spans["content"])
    position_columns = {name: spans[name] for name in (*KEY_COLUMNS, "start")}
    return pa.table({**position_columns, "content": unmatched_content, "end": end})
