"""Encode and decode documents with a BPE model, matching the SentencePiece library's output."""

import os
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmarts.llm import arrays
from statmarts.llm.backtracking import BacktrackingEncoder
from statmarts.llm.documents import broadcast_model, text_or_empty, with_arrow_columns
from statmarts.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    PieceModel,
    read_model,
)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SEGMENT_CACHE_SIZE = 1 << 18
_CHUNK_BYTES = 2 << 20

# Neither byte occurs in valid UTF-8. The first is a sentinel for control pieces during decoding.
_CONTROL_BYTE, _INVALID_BYTE = b"\xff", b"\xfe"


def encode_texts(
    docs: DataFrame,
    model_file: str | None = None,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize documents, adding ``ids`` (including the BOS and EOS ids) and ``n_tokens``.

    ``packed`` returns the ids as little-endian unsigned 32-bit integers (the training shard format)
    instead of an array. ``round_trip`` adds ``decoded``, as :func:`decode_ids` would. The model
    file defaults to :data:`DEFAULT_MODEL_FILE` in the ``TOKENIZER_DIR`` directory.

    Null or empty text yields only the BOS and EOS ids. Control piece names are treated as ordinary
    text. Merges with equal scores are applied leftmost first. Each row is encoded independently,
    without splitting or truncation.
    """
    tokenizer = _broadcast_tokenizer(docs, model_file)

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = tokenizer.value.encode(texts)
        id_lists = pa.ListArray.from_arrays(offsets, ids)
        results = [
            arrays.from_byte_buffer(ids, 4 * offsets) if packed else id_lists,
            np.diff(offsets),
        ]
        return [*results, tokenizer.value.decode(id_lists)] if round_trip else results

    schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
    schema += ", decoded string" if round_trip else ""
    return with_arrow_columns(
        docs, encode_batch, schema, [F.make_valid_utf8(text_or_empty())], _CHUNK_BYTES
    )


def decode_ids(df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` array into a ``decoded`` text column.

    Control ids and nulls produce no text, and each byte piece that is not part of a valid UTF-8
    character becomes U+FFFD. An out-of-vocabulary id fails the job.
    """
    tokenizer = _broadcast_tokenizer(df, model_file)
    ids = F.coalesce(F.array_compact(F.col("ids").cast("array<int>")), F.array())
    return with_arrow_columns(
        df, lambda id_lists: [tokenizer.value.decode(id_lists)], "decoded string", [ids]
    )


def _broadcast_tokenizer(df: DataFrame, model_file: str | None) -> Broadcast:
    """Broadcast the tokenizer, whose vocabulary size is fixed. Workers reuse its caches across tasks."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    return broadcast_model(df, Tokenizer(read_model(path)))


class Tokenizer:
    """Encodes and decodes texts in batches."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._normal = {
            p: i for i, p in enumerate(model.pieces) if model.kinds[i] == NORMAL
        }
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        byte_pairs = {
            pair for p in map(str.encode, self._normal) for pair in zip(p, p[1:])
        }
        self._joined[tuple(zip(*byte_pairs))] = True
        surfaces = list(map(self._surface, model.pieces, model.kinds))
        unprefixed_surfaces = [
            (
                surface.removeprefix(model.prefix.encode())
                if piece_type == NORMAL
                else surface
            )
            for surface, piece_type in zip(surfaces, model.kinds)
        ]
        self._surfaces = pa.array(surfaces + unprefixed_surfaces, pa.binary())
        self._is_visible = np.array(model.kinds) != CONTROL

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets.

        A merge cannot join two bytes that are never adjacent in any piece. The texts are split at
        those boundaries, and each distinct segment is encoded once.
        """
        data, offsets = arrays.to_byte_buffer(
            pc.replace_substring(texts, SPACE_MARKER, " ")
        )
        needs_prefix = (np.diff(offsets) > 0) & bool(self._model.prefix)
        data = np.insert(data, offsets[:-1][needs_prefix], ord(" "))
        offsets = offsets + arrays.counts_to_offsets(needs_prefix)

        boundaries = np.ones(len(data) + 1, bool)
        boundaries[1:-1] = ~self._joined.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        segments = arrays.from_byte_buffer(data, boundaries).dictionary_encode()
        encoded = map(
            self._encode_segment, segments.dictionary.to_numpy(zero_copy_only=False)
        )
        ids, id_offsets = arrays.to_byte_buffer(
            pa.array(encoded, pa.binary()).take(segments.indices)
        )

        offsets = id_offsets[np.searchsorted(boundaries, offsets)] // 4
        bos_eos_ids = np.tile([self._model.begin_id, self._model.end_id], len(texts))
        ids = np.insert(ids.view("<i4"), np.repeat(offsets, 2)[1:-1], bos_eos_ids)
        return ids, offsets + 2 * np.arange(len(offsets))

    def decode(self, id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().to_numpy().copy()
        offsets = arrays.get_offsets(id_lists)
        offsets -= offsets[0]
        if np.any((ids < 0) | (ids >= len(self._model.pieces))):
            raise ValueError("an id is outside the vocabulary")
        visible_indices = np.flatnonzero(self._is_visible[ids])
        visible_offsets = np.searchsorted(visible_indices, offsets)
        ids[visible_indices[visible_offsets[:-1][np.diff(visible_offsets) > 0]]] += len(
            self._model.pieces
        )
        data, surface_offsets = arrays.to_byte_buffer(self._surfaces.take(ids))
        contents = arrays.from_byte_buffer(data, surface_offsets[offsets]).to_pylist()
        return [
            "".join(map(_decode_utf8, content.split(_CONTROL_BYTE)))
            for content in contents
        ]

    @cached_property
    def _encode_segment(self):
        model = self._model
        encoder = BacktrackingEncoder(
            {p: model.scores[i] for p, i in self._normal.items()}
        )
        packed_ids = {
            piece: i.to_bytes(4, "little") for piece, i in self._normal.items()
        }
        byte_ids = [
            model.pieces.index(f"<0x{b:02X}>").to_bytes(4, "little") for b in range(256)
        ]

        def encode_byte_fallback(character: str) -> bytes:
            return b"".join(byte_ids[byte] for byte in character.encode())

        @lru_cache(_SEGMENT_CACHE_SIZE)
        def encode(segment: bytes) -> bytes:
            return b"".join(
                [
                    packed_ids.get(p) or encode_byte_fallback(p)
                    for p in encoder.split(segment.decode())
                ]
            )

        return encode

    def _surface(self, piece: str, piece_type: int) -> bytes:
        if piece_type == BYTE:
            return bytes.fromhex(piece[3:5]).replace(_CONTROL_BYTE, _INVALID_BYTE)
        if piece_type == CONTROL:
            return _CONTROL_BYTE
        return (piece if piece_type == NORMAL else self._model.unknown_surface).encode()


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", content.decode(errors="surrogateescape"))
