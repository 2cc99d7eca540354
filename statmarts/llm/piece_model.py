"""Read the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

from statmarts.errors import InputError

# Piece types, the BPE model type and field numbers from the public sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE, _BEGIN, _END = 44, 46, 47
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5

SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by token id, with space markers replaced by spaces."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int
    end_id: int
    prefix: str
    unknown_surface: str


def read_model(path: str) -> PieceModel:
    """Load a BPE model from a file, rejecting models that normalise text or lack byte fallback."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    pieces = [entry[_TEXT].decode().replace(SPACE_MARKER, " ") for entry in entries]
    piece_types = [entry.get(_KIND, NORMAL) for entry in entries]
    unsupported = {
        "is not of the merge (BPE) type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "has user-defined or unused pieces": set(piece_types)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "rewrites characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "drops spaces": normalizer.get(_TRIM_SPACES, True),
        "marks spaces unusually": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, True),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise InputError(f"the model in {path} {', '.join(reasons)}")
    return PieceModel(
        pieces,
        [entry.get(_SCORE, 0.0) for entry in entries],
        piece_types,
        begin_id=pieces.index(trainer.get(_BEGIN, b"<s>").decode()),
        end_id=pieces.index(trainer.get(_END, b"</s>").decode()),
        prefix=" " if normalizer.get(_DUMMY_PREFIX, True) else "",
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) for a protobuf's varint, float and length-delimited fields."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    readers = {
        0: read_varint,
        2: lambda: stream.read(read_varint()),
        5: lambda: struct.unpack("<f", stream.read(4))[0],
    }
    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, readers[wire_type]()
