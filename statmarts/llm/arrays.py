"""NumPy and Arrow helpers for batches of text: byte buffers, word spans and hashing."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

CHUNK_BYTES = 1 << 20

# Odd-valued constants from the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_CONSTANTS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

WORD_BYTE_MASK = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def to_arrow_array(values: np.ndarray | pa.Array | list, field: pa.Field) -> pa.Array:
    """Convert values to an Arrow array of the field's type."""
    return (
        values.cast(field.type)
        if isinstance(values, pa.Array)
        else pa.array(values, field.type)
    )


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list, followed by the end offset of the last."""
    if not len(values):
        return np.zeros(1, np.int64)
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    count = values.offset + len(values) + 1
    offsets = np.frombuffer(
        values.buffers()[1], np.int64 if is_large_type else np.int32, count
    )
    return offsets[values.offset :].astype(np.int64)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their zero-based offsets."""
    offsets = get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_chunk_slices(values: pa.Array, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of up to ``max_size`` bytes or elements, or one oversized value."""
    offsets, start = get_offsets(values), 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets: their cumulative sum with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment delimited by ``offsets``."""
    return np.diff(counts_to_offsets(values)[offsets])


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first occurrence, and the inverse indices."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def mark_duplicates(indices: np.ndarray) -> np.ndarray:
    """Flag values that duplicate an earlier one, given inverse indices from :func:`distinct`."""
    return np.diff(np.maximum.accumulate(indices), prepend=-1) == 0


def scramble(values: np.ndarray) -> np.ndarray:
    """Hash values to uint64 with the SplitMix64 mixer, which is bijective and never collides."""
    values = values.astype(np.uint64) + HASH_MULTIPLIER
    values = (values ^ (values >> np.uint64(30))) * _HASH_MIX_CONSTANTS[0]
    values = (values ^ (values >> np.uint64(27))) * _HASH_MIX_CONSTANTS[1]
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).dictionary_encode()
    uniques = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, uniques), np.uint64, len(uniques)
    )
    return hashes[encoded.indices.to_numpy()]


def rolling_hashes(values: np.ndarray, window: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window over random 64-bit values."""
    if window == 1 or len(values) < window:
        return values[: max(len(values) - window + 1, 0)]
    if window % 2:
        return (
            rolling_hashes(values[:-1], window - 1) * HASH_MULTIPLIER
            + values[window - 1 :]
        )
    half = window // 2
    half_hashes = rolling_hashes(values, half)
    return (
        half_hashes[:-half] * np.uint64(pow(int(HASH_MULTIPLIER), half, 2**64))
        + half_hashes[half:]
    )


def rolling_min(values: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window`` values."""
    span = 1
    while span < window:
        step = min(span, window - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


class WordSpans:
    """Word boundaries for a batch of texts. A word is a maximal run of ``word_byte_mask`` bytes.

    ``starts`` and ``ends`` are byte offsets into ``data``, the concatenated texts. ``offsets``
    delimits each text's words, ``counts`` is the word count per text, and ``owners`` maps each
    word to the index of its text.
    """

    def __init__(self, texts: pa.Array, word_byte_mask: np.ndarray = WORD_BYTE_MASK):
        self.data, self.text_offsets = to_byte_buffer(texts)
        self._inside = word_byte_mask[self.data]
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def strings(self) -> pa.Array:
        return from_byte_buffer(
            self.data[self._inside], counts_to_offsets(self.ends - self.starts)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_strings(self.strings)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.offsets[1:][self.owners] - np.arange(len(self))

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each line in ``data``, excluding the newline."""
        newlines = np.flatnonzero(self.data == ord("\n"))
        starts = np.concatenate([self.text_offsets[:-1], newlines + 1])
        return np.sort(starts), np.sort(
            np.concatenate([newlines, self.text_offsets[1:]])
        )
