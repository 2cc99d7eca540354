"""A run-length compressed Burrows-Wheeler transform (BWT) index over the passages of one shard.

See Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs
Bounded Space", 2020, and Bannai, Gagie and I, "Refining the r-index", 2020.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from statmarts.llm import arrays

# Sentinels that sort before all bytes: the terminator, and separators that never match each other.
_END, _TEXT_BREAK, _QUERY_BREAK, _FIRST_BYTE = range(4)
_SYMBOL_BITS = 9

# Queries are split into lanes of this many bytes, which are processed in lockstep.
_LANE_BYTES = 400


class RunLengthIndex:
    """A run-length encoded BWT, with the text position sampled at both ends of each run.

    Runs are sorted by symbol, then by row. In that order, the LF mapping (one step back in the
    text) maps their rows to consecutive rows. The suffix array is needed only during construction.
    """

    def __init__(self, passages: pa.Array):
        self._text = np.append(
            _encode_symbols(passages, _TEXT_BREAK)[0], np.uint16(_END)
        )
        num_rows = len(self._text)
        positions = (build_suffix_array(self._text) - 1) % num_rows
        bwt = self._text[positions].astype(np.int64)
        run_starts = np.flatnonzero(np.diff(bwt, prepend=-1))
        run_lengths = np.diff(run_starts, append=num_rows)
        symbol_order = np.argsort(bwt[run_starts].astype(np.uint16), kind="stable")
        run_starts = run_starts[symbol_order]
        run_lengths = run_lengths[symbol_order]
        self._keys = bwt[run_starts] * num_rows + run_starts
        self._mapped_rows = arrays.counts_to_offsets(run_lengths)
        self._first_samples = positions[run_starts]
        self._last_samples = positions[run_starts + run_lengths - 1]

    @property
    def runs(self) -> int:
        return len(self._keys)

    def matching_statistics(self, queries: pa.Array, max_length: int) -> np.ndarray:
        """For each query byte, return the length of the longest indexed match starting there.

        Lengths are exact up to ``max_length``. Queries are scanned right to left. While the current
        row is in a run of the next symbol, the match grows by one. Otherwise the longest match is at
        the nearest boundary of a run of that symbol above or below, and the samples determine which.
        """
        query, offsets = _encode_symbols(queries, _QUERY_BREAK)
        text_windows, query_windows = (
            sliding_window_view(np.pad(symbols, (0, max_length)), max_length)
            for symbols in (self._text, query)
        )

        def common_prefix_length(
            samples: np.ndarray, patterns: np.ndarray
        ) -> np.ndarray:
            mismatches = text_windows[samples] != patterns
            first_mismatch = mismatches.argmax(axis=1)
            return np.where(
                (first_mismatch > 0) | mismatches[:, 0], first_mismatch, max_length
            )

        positions, lane_sizes = _split_into_lanes(offsets, max_length)
        rows, lengths = np.zeros((2, len(positions)), np.int64)
        match_lengths = np.zeros(len(query), np.int32)
        for num_active in np.searchsorted(
            -lane_sizes, -np.arange(lane_sizes.max(initial=0))
        ):
            positions = positions[:num_active] - 1
            keys = (
                query[positions].astype(np.int64) * len(self._text) + rows[:num_active]
            )
            runs = np.searchsorted(self._keys, keys, "right") - 1
            rows = self._mapped_rows[runs] + keys - self._keys[runs]
            lengths = np.minimum(lengths[:num_active] + 1, max_length)

            mismatched_lanes = np.flatnonzero(rows >= self._mapped_rows[runs + 1])
            runs_above, patterns = (
                runs[mismatched_lanes],
                query_windows[positions[mismatched_lanes]],
            )
            lcp_above = common_prefix_length(self._last_samples[runs_above], patterns)
            lcp_below = common_prefix_length(
                self._first_samples[(runs_above + 1) % self.runs], patterns
            )
            rows[mismatched_lanes] = self._mapped_rows[runs_above + 1] - (
                lcp_above >= lcp_below
            )
            lengths[mismatched_lanes] = np.maximum(lcp_above, lcp_below)
            match_lengths[positions] = np.maximum(match_lengths[positions], lengths)
        return match_lengths[query != _QUERY_BREAK]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``symbols`` must end with a unique zero sentinel."""
    size = len(symbols)
    prefix_length = 63 // _SYMBOL_BITS
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + size]
    suffix_array = np.arange(size)
    ranks = np.zeros(size, np.int64)
    tied_rows = np.arange(size)
    while len(tied_rows):
        key_order = np.argsort(keys)
        suffixes = suffix_array[tied_rows] = suffix_array[tied_rows][key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(tied_rows * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_rows = tied_rows[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def _encode_symbols(
    passages: pa.Array, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode passages as separator-terminated symbols, returning the symbols and their offsets."""
    data, offsets = arrays.to_byte_buffer(passages)
    symbols = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], separator)
    return symbols, offsets + np.arange(len(offsets))


def _split_into_lanes(
    offsets: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return lane ends and sizes, longest first. Lanes overlap so that no match is truncated."""
    query_ends = offsets[1:] - 1
    query_indices, lane_indices = arrays.expand_group_indices(
        -((offsets[:-1] - query_ends) // _LANE_BYTES)
    )
    starts = offsets[query_indices] + lane_indices * _LANE_BYTES
    ends = np.minimum(starts + _LANE_BYTES + max_length - 1, query_ends[query_indices])
    longest_first = np.argsort(starts - ends)
    return ends[longest_first], (ends - starts)[longest_first]
