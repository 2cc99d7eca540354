"""A log-frequency Bloom filter that stores approximate counts in about 12 bits per key.

See Talbot and Osborne, "Smoothed Bloom Filter Language Models: Tera-Scale LMs on the Cheap", 2007.
Each count is quantized to a level, and the key is inserted once per level up to that level. A
lookup probes successive levels until the first miss, so it never underestimates a level and only
overestimates after consecutive false positives. The filter is blocked: all bits of an entry are in
the same block, so each probe takes one memory access.
"""

from dataclasses import dataclass

import numpy as np

from statmarts.llm import arrays

# These settings give a false positive rate of about 1 in 80. Each block is two 64-bit words.
BITS_PER_ENTRY = 10
_BLOCK_BYTES = 16

# 4096 precomputed masks with three bits set. An entry sets one mask in each word of its block.
_MASK_BIT_POSITIONS = np.argsort(
    arrays.scramble(np.arange(4096 * 64)).reshape(4096, 64)
)[:, :3]
_BIT_MASKS = (np.uint64(1) << _MASK_BIT_POSITIONS.astype(np.uint64)).sum(axis=1)

# Minimum count for each level: 0, 1, 2, 3, 4, 6, 8, 12, 16, ... (two levels per doubling).
_LEVEL_MIN_COUNTS = np.unique(
    np.append(0, np.ceil(2 ** (np.arange(125) / 2))).astype(np.int64)
)
_LEVEL_MIDPOINTS = (_LEVEL_MIN_COUNTS[:-1] + (_LEVEL_MIN_COUNTS[1:] - 1)) / 2


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID for each unsigned 64-bit key."""
    return _map_to_range(keys, np.uint64(num_shards))


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Convert each level to the midpoint of its count range."""
    return _LEVEL_MIDPOINTS[levels]


def build_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a shard's bit array from distinct keys and their counts.

    The array is sized by the number of entries to keep the false positive rate constant.
    """
    levels = np.searchsorted(_LEVEL_MIN_COUNTS, counts, "right") - 1
    blocks = np.zeros(
        (levels.sum() * BITS_PER_ENTRY // (8 * _BLOCK_BYTES) + 1, 2), "<u8"
    )
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(blocks, *_entries(keys, level, np.uint64(len(blocks))))
    return blocks.tobytes()


@dataclass(frozen=True)
class LogFrequencyBloomFilter:
    """The concatenated ``bits`` of one or more shards, with byte ``offsets`` as shard boundaries."""

    bits: np.ndarray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        shard_ids = get_shard_ids(keys, len(self.offsets) - 1)
        blocks = self.bits.view("<u8").reshape(-1, 2)
        offsets = self.offsets // _BLOCK_BYTES
        starts = offsets[shard_ids]
        num_blocks = np.diff(offsets).astype(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        active = np.flatnonzero(num_blocks)
        for level in range(len(_LEVEL_MIDPOINTS) - 1):
            block_indices, masks = _entries(keys[active], level, num_blocks[active])
            missing_bits = masks & ~blocks.take(starts[active] + block_indices, axis=0)
            active = active[(missing_bits[:, 0] | missing_bits[:, 1]) == 0]
            if not len(active):
                break
            levels[active] = level + 1
        return levels


def _entries(
    keys: np.ndarray, level: int, num_blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and bit masks for each key at the given level."""
    hashes = arrays.scramble(keys + np.uint64(level))
    mask_hashes = (
        (hashes * arrays.HASH_MULTIPLIER).astype("<u8").view("<u2").reshape(-1, 4)
    )
    return _map_to_range(hashes, num_blocks), _BIT_MASKS.take(mask_hashes[:, 1::2] >> 4)


def _map_to_range(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Map hashes to integers in ``[0, sizes)``. Sizes must not exceed 2 ** 32."""
    return ((hashes >> np.uint64(32)) * sizes >> np.uint64(32)).view(np.int64)
