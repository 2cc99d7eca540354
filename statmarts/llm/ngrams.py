"""Tokenization for the language models: ASCII-lowercased words plus one end token per text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statmarts.llm import arrays

# Additive smoothing constant, added to each token's count and to one bucket for all unseen tokens.
PSEUDOCOUNT = 0.1

_END_TOKEN_HASH = arrays.HASH_MULTIPLIER


class HashedTokens:
    """64-bit token ``hashes`` for a batch of texts, with per-text ``counts`` and ``offsets``."""

    def __init__(self, texts: pa.Array):
        words = arrays.WordSpans(pc.ascii_lower(texts))
        self.hashes = np.insert(words.hashes, words.offsets[1:], _END_TOKEN_HASH)
        self.counts = words.counts + 1
        self.offsets = arrays.counts_to_offsets(self.counts)

    def ngrams(self, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the n-gram hashes and a validity mask for each length from 1 to ``order``.

        Each hash covers the n-gram ending at that token, and is valid if the n-gram fits within its
        text. An end token also precedes each text, as the context for its first token.
        """
        _, positions = arrays.expand_group_indices(self.counts)
        keys = [self.hashes]
        for _ in range(order - 1):
            keys.append(
                arrays.scramble(
                    np.roll(keys[-1], 1) * arrays.HASH_MULTIPLIER + self.hashes
                )
            )
        return [
            (hashes, positions >= context_len - 1)
            for context_len, hashes in enumerate(keys)
        ]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1])


def smoothing_denominator(num_tokens: int, vocab_size: int) -> float:
    """Return the additive smoothing denominator for the given token count and vocabulary size."""
    return num_tokens + PSEUDOCOUNT * (vocab_size + 1)
