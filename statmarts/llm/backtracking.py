"""Left-to-right byte-pair encoding (BPE) with backtracking.

A token sequence is the BPE encoding of its text if and only if every adjacent pair of tokens is
the BPE encoding of that pair's text. This sequence is unique, so the encoder can search for it: it
tries the longest match first and backtracks when no token is compatible with the previous one.
"""

from functools import lru_cache

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 18
_NO_MERGE_SCORE = float("-inf")


class BacktrackingEncoder:
    """BPE tokenizer equivalent to merging by ``scores``: highest first, leftmost on ties."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._backwards = ahocorasick.Automaton()
        for token in scores:
            self._backwards.add_word(token[::-1], token)
        self._backwards.make_automaton()
        self._shorter = {token: self._longest_prefix(token[:-1]) for token in scores}
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._survives_merging)

    def split(self, text: str) -> list[str]:
        """Split text into tokens. An out-of-vocabulary character becomes its own token."""
        # In reversed text, a match ends where its token starts, and the longest is reported first.
        longest_matches = dict(reversed(list(self._backwards.iter(text[::-1]))))
        is_compatible = self._compatible
        get_prefix = self._shorter.get
        last_pos = len(text) - 1
        failed_bitmap = bytearray(len(text) // 8 + 1)
        tokens, pos = [""], 0
        while pos <= last_pos:
            token = longest_matches.get(last_pos - pos) or text[pos]
            end = pos + len(token)
            while failed_bitmap[end >> 3] >> (end & 7) & 1 or not is_compatible(
                tokens[-1], token
            ):
                while not (token := get_prefix(token)):
                    failed_bitmap[pos >> 3] |= 1 << (pos & 7)
                    token = tokens.pop()
                    pos -= len(token)
                end = pos + len(token)
            tokens.append(token)
            pos = end
        return tokens[1:]

    def _longest_prefix(self, text: str) -> str:
        while len(text) > 1 and text not in self._scores:
            text = text[:-1]
        return text

    def _survives_merging(self, left: str, right: str) -> bool:
        """Check that ``left + right`` encodes to the same tokens. ``left`` is empty at the start."""
        get_score = self._scores.get
        symbols = [*left, *right]
        pair_scores = [
            get_score(a + b, _NO_MERGE_SCORE) for a, b in zip(symbols, symbols[1:])
        ]
        while (
            best_score := max(pair_scores, default=_NO_MERGE_SCORE)
        ) > _NO_MERGE_SCORE:
            i = pair_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del pair_scores[i]
            if i:
                pair_scores[i - 1] = get_score(
                    symbols[i - 1] + symbols[i], _NO_MERGE_SCORE
                )
            if i < len(pair_scores):
                pair_scores[i] = get_score(symbols[i] + symbols[i + 1], _NO_MERGE_SCORE)
        return symbols == ([left, right] if left else [right])
