"""Suffix array for matching test suffixes against one shard of training text.

Texts are sequences of positive integer symbols. Symbol 0 is a sentinel that never matches: it
terminates each text and replaces words that are absent from the other dataset.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tablewright.llm.arrays import ranges, run_offsets


class Matches(NamedTuple):
    """Match start positions in the training and test sequences, and match lengths."""

    train: np.ndarray
    test: np.ndarray
    length: np.ndarray


class SuffixArray:
    """The sorted suffixes of ``symbols``, each terminated by its first 0."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_by_prefix_doubling(symbols)

    def maximal_matches(self, test: np.ndarray, min_lengths: np.ndarray) -> Matches:
        """Find all matches with ``test`` that cannot be extended left or right.

        A match starting at test position p must be at least ``min_lengths[p]`` symbols long.
        """
        matches = [
            Matches(*np.zeros((3, 0), np.int64)),
            *self._narrow(test, min_lengths),
        ]
        return Matches(*map(np.concatenate, zip(*matches, strict=True)))

    def _narrow(self, test: np.ndarray, min_lengths: np.ndarray) -> Iterator[Matches]:
        """Binary-search all test suffixes at once, narrowing each range one symbol at a time.

        Training suffixes dropped from a range have a match length equal to the current depth.
        """
        suffixes = np.flatnonzero(test)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        depth = 0
        while len(suffixes):
            symbol = test[suffixes + depth]
            new_low = self._first_at_least(symbol, low, high, depth)
            limit = np.where(symbol > 0, high, new_low)
            new_high = self._first_at_least(symbol + 1, new_low, limit, depth)
            if len(eligible := np.flatnonzero(depth >= min_lengths[suffixes])):
                starts = np.r_[low[eligible], new_high[eligible]]
                ends = np.r_[new_low[eligible], high[eligible]]
                train_pos = self.order[ranges(starts, ends - starts)]
                test_pos = np.repeat(np.tile(suffixes[eligible], 2), ends - starts)
                is_maximal = (self.symbols[train_pos - 1] != test[test_pos - 1]) | (
                    test[test_pos - 1] == 0
                )
                if is_maximal.any():
                    yield Matches(
                        train_pos[is_maximal],
                        test_pos[is_maximal],
                        np.full(is_maximal.sum(), depth),
                    )
            is_active = new_low < new_high
            if depth:
                # Prune suffixes whose matches all extend left, since none can be maximal.
                has_other_matches = (high - low)[1:] > (new_high - new_low)[:-1]
                is_active[1:] &= (np.diff(suffixes) > 1) | has_other_matches
            suffixes = suffixes[is_active]
            low = new_low[is_active]
            high = new_high[is_active]
            depth += 1

    def _first_at_least(
        self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = self.symbols[self.order[middle] + depth] < symbol[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        return low


def _sort_by_prefix_doubling(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by their first 2, 4, 8... symbols, re-sorting only ties in each round."""
    order = np.flatnonzero(symbols)
    ranks = symbols.astype(np.int64)
    is_terminated = symbols == 0
    tied, width = np.arange(len(order)), 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + width]
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        runs = run_offsets(keys[sort_indices])
        sizes = np.diff(runs)
        order[tied] = suffixes
        ranks[suffixes] = np.repeat(tied[runs[:-1]] + 1, sizes)
        is_terminated[suffixes] = is_terminated[suffixes + width]
        tied = tied[np.repeat(sizes > 1, sizes) & ~is_terminated[suffixes]]
        width = width * 2
    return order
