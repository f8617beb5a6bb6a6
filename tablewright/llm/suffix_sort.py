"""Sparse suffix sorting using mergesort with hash-based comparisons.

Comparing two suffixes takes logarithmic time: a binary search over prefix hashes finds their
longest common prefix (LCP), and the next byte determines the order. A hash collision could corrupt
the search, so the result is verified against the bytes and retried with another base on failure.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablewright.llm.arrays import offsets_to_row_indices
from tablewright.llm.hashing import PrefixHashes

_BASES_TO_TRY = 8


@dataclass(frozen=True)
class SuffixOrder:
    """A sparse suffix array and its LCP array (prefix bytes shared with the previous suffix)."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Assign the same class ID to suffixes in a group whose first ``length`` bytes match."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < length)
        return class_ids


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, group_offsets: np.ndarray
) -> SuffixOrder:
    """Sort the suffixes at ``starts``, truncated to ``lengths``, within each group.

    Groups are delimited by ``group_offsets``. The sort is stable, and each group's first LCP is -1.
    """
    padded = np.concatenate([data, np.zeros(lengths.max() + 1, np.uint8)])
    non_first_indices = np.setdiff1d(
        np.arange(len(starts)), group_offsets, assume_unique=True
    )
    for seed in range(_BASES_TO_TRY):
        suffixes = _Suffixes(padded, PrefixHashes(data, seed), starts, lengths)
        order = _mergesort(suffixes, group_offsets)
        before = order[non_first_indices - 1]
        after = order[non_first_indices]
        lcp = np.full(len(order), -1)
        lcp[non_first_indices] = suffixes.common_extension(before, after)
        if suffixes.verify(before, after, lcp[non_first_indices]):
            return SuffixOrder(order, lcp)
    raise ArithmeticError(f"suffix hashes collided under {_BASES_TO_TRY} bases")


@dataclass(frozen=True)
class _Suffixes:
    data: np.ndarray
    hashes: PrefixHashes
    starts: np.ndarray
    lengths: np.ndarray

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_starts = self.starts[left]
        right_starts = self.starts[right]
        limit = np.minimum(self.lengths[left], self.lengths[right])
        lcp = np.zeros_like(limit)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), limit)
            is_equal = self.hashes.of(left_starts, candidate_lcp) == self.hashes.of(
                right_starts, candidate_lcp
            )
            lcp = np.where(is_equal, candidate_lcp, lcp)
        return lcp

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare each pair: negative if ``left`` sorts first, zero if equal, else positive."""
        lcp = self.common_extension(left, right)
        return self._byte_after(left, lcp) - self._byte_after(right, lcp)

    def verify(self, before: np.ndarray, after: np.ndarray, lcp: np.ndarray) -> bool:
        """Check byte by byte that adjacent suffixes are sorted and have exactly the given LCP."""
        strings = sliding_window_view(self.data, self.lengths.max() + 1)
        mismatches = strings[self.starts[before]] != strings[self.starts[after]]
        limit = np.minimum(self.lengths[before], self.lengths[after])
        mismatches[np.arange(len(limit)), limit] = True
        is_sorted = self._byte_after(before, lcp) <= self._byte_after(after, lcp)
        return bool(np.all((mismatches.argmax(axis=1) == lcp) & is_sorted))

    def _byte_after(self, suffixes: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        byte = self.data[self.starts[suffixes] + lcp].astype(np.int16)
        return np.where(lcp < self.lengths[suffixes], byte, -1)


def _mergesort(suffixes: _Suffixes, group_offsets: np.ndarray) -> np.ndarray:
    """Merge runs bottom-up, binary-searching the other run for each suffix's merged position."""
    group_ids = offsets_to_row_indices(group_offsets)
    group_starts = group_offsets[group_ids]
    group_sizes = np.diff(group_offsets)[group_ids]
    order = np.arange(len(group_ids))
    pos_in_group = order - group_starts
    width = 1
    while width < group_sizes.max():
        other_run = ((pos_in_group // width) ^ 1) * width
        indices = np.flatnonzero(other_run < group_sizes)
        suffix_ids = order[indices]
        other_run = other_run[indices]
        other_start = group_starts[indices] + other_run
        in_right_run = other_run < pos_in_group[indices]
        low = np.zeros_like(indices)
        high = np.minimum(width, group_sizes[indices] - other_run)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            comparisons = suffixes.compare(
                order[other_start[active] + middle], suffix_ids[active]
            )
            search_right = comparisons < in_right_run[active]
            low[active[search_right]] = middle[search_right] + 1
            high[active[~search_right]] = middle[~search_right]
        order[indices - width * in_right_run + low] = suffix_ids
        width *= 2
    return order
