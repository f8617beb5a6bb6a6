"""Shingle sets, MinHash signatures, and the LSH bands and odd sketches derived from them."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import (
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    run_offsets,
)
from tablewright.llm.batches import Strings
from tablewright.llm.hashing import PrefixHashes, mix64, odd_constants
from tablewright.llm.words import lower_ascii, split_words

NUM_PERMUTATIONS = 252
SKETCH_BITS = 1024

# Maximum probability that a pair exactly at the threshold shares no LSH band. The rate drops
# quickly at higher similarities.
_MAX_FALSE_NEGATIVE_RATE = 1e-5

# A pair is pruned only if its sketch estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text in a batch."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build shingle sets from lowercased texts.

        A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = split_words(lower_ascii(Strings.of(texts)))
        widths = np.minimum(words.counts, shingle_words)
        counts = words.counts - np.maximum(widths, 1) + 1
        starts = ranges(words.offsets[:-1], counts)
        offsets = lengths_to_offsets(counts)
        hashes = mix64(
            PrefixHashes(words.hashes()).of(starts, np.repeat(widths, counts))
        )
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        unique_indices = run_offsets(hashes, offsets_to_row_indices(offsets))[:-1]
        return cls(hashes[unique_indices], np.searchsorted(unique_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.offsets)

    def between(self, start: int, end: int) -> "ShingleSets":
        """Return the sets in the index range ``[start, end)``."""
        offsets = self.offsets[start : end + 1]
        return ShingleSets(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def samples(self) -> np.ndarray:
        """Compute MinHash signatures of length ``NUM_PERMUTATIONS``. Empty sets get all zeros."""
        non_empty = np.flatnonzero(self.sizes)
        values = self.hashes.astype(np.uint32) | 1
        starts = self.offsets[non_empty]
        signatures = np.zeros((len(self.sizes), NUM_PERMUTATIONS), np.uint64)
        permuted = np.empty_like(values)
        for perm_index, multiplier in enumerate(
            odd_constants(NUM_PERMUTATIONS).astype(np.uint32)
        ):
            np.multiply(values, multiplier, out=permuted)
            signatures[non_empty, perm_index] = np.minimum.reduceat(permuted, starts)
        return signatures

    def shared_bitmaps(self) -> np.ndarray:
        """Encode each set's shared shingles as a bitmap, so that intersection is a bitwise AND."""
        _, shingle_ids, counts = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        keep_mask = is_shared[shingle_ids]
        word_indices, bit_indices = np.divmod(
            lengths_to_offsets(is_shared)[shingle_ids[keep_mask]], 64
        )
        num_words = is_shared.sum() // 64 + 1
        bitmaps = np.zeros(len(self.sizes) * num_words, np.uint64)
        flat_indices = (
            offsets_to_row_indices(self.offsets)[keep_mask] * num_words + word_indices
        )
        np.add.at(bitmaps, flat_indices, np.uint64(1) << bit_indices.astype(np.uint64))
        return bitmaps.reshape(-1, num_words)


def choose_rows_per_band(threshold: float) -> int:
    """Return the largest band size that meets the false negative rate limit at ``threshold``."""
    valid_sizes = (
        r
        for r in range(1, 33)
        if (1 - threshold**r) ** (NUM_PERMUTATIONS // r) <= _MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_sizes, default=1)


def hash_bands(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Split each signature into LSH bands of ``band_size`` rows and hash each band."""
    num_bands = NUM_PERMUTATIONS // band_size
    return (
        _hash_with_permutation_index(signatures)[:, : num_bands * band_size]
        .reshape(-1, num_bands, band_size)
        .sum(axis=2)
    )


def build_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build odd sketches (Mitzenmacher, Pagh and Pham, 2014): parity bitmaps in 64-bit words.

    Each MinHash value flips one bit, so values shared by two sets cancel when sketches are XORed.
    """
    bit_indices = (_hash_with_permutation_index(signatures) % SKETCH_BITS).astype(
        np.int64
    )
    bit_indices += np.arange(len(signatures))[:, None] * SKETCH_BITS
    flip_counts = np.bincount(
        bit_indices.ravel(), minlength=len(signatures) * SKETCH_BITS
    )
    return (
        np.packbits(flip_counts % 2 == 1).view(np.uint64).reshape(len(signatures), -1)
    )


def estimate_jaccard(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarities from the population counts of XORed odd sketches."""
    odd_bits = np.bitwise_count(sketch ^ other_sketches).sum(axis=-1)
    # Different MinHash values also cancel when they collide on a bit; the log corrects for this.
    symmetric_diff = (
        -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * odd_bits / SKETCH_BITS, 1e-9))
    )
    return np.maximum(1 - symmetric_diff / (2 * NUM_PERMUTATIONS), 0)


def min_plausible_estimate(threshold: float) -> float:
    """Return a lower confidence bound on the estimate for a pair with similarity ``threshold``."""
    minhash_var = threshold * (1 - threshold) / NUM_PERMUTATIONS
    sketch_var = 4 * (1 - threshold) ** 2 / SKETCH_BITS
    return (
        threshold
        - _STANDARD_ERRORS * math.sqrt(minhash_var + sketch_var)
        - 2 / NUM_PERMUTATIONS
    )


def _hash_with_permutation_index(signatures: np.ndarray) -> np.ndarray:
    """Hash each MinHash value together with its permutation index."""
    return mix64(signatures | np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << 32)
