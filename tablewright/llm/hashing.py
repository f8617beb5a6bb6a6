"""Vectorised 64-bit hashes. They are deterministic across processes, so tasks are safe to retry."""

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Longer ranges are hashed individually, since numpy would need one pass per eight bytes.
_SHORT_RANGE_BYTES = 256

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def odd_constants(count: int, seed: int = 0) -> np.ndarray:
    """Return deterministic pseudo-random odd 64-bit integers."""
    return (
        mix64(
            (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
            * _GOLDEN_RATIO_64
        )
        | 1
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the given byte ranges of ``data``."""
    chunks = sliding_uint64_view(data)
    first_chunks = chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunks + lengths.astype(np.uint64) * _GOLDEN_RATIO_64)
    pending, offset = np.flatnonzero(lengths > 8), 8
    while len(pending) and offset < _SHORT_RANGE_BYTES:
        remaining = lengths[pending] - offset
        next_chunks = (
            chunks[starts[pending] + offset] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + next_chunks)
        pending = pending[remaining > 8]
        offset = offset + 8
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] :][: lengths[index]]
        )
    return hashes


class PrefixHashes:
    """Polynomial hashes of all prefixes of a sequence, modulo 2**64.

    Any substring can be hashed in constant time from two prefix hashes. ``seed`` selects the base.
    """

    def __init__(self, values: np.ndarray, seed: int = 0):
        base = int(odd_constants(1, seed)[0])
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(_powers(base, len(values)) * values, out=self._sums[1:])
        self._shifts = _powers(pow(base, -1, 1 << 64), len(values) + 1)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash the substrings with the given starts and lengths."""
        return (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[
            starts
        ]


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` to the powers 1 to ``count``, using the outer product of two short series."""
    width = int(count**0.5) + 1
    low_powers = np.cumprod(np.full(width, base, np.uint64))
    high_powers = np.cumprod(
        np.r_[np.ones(1, np.uint64), np.full(width - 1, low_powers[-1])]
    )
    return np.outer(high_powers, low_powers).ravel()[:count]
