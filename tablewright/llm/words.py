"""Vectorized word tokenization over UTF-8 bytes."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import lengths_to_offsets, ranges, offsets_to_row_indices
from tablewright.llm.batches import Strings
from tablewright.llm.hashing import hash_ranges


def _build_byte_lookup(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Lookup tables of the bytes allowed in a word. Both include all non-ASCII characters.
NOT_SPACE = _build_byte_lookup(rb"[^ \t-\r]")
ALPHANUMERIC = _build_byte_lookup(rb"[0-9A-Za-z\x80-\xff]")


@dataclass(frozen=True)
class WordOffsets:
    """The byte range of every word, and the number of words before each text."""

    texts: Strings
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash every word."""
        return hash_ranges(self.texts.data, self.starts, self.ends - self.starts)

    def to_arrow(self) -> pa.Array:
        """Copy the words into an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        words_and_separators = Strings(self.texts.data, boundaries).to_arrow()
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and first word index of every ``length``-word n-gram in a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return offsets_to_row_indices(lengths_to_offsets(counts)), ranges(
            self.offsets[:-1], counts
        )


def lower_ascii(texts: Strings) -> Strings:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return Strings(np.frombuffer(texts.data.tobytes().lower(), np.uint8), texts.offsets)


def split_words(texts: Strings, word_bytes: bytes = NOT_SPACE) -> WordOffsets:
    """Tokenize each text into maximal runs of ``word_bytes``."""
    in_word = np.frombuffer(texts.data.tobytes().translate(word_bytes), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return WordOffsets(texts, starts, ends, np.searchsorted(starts, texts.offsets))
