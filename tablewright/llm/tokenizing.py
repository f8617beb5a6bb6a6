"""Tokenize documents and split the token IDs into chunks that fit a training sequence."""

import json
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from tablewright.llm.arrays import lengths_to_offsets, ranges, offsets_to_row_indices
from tablewright.llm.batches import (
    Columns,
    Strings,
    map_partitions,
    numbers,
    slice_batches,
    unnest,
)
from tablewright.llm.corpus import get_document_texts

TOKEN_TYPE = np.dtype("<u4")

_SLICE_BYTES = 3 << 20
_WORD_CACHE_BYTES = 32 << 20

# UTF-8 lead bytes of all whitespace characters, including those only some patterns treat as such.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_PUNCTUATION = "!\"#$%&')*,.:;?@"

# The pre-tokenizer never splits a word made up of Latin letters.
_SINGLE_PRETOKEN_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = 1024
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of up to ``max_tokens``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file readable by the driver; no special tokens are
    added. Returns ``doc_id``, the zero-based chunk index ``piece``, ``start``, ``length``, and
    ``ids`` packed as ``TOKEN_TYPE`` bytes. Only a document's first chunk may be shorter than
    ``max_tokens``. Null or empty text produces just ``end_id``, duplicate rows count as one
    document, and an empty table produces no rows.
    """
    if max_tokens < 1:
        raise ValueError(f"max_tokens must be positive, got {max_tokens}")
    # Broadcast so each worker builds the tokenizer once. Per-task copies would each leak a cache.
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer_file)
    )
    return map_partitions(
        get_document_texts(documents).withColumn("text", make_valid_utf8("text")),
        partial(
            _tokenize_partition,
            tokenizer=tokenizer,
            end_id=end_id,
            max_tokens=max_tokens,
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def load_tokenizer(path: str) -> tuple[Tokenizer, bool]:
    """Return a tokenizer without truncation or padding, and whether per-word encoding is safe."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, _supports_word_splitting(json.loads(tokenizer.to_str()))


class Encoder:
    """Batch text encoder. If ``by_word`` is set, token IDs are cached for each distinct word."""

    def __init__(self, tokenizer: Tokenizer, by_word: bool):
        self._tokenizer = tokenizer
        self._by_word = by_word
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets of each text."""
        if not self._by_word:
            ids, offsets = unnest(
                _to_id_list_array(map(self._encode_text, texts.to_pylist()))
            )
            return numbers(ids), offsets
        if self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        strings = Strings.of(texts)
        split_offsets = _find_safe_split_offsets(strings)
        num_cached = len(self._words)
        # Dictionary indices follow order of appearance, so cached words keep their indices.
        words = pa.concat_arrays(
            [self._words, Strings(strings.data, split_offsets).to_arrow()]
        )
        dict_encoded = words.dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(self._words[num_cached:])]
        )
        ids, offsets = unnest(self._ids.take(dict_encoded.indices[num_cached:]))
        return numbers(ids), offsets[np.searchsorted(split_offsets, strings.offsets)]

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = _to_id_list_array([])

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, bypassing the pre-tokenizer for those that need no splitting."""
        tokenize = self._tokenizer.model.tokenize
        alphabet = _byte_alphabet()
        single_pretoken_mask = pc.match_substring_regex(
            words.cast(pa.large_string()), _SINGLE_PRETOKEN_PATTERN
        )
        return _to_id_list_array(
            (
                [
                    token.id
                    for token in tokenize(word.decode("latin-1").translate(alphabet))
                ]
                if is_single_pretoken
                else self._encode_text(word.decode())
            )
            for word, is_single_pretoken in zip(
                numbers(words), numbers(single_pretoken_mask), strict=True
            )
        )


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = array("I"), [0]
    for id_list in id_lists:
        ids.extend(id_list)
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(offsets, np.array(ids, TOKEN_TYPE))


def _byte_alphabet() -> str:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, others to U+0100 up."""
    latin1_chars = map(chr, range(256))
    substitutes = map(chr, count(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in latin1_chars
    )


def _supports_word_splitting(config: dict) -> bool:
    """Return whether this is a plain byte-level BPE with no token or rule crossing word splits."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not token["content"].startswith("<")
            or set(token["content"]) & set(f" \n{_PUNCTUATION}")
            for token in config.get("added_tokens", [])
        )
    )


def _find_safe_split_offsets(texts: Strings) -> np.ndarray:
    """Return the byte offsets where the byte-level pre-tokenizer is guaranteed to split.

    It splits before the last whitespace character preceding a word, and between a Latin letter and
    punctuation. Whitespace before ``<`` is skipped because an added token may start there.
    """
    raw = texts.data.tobytes()

    def match_bytes(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            raw.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    split_mask = np.zeros(len(raw) + 1, bool)
    split_mask[:-2] = (
        match_bytes(b" \n")[:-1] & ~match_bytes(_WHITESPACE_LEAD_BYTES + b"<")[1:]
    )
    split_mask[texts.offsets[1:] - 1] = False
    is_letter_end = match_bytes(string.ascii_letters.encode()).copy()
    is_letter_end[1:] |= match_bytes(b"\xc3")[:-1] & ~match_bytes("×÷".encode())[1:]
    split_mask[1:-1] |= is_letter_end[:-1] & match_bytes(_PUNCTUATION.encode())[1:]
    split_mask[texts.offsets] = True
    return np.flatnonzero(split_mask)


def _tokenize_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    max_tokens: int,
) -> Iterator[Columns]:
    encoder = Encoder(*tokenizer.value)
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // max_tokens)
        rows = offsets_to_row_indices(lengths_to_offsets(chunk_counts))
        chunk_indices = ranges(np.zeros_like(chunk_counts), chunk_counts)
        ends = (
            token_counts[rows] - (chunk_counts[rows] - 1 - chunk_indices) * max_tokens
        )
        lengths = np.minimum(ends, max_tokens)
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "piece": chunk_indices,
            "start": ends - lengths,
            "length": lengths,
            "ids": Strings(
                ids.view(np.uint8), lengths_to_offsets(lengths) * ids.itemsize
            ).to_arrow(),
        }
