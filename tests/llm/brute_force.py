"""Pure-Python reference implementations of the operators. Texts are keyed by document id."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from fractions import Fraction
from itertools import combinations

Texts = Mapping[int, str | None]


def encode_texts(texts: Texts) -> dict[int, bytes]:
    return {doc_id: (texts[doc_id] or "").encode() for doc_id in sorted(texts)}


def windows(items: bytes | tuple, length: int) -> list:
    return [items[i : i + length] for i in range(len(items) - length + 1)]


def covered(starts: list[int], length: int) -> set[int]:
    ends = [
        min(start + length, next_start)
        for start, next_start in zip(starts, [*starts[1:], math.inf])
    ]
    return {i for start, end in zip(starts, ends) for i in range(start, end)}


def repeated_bytes(texts: Texts, window: int) -> dict[int, set[int]]:
    hashes_by_doc = {
        doc_id: list(map(hash, windows(data, window)))
        for doc_id, data in encode_texts(texts).items()
    }
    counts = Counter(
        window_hash for hashes in hashes_by_doc.values() for window_hash in hashes
    )
    return {
        doc_id: covered(
            [i for i, window_hash in enumerate(hashes) if counts[window_hash] > 1],
            window,
        )
        for doc_id, hashes in hashes_by_doc.items()
    }


def repeated_words(texts: Texts, window: int) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id, data in encode_texts(texts).items():
        ngrams = windows(tuple(data.split()), window)
        removed[doc_id] = covered(
            [i for i, ngram in enumerate(ngrams) if ngram in seen], window
        )
        seen.update(ngrams)
    return removed


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def benchmark_hits(
    texts: Texts, items: list[tuple], window: int
) -> dict[int, tuple[set, set]]:
    """Return each document's matched word positions and the matching benchmark item ids."""
    inverted_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize_words(text):
            for ngram in windows(words, min(window, len(words))):
                inverted_index[ngram].add(item_id)
    lengths, hits = set(map(len, inverted_index)), {}
    for doc_id, text in texts.items():
        positions, item_ids = hits[doc_id] = set(), set()
        for length in lengths:
            for start, words in enumerate(windows(tokenize_words(text), length)):
                if words in inverted_index:
                    positions.update(range(start, start + length))
                    item_ids.update(inverted_index[words] - {None})
    return hits


def shingles(text: str | None, length: int = 5) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        map(hash, windows(words, min(length, len(words))) if words else ())
    )


def components(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def near_duplicates(texts: Texts, threshold: str) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    min_jaccard = Fraction(threshold)

    def is_similar(left: frozenset, right: frozenset) -> bool:
        if 2 * min(len(left), len(right)) < max(len(left), len(right), 1):
            return False
        overlap = len(left & right)
        return overlap > 0 and overlap >= min_jaccard * (
            len(left) + len(right) - overlap
        )

    pairs = combinations(shingle_sets, 2)
    return components(
        list(shingle_sets),
        [(a, b) for a, b in pairs if is_similar(shingle_sets[a], shingle_sets[b])],
    )


def best_fit_fills(lengths: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def nearest(
    vectors: Mapping[int, list[float]], query_id: int, count: int
) -> list[tuple[float, int]]:
    candidates = [
        (math.dist(vectors[query_id], v), vec_id)
        for vec_id, v in vectors.items()
        if vec_id != query_id
    ]
    return sorted(candidates)[:count]
