"""Tests for repeated byte and passage detection, using small alphabets to make repeats frequent."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import suffix_sort
from tablewright.llm.arrays import lengths_to_offsets
from tablewright.llm.hashing import PrefixHashes
from tablewright.llm.passages import (
    PERFECT_COVERS,
    DifferenceCover,
    find_repeated_passages,
    remove_words,
)
from tablewright.llm.repeated_bytes import find_repeated_bytes, remove_bytes
from tests.llm import brute_force
from tests.llm.support import make_corpus, prose
from tests.support.tables import make_df, physical_plan, collect_rows, new_session

SPANS_SCHEMA = "doc_id bigint, start bigint, end bigint"


def covered_positions(spans_df, texts) -> dict[int, set[int]]:
    positions = {doc_id: set() for doc_id in texts}
    for doc_id, start, end in collect_rows(spans_df):
        positions[doc_id].update(range(start, end))
    return positions


def assert_sorted(groups: list[list[bytes]]) -> None:
    strings = [string for group in groups for string in group]
    lengths = np.array([len(string) for string in strings])
    data = np.frombuffer(b"".join(strings), np.uint8)
    bounds = lengths_to_offsets(list(map(len, groups)))
    result = suffix_sort.sort_suffixes(
        data, lengths_to_offsets(lengths)[:-1], lengths, bounds
    )
    for start, end in zip(bounds, bounds[1:]):
        order = sorted(range(start, end), key=strings.__getitem__)
        lcp_lengths = [
            len(commonprefix([strings[a], strings[b]]))
            for a, b in zip(order, order[1:])
        ]
        assert list(result.order[start:end]) == order
        assert list(result.common[start:end]) == [-1, *lcp_lengths]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("\0a", max_size=9).map(str.encode), min_size=1), min_size=1
    )
)
def test_suffix_sort_is_stable_within_groups(groups):
    assert_sorted(groups)


def test_suffix_sort_retries_with_new_base_on_hash_collision(monkeypatch):
    seeds = []

    def hash_with_initial_collision(values, seed):
        seeds.append(seed)
        return PrefixHashes(values * (seed > 0), seed)

    monkeypatch.setattr(suffix_sort, "PrefixHashes", hash_with_initial_collision)
    assert_sorted([[b"abd", b"abc", b"b"]])
    assert seeds == [0, 1]


@pytest.mark.parametrize(("window", "bucket_sites"), [(2, 256), (12, 256), (15, 8)])
def test_repeated_bytes_match_brute_force_across_bucket_sizes(
    spark, window, bucket_sites
):
    rng = random.Random(window)
    texts = {n: "".join(rng.choices("ab", k=rng.randrange(40))) for n in range(80)}
    texts |= {80: "é" * 30, 81: None, 82: "xyz" * 5}
    small_batch_session = new_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    spans_df = find_repeated_bytes(
        make_corpus(small_batch_session, texts), window, bucket_sites
    )
    assert covered_positions(spans_df, texts) == brute_force.repeated_bytes(
        texts, window
    )


def test_repeat_requires_full_window_within_one_document(spark):
    text_a, text_b = (prose(seed, 40).replace("é", "e")[:200] for seed in (1, 2))
    texts = {1: f"<{text_a}>", 2: text_a, 3: f"{text_b[:199]}!", 4: f"{text_b[:199]}?"}
    texts |= {5: text_a[:100], 6: text_a[100:]}
    covered = covered_positions(find_repeated_bytes(make_corpus(spark, texts)), texts)
    assert covered == dict.fromkeys(texts, set()) | {
        1: set(range(1, 201)),
        2: set(range(200)),
    }


def test_remove_bytes_merges_adjacent_spans_and_ignores_character_boundaries(spark):
    spans_df = make_df(
        spark, SPANS_SCHEMA, [(1, 2, 4), (1, 4, 5), (1, 3, 4), (1, 6, 7)]
    )
    [result] = remove_bytes(make_corpus(spark, {1: "aé3456"}), spans_df).collect()
    assert tuple(result) == (1, 7, [(2, 5), (6, 7)], b"a\xc35")


@pytest.mark.parametrize("cover", PERFECT_COVERS, ids=lambda cover: str(cover.period))
def test_difference_cover_aligns_any_two_positions_within_one_period(cover):
    offsets = np.arange(cover.period)
    assert all(
        (cover.holds(offsets) & cover.holds(offsets + shift)).any() for shift in offsets
    )


def test_rejects_incomplete_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))


@pytest.mark.parametrize("window", [1, 10, 14])
def test_repeated_passages_match_brute_force(spark, window):
    rng = random.Random(window)
    words = ["a ", "A ", "a\n", "A \t"]
    texts = {7 - n: "".join(rng.choices(words, k=rng.randrange(45))) for n in range(70)}
    texts[50] = "".join(rng.choices(words, k=3000))
    spans_df = find_repeated_passages(make_corpus(spark, texts), window)
    assert covered_positions(spans_df, texts) == brute_force.repeated_words(
        texts, window
    )


def test_finds_passage_at_every_offset_when_first_occurrence_is_partial(spark):
    passage = prose(0, 50)
    texts = {-1: passage.rpartition(" ")[0], -2: f"{prose(99, 60)} " * 2}
    texts |= {
        shift: f"{prose(shift + 1, shift)} {passage} end{shift}" for shift in range(33)
    }
    expected = {
        doc_id: set(range(doc_id, doc_id + 50)) if doc_id > 0 else set()
        for doc_id in texts
    }
    assert (
        covered_positions(find_repeated_passages(make_corpus(spark, texts)), texts)
        == expected
    )


def test_remove_words_preserves_remaining_whitespace(spark):
    documents_df = make_corpus(spark, {1: " a  b\tc\n\nd e", 2: " f\n", 3: "g h "})
    result_df = remove_words(
        documents_df, make_df(spark, SPANS_SCHEMA, [(1, 1, 2), (1, 4, 5), (3, 0, 2)])
    )
    assert collect_rows(result_df, "doc_id", "n_words", "n_removed", "kept") == [
        (1, 5, 2, " a  c\n\nd "),
        (2, 1, 0, " f\n"),
        (3, 2, 2, ""),
    ]
    assert (
        physical_plan(result_df.filter("n_removed > 0")).count("ArrowEvalPython") == 1
    )
