"""Tests for suffix arrays over training shards and benchmark contamination matching."""

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    get_longest_matches,
)
from tablewright.llm.suffix_array import SuffixArray
from tests.llm.support import make_corpus, prose, table
from tests.support.tables import physical_plan, collect_rows, collect_values

SYMBOLS = st.lists(st.sampled_from([0, 1, 1, 1, 1, 2, 2, 3]), max_size=60).map(
    lambda s: [*s, 0]
)


def suffixes(symbols: list[int]) -> dict[int, list[int]]:
    return {i: symbols[i : symbols.index(0, i)] for i, s in enumerate(symbols) if s}


@settings(deadline=None)
@given(SYMBOLS)
def test_suffix_array_lists_all_suffixes_in_sorted_order(symbols):
    order = SuffixArray(np.array(symbols)).order
    assert [suffixes(symbols)[i] for i in order] == sorted(suffixes(symbols).values())


@settings(deadline=None, max_examples=300)
@given(SYMBOLS, SYMBOLS, st.integers(1, 5))
def test_maximal_matches_agree_with_brute_force(train, test, min_length):
    expected = [
        (train_pos, test_pos, length)
        for train_pos, train_suffix in suffixes(train).items()
        for test_pos, test_suffix in suffixes(test).items()
        if (length := len(commonprefix([train_suffix, test_suffix]))) >= min_length
        and (train[train_pos - 1] != test[test_pos - 1] or not test[test_pos - 1])
    ]
    matches = SuffixArray(np.array(train)).maximal_matches(
        np.array(test), np.full(len(test), min_length)
    )
    assert sorted(zip(*matches)) == expected


def test_match_offsets_are_independent_of_shard_and_block_sizes(spark):
    item_words = prose(1, 30).split()
    texts = {
        1: " ".join(["x", "y", *item_words[4:16], "z"]),
        2: ";\n".join(item_words[10:]),
        3: " ".join(item_words[:9]),
        4: " ".join(item_words[9:12]),
        5: "So: WHAT_now?",
    }
    items = [(7, " ".join(item_words)), (8, "what now"), (9, prose(2, 30))]
    documents = make_corpus(spark, texts)
    benchmark = spark.createDataFrame(table("benchmark", items))
    expected = [
        (1, [(2, 12, 7, 4)]),
        (2, [(0, 20, 7, 10)]),
        (3, []),
        (4, []),
        (5, [(1, 2, 8, 0)]),
    ]
    for size_options in ({}, {"shard_bytes": 1, "block_bytes": 170}):
        matches_df = find_benchmark_matches(documents, benchmark, **size_options)
        assert collect_rows(matches_df, "doc_id", "matches") == expected
    assert collect_rows(get_longest_matches(matches_df)) == [
        (7, 20, 2, 0, 10),
        (8, 2, 5, 1, 0),
    ]
    clean_df = drop_contaminated(documents, benchmark)
    assert collect_values(clean_df, "doc_id") == [3, 4]
    assert "Exchange" not in physical_plan(clean_df)


def test_benchmark_item_with_null_id_still_flags_contaminated_documents(spark):
    leaked_text = prose(1, 12)
    documents = make_corpus(spark, {1: f"x {leaked_text}", 2: prose(2, 12)})
    benchmark = spark.createDataFrame(
        table("benchmark", [(None, leaked_text), (None, None)])
    )
    matches_df = find_benchmark_matches(documents, benchmark)
    assert collect_rows(matches_df, "doc_id", "matches") == [
        (1, [(1, 12, None, 0)]),
        (2, []),
    ]
    assert collect_values(drop_contaminated(documents, benchmark), "doc_id") == [2]
