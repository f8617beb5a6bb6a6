"""Tests for word-level tokenization and best-fit decreasing sequence packing."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm.packing import (
    CapacityTree,
    assemble_sequences,
    pack_best_fit,
    plan_best_fit,
)
from tablewright.llm.tokenizing import (
    TOKEN_TYPE,
    Encoder,
    load_tokenizer,
    tokenize_and_split,
)
from tests.llm import brute_force
from tests.llm.support import make_corpus, prose
from tests.support.tables import make_df, collect_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
SPACES = " \n\t\r\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
FRAGMENTS = [*SPACES, *".,!%'<7éàí×語", "  ", "the", "'s", "ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    path = tokenizer_file(request.param)
    return Encoder(*load_tokenizer(path)), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_encoder_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [list(part) for part in np.split(ids, offsets[1:-1])] == expected


@given(st.lists(st.tuples(st.integers(0, 16), st.booleans())), st.integers(1, 17))
def test_capacity_tree_finds_smallest_sufficient_capacity(updates, length):
    tree = CapacityTree(16)
    for capacity, present in updates:
        tree.mark(capacity, present)
    candidates = [
        size for size, present in dict(updates).items() if present and size >= length
    ]
    assert tree.tightest(length) == min(candidates, default=None)


@settings(max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_packing_plan_matches_brute_force_best_fit(lengths):
    sequence_lengths, placed_lengths = Counter(), []
    for placement in plan_best_fit(Counter(lengths), 20):
        assert placement.first_rank == len(placed_lengths)
        for piece_index in range(placement.pieces):
            sequence_index, slot = divmod(piece_index, placement.per_sequence)
            sequence_id = placement.first_sequence + sequence_index
            assert (
                sequence_lengths[sequence_id]
                == placement.first_offset + slot * placement.length
            )
            sequence_lengths[sequence_id] += placement.length
            placed_lengths.append(placement.length)
    assert placed_lengths == sorted(lengths, reverse=True)
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert sorted(sequence_lengths.values()) == brute_force.best_fit_fills(lengths, 20)


def test_packing_plan_stays_small_for_trillions_of_pieces():
    counts = np.random.default_rng(1).integers(1, 10**10, 1024).tolist()
    assert len(list(plan_best_fit(dict(enumerate(counts, 1)), 1024))) < 5000


def test_documents_round_trip_through_packed_sequences(spark):
    texts = {n: prose(n, n) for n in range(25)}
    packed_df = pack_best_fit(
        tokenize_and_split(make_corpus(spark, texts), tokenizer_file(), 50256, 32), 32
    )
    sequences = dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    token_ids = {doc_id: [] for doc_id in texts}
    placements = collect_rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    )
    for doc_id, _, sequence_id, offset, length in placements:
        token_ids[doc_id] += np.frombuffer(sequences[sequence_id], TOKEN_TYPE)[offset:][
            :length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert {
        doc_id: tokenizer.decode(token_ids[doc_id][:-1]) for doc_id in texts
    } == texts
    assert {tokens[-1] for tokens in token_ids.values()} == {50256}


def test_duplicate_pieces_get_distinct_offsets(spark):
    packed_df = pack_best_fit(
        make_df(spark, PIECES_SCHEMA, [(1, 0, 3), (1, 0, 3), (None, None, 2)]), 8
    )
    assert collect_rows(packed_df, "sequence_id", "offset", "length") == [
        (0, 0, 3),
        (0, 3, 3),
        (0, 6, 2),
    ]


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_best_fit(
            make_df(
                spark, PIECES_SCHEMA, [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)]
            ),
            8,
        )
