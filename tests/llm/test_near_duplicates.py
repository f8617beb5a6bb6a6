"""Tests for MinHash signatures, odd sketches, connected components and near-duplicate clusters."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import minhash, near_duplicates
from tablewright.llm.components import connected_components
from tablewright.llm.near_duplicates import cluster_near_duplicates
from tests.llm import brute_force
from tests.llm.support import make_corpus, prose
from tests.support.tables import make_df, collect_rows, collect_values


def get_component_ids(spark, texts, **options) -> dict[int, int]:
    clusters_df = cluster_near_duplicates(make_corpus(spark, texts), **options)
    return dict(collect_rows(clusters_df, "doc_id", "component_id"))


@pytest.mark.parametrize("similarity", [0.8, 0.85, 0.97])
def test_similar_pairs_have_accurate_jaccard_estimates_and_share_an_lsh_band(
    similarity,
):
    texts = []
    for seed in range(300):
        words = prose(seed, 204).split()
        texts += [" ".join(words), " ".join(words[: 4 + round(200 * similarity)])]
    signatures = minhash.ShingleSets.of(pa.array(texts), 5).samples()
    sketches = minhash.build_odd_sketches(signatures)
    estimates = minhash.estimate_jaccard(sketches[::2], sketches[1::2])
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.std() < 1.3 * np.sqrt(
        similarity * (1 - similarity) / minhash.NUM_PERMUTATIONS
    )
    assert estimates.min() > minhash.min_plausible_estimate(similarity)
    assert minhash.estimate_jaccard(sketches[0], sketches[2:]).max() < 0.3
    bands = minhash.hash_bands(signatures, minhash.choose_rows_per_band(similarity))
    assert (bands[::2] == bands[1::2]).any(axis=1).all()


def test_connected_components_on_long_paths_cycles_and_stars(spark):
    nodes = random.Random(1).sample(range(-200, 200), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        (nodes[150], nodes[0]),
        (nodes[399], nodes[399]),
    ]
    edges += [(nodes[200], leaf) for leaf in nodes[201:350]] * 2
    expected = {
        n: root for n, root in brute_force.components(nodes, edges).items() if n != root
    }
    components_df = connected_components(
        make_df(spark, "one bigint, other bigint", edges)
    )
    assert collect_rows(components_df) == sorted(expected.items())


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    words = prose(1, 104).split()
    other_words = prose(2, 104).split()
    words_by_id = {
        3: words,
        2: words[:89],
        1: words[:77],
        4: other_words,
        5: other_words[:88],
    }
    texts = {
        doc_id: " ".join(doc_words) for doc_id, doc_words in words_by_id.items()
    } | {6: "", 7: "", 8: "A", 9: "a "}
    expected = {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8}
    assert get_component_ids(spark, texts, threshold=0.85) == expected


def test_splitting_dense_neighbourhoods_into_blocks_preserves_components(spark):
    rng, texts = random.Random(2), []
    versions = [prose(1, 150).split()]
    for revision in range(120):
        words = list(rng.choice(versions))
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(150)] = f"edit{revision}"
        versions.append(words)
    texts += [" ".join(words) for words in versions]
    texts += [f"{prose(2, 90)} {prose(10 + n, rng.randrange(40))}" for n in range(100)]
    texts += [prose(3, 20)] * 110
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    expected = brute_force.near_duplicates(texts, "0.8")
    assert 20 < len(set(expected.values())) < 150
    assert get_component_ids(spark, texts, block_documents=16) == expected


def test_edited_copies_cluster_via_original_without_pairwise_comparison(
    spark, monkeypatch
):
    original, tile_counts = prose(1, 70).split(), []
    texts = {
        n: " ".join(original).replace(original[4 + n % 62], f"edit{n}")
        for n in range(300)
    }
    texts[300] = " ".join(original)

    def spy_stray_tiles(*args, original_fn=near_duplicates._stray_tiles):
        tile_counts.append(original_fn(*args).count())
        return original_fn(*args)

    monkeypatch.setattr(near_duplicates, "_stray_tiles", spy_stray_tiles)
    assert set(
        get_component_ids(spark, texts, threshold=0.85, block_documents=16).values()
    ) == {0}
    assert tile_counts == [0]


def test_hub_selection_breaks_centrality_ties_by_smallest_id(spark, monkeypatch):
    texts = {
        2 * n + copy: prose(n, 200) + " more" * copy
        for n in range(20)
        for copy in (0, 1)
    }
    hubs = set()

    def spy_hub_blocks(members, original_fn=near_duplicates._hub_blocks):
        hubs.update(collect_values(members, "hub"))
        return original_fn(members)

    monkeypatch.setattr(near_duplicates, "_hub_blocks", spy_hub_blocks)
    assert set(get_component_ids(spark, texts).values()) == hubs == set(range(0, 40, 2))
