"""Tests comparing the permutation index with exact nearest neighbour search."""

import numpy as np
import pytest

from tablewright.llm.neighbours import (
    build_index,
    measure_recall,
    find_nearest_neighbours,
)
from tablewright.llm.queries import embedding_neighbours
from tests.llm import brute_force
from tests.llm.support import read_by_id, table
from tests.support.tables import collect_rows


def recall(neighbours_df, vectors: dict) -> float:
    actual_pairs = set(collect_rows(neighbours_df, "query_id", "vec_id"))
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    expected_pairs = {
        (q, vec_id)
        for q in query_ids
        for _, vec_id in brute_force.nearest(vectors, q, 10)
    }
    assert len(actual_pairs) == len(expected_pairs)
    return len(actual_pairs & expected_pairs) / len(expected_pairs)


def test_recall_on_realistic_embeddings(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    assert (
        recall(
            embedding_neighbours(spark, data_dir), read_by_id(data_dir, "embeddings")
        )
        >= 0.95
    )


def test_recall_across_shards_and_blocks_with_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6000, 32)) * rng.uniform(0.7, 1.4, size=(6000, 1)) + 5
    points[::3] = points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    embeddings = spark.createDataFrame(table("embeddings", vectors.items()))
    index = build_index(embeddings)
    neighbours_df = find_nearest_neighbours(
        index, embeddings.filter("vec_id % 100 = 0"), block_queries=25
    )
    assert index.shards.count() == 3
    assert recall(neighbours_df, vectors) >= 0.95
    duplicates = collect_rows(
        neighbours_df.filter("query_id = 300"), "rank", "vec_id", "score"
    )
    assert duplicates == [(rank + 1, 3 * rank, 0) for rank in range(10)]


def test_small_index_returns_all_candidates_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1.0, 1.0]),
        (5, [1.0, 2.0]),
        (4, [2.0, 1.0]),
        (1, [4.0, 5.0]),
        (2, [0.0, 0.0]),
    ]
    embeddings = spark.createDataFrame(table("embeddings", rows))
    neighbours_df = find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id IN (0, 2)")
    )
    assert collect_rows(neighbours_df) == [
        (0, 1, 4, 1),
        (0, 2, 5, 1),
        (0, 3, 1, pytest.approx(5)),
    ]


def test_measure_recall_matches_brute_force(spark):
    points = np.random.default_rng(2).normal(size=(1000, 32))
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    embeddings = spark.createDataFrame(table("embeddings", vectors.items()))
    coarse_index = build_index(embeddings, pivots=16, depth=2)
    queries = embeddings.filter("vec_id % 100 = 0")
    neighbours_df = find_nearest_neighbours(
        coarse_index, queries, rerank_share=0, rerank_least=40
    )
    assert (
        0
        < measure_recall(coarse_index, queries, neighbours_df.union(neighbours_df))
        == recall(neighbours_df, vectors)
        < 0.9
    )
    assert measure_recall(coarse_index, queries.limit(0), neighbours_df) == 1


def test_rejects_invalid_depth_and_rerank_share(spark):
    embeddings = spark.createDataFrame(table("embeddings", [(0, [1.0])]))
    with pytest.raises(ValueError, match="depth"):
        build_index(embeddings, depth=0)
    with pytest.raises(ValueError, match="rerank_share"):
        find_nearest_neighbours(build_index(embeddings), embeddings, rerank_share=15)
