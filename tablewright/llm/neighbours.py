"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Nearby vectors rank a fixed set of pivots by distance in nearly the same order. Each vector is
therefore added to the posting lists of its nearest pivots, along with each pivot's position in that
order. A query scans only the posting lists of its own nearest pivots, ranks vectors by Spearman's
footrule between the two permutations, and reranks the top candidates by exact distance.

The index is hash-partitioned by id into evenly sized shards, each with its own inverted index, so
neither a hot pivot nor a heavily duplicated vector can cause task skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from tablewright.llm.arrays import lengths_to_offsets, ranges
from tablewright.llm.batches import Columns, map_groups, map_partitions, numbers
from tablewright.llm.corpus import deduplicate_by_key
from tablewright.operators.joins import union_by_name
from tablewright.storage.scratch import materialize, passing_scratch

_SHARD_SCHEMA = (
    "vec_ids array<long>, vectors array<double>, "
    "list_offsets array<long>, members array<int>, positions array<short>"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots and a materialized table with one row (vectors and posting lists) per shard."""

    pivots: np.ndarray
    depth: int
    shards: DataFrame


@dataclass(frozen=True)
class _SearchParams:
    neighbours: int
    rerank_share: float
    rerank_least: int


def build_index(
    embeddings: DataFrame,
    pivots: int = 1024,
    depth: int = 64,
    shard_vectors: int = 2048,
) -> PermutationIndex:
    """Index each valid (``vec_id``, ``embedding``) row under its ``depth`` nearest pivots.

    The pivots are a sample of at most ``pivots`` distinct vectors; there is no other training.
    Vectors are dropped if they are null, all zero, contain null or non-finite components, or differ
    from the most common dimension. Duplicate rows are indexed once. An empty table produces an
    index that returns no results.
    """
    if min(pivots, depth, shard_vectors) < 1 or depth > np.iinfo(np.int16).max:
        raise ValueError(
            "pivots and shard_vectors must be positive, and depth from 1 to 32,767"
        )
    vectors = materialize(_filter_valid_embeddings(embeddings))
    dimension_counts = vectors.groupBy(size("embedding").alias("length")).count()
    dimension, count = dimension_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    vectors = vectors.filter(size("embedding") == dimension)

    bucket = pmod(xxhash64("vec_id"), lit(max(count, 1)))
    sample_df = (
        vectors.filter(bucket < 4 * pivots + 100)
        .orderBy(bucket, "vec_id")
        .limit(2 * pivots)
    )
    sample = _to_matrix(sample_df.toArrow()["embedding"].combine_chunks(), dimension)
    pivot_vectors = sample[
        np.sort(np.unique(sample, axis=0, return_index=True)[1])[:pivots]
    ]

    shard_id = pmod(F.hash("vec_id"), lit(max(math.ceil(count / shard_vectors), 1)))
    pivots_bc = embeddings.sparkSession.sparkContext.broadcast(pivot_vectors)
    build_shards = partial(_build_shards, pivots=pivots_bc, depth=depth)
    grouped = vectors.withColumn("group", shard_id)
    shards = map_groups(
        grouped, build_shards, _SHARD_SCHEMA, by="embedding", order=["vec_id"]
    )
    return PermutationIndex(pivot_vectors, depth, materialize(shards))


def find_nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    neighbours: int = 10,
    rerank_share: float = 0.15,
    rerank_least: int = 256,
    block_queries: int = 8192,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and Euclidean distance as ``score``.

    ``queries`` has the same columns as the indexed table; invalid queries produce no rows. A query
    never matches its own id. Ties go to the smaller ``vec_id``. In each shard, the ``rerank_share``
    fraction of vectors with the smallest footrule distance (at least ``rerank_least`` vectors) is
    reranked by exact distance; a share of 1 makes the search exact. Queries are broadcast in blocks
    of about ``block_queries``, with one index scan per block.
    """
    if min(neighbours, block_queries) < 1 or not 0 <= rerank_share <= 1:
        raise ValueError(
            "neighbours and block_queries must be positive, and rerank_share 0 to 1"
        )
    spark = queries.sparkSession
    dimension = index.pivots.shape[1]
    params = _SearchParams(neighbours, rerank_share, max(rerank_least, neighbours + 1))
    valid_queries = materialize(
        _filter_valid_embeddings(queries).filter(size("embedding") == dimension)
    )
    num_blocks = max(math.ceil(valid_queries.count() / block_queries), 1)
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    results = []
    for block_id in range(num_blocks):
        block = valid_queries.filter(
            pmod(xxhash64("vec_id"), lit(num_blocks)) == block_id
        ).toArrow()
        vectors = _to_matrix(block["embedding"].combine_chunks(), dimension)
        permutations = _nearest_pivots(vectors, index.pivots, 2 * index.depth)
        queries_bc = spark.sparkContext.broadcast(
            (block["vec_id"].to_numpy(), vectors, permutations)
        )
        candidates = map_partitions(
            index.shards,
            partial(_search_partition, queries=queries_bc, search=params),
            _RESULT_SCHEMA,
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        results.append(materialize(ranked.filter(col("rank") <= neighbours)))
        queries_bc.destroy()
    return union_by_name(results)


def measure_recall(
    index: PermutationIndex,
    queries: DataFrame,
    results: DataFrame,
    neighbours: int = 10,
) -> float:
    """Return the fraction of the queries' true nearest ``neighbours`` present in ``results``.

    Ground truth comes from a brute-force search of the index. ``results`` may also cover other
    queries, so a small sample is enough to tune ``rerank_share`` for new data. Duplicate rows
    count once, and recall is 1 if the ground truth is empty.
    """
    join_keys = ["query_id", "vec_id"]
    with passing_scratch(queries.sparkSession):
        ground_truth = find_nearest_neighbours(
            index, queries, neighbours, rerank_share=1
        )
        total = ground_truth.count()
        return (
            ground_truth.join(results, join_keys, "left_semi").count() / total
            if total
            else 1.0
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    projected = embeddings.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    return deduplicate_by_key(projected, "vec_id", "embedding").filter(is_valid)


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return numbers(vectors.flatten()).astype(np.float64).reshape(-1, dimension)


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Return each vector's nearest pivots in order. Its own norm does not affect the ranking."""
    distances = np.square(pivots).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(distances, axis=1)[:, :depth].astype(np.int32)


def _build_shards(
    batch: pa.RecordBatch, shards: np.ndarray, pivots: Broadcast, depth: int
) -> Iterator[Columns]:
    for start, end in pairwise(shards):
        vectors = _to_matrix(batch["embedding"][start:end], pivots.value.shape[1])
        permutations = _nearest_pivots(vectors, pivots.value, depth)
        members, positions = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), permutations.shape[1]
        )
        yield {
            "vec_ids": [numbers(batch["vec_id"][start:end])],
            "vectors": [vectors.ravel()],
            "list_offsets": [
                lengths_to_offsets(
                    np.bincount(permutations.ravel(), minlength=len(pivots.value))
                )
            ],
            "members": [members.astype(np.int32)],
            "positions": [positions.astype(np.int16)],
        }


def _search_partition(
    batches: Iterator[pa.RecordBatch], queries: Broadcast, search: _SearchParams
) -> Iterator[Columns]:
    """Search every shard in a partition and yield each query's top-k results across them."""
    query_ids, query_vectors, permutations = queries.value
    best_ids = np.zeros((len(query_ids), search.neighbours), np.int64)
    best_scores = np.full(best_ids.shape, np.nan)
    for shard in _iter_shards(batches):
        ids = shard["vec_ids"]
        vectors = shard["vectors"].reshape(-1, query_vectors.shape[1])
        rerank_count = max(
            search.rerank_least, math.ceil(search.rerank_share * len(ids))
        )
        for i, query_id in enumerate(query_ids):
            candidates = _top_k_by_footrule(shard, permutations[i], rerank_count)
            candidates = candidates[ids[candidates] != query_id]
            distances = np.sqrt(
                np.square(vectors[candidates] - query_vectors[i]).sum(axis=1)
            )
            merged_scores = np.concatenate([best_scores[i], distances])
            merged_ids = np.concatenate([best_ids[i], ids[candidates]])
            top_k = np.lexsort((merged_ids, merged_scores))[: search.neighbours]
            best_ids[i], best_scores[i] = merged_ids[top_k], merged_scores[top_k]
    rows, ranks = np.nonzero(~np.isnan(best_scores))
    yield {
        "query_id": query_ids[rows],
        "vec_id": best_ids[rows, ranks],
        "score": best_scores[rows, ranks],
    }


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for row in range(len(batch)):
            yield {
                name: numbers(batch[name][row].values) for name in batch.column_names
            }


def _top_k_by_footrule(
    shard: dict[str, np.ndarray], permutation: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the ``count`` vectors whose pivot order is closest to ``permutation``.

    Ties go to smaller ids. A pivot missing from a permutation is ranked just after the query's last
    pivot. Permutations with no common pivot therefore have the maximum footrule distance, and each
    common pivot reduces it by twice the gap between its later position and that default rank.
    """
    shard_size = len(shard["vec_ids"])
    if count >= shard_size:
        return np.arange(shard_size)
    starts = shard["list_offsets"][permutation]
    lengths = shard["list_offsets"][permutation + 1] - starts
    postings = ranges(starts, lengths)
    max_positions = np.maximum(
        np.repeat(np.arange(len(permutation)), lengths), shard["positions"][postings]
    )
    reductions = np.bincount(
        shard["members"][postings],
        2 * (len(permutation) - max_positions),
        minlength=shard_size,
    )
    return np.argpartition(np.arange(shard_size) - reductions * shard_size, count)[
        :count
    ]
