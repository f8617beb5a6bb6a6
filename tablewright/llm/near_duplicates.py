"""Near-duplicate clustering using MinHash LSH, odd sketches and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated before any comparison.
2. Documents that share an LSH bucket are candidates. Buckets with the same minimum ``doc_id``,
   their *leader*, are merged into one neighbourhood, so a document is shuffled once per leader
   rather than once per band.
3. Within a task, odd sketches prune most candidates and the full sets verify the rest. Only edges
   that merge two clusters are emitted; candidate pairs are never materialized as rows.

An oversized neighbourhood is split into blocks, each with a copy of its *hub*: the member with the
largest total bucket size, with ties broken by smallest ``doc_id``. Among edited copies the hub is
the original, so they are linked in linear time. If multiple clusters remain, members outside the
largest are compared with every block, unless they have too many unique shingles to match anything.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tablewright.llm import minhash
from tablewright.llm.arrays import row_sums, offsets_to_row_indices
from tablewright.llm.batches import Columns, Strings, map_groups, map_slices, numbers
from tablewright.llm.components import connected_components
from tablewright.llm.corpus import count_blocks, deduplicate_by_key, get_document_texts
from tablewright.llm.hashing import mix64
from tablewright.llm.minhash import ShingleSets
from tablewright.operators.joins import enable_skew_join
from tablewright.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# When sizing blocks, a document has weight 1, plus 1 for each multiple of this many shingles.
_SHINGLES_PER_PLACE = 2048


@dataclass(frozen=True)
class _SimilarityRule:
    threshold: Fraction
    shingle_words: int
    block_documents: int

    def reached(
        self, part: np.ndarray | Column, whole: np.ndarray | Column
    ) -> np.ndarray | Column:
        return part * self.threshold.denominator >= whole * self.threshold.numerator


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_documents: int = 256,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    Shingles are distinct n-grams of ``shingle_words`` words, split on ASCII whitespace with A-Z
    lowercased; shorter texts produce a single shingle. Two documents are linked if the exact
    Jaccard similarity of their shingle sets is at least ``threshold``. ``component_id`` is the
    smallest ``doc_id`` in the connected component. There are no false positives, and a pair exactly
    at the threshold is missed with probability below 1 in 100,000.

    Null, empty and blank texts have no shingles and never match. Input rows are deduplicated, and
    empty input returns no rows. ``block_documents`` bounds per-task memory use.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or block_documents < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and both sizes positive"
        )
    rule = _SimilarityRule(
        Fraction(threshold).limit_denominator(10**6), shingle_words, block_documents
    )

    def build_clusters() -> DataFrame:
        texts = get_document_texts(documents)
        schema = "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"
        sketches = materialize(
            map_slices(texts, partial(_sketch_batch, rule=rule), schema)
        )
        non_empty = sketches.filter("n_shingles > 0")
        canonical_ids = materialize(
            non_empty.groupBy("digest").agg(F.min("doc_id").alias("node"))
        )
        deduplicated = non_empty.join(
            canonical_ids, col("doc_id") == col("node"), "left_semi"
        )
        roots = _link_distinct_sets(deduplicated, texts, rule)
        doc_nodes = sketches.join(canonical_ids, "digest", "left").select(
            "doc_id", "n_shingles", coalesce("node", "doc_id").alias("node")
        )
        return doc_nodes.join(roots, "node", "left").select(
            "doc_id", "n_shingles", coalesce("root", "node").alias("component_id")
        )

    return materialize_with_cleanup(documents.sparkSession, build_clusters)


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each cluster, preserving all columns."""
    duplicates = cluster_near_duplicates(documents, threshold).filter(
        "doc_id != component_id"
    )
    unique_docs = deduplicate_by_key(documents)
    return unique_docs.join(
        duplicates, unique_docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _sketch_batch(batch: pa.RecordBatch, rule: _SimilarityRule) -> Iterator[Columns]:
    sets = ShingleSets.of(batch["text"], rule.shingle_words)
    signatures = sets.samples()
    bands = minhash.hash_bands(
        signatures, minhash.choose_rows_per_band(float(rule.threshold))
    ).view(np.int64)
    digest_parts = [
        row_sums(h, sets.offsets, np.uint64) for h in (sets.hashes, mix64(sets.hashes))
    ]
    yield {
        "doc_id": batch["doc_id"],
        "n_shingles": sets.sizes,
        "digest": _to_binary_array(np.column_stack(digest_parts)),
        "bands": pa.FixedSizeListArray.from_arrays(bands.ravel(), bands.shape[1]),
        "sketch": _to_binary_array(minhash.build_odd_sketches(signatures)),
    }


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix[0].nbytes
    return Strings(matrix.ravel().view(np.uint8), offsets).to_arrow()


def _link_distinct_sets(
    sketches: DataFrame, texts: DataFrame, rule: _SimilarityRule
) -> DataFrame:
    """Return ``node`` and ``root`` for each document connected to one with a smaller ``doc_id``."""
    members = _build_neighbourhoods(sketches)
    hub_scores = members.groupBy("doc_id").agg(F.sum("bucket_mates").alias("company"))
    candidates = sketches.select("doc_id", "n_shingles", "sketch").join(
        hub_scores, "doc_id"
    )
    candidates = materialize(texts.join(candidates, "doc_id"))
    weight = 1 + floor(col("n_shingles") / _SHINGLES_PER_PLACE)
    members = members.join(
        candidates.select("doc_id", "company", weight.alias("places")), "doc_id"
    )
    num_blocks = count_blocks(F.sum("places"), rule.block_documents).alias("blocks")
    hub = min_by("doc_id", struct(-col("company"), "doc_id")).alias("hub")
    members, metrics = materialize_with_metrics(
        members.join(
            enable_skew_join(members.groupBy("leader").agg(num_blocks, hub)), "leader"
        ),
        crowded=count_if(col("blocks") > 1),
    )
    roots = connected_components(_find_links(_hub_blocks(members), candidates, rule))
    if not metrics["crowded"]:
        return roots
    pruned_members = _prune_candidates(members.filter("blocks > 1"), candidates, rule)
    labelled = pruned_members.join(roots, col("doc_id") == col("node"), "left").select(
        "leader", "doc_id", "places", coalesce("root", "doc_id").alias("label")
    )
    cross_block_links = _find_links(
        _stray_tiles(materialize(labelled), rule), candidates, rule
    )
    return connected_components(roots.union(cross_block_links))


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Map each document to the leaders of its shared LSH buckets. Leaders map to themselves too."""
    bands = sketches.select("doc_id", explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    members = bands.join(materialize(buckets.filter("size > 1")), "band").groupBy(
        "leader", "doc_id"
    )
    return materialize(members.agg(F.sum("size").alias("bucket_mates")))


def _hub_blocks(members: DataFrame) -> DataFrame:
    assigned_block = array(pmod(xxhash64("leader", "doc_id"), col("blocks")))
    all_blocks = sequence(lit(0), col("blocks") - 1)
    block_ids = when(col("doc_id") == col("hub"), all_blocks).otherwise(assigned_block)
    return members.withColumn("block", explode(block_ids)).select(
        xxhash64("leader", "block").alias("group"),
        "doc_id",
        col("doc_id").alias("label"),
        lit(True).alias("seeking"),
    )


def _prune_candidates(
    crowded: DataFrame, candidates: DataFrame, rule: _SimilarityRule
) -> DataFrame:
    """Drop members that cannot reach the threshold even if all their shared shingles match.

    This eliminates oversized neighbourhoods of unrelated documents that share a common passage.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        sets = ShingleSets.of(batch["text"], rule.shingle_words)
        doc_ids = batch["doc_id"].take(offsets_to_row_indices(sets.offsets))
        yield {"doc_id": doc_ids, "shingle": sets.hashes.view(np.int64)}

    texts = candidates.select("doc_id", "text").join(crowded, "doc_id", "left_semi")
    doc_freqs = (
        map_slices(texts, explode_shingles, "doc_id long, shingle long")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
    )
    unique_counts = (
        doc_freqs.filter("holders = 1").groupBy("doc_id").agg(count("*").alias("own"))
    )
    doc_stats = unique_counts.join(candidates.select("doc_id", "n_shingles"), "doc_id")
    size = col("n_shingles")
    return crowded.join(
        doc_stats.filter(~rule.reached(size - col("own"), size)), "doc_id", "anti"
    )


def _stray_tiles(members: DataFrame, rule: _SimilarityRule) -> DataFrame:
    """Pair each block of members outside a neighbourhood's largest cluster with every block."""
    clusters = members.groupBy("leader", "label").agg(F.sum("places").alias("places"))
    max_weight = F.max("places")
    layout = clusters.groupBy("leader").agg(
        max_by("label", struct("places", "label")).alias("largest"),
        count_blocks(max_weight, rule.block_documents).alias("main_blocks"),
        count_blocks(F.sum("places") - max_weight, rule.block_documents).alias(
            "stray_blocks"
        ),
    )
    minor_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    in_minor_cluster = col("label") != col("largest")
    doc_hash = xxhash64("doc_id")
    assigned_block = when(in_minor_cluster, pmod(doc_hash, minor_blocks)).otherwise(
        minor_blocks + pmod(doc_hash, main_blocks)
    )
    paired_blocks = sequence(
        lit(0), minor_blocks + when(in_minor_cluster, main_blocks).otherwise(0) - 1
    )
    unresolved = members.join(
        enable_skew_join(layout.filter(minor_blocks > 0)), "leader"
    )
    tile_key = [least(assigned_block, "partner"), greatest(assigned_block, "partner")]
    return unresolved.withColumn("partner", explode(paired_blocks)).select(
        xxhash64("leader", *tile_key).alias("group"),
        "doc_id",
        "label",
        in_minor_cluster.alias("seeking"),
    )


def _find_links(
    tiles: DataFrame, candidates: DataFrame, rule: _SimilarityRule
) -> DataFrame:
    """Return edges between the cluster labels of matching documents.

    Within each ``group``, the query documents (flagged by ``seeking``) are compared with the rest.
    """
    tile_docs = tiles.join(candidates.select("doc_id", "sketch", "text"), "doc_id")
    verify_fn = partial(_verify_tiles, rule=rule)
    sort_order = [desc("seeking"), "doc_id"]
    return map_groups(
        tile_docs, verify_fn, "node long, root long", by="text", order=sort_order
    )


def _verify_tiles(
    batch: pa.RecordBatch, tiles: np.ndarray, rule: _SimilarityRule
) -> Iterator[Columns]:
    sets = ShingleSets.of(batch["text"], rule.shingle_words)
    sketches = Strings.of(batch["sketch"]).data.view(np.uint64).reshape(len(batch), -1)
    labels = numbers(batch["label"])
    is_query = numbers(batch["seeking"])
    roots = np.concatenate(
        [
            _merge_clusters(
                labels[a:b],
                is_query[a:b].sum(),
                sketches[a:b],
                sets.between(a, b),
                rule,
            )
            for a, b in pairwise(tiles)
        ]
    )
    yield {"node": labels[roots != labels], "root": roots[roots != labels]}


def _merge_clusters(
    labels: np.ndarray,
    num_queries: int,
    sketches: np.ndarray,
    sets: ShingleSets,
    rule: _SimilarityRule,
) -> np.ndarray:
    """Compare the first ``num_queries`` documents with later ones and merge matching clusters.

    Returns the smallest label in each document's merged cluster.
    """
    labels = labels.copy()
    sizes = sets.sizes
    bitmaps = None
    min_estimate = minhash.min_plausible_estimate(float(rule.threshold))
    for query in range(min(num_queries, len(labels) - 1)):
        candidates = query + np.flatnonzero(labels[query:] != labels[query])
        estimates = minhash.estimate_jaccard(sketches[query], sketches[candidates])
        if not len(candidates := candidates[estimates >= min_estimate]):
            continue
        if bitmaps is None:
            bitmaps = sets.shared_bitmaps()
        overlap = np.bitwise_count(bitmaps[query] & bitmaps[candidates]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            rule.reached(overlap, sizes[query] + sizes[candidates] - overlap)
        ]
        if len(matches):
            labels_to_merge = np.append(labels[matches], labels[query])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
