"""Suffix-array deduplication: remove all occurrences of long duplicate substrings.

A suffix array over the full corpus would not fit in memory, so it is sparse and partitioned:

1. Each window selects a content-defined *anchor* (a minimizer), so identical windows select the
   same offset. Consecutive windows that share an anchor form a *site*.
2. Sites are bucketed by the hash of their anchor bytes. Single-site buckets need no sorting.
3. Each bucket sorts the suffixes starting at its anchors and the reversed prefixes preceding them.
   Two windows are equal if and only if their common prefixes are long enough in both directions.

Oversized buckets are split into blocks. One representative of each distinct window per block goes
to another pass that uses the entire window as the anchor, until no bucket is oversized.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, lit, pmod, struct, xxhash64

from tablewright.llm.arrays import (
    slice_by_weight,
    offsets_to_row_indices,
    run_offsets,
    find_true_runs,
)
from tablewright.llm.batches import (
    SLICE_BYTES,
    Columns,
    Strings,
    map_groups,
    map_slices,
    numbers,
    struct_column,
    unnest,
)
from tablewright.llm.corpus import count_blocks, get_document_texts
from tablewright.llm.hashing import (
    LOW_BYTE_MASKS,
    hash_ranges,
    sliding_uint64_view,
    odd_constants,
)
from tablewright.llm.spans import SPAN_LIST_TYPE, Spans, join_spans
from tablewright.llm.suffix_sort import sort_suffixes
from tablewright.operators.joins import union_by_name
from tablewright.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# Number of windows per anchor scan, sized to keep the working set in the CPU cache.
_SCAN_WINDOWS = 1 << 15

# A site is bit-packed into one integer: start offset, relative anchor offset, and window count.
_FIELD_BITS = 16


def find_repeated_bytes(
    documents: DataFrame, window: int = 200, bucket_sites: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for byte spans covering all duplicate windows.

    A window is ``window`` bytes of a document's UTF-8 text. It is a duplicate if the same bytes
    occur at any other position, even an overlapping one. All occurrences are reported, including
    the first, and spans may overlap. Null or empty texts, texts shorter than the window, and empty
    tables produce no spans. Duplicate rows count as one document, so they do not match each other.
    ``bucket_sites`` is the size threshold for splitting a bucket and does not affect coverage.
    """
    if not 0 < window < 1 << _FIELD_BITS or bucket_sites < 2:
        raise ValueError(
            "window must be from 1 to 65,535 bytes and bucket_sites at least 2"
        )

    def run_passes() -> DataFrame:
        fragments = get_document_texts(documents).select(
            "doc_id", lit(0).cast("long").alias("origin"), col("text").cast("binary")
        )
        anchor = max(window // 3, 1)
        unresolved = True
        span_dfs = []
        while unresolved:
            result = _sort_pass(fragments, window, anchor, bucket_sites)
            result, metrics = materialize_with_metrics(result, unsettled=count("text"))
            span_dfs.append(result.filter("text IS NULL").drop("text"))
            fragments = result.filter("text IS NOT NULL").withColumnRenamed(
                "start", "origin"
            )
            anchor, unresolved = window, metrics["unsettled"]
        return union_by_name(span_dfs)

    return materialize_with_cleanup(documents.sparkSession, run_passes)


def remove_bytes(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove byte spans from documents.

    Returns ``doc_id``, the original size as ``n_bytes``, the merged removed ranges as ``spans``,
    and the remaining bytes as ``kept``. ``kept`` is binary because a span boundary may split a
    multibyte character. Null text is treated as empty.
    """
    schema = f"n_bytes long, spans {SPAN_LIST_TYPE}, kept binary"
    result_col = struct_column(
        _remove_byte_spans, schema, col("document.text").cast("binary"), col("spans")
    )
    joined = join_spans(documents, spans)
    return joined.select("doc_id", result_col.alias("cut")).select("doc_id", "cut.*")


def _remove_byte_spans(column: pa.Array, lists: pa.Array) -> Columns:
    texts = Strings.of(column)
    spans = Spans.merged(lists)
    remaining_bytes = spans.cut_from(texts).to_arrow()
    return {
        "n_bytes": texts.lengths,
        "spans": spans.to_arrow(),
        "kept": remaining_bytes,
    }


def _sort_pass(
    fragments: DataFrame, window: int, anchor: int, bucket_sites: int
) -> DataFrame:
    """Return duplicate spans (null ``text``) and the fragments that need another pass."""
    find_sites = partial(_find_anchor_sites, window=window, anchor=anchor)
    sites = materialize(
        map_slices(
            fragments, find_sites, "bucket long, doc_id long, origin long, site long"
        )
    )
    candidate_buckets = sites.groupBy("bucket").count().filter("count > 1")
    candidate_buckets = materialize(
        candidate_buckets.select(
            "bucket", count_blocks(col("count"), bucket_sites).alias("blocks")
        )
    )
    block_id = pmod(xxhash64("doc_id", "origin", "site"), col("blocks"))
    site_struct = struct(
        "site",
        xxhash64("bucket", block_id).alias("group"),
        (col("blocks") > 1).alias("split"),
    )
    by_fragment = sites.join(candidate_buckets, "bucket").groupBy("doc_id", "origin")
    candidate_sites = materialize(
        by_fragment.agg(collect_list(site_struct).alias("sites"))
    )
    excerpts = map_slices(
        fragments.join(candidate_sites, ["doc_id", "origin"]),
        partial(_extract_excerpts, window=window),
        "group long, split boolean, doc_id long, start long, lead int, text binary",
    )
    schema = "doc_id long, start long, end long, text binary"
    return map_groups(
        excerpts, partial(_sort_buckets, window=window), schema, by="text"
    )


def _find_anchor_sites(
    batch: pa.RecordBatch, window: int, anchor: int
) -> Iterator[Columns]:
    texts = Strings.of(batch["text"])
    for chunk_start in range(0, len(texts.data) - window + 1, _SCAN_WINDOWS):
        data = texts.data[chunk_start : chunk_start + _SCAN_WINDOWS + window - 1]
        anchors = _find_minimizers(data, window, anchor)
        # Also split sites at the start of each text and at the first window that overruns its end.
        breaks = np.r_[texts.offsets, texts.offsets - window + 1] - chunk_start
        bounds = np.union1d(
            run_offsets(anchors), breaks[(breaks > 0) & (breaks < len(anchors))]
        )
        rows = np.searchsorted(texts.offsets, chunk_start + bounds[:-1], "right") - 1
        within_text = chunk_start + bounds[:-1] + window <= texts.offsets[rows + 1]
        rows = rows[within_text]
        site_offsets = bounds[:-1][within_text]
        counts = np.diff(bounds)[within_text]
        starts = chunk_start + site_offsets - texts.offsets[rows]
        anchor_offsets = anchors[site_offsets] - site_offsets
        yield {
            "bucket": hash_ranges(
                data, anchors[site_offsets], np.full(len(rows), anchor)
            ).view(np.int64),
            "doc_id": batch["doc_id"].take(rows),
            "origin": batch["origin"].take(rows),
            "site": (starts << _FIELD_BITS | anchor_offsets) << _FIELD_BITS | counts,
        }


def _find_minimizers(data: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Return each window's anchor: the leftmost position whose leading bytes hash lowest."""
    num_positions = len(data) - anchor + 1
    hashes = (
        sliding_uint64_view(data)[:num_positions] & LOW_BYTE_MASKS[min(anchor, 8)]
    ) * odd_constants(1)[0]
    min_keys = hashes & ~LOW_BYTE_MASKS[4] | np.arange(num_positions, dtype=np.uint64)
    num_candidates, covered = window - anchor + 1, 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    return (min_keys & LOW_BYTE_MASKS[4]).view(np.int64)


def _extract_excerpts(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    texts = Strings.of(batch["text"])
    sites, offsets = unnest(batch["sites"])
    rows = offsets_to_row_indices(offsets)
    packed_offsets, counts = np.divmod(numbers(sites.field("site")), 1 << _FIELD_BITS)
    starts, anchor_offsets = np.divmod(packed_offsets, 1 << _FIELD_BITS)
    lengths = counts + window - 1
    for chunk in slice_by_weight(lengths, SLICE_BYTES // 4):
        excerpts = texts.excerpts(
            texts.offsets[rows[chunk]] + starts[chunk], lengths[chunk]
        )
        yield {
            "group": sites.field("group")[chunk],
            "split": sites.field("split")[chunk],
            "doc_id": batch["doc_id"].take(rows[chunk]),
            "start": numbers(batch["origin"])[rows[chunk]] + starts[chunk],
            "lead": anchor_offsets[chunk],
            "text": excerpts.to_arrow(),
        }


def _sort_buckets(
    batch: pa.RecordBatch, buckets: np.ndarray, window: int
) -> Iterator[Columns]:
    texts = Strings.of(batch["text"])
    is_duplicate, is_representative = _mark_duplicate_windows(
        texts, numbers(batch["lead"]), buckets, window
    )

    def build_spans(window_mask: np.ndarray, with_text: bool) -> Columns:
        rows, run_starts, run_ends = find_true_runs(window_mask)
        starts = numbers(batch["start"])[rows] + run_starts
        lengths = run_ends - run_starts + window - 1
        text = pa.nulls(len(rows))
        if with_text:
            text = texts.excerpts(texts.offsets[rows] + run_starts, lengths).to_arrow()
        doc_ids = batch["doc_id"].take(rows)
        return {
            "doc_id": doc_ids,
            "start": starts,
            "end": starts + lengths,
            "text": text,
        }

    yield build_spans(is_duplicate, with_text=False)
    yield build_spans(
        is_representative & numbers(batch["split"])[:, None], with_text=True
    )


def _mark_duplicate_windows(
    sites: Strings, anchor_offsets: np.ndarray, buckets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (site, window) masks of each bucket's duplicates and first distinct occurrences."""
    anchors = sites.offsets[:-1] + anchor_offsets
    forward = sort_suffixes(
        sites.data, anchors, sites.lengths - anchor_offsets, buckets
    )
    backward = sort_suffixes(
        sites.data[::-1], len(sites.data) - anchors, anchor_offsets, buckets
    )
    counts = sites.lengths - window + 1
    is_duplicate, is_representative = np.zeros((2, len(sites), counts.max()), bool)
    for prefix_length in range(anchor_offsets.max() + 1):
        rows = np.flatnonzero(
            (prefix_length <= anchor_offsets)
            & (anchor_offsets - prefix_length < counts)
        )
        keys = (
            backward.classes(prefix_length)[rows] << 32
            | forward.classes(window - prefix_length)[rows]
        )
        sort_indices = np.argsort(keys, kind="stable")
        rows = rows[sort_indices]
        runs = run_offsets(keys[sort_indices])
        windows = anchor_offsets[rows] - prefix_length
        sizes = np.diff(runs)
        is_duplicate[rows, windows] = np.repeat(sizes > 1, sizes)
        is_representative[rows[runs[:-1]], windows[runs[:-1]]] = True
    return is_duplicate, is_representative
