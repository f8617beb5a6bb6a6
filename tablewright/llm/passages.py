"""Substring deduplication: keep the first occurrence of a long passage and remove later ones.

A *difference cover* modulo a period is a set of residues whose pairwise differences produce every
residue. Anchors are hashed only at word positions in the cover, yet any two copies of a passage
share an anchor within one period, regardless of their offsets.

Each shared anchor is extended, word by word, against its first occurrence in the corpus. A passage
in a million documents therefore costs a million extensions rather than an all-pairs comparison. A
window that does not match that source may still equal a window in another later document. In that
case neither matches the source, and the two are matched by fingerprint instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    greatest,
    lit,
    min_by,
    struct,
)

from tablewright.llm.arrays import (
    slice_by_weight,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    run_offsets,
)
from tablewright.llm.batches import (
    SLICE_BYTES,
    Columns,
    Strings,
    map_slices,
    numbers,
    struct_column,
    unnest,
)
from tablewright.llm.corpus import get_document_texts
from tablewright.llm.hashing import PrefixHashes, mix64
from tablewright.llm.spans import SPAN_LIST_TYPE, Spans, join_spans
from tablewright.llm.words import WordOffsets, split_words
from tablewright.storage.scratch import materialize, materialize_with_cleanup

# Anchors in the same stretch (a block of this many words) are extended together if they align with
# the same source.
_STRETCH_WORDS = 1024


@dataclass(frozen=True)
class DifferenceCover:
    """Residues whose pairwise differences produce every residue modulo ``period``."""

    period: int
    residues: tuple[int, ...]

    def __post_init__(self):
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) != self.period:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the positions that are in the cover."""
        covered = np.isin(np.arange(self.period), np.mod(self.residues, self.period))
        return covered[positions % self.period]


# Perfect difference sets, which are the sparsest possible covers.
PERFECT_COVERS = (
    DifferenceCover(1, (0,)),
    DifferenceCover(3, (0, 1)),
    DifferenceCover(7, (0, 1, 3)),
    DifferenceCover(13, (0, 1, 3, 9)),
    DifferenceCover(21, (0, 1, 4, 14, 16)),
    DifferenceCover(31, (0, 1, 3, 8, 12, 18)),
    DifferenceCover(57, (0, 1, 3, 13, 32, 36, 43, 52)),
    DifferenceCover(73, (0, 1, 3, 7, 15, 31, 36, 54, 63)),
)


def find_repeated_passages(
    documents: DataFrame, window: int = 50, cover: DifferenceCover | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of word spans that occur in an earlier document.

    Words are split on ASCII whitespace and compared without normalization. The spans may overlap,
    and cover exactly the runs of ``window`` words that also occur in a document with a smaller
    ``doc_id``. Repeats within a document and duplicate rows are ignored. Null or empty texts, texts
    shorter than the window and empty tables produce no spans. ``cover`` affects only performance;
    it defaults to the sparsest cover whose anchors span at least a third of the window.
    """
    if window < (cover.period if cover else 1):
        raise ValueError(
            "window must be positive and no shorter than the cover's period"
        )
    cover = cover or [c for c in PERFECT_COVERS if c.period <= window - window // 3][-1]

    def compute_spans() -> DataFrame:
        texts = get_document_texts(documents)
        stretches = _join_texts(_find_alignments(texts, window, cover), texts)
        schema = "doc_id long, start long, end long, high long, low long"
        extend = partial(_extend_matches, window=window)
        extended = materialize(
            map_slices(stretches, extend, schema, size=SLICE_BYTES // 4)
        )
        unmatched = extended.filter("high IS NOT NULL")
        first_occurrences = unmatched.groupBy("high", "low").agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        )
        first_occurrences = materialize(
            first_occurrences.filter("first_id < last_id").drop("last_id")
        )
        duplicates = unmatched.join(first_occurrences, ["high", "low"]).filter(
            "doc_id > first_id"
        )
        span_cols = ["doc_id", "start", "end"]
        return (
            extended.filter("high IS NULL")
            .select(span_cols)
            .union(duplicates.select(span_cols))
        )

    return materialize_with_cleanup(documents.sparkSession, compute_spans)


def remove_words(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove word spans and their trailing whitespace from documents.

    Returns ``doc_id``, the input row as ``document``, ``n_words`` before removal, ``n_removed``,
    the merged removed spans as ``spans``, and the remaining text, otherwise unchanged, as ``kept``.
    A null text has no words and becomes an empty string.
    """
    schema = f"n_words long, n_removed long, spans {SPAN_LIST_TYPE}, kept binary"
    removal = struct_column(
        _remove_word_spans, schema, col("document.text").cast("binary"), col("spans")
    )
    cleaned = join_spans(documents, spans).select(
        "doc_id", "document", removal.alias("cut")
    )
    kept_text = col("kept").cast("string")
    return cleaned.select("doc_id", "document", "cut.*").withColumn("kept", kept_text)


def _remove_word_spans(column: pa.Array, lists: pa.Array) -> Columns:
    texts = Strings.of(column)
    spans = Spans.merged(lists)
    words = split_words(texts)
    rows = offsets_to_row_indices(spans.offsets)
    word_starts = np.append(words.starts, len(texts.data))

    def to_byte_offsets(positions: np.ndarray) -> np.ndarray:
        byte_offsets = (
            word_starts[words.offsets[rows] + positions] - texts.offsets[rows]
        )
        return np.minimum(byte_offsets, texts.lengths[rows])

    cleaned = Spans(
        to_byte_offsets(spans.starts), to_byte_offsets(spans.ends), spans.offsets
    ).cut_from(texts)
    return {
        "n_words": words.counts,
        "n_removed": spans.covered,
        "spans": spans.to_arrow(),
        "kept": cleaned.to_arrow(),
    }


def _find_alignments(
    texts: DataFrame, window: int, cover: DifferenceCover
) -> DataFrame:
    """Align the words around shared anchors with those around the anchors' first occurrences."""
    find_anchors = partial(
        _extract_anchors, length=window - cover.period + 1, cover=cover
    )
    anchors = materialize(
        map_slices(texts, find_anchors, "anchor long, doc_id long, at int")
    )
    sources = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("source_id"),
        min_by("at", "doc_id").alias("source_at"),
        F.max("doc_id").alias("last_id"),
    )
    sources = materialize(sources.filter("source_id < last_id").drop("last_id"))
    shift = col("source_at") - col("at")
    seeds = anchors.join(sources, "anchor").filter(
        "doc_id != source_id OR at != source_at"
    )
    stretch = floor(col("at") / _STRETCH_WORDS).alias("stretch")
    stretches = seeds.groupBy("doc_id", stretch, "source_id", shift.alias("shift")).agg(
        greatest(F.min("at") - (cover.period - 1), lit(0)).alias("start"),
        (F.max("at") + window).alias("end"),
    )
    return materialize(
        stretches.select(
            *("doc_id", "stretch", "start", "end", "shift", "source_id"),
            greatest(col("start") + col("shift"), lit(0)).alias("source_start"),
            (col("end") + col("shift")).alias("source_end"),
        )
    )


def _extract_anchors(
    batch: pa.RecordBatch, length: int, cover: DifferenceCover
) -> Iterator[Columns]:
    words = split_words(Strings.of(batch["text"]))
    rows, starts = words.windows(length)
    positions = starts - words.offsets[rows]
    anchor_indices = np.flatnonzero(cover.holds(positions))
    yield {
        "anchor": PrefixHashes(words.hashes())
        .of(starts[anchor_indices], length)
        .view(np.int64),
        "doc_id": batch["doc_id"].take(rows[anchor_indices]),
        "at": positions[anchor_indices],
    }


def _join_texts(alignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each stretch with its ``text`` and ``alignments``, each including ``source_text``."""
    target_keys = ["doc_id", "start", "end"]
    source_keys = ["source_id", "source_start", "source_end"]
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    stretches = alignments.groupBy("doc_id", "stretch").agg(*bounds)
    excerpt_spans = (
        stretches.select(target_keys).union(alignments.select(source_keys)).distinct()
    )
    # A heavily duplicated document has many excerpts, so bucket them by position to limit skew.
    span_lists = excerpt_spans.groupBy(
        "doc_id", floor(col("start") / (64 * _STRETCH_WORDS))
    ).agg(collect_list(struct("start", "end")).alias("spans"))
    texts_with_spans = texts.join(span_lists.select("doc_id", "spans"), "doc_id")
    schema = "doc_id long, start int, end int, text binary"
    excerpts = materialize(map_slices(texts_with_spans, _extract_excerpts, schema))
    alignment = struct(
        "start", "end", "shift", "source_id", "source_start", "source_text"
    )
    return (
        alignments.join(excerpts.toDF(*source_keys, "source_text"), source_keys)
        .groupBy("doc_id", "stretch")
        .agg(*bounds, collect_list(alignment).alias("alignments"))
        .join(excerpts, target_keys)
    )


def _extract_excerpts(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = split_words(Strings.of(batch["text"]))
    spans, offsets = unnest(batch["spans"])
    rows = offsets_to_row_indices(offsets)
    ends = np.minimum(numbers(spans.field("end")), words.counts[rows])
    byte_starts = words.starts[words.offsets[rows] + numbers(spans.field("start"))]
    lengths = words.ends[words.offsets[rows] + ends - 1] - byte_starts
    for chunk in slice_by_weight(lengths, SLICE_BYTES // 4):
        yield {
            "doc_id": batch["doc_id"].take(rows[chunk]),
            "start": spans.field("start")[chunk],
            "end": spans.field("end")[chunk],
            "text": words.texts.excerpts(byte_starts[chunk], lengths[chunk]).to_arrow(),
        }


def _compare_windows(
    batch: pa.RecordBatch, target: WordOffsets, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each aligned window's first word index and whether it matches an earlier source."""
    alignments, offsets = unnest(batch["alignments"])
    start, end, shift, source_id, source_start = map(numbers, alignments.flatten()[:-1])
    source = split_words(Strings.of(alignments.field("source_text")))
    stretch = offsets_to_row_indices(offsets)
    target_starts = target.offsets[stretch] + start - numbers(batch["start"])[stretch]
    lengths = np.minimum(end - start, target.offsets[stretch + 1] - target_starts)
    is_earlier = source_id < numbers(batch["doc_id"])[stretch]

    bounds = lengths_to_offsets(lengths)
    rows = offsets_to_row_indices(bounds)
    word_indices = ranges(target_starts, lengths)
    source_positions = ranges(start + shift - source_start, lengths)
    is_match = (
        (source_positions >= 0)
        & (source_positions < source.counts[rows])
        & is_earlier[rows]
    )
    source_hashes = source.hashes()[(source.offsets[rows] + source_positions)[is_match]]
    is_match[is_match] = target.hashes()[word_indices[is_match]] == source_hashes
    match_cumsum = lengths_to_offsets(is_match)
    window_starts = ranges(bounds[:-1], (lengths - window + 1).clip(0))
    return (
        word_indices[window_starts],
        match_cumsum[window_starts + window] - match_cumsum[window_starts] == window,
    )


def _extend_matches(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Yield the spans that match an earlier source, then fingerprints of the unmatched windows."""
    target = split_words(Strings.of(batch["text"]))
    doc_ids = numbers(batch["doc_id"])
    hashes = target.hashes()
    rows = offsets_to_row_indices(target.offsets)
    positions = ranges(numbers(batch["start"]), target.counts)
    window_starts, matches = _compare_windows(batch, target, window)
    is_aligned, is_matched = np.zeros((2, len(rows)), bool)
    is_aligned[window_starts] = is_matched[window_starts[matches]] = True
    matched = np.flatnonzero(is_matched)
    unmatched = np.flatnonzero(is_aligned & ~is_matched)
    runs = run_offsets(matched - np.arange(len(matched)), rows[matched])
    first_windows = matched[runs[:-1]]
    last_windows = matched[runs[1:] - 1]
    yield {
        "doc_id": doc_ids[rows[first_windows]],
        "start": positions[first_windows],
        "end": positions[last_windows] + window,
        "high": pa.nulls(len(first_windows)),
        "low": pa.nulls(len(first_windows)),
    }
    yield {
        "doc_id": doc_ids[rows[unmatched]],
        "start": positions[unmatched],
        "end": positions[unmatched] + window,
        "high": PrefixHashes(hashes, seed=1).of(unmatched, window).view(np.int64),
        "low": PrefixHashes(mix64(hashes), seed=2).of(unmatched, window).view(np.int64),
    }
