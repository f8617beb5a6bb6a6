"""Document spans: half-open ranges ``[start, end)``, measured in bytes or words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from tablewright.llm.arrays import (
    lengths_to_offsets,
    row_indices_to_offsets,
    row_sums,
    offsets_to_row_indices,
)
from tablewright.llm.batches import Strings, nest, numbers, unnest
from tablewright.llm.corpus import deduplicate_by_key, row_as_struct

SPAN_LIST_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Spans:
    """Sorted, disjoint spans for a batch of texts, with offsets delimiting each text's spans."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def merged(cls, span_lists: pa.Array) -> "Spans":
        """Build from a column of span lists, merging overlapping or adjacent spans."""
        spans, offsets = unnest(span_lists)
        # Shift each text's spans into a disjoint range so all can be merged in a single pass.
        base_offsets = offsets_to_row_indices(offsets) << 32
        starts, ends = (
            np.sort(base_offsets + numbers(spans.field(name)))
            for name in ("start", "end")
        )
        gaps = np.ones(len(starts) + 1, bool)
        gaps[1:-1] = starts[1:] > ends[:-1]
        rows, starts = np.divmod(starts[gaps[:-1]], 1 << 32)
        return cls(
            starts,
            ends[gaps[1:]] % (1 << 32),
            row_indices_to_offsets(rows, len(span_lists)),
        )

    @property
    def covered(self) -> np.ndarray:
        """The total span length for each text."""
        return row_sums(self.ends - self.starts, self.offsets)

    def cut_from(self, texts: Strings) -> Strings:
        """Return ``texts`` with these byte spans removed."""
        base_offsets = texts.offsets[offsets_to_row_indices(self.offsets)]
        bounds = np.column_stack(
            [base_offsets + self.starts, base_offsets + self.ends]
        ).ravel()
        segment_lengths = np.diff(bounds, prepend=0, append=len(texts.data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        return Strings(
            texts.data[keep_mask], lengths_to_offsets(texts.lengths - self.covered)
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow column of span lists."""
        return nest(self.offsets, start=self.starts, end=self.ends)


def join_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, the row as ``document``, and ``spans`` for each document with an ID."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    document_structs = deduplicate_by_key(documents).select(
        col("doc_id").cast("long"), row_as_struct(documents).alias("document")
    )
    return document_structs.join(spans_by_doc, "doc_id", "left")
