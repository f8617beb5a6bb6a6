"""Best-fit decreasing bin packing of document pieces into sequences, without further splitting.

Pieces are processed from longest to shortest, and each is assigned to the open sequence with the
smallest remaining capacity that fits it. A segment tree over the remaining capacities finds that
sequence in logarithmic time (Ding et al., 2024).

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. The
packing is therefore planned from the length histogram, whose size does not depend on the corpus,
and Spark derives each piece's placement from its rank. The result matches a single global pass and
avoids the wasted capacity of packing each partition independently.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tablewright.llm.corpus import row_as_struct
from tablewright.operators.numbering import POSITION, number_rows
from tablewright.storage.scratch import materialize, materialize_with_cleanup


class CapacityTree:
    """A segment tree over the remaining capacities of open sequences."""

    def __init__(self, max_capacity: int):
        self._leaves = 1 << max_capacity.bit_length()
        self._most = [0] * (2 * self._leaves)

    def mark(self, capacity: int, present: bool) -> None:
        """Record whether any open sequence has exactly this remaining capacity."""
        node = self._leaves + capacity
        self._most[node] = capacity if present else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])

    def tightest(self, length: int) -> int | None:
        """Return the smallest available capacity that fits ``length``, which must be positive."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most[2 * node] >= length else 2 * node + 1
        return node - self._leaves


class Placement(NamedTuple):
    """Consecutively ranked pieces assigned to consecutive sequences, ``per_sequence`` to each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Yield placements for a histogram of piece lengths. Ranks are 0-based, longest first.

    Each length adds at most two runs of equally filled sequences, and a sequence holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, so ``capacity`` alone bounds the size of the plan.
    """
    tree = CapacityTree(capacity)
    open_runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add_open_run(sequences: range, free_space: int) -> None:
        if sequences:
            open_runs[free_space].append(sequences)
        tree.mark(free_space, bool(open_runs[free_space]))

    add_open_run(range(sum(histogram.values())), capacity)
    rank = 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space = tree.tightest(length)
            run = open_runs[free_space].pop()
            # A sequence stays the best fit for this length until no more such pieces fit in it.
            per_sequence = min(free_space // length, remaining)
            filled = run[: remaining // per_sequence]
            num_placed = len(filled) * per_sequence
            yield Placement(
                length,
                rank,
                num_placed,
                filled.start,
                per_sequence,
                capacity - free_space,
            )
            add_open_run(run[len(filled) :], free_space)
            add_open_run(filled, free_space - per_sequence * length)
            rank = rank + num_placed
            remaining = remaining - num_placed


def pack_best_fit(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Other columns are passed through, so drop unneeded ones first; existing ``sequence_id`` and
    ``offset`` columns are replaced. Sequences are numbered from 0 and filled contiguously from
    offset 0. Ties are broken by ``doc_id`` and ``piece``, so the result does not depend on
    partitioning. Every row, including duplicates, gets its own placement, and an empty table
    returns no rows. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = when(col("length").between(1, capacity), col("length").cast("long"))
    keys = [monotonically_increasing_id().alias("row_id"), "doc_id", "piece"]
    keyed = pieces.select(
        *keys, length.alias("length"), row_as_struct(pieces).alias("row")
    )
    materialized = materialize(keyed)
    placements = materialize_with_cleanup(
        pieces.sparkSession,
        lambda: _assign_placements(materialized.drop("row"), capacity),
    )
    return materialized.join(placements, "row_id").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``ids``, with its pieces' ``doc_ids`` and ``offsets`` in order."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _assign_placements(pieces: DataFrame, capacity: int) -> DataFrame:
    histogram = dict(pieces.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces do not have 1 to {capacity} tokens")
    placements = [
        placement._asdict() for placement in plan_best_fit(histogram, capacity)
    ]
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    plan = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(placements, schema))

    with_sort_key = pieces.withColumn("shortness", -col("length"))
    ranked = number_rows(with_sort_key, ["shortness", "doc_id", "piece", "row_id"]).rows
    assigned = (
        ranked.join(broadcast(plan), "length")
        .withColumn("turn", col(POSITION) - 1 - col("first_rank"))
        .filter("turn >= 0 AND turn < pieces")
    )
    return assigned.selectExpr(
        "row_id",
        "first_sequence + turn div per_sequence AS sequence_id",
        "first_offset + turn % per_sequence * length AS offset",
    )
