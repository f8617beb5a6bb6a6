"""Benchmark decontamination: find and remove training documents that contain test text.

Each task splits its documents into shards and builds a word-level suffix array for each shard.
Every suffix of every test item is binary-searched in every shard to find the longest verbatim
matches and their positions. Words are compared as strings, and the corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    length,
    lit,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tablewright.llm.arrays import row_indices_to_offsets
from tablewright.llm.batches import Columns, Strings, nest, numbers, struct_column
from tablewright.llm.corpus import deduplicate_by_key, row_as_struct
from tablewright.llm.suffix_array import SuffixArray
from tablewright.llm.words import ALPHANUMERIC, WordOffsets, lower_ascii, split_words
from tablewright.operators.joins import union_by_name
from tablewright.storage.scratch import materialize


@dataclass(frozen=True)
class _Symbols:
    """Texts encoded as vocabulary IDs, each text terminated by a 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: WordOffsets, vocabulary: pa.Array) -> "_Symbols":
        word_ids = numbers(pc.index_in(words.to_arrow(), vocabulary).fill_null(-1)) + 1
        offsets = words.offsets + np.arange(len(words.offsets))
        return cls(np.insert(word_ids, words.offsets[1:], 0), offsets)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return row_indices, positions - self.offsets[row_indices]


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find each document's verbatim matches against a benchmark of ``item_id`` and ``text``.

    Words are runs of letters and digits, with A-Z lowercased; all non-ASCII characters count as
    letters. A match must span at least ``window`` words, or the whole item if it is shorter.
    Returns ``doc_id``, the input row as ``document``, ``n_words``, and ``matches``: all maximal
    matches as structs of ``start`` (word index), ``length``, ``item_id`` and ``item_start``,
    sorted by those fields.

    Null and empty texts on either side have no words and match nothing. Duplicate items count
    once. Distinct texts that share an ID are all searched, as are texts with a null ID. An empty
    benchmark matches nothing. The benchmark is broadcast in blocks of about ``block_bytes``, each
    requiring one scan of the corpus. Neither ``shard_bytes`` nor ``block_bytes`` affects the
    result.
    """
    if window < 1:
        raise ValueError(f"window must be positive, got {window}")
    docs_df = deduplicate_by_key(documents).select(
        col("doc_id").cast("long"), row_as_struct(documents).alias("document")
    )
    item_id_type = benchmark.schema["item_id"].dataType.simpleString()
    match_type = (
        f"struct<start: long, length: long, item_id: {item_id_type}, item_start: long>"
    )

    def search_block(block: DataFrame) -> tuple[DataFrame, Broadcast]:
        items = documents.sparkSession.sparkContext.broadcast(
            _encode_benchmark_items(block, window)
        )
        result = struct_column(
            partial(_search_shard, items=items),
            f"n_words long, matches array<{match_type}>",
            col("document.text").cast("binary"),
            size=shard_bytes,
        )
        return (
            docs_df.select("*", result.alias("found")).select(
                *docs_df.columns, "found.*"
            ),
            items,
        )

    final_block, *other_blocks = _split_benchmark(benchmark, block_bytes)
    match_dfs = []
    for block in other_blocks:
        result_df, items = search_block(block)
        match_dfs.append(
            materialize(result_df.select("doc_id", explode("matches").alias("match")))
        )
        items.destroy()
    result_df = search_block(final_block)[0]
    matches = col("matches")
    if match_dfs:
        matches_df = (
            union_by_name(match_dfs)
            .groupBy("doc_id")
            .agg(collect_list("match").alias("earlier"))
        )
        result_df = result_df.join(matches_df, "doc_id", "left")
        matches = coalesce(concat("matches", "earlier"), matches)
    return result_df.select(
        *docs_df.columns, "n_words", sort_array(matches).alias("matches")
    )


def count_matched_words(matches: Column) -> Column:
    """Count the words of a document that are covered by at least one of its ``matches``."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(match["start"] + match["length"], acc["end"])
        new_words = end - greatest(match["start"], acc["end"])
        return struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), merge_match
    )["words"]


def get_longest_matches(search_results: DataFrame) -> DataFrame:
    """Return each leaked item's longest match across shards, breaking ties by earliest position."""
    matches_df = search_results.select("doc_id", inline("matches"))
    tiebreakers = ["doc_id", "start", "item_start"]
    longest = min_by(
        struct("length", *tiebreakers), struct(-col("length"), *tiebreakers)
    )
    return (
        matches_df.groupBy("item_id")
        .agg(longest.alias("match"))
        .select("item_id", "match.*")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents that match no benchmark item, preserving all columns."""
    result_df = find_benchmark_matches(documents, benchmark, window)
    return result_df.filter(size("matches") == 0).select("document.*")


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    items_df = benchmark.select("item_id", col("text").cast("binary"))
    items_df = items_df.filter("text IS NOT NULL").distinct()
    total_bytes = items_df.agg(F.sum(length("text") + 8)).first()[0] or 1
    num_blocks = -(-total_bytes // block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return (items_df.filter(block_id == i) for i in range(num_blocks))


def _words(texts: pa.Array) -> WordOffsets:
    return split_words(lower_ascii(Strings.of(texts)), ALPHANUMERIC)


def _encode_benchmark_items(block: DataFrame, window: int) -> tuple:
    """Return the items' IDs, vocabulary, symbols, offsets and minimum match lengths."""
    item_ids, texts = (column.combine_chunks() for column in block.toArrow().columns)
    words = _words(texts)
    vocabulary = words.to_arrow().unique()
    min_lengths = np.repeat(np.clip(words.counts, 1, window), words.counts + 1).astype(
        np.int32
    )
    symbols = _Symbols.of(words, vocabulary)
    return item_ids, vocabulary, symbols.values, symbols.offsets, min_lengths


def _search_shard(texts: pa.Array, items: Broadcast) -> Columns:
    item_ids, vocabulary, *symbol_arrays, min_lengths = items.value
    words = _words(texts)
    item_symbols = _Symbols(*symbol_arrays)
    shard_symbols = _Symbols.of(words, vocabulary)
    hits = SuffixArray(shard_symbols.values).maximal_matches(
        item_symbols.values, min_lengths
    )
    sort_indices = np.argsort(hits.train)
    doc_rows, doc_starts = shard_symbols.locate(hits.train[sort_indices])
    item_rows, item_starts = item_symbols.locate(hits.test[sort_indices])
    matches = nest(
        row_indices_to_offsets(doc_rows, len(texts)),
        start=doc_starts,
        length=hits.length[sort_indices],
        item_id=item_ids.take(item_rows),
        item_start=item_starts,
    )
    return {"n_words": words.counts, "matches": matches}
