"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled text on the executors. Only the language-by-bucket
count matrix is collected to the driver, and its log-probabilities are broadcast for scoring.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tablewright.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from tablewright.llm.batches import (
    Columns,
    map_partitions,
    numbers,
    slice_batches,
    struct_column,
)
from tablewright.llm.corpus import deduplicate_by_key, get_document_texts
from tablewright.llm.sparse import SparseRows

UNDETERMINED = "und"

# Maximum model size in cells (languages x buckets), equal to 256 MB of log-probabilities.
MAX_MODEL_CELLS = 1 << 26

_SLICE_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGrams:
    """Character n-grams of 1 to ``longest`` characters, hashed to ``2 ** bits`` buckets.

    Letters are lowercased, and each run of non-letters collapses to a single word boundary.
    """

    longest: int = 4
    bits: int = 18

    def counts(self, texts: pa.Array, letter_mask: np.ndarray) -> SparseRows:
        """Count each text's n-grams by hash bucket. Texts without letters produce empty rows."""
        code_points, offsets = _to_code_points(texts, letter_mask)
        cell_dtype = np.uint32 if len(texts) + 1 << self.bits < 1 << 32 else np.uint64
        row_starts = (offsets_to_row_indices(offsets) << self.bits).astype(cell_dtype)
        cells = np.empty((self.longest, len(code_points)), cell_dtype)
        hashes = np.zeros_like(code_points)
        ends = offsets[1:]
        for length, ngram_cells in enumerate(cells, 1):
            hashes = (
                hashes ^ hashes >> 15 ^ np.roll(code_points, 1 - length)
            ) * _HASH_MULTIPLIER
            np.add(row_starts, hashes >> 32 - self.bits, out=ngram_cells)
            # Route n-grams that cross a text boundary to an extra row, which is dropped below.
            out_of_bounds = (ends[:, None] - np.arange(1, length)).ravel()
            ngram_cells[out_of_bounds[out_of_bounds >= 0]] = len(texts) << self.bits
        rows = SparseRows.counting(cells.ravel(), len(texts) + 1, 1 << self.bits)
        num_entries = rows.offsets[-2]
        counts = rows.values[:num_entries].astype(np.float32)
        return SparseRows(rows.offsets[:-1], rows.features[:num_entries], counts)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: sorted languages, each with a log-prior and a row of log-probabilities."""

    ngrams: NGrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    documents: DataFrame, ngrams: NGrams = NGrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the full text of all documents with non-null ``text`` and ``lang``.

    Duplicate rows count once. Raises ``ValueError`` if the model would exceed ``MAX_MODEL_CELLS``.
    An empty training set produces a model with no languages.
    """
    train_df = deduplicate_by_key(documents.select("doc_id", "text", "lang")).dropna()
    num_buckets = 1 << ngrams.bits
    max_langs = MAX_MODEL_CELLS // num_buckets
    doc_counts = dict(
        sorted(train_df.groupBy("lang").count().limit(max_langs + 1).collect())
    )
    if len(doc_counts) > max_langs:
        raise ValueError(
            f"more than {max_langs} languages need fewer than {ngrams.bits} hash bits"
        )
    languages = list(doc_counts)
    count_fn = partial(_count_partition_ngrams, languages=languages, ngrams=ngrams)
    texts = train_df.select("lang", make_valid_utf8("text").alias("text"))
    totals = (
        map_partitions(texts, count_fn, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.full((len(languages), num_buckets), smoothing)
    counts.ravel()[totals[0].to_numpy()] += totals[1].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_priors = np.log(
        [doc_count / sum(doc_counts.values()) for doc_count in doc_counts.values()]
    )
    return LanguageModel(ngrams, languages, log_priors, log_probabilities)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each ``doc_id`` with its predicted language ``lang_pred`` and probability ``score``.

    Ties resolve to the first language in sort order. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if the model has no languages. Empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.log_priors, model.log_probabilities, _build_letter_mask())
    )
    predict_fn = partial(
        _predict, ngrams=model.ngrams, languages=model.languages, shared=broadcast_model
    )
    prediction = struct_column(
        predict_fn,
        "lang_pred string, score double",
        make_valid_utf8("text"),
        size=_SLICE_BYTES,
    )
    return (
        get_document_texts(documents)
        .select("doc_id", prediction.alias("guess"))
        .select("doc_id", "guess.*")
    )


def _build_letter_mask() -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, that is true for letters."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _to_code_points(
    texts: pa.Array, letter_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased, space-padded words, and the per-text offsets."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).fill_null("").to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    starts = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))[:-1]
    is_letter = letter_mask.take(code_points)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = np.logical_or.reduceat(is_letter, starts)
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    return np.maximum(code_points * is_letter, ord(" "))[keep_mask], lengths_to_offsets(
        lengths
    )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], ngrams: NGrams
) -> Iterator[Columns]:
    """Pre-aggregate a partition's n-gram counts so that a task shuffles each cell at most once."""
    totals = np.zeros(len(languages) << ngrams.bits)
    letter_mask = _build_letter_mask()
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        lang_indices = numbers(pc.index_in(batch["lang"], pa.array(languages))).astype(
            np.int64
        )
        counts = ngrams.counts(batch["text"], letter_mask)
        row_starts = np.repeat(lang_indices << ngrams.bits, np.diff(counts.offsets))
        np.add.at(
            totals, row_starts + counts.features, counts.values.astype(np.float64)
        )
    cells = np.flatnonzero(totals)
    yield {"cell": cells, "n": totals[cells]}


def _predict(
    texts: pa.Array, ngrams: NGrams, languages: list[str], shared: Broadcast
) -> Columns:
    if not languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    log_priors, log_probabilities, letter_mask = shared.value
    counts = ngrams.counts(texts, letter_mask)
    log_joint = (
        np.column_stack([counts.dot(weights) for weights in log_probabilities])
        + log_priors
    )
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    has_letters = np.diff(counts.offsets) > 0
    pred_indices = np.where(has_letters, log_joint.argmax(axis=1), len(languages))
    labels = pa.array([*languages, UNDETERMINED])
    return {"lang_pred": labels.take(pred_indices), "score": posterior * has_letters}
