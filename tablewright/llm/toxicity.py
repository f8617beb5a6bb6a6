"""A toxicity classifier regularised to be invariant to the identity groups a text mentions.

The model is a logistic regression over words and word prefixes. Labelled toxic text mentions some
groups far more often than clean text does, so a plain model learns to flag the identity terms
themselves. To counter this, identity terms in labelled sentences are swapped and the squared logit
difference is added to the loss (counterfactual logit pairing; Garg et al., 2019).

Term weights are non-negative, so friendly words cannot offset an insult.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    make_valid_utf8,
    md5,
    pmod,
    size,
    unhex,
    xxhash64,
)

from tablewright.llm.arrays import offsets_to_row_indices, run_offsets
from tablewright.llm.batches import Columns, Strings, map_slices, numbers, struct_column
from tablewright.llm.corpus import deduplicate_by_key, get_document_texts
from tablewright.llm.hashing import LOW_BYTE_MASKS, mix64, sliding_uint64_view
from tablewright.llm.identity_terms import IDENTITY_TERMS, generate_counterfactuals
from tablewright.llm.sparse import SPARSE_ROW_TYPE, SparseRows
from tablewright.llm.words import ALPHANUMERIC, WordOffsets, split_words
from tablewright.storage.scratch import materialize_with_metrics, passing_scratch

# Word prefixes of these byte lengths are also terms, to cover unseen forms of a known stem.
_STEM_BYTES = (4, 5, 6, 7, 8)

# Lead byte and length of the UTF-8 sequences treated as punctuation and symbols, not letters.
_SYMBOL_SEQUENCES = ((0xC2, 2), (0xE2, 3))

_FILTER_BITS = 20
_TRAINING_STEPS = 400


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``rows_per_class`` caps the sample of distinct labelled texts that the vocabulary is built from.
    ``sentence_pairs`` caps the distinct counterfactual pairs, keeping the most frequent. Together
    they limit the rows collected to the driver. ``pairing`` is the counterfactual penalty weight;
    0 disables it. ``sparsity`` is the L1 penalty on term weights.
    """

    rows_per_class: int = 10_000
    sentence_pairs: int = 20_000
    pairing: float = 10.0
    sparsity: float = 0.3
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes and their weights, followed by the length weight and the intercept."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null is scored as empty text."""
        return struct_column(self._scores, "score double", make_valid_utf8(text))[
            "score"
        ]

    def _scores(self, texts: pa.Array) -> Columns:
        return {
            "score": _sigmoid(
                _extract_features(texts, self.vocabulary).dot(self.weights)
            )
        }


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1, joined on ``doc_id``.

    Other values, null labels and labels without a document are ignored. Duplicate texts count once,
    under their lowest id, and conflicting labels resolve to toxic. Unless both classes are present,
    every text scores approximately the fraction of toxic labels, or 0 if there are no labels.
    Sampling uses a hash of the id, so training is deterministic.
    """
    with passing_scratch(documents.sparkSession):
        sample, class_counts = materialize_with_metrics(
            _stratified_sample(
                get_document_texts(documents), labels, config.rows_per_class
            ),
            toxic=count_if(col("toxic")),
            clean=count_if(~col("toxic")),
        )
        if not (class_counts["toxic"] and class_counts["clean"]):
            intercept = 30.0 if class_counts["toxic"] else -30.0
            return ToxicityModel(np.zeros(0, np.uint64), np.array([0.0, intercept]))
        vocabulary = _select_toxic_terms(
            sample, class_counts["toxic"], class_counts["clean"]
        )
        examples = _labelled_features(sample, vocabulary)
        pairs = _counterfactual_features(sample, vocabulary, config)
    return ToxicityModel(
        vocabulary, _fit_weights(examples, pairs, len(vocabulary), config)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` per document. Texts without words get the model's prior."""
    return get_document_texts(documents).select(
        "doc_id", model.score(col("text")).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the documents that score below ``threshold``, preserving all columns."""
    return deduplicate_by_key(documents).filter(model.score(col("text")) < threshold)


def _words(texts: pa.Array) -> WordOffsets:
    lowercased = Strings.of(pc.utf8_lower(texts))
    data = lowercased.data.copy()
    for lead_byte, length in _SYMBOL_SEQUENCES:
        data[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = ord(" ")
    return split_words(Strings(data, lowercased.offsets), ALPHANUMERIC)


def _extract_terms(words: WordOffsets) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and term hashes for whole words, then for each prefix length."""
    rows = offsets_to_row_indices(words.offsets)
    lengths = words.ends - words.starts
    yield rows, words.hashes()
    prefixes = sliding_uint64_view(words.texts.data)[words.starts]
    for prefix_length in _STEM_BYTES:
        eligible = np.flatnonzero(lengths > prefix_length)
        rows = rows[eligible]
        lengths = lengths[eligible]
        prefixes = prefixes[eligible]
        yield rows, mix64(prefixes & LOW_BYTE_MASKS[prefix_length])


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Build one sparse row per text: log-scaled term counts, log-scaled length and a bias term."""
    words = _words(texts)
    num_features = len(vocabulary) + 2
    bloom_filter = np.zeros(1 << _FILTER_BITS, bool)
    bloom_filter[vocabulary >> 64 - _FILTER_BITS] = True
    row_ends = np.arange(1, len(texts) + 1) * num_features
    flat_indices = [row_ends - 2, row_ends - 1]
    for rows, terms in _extract_terms(words):
        candidates = np.flatnonzero(
            bloom_filter[(terms >> 64 - _FILTER_BITS).view(np.int64)]
        )
        term_ids = np.searchsorted(vocabulary, terms[candidates])
        in_vocabulary = vocabulary.take(term_ids, mode="clip") == terms[candidates]
        flat_indices.append((rows[candidates] * num_features + term_ids)[in_vocabulary])
    counts = SparseRows.counting(np.concatenate(flat_indices), len(texts), num_features)
    values = 1 + np.log(counts.values)
    values[counts.offsets[1:] - 2] = np.log1p(words.counts / 100)
    return replace(counts, values=values.astype(np.float32))


def _stratified_sample(
    texts: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Sample distinct labelled texts per class, with a ``weight`` that restores the class ratio."""
    toxic = col("toxic").cast("int")
    labelled = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic == 1).alias("toxic"))
    )
    # Deduplicate before sampling so that duplicates do not displace other texts.
    digests = texts.select("doc_id", unhex(md5("text")).alias("digest"))
    grouped = labelled.join(digests, "doc_id").groupBy("digest")
    labelled, class_counts = materialize_with_metrics(
        grouped.agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        ).drop("digest"),
        toxic=count_if(col("toxic")),
        clean=count_if(~col("toxic")),
    )

    def sample_class(is_toxic: bool, class_size: int) -> DataFrame:
        bucket = pmod(xxhash64("doc_id"), lit(max(class_size, 1)))
        candidates = labelled.filter(
            (col("toxic") == is_toxic) & (bucket < 2 * rows_per_class + 100)
        )
        weight = lit(max(class_size / rows_per_class, 1.0))
        return (
            candidates.orderBy(bucket, "doc_id")
            .limit(rows_per_class)
            .withColumn("weight", weight)
        )

    selected = sample_class(True, class_counts["toxic"]).union(
        sample_class(False, class_counts["clean"])
    )
    sample = texts.join(broadcast(selected), "doc_id")
    return sample.withColumn("text", make_valid_utf8("text")).hint("rebalance")


def _select_toxic_terms(
    sample: DataFrame, num_toxic: int, num_clean: int
) -> np.ndarray:
    """Return all terms overrepresented in the toxic class. The L1 penalty prunes them later."""

    def count_documents(batch: pa.RecordBatch) -> Iterator[Columns]:
        rows, terms = map(
            np.concatenate, zip(*_extract_terms(_words(batch["text"])), strict=True)
        )
        encoded = pa.array(terms.view(np.int64)).dictionary_encode()
        flat_indices = np.sort(
            numbers(encoded.indices).astype(np.int64) * len(batch) + rows
        )
        term_ids, rows = np.divmod(
            flat_indices[run_offsets(flat_indices)[:-1]], len(batch)
        )
        is_toxic = numbers(batch["toxic"])[rows]
        num_terms = len(encoded.dictionary)
        yield {
            "term": encoded.dictionary,
            "toxic": np.bincount(term_ids[is_toxic], minlength=num_terms),
            "clean": np.bincount(term_ids[~is_toxic], minlength=num_terms),
        }

    counts = map_slices(
        sample, count_documents, "term long, toxic long, clean long", size=2 << 20
    )
    toxic_freq = F.sum("toxic")
    clean_freq = F.sum("clean")
    is_toxic_term = (toxic_freq >= min(2, num_toxic)) & (
        toxic_freq / num_toxic > 2 * clean_freq / num_clean
    )
    toxic_terms = (
        counts.groupBy("term").agg(is_toxic_term.alias("leans")).filter("leans")
    )
    return np.sort(
        toxic_terms.select("term").toArrow()["term"].to_numpy().view(np.uint64)
    )


def _labelled_features(sample: DataFrame, vocabulary: np.ndarray) -> pa.Table:
    def featurize(texts: pa.Array) -> Columns:
        return {"features": _extract_features(texts, vocabulary).to_arrow()}

    features = struct_column(featurize, f"features {SPARSE_ROW_TYPE}", col("text"))[
        "features"
    ]
    examples = sample.select("doc_id", "toxic", "weight", features.alias("features"))
    return examples.toArrow().sort_by("doc_id")


def _counterfactual_features(
    sample: DataFrame, vocabulary: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Return the features that differ within each counterfactual pair, with their ``count``."""
    groups = [[term.lower() for term in group] for group in config.identity_terms]
    identity_hashes = _words(pa.array([" ".join(map(" ".join, groups))])).hashes()

    def featurize(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = _words(batch["text"])
        matched_rows = np.unique(
            offsets_to_row_indices(words.offsets)[
                np.isin(words.hashes(), identity_hashes)
            ]
        )
        texts = pc.utf8_lower(batch["text"].take(matched_rows)).to_pylist()
        if pairs := [
            pair for text in texts for pair in generate_counterfactuals(text, groups)
        ]:
            features = (
                _extract_features(pa.array(side), vocabulary)
                for side in zip(*pairs, strict=True)
            )
            yield dict(
                zip(
                    ("original", "swapped"),
                    (f.to_arrow() for f in features),
                    strict=True,
                )
            )

    schema = f"original {SPARSE_ROW_TYPE}, swapped {SPARSE_ROW_TYPE}"
    pairs = map_slices(sample.select("text"), featurize, schema).filter(
        "original != swapped"
    )
    # The length, the bias and any shared terms cancel out in the penalty. Dropping them lets
    # sentences with the same swap group together regardless of vocabulary size.
    original, swapped = (F.slice(side, 1, size(side) - 2) for side in pairs.columns)
    pair_counts = pairs.groupBy(
        array_except(original, swapped).alias("original"),
        array_except(swapped, original).alias("swapped"),
    ).count()
    top_pairs = pair_counts.orderBy(desc("count"), *pairs.columns).limit(
        config.sentence_pairs
    )
    return top_pairs.toArrow()


def _fit_weights(
    examples: pa.Table, pairs: pa.Table, num_terms: int, config: TrainingConfig
) -> np.ndarray:
    """Minimize log loss plus both penalties with Adam, keeping term weights non-negative."""
    features, original, swapped = (
        SparseRows.from_arrow(column.combine_chunks())
        for column in (examples["features"], pairs["original"], pairs["swapped"])
    )
    labels = examples["toxic"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    sample_weights = sample_weights / sample_weights.mean()
    pair_weights = 2 * config.pairing * pairs["count"].to_numpy()
    num_features = num_terms + 2
    weights, first_moment, second_moment = np.zeros((3, num_features))
    for step in range(1, _TRAINING_STEPS + 1):
        errors = sample_weights * (_sigmoid(features.dot(weights)) - labels)
        logit_diffs = pair_weights * (original.dot(weights) - swapped.dot(weights))
        gradient = features.weighted_sum(errors, num_features)
        gradient += original.weighted_sum(
            logit_diffs, num_features
        ) - swapped.weighted_sum(logit_diffs, num_features)
        gradient[:num_terms] += config.sparsity
        gradient[num_terms] += weights[num_terms]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        weights -= 0.3 * (1 - step / _TRAINING_STEPS) * direction
        weights[:num_terms] = np.maximum(weights[:num_terms], 0)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
