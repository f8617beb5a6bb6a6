"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Where an
operator produces text, the job reports digests, which are small enough to compare across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    crc32,
    length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from tablewright.llm import warc
from tablewright.llm.decontamination import find_benchmark_matches, count_matched_words
from tablewright.llm.language import fit_language_model, identify_languages
from tablewright.llm.main_text import extract_main_text
from tablewright.llm.near_duplicates import cluster_near_duplicates
from tablewright.llm.neighbours import build_index, find_nearest_neighbours
from tablewright.llm.packing import pack_best_fit
from tablewright.llm.passages import find_repeated_passages, remove_words
from tablewright.llm.repeated_bytes import find_repeated_bytes, remove_bytes
from tablewright.llm.tokenizing import tokenize_and_split
from tablewright.llm.toxicity import fit_toxicity, score_toxicity

TOXIC_FROM = 0.3
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents for training. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_split(
        documents, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(2, folds=4)
    model = fit_toxicity(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and report each payload's size and digest."""
    archives = warc.write_archives(read_table(spark, folder, "pages"))
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = warc.read_archives(spark, archives).withColumns(payload_cols)
    resolved = warc.resolve_revisits(records, inherited=list(payload_cols))
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(1, folds=3)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings and report per-document statistics."""
    documents = read_table(spark, folder, "documents")
    return remove_bytes(documents, find_repeated_bytes(documents, window=200)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document and report per-document statistics."""
    documents = read_table(spark, folder, "documents")
    normalized_text = trim(regexp_replace("kept", r"\s{2,}|[\t-\r]", " "))
    return remove_words(documents, find_repeated_passages(documents, window=50)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text using its host's template."""
    articles = extract_main_text(read_table(spark, folder, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's matched words and benchmark items, for overlaps of 10 or more words.

    An item with a null id still contributes matched words, but is excluded from the item count
    and digest.
    """
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(
        array_distinct(array_compact("matches.item_id").cast("array<string>"))
    )
    return find_benchmark_matches(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        count_matched_words(col("matches")).alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("matches") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and report each piece's placement."""
    pieces = tokenize_documents(read_table(spark, folder, "documents"))
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_best_fit(checksummed, SEQUENCE_TOKENS)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by shingle Jaccard similarity >= 0.85 and flag the first per cluster."""
    clusters = cluster_near_duplicates(
        read_table(spark, folder, "documents"), threshold=0.85
    )
    return clusters.withColumn("kept", col("doc_id") == col("component_id"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours for each id divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 100 = 0"), 10
    )


def _in_fold(fold: int, folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % folds == fold
