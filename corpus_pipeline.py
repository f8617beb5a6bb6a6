"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
Rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Null and empty
texts pass the filters as zero-word documents, and empty input produces empty output.

Run ``corpus_pipeline.py TABLES OUTPUT`` to write the final sequences as Parquet.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from tablewright.llm.decontamination import drop_contaminated
from tablewright.llm.near_duplicates import drop_near_duplicates
from tablewright.llm.packing import assemble_sequences, pack_best_fit
from tablewright.llm.passages import find_repeated_passages, remove_words
from tablewright.llm.queries import (
    SEQUENCE_TOKENS,
    TOXIC_FROM,
    tokenize_documents,
    read_table,
)
from tablewright.llm.toxicity import drop_toxic, fit_toxicity
from tablewright.session import build_session
from tablewright.storage.folders import Folder
from tablewright.storage.scratch import (
    materialize,
    materialize_with_cleanup,
    passing_scratch,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled data in ``sf_dir`` and drop flagged ``docs``."""
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(*training_tables), TOXIC_FROM)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80 percent shingle similarity, keeping the first in each group."""
    return drop_near_duplicates(docs, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and drop documents this empties.

    ``n_chars``, if present, is recomputed for modified documents. Other documents are unchanged.
    """
    trimmed_df = remove_words(docs, find_repeated_passages(docs, window=50))
    trimmed_doc = col("document").withField("text", col("kept"))
    if "n_chars" in docs.columns:
        length = F.length("kept").cast(docs.schema["n_chars"].dataType)
        trimmed_doc = trimmed_doc.withField("n_chars", length)
    document = when(col("n_removed") > 0, trimmed_doc).otherwise(col("document"))
    retained_df = trimmed_df.filter("n_removed = 0 OR n_removed < n_words")
    return retained_df.select(document.alias("document")).select("document.*")


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids, checksum and placement."""
    chunks = tokenize_documents(docs).withColumn("ids_crc32", crc32("ids"))
    return pack_best_fit(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet for the next. Only the final output is retained.
    """

    def run_stages() -> DataFrame:
        *filter_stages, final_stage = (stage for _, stage in STAGES)
        docs = read_table(spark, sf_dir, "documents")
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_with_cleanup(spark, run_stages)


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> str:
    """Run the pipeline, write to a new directory under ``output_dir``, and return its path.

    The output has one row per sequence, as produced by ``assemble_sequences``. Previous outputs
    are preserved, and intermediate results are cleaned up.
    """
    folder = Folder.fresh(spark, "sequences", output_dir)
    with passing_scratch(spark):
        assemble_sequences(run(spark, sf_dir)).write.parquet(folder.path)
    return folder.path


def main(argv: Sequence[str] | None = None) -> None:
    """Write sequences for the tables given on the command line and print the output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output", help="folder in which to make a new one for the sequences"
    )
    args = parser.parse_args(argv)
    with build_session() as spark:
        print(write_sequences(spark, args.tables, args.output))


if __name__ == "__main__":
    main()
