"""Persist fitted models and indexes as Parquet so they can be reused without refitting.

Each ``save_`` function requires a path that does not exist yet and never overwrites data. A loaded
model or index produces exactly the same results as the original, even if fitted on an empty table.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tablewright.llm.batches import numbers
from tablewright.llm.language import LanguageModel, NGrams
from tablewright.llm.neighbours import PermutationIndex
from tablewright.llm.toxicity import ToxicityModel


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save a toxicity model as a single row."""
    _write_parquet(
        spark,
        path,
        vocabulary=[model.vocabulary.view(np.int64)],
        weights=[model.weights],
    )


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by ``save_toxicity_model``."""
    table = spark.read.parquet(path).select("vocabulary", "weights").toArrow()
    return ToxicityModel(
        _values(table, "vocabulary").view(np.uint64), _values(table, "weights")
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a language model as one row per language, along with its n-gram settings."""
    _write_parquet(
        spark,
        f"{path}/languages",
        place=np.arange(len(model.languages)),
        lang=pa.array(model.languages, pa.string()),
        log_prior=model.log_priors,
        log_probabilities=pa.array(
            list(model.log_probabilities), pa.list_(pa.float32())
        ),
    )
    _write_parquet(
        spark,
        f"{path}/ngrams",
        longest=[model.ngrams.longest],
        bits=[model.ngrams.bits],
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_language_model``."""
    ngrams = NGrams(**spark.read.parquet(f"{path}/ngrams").first().asDict())
    table = spark.read.parquet(f"{path}/languages").toArrow().sort_by("place")
    matrix = _values(table, "log_probabilities").reshape(-1, 1 << ngrams.bits)
    return LanguageModel(
        ngrams, table["lang"].to_pylist(), table["log_prior"].to_numpy(), matrix
    )


def save_index(spark: SparkSession, index: PermutationIndex, path: str) -> None:
    """Save an index. Pivots are written last so a partially written index cannot be loaded."""
    index.shards.write.parquet(f"{path}/shards")
    pivots = index.pivots.ravel()
    dimension = index.pivots.shape[1]
    _write_parquet(
        spark,
        f"{path}/pivots",
        pivots=[pivots],
        dimension=[dimension],
        depth=[index.depth],
    )


def load_index(spark: SparkSession, path: str) -> PermutationIndex:
    """Load an index written by ``save_index``. Pivots are read eagerly and shards lazily."""
    table = spark.read.parquet(f"{path}/pivots").toArrow()
    pivots = _values(table, "pivots").reshape(-1, table["dimension"][0].as_py())
    return PermutationIndex(
        pivots, table["depth"][0].as_py(), spark.read.parquet(f"{path}/shards")
    )


def _write_parquet(
    spark: SparkSession, path: str, **columns: np.ndarray | pa.Array | list
) -> None:
    spark.createDataFrame(pa.table(columns)).write.parquet(path)


def _values(table: pa.Table, column_name: str) -> np.ndarray:
    return numbers(table[column_name].combine_chunks().flatten())
