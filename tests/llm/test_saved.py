"""Tests that reloaded models and indexes match the originals' results on synthetic tables."""

import pytest
from pyspark.errors import AnalysisException

from tablewright.llm import saved
from tablewright.llm.language import NGrams, fit_language_model, identify_languages
from tablewright.llm.neighbours import build_index, find_nearest_neighbours
from tablewright.llm.queries import read_table
from tablewright.llm.toxicity import fit_toxicity, score_toxicity
from tablewright.storage.scratch import passing_scratch
from tests.support.tables import collect_rows


@pytest.fixture(params=["odd", "empty"])
def training(request, corpora) -> str:
    return corpora[request.param]


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "saved")


def test_toxicity_model_round_trips_and_rejects_overwrite(
    spark, corpora, training, path
):
    model = fit_toxicity(
        *(read_table(spark, training, name) for name in ("documents", "labels"))
    )
    saved.save_toxicity_model(spark, model, path)
    loaded = saved.load_toxicity_model(spark, path)
    docs_df = read_table(spark, corpora["odd"], "documents")
    assert collect_rows(score_toxicity(docs_df, loaded)) == collect_rows(
        score_toxicity(docs_df, model)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        saved.save_toxicity_model(spark, model, path)


def test_language_model_round_trips(spark, corpora, training, path):
    model = fit_language_model(
        read_table(spark, training, "documents"), NGrams(longest=3, bits=12)
    )
    saved.save_language_model(spark, model, path)
    loaded = saved.load_language_model(spark, path)
    docs_df = read_table(spark, corpora["odd"], "documents")
    assert loaded.ngrams == model.ngrams
    assert collect_rows(identify_languages(docs_df, loaded)) == collect_rows(
        identify_languages(docs_df, model)
    )


def test_saved_index_is_usable_after_scratch_cleanup(spark, corpora, training, path):
    queries_df = read_table(spark, corpora["odd"], "embeddings")

    def search(index) -> list[tuple]:
        return collect_rows(
            find_nearest_neighbours(
                index, queries_df, 2, rerank_share=0, rerank_least=3
            )
        )

    with passing_scratch(spark):
        index = build_index(
            read_table(spark, training, "embeddings"), depth=2, shard_vectors=12
        )
        saved.save_index(spark, index, path)
        expected = search(index)
    assert search(saved.load_index(spark, path)) == expected
