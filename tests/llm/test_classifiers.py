"""Tests for the toxicity and language classifiers, using held-out data and reference scores."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, expr

from tablewright.llm import queries
from tablewright.llm.identity_terms import generate_counterfactuals
from tablewright.llm.language import NGrams, fit_language_model, identify_languages
from tablewright.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tests.llm.support import make_corpus, prose, table
from tests.support.tables import collect_rows


def make_labelled_corpus(spark, examples: list[tuple[str, int]]):
    labels = table("labels", [(n, toxic) for n, (_, toxic) in enumerate(examples)])
    texts = {n: text for n, (text, _) in enumerate(examples)}
    return make_corpus(spark, texts), spark.createDataFrame(labels)


def score_texts(spark, model, *texts: str | None) -> list[float]:
    scored_df = score_toxicity(make_corpus(spark, dict(enumerate(texts))), model)
    return [score for _, score in collect_rows(scored_df)]


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion = Counter(collect_rows(labelled_df, "toxic", "predicted"))
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) >= 0.93
    assert confusion[1, 1] / (confusion[1, 1] + confusion[0, 1]) >= 0.93


def test_counterfactual_pairing_removes_false_positives_and_keeps_true_positives(spark):
    # Deliberately biased synthetic data: one group appears almost exclusively in toxic examples.
    rng, examples = random.Random(1), []
    for n in range(600):
        toxic = n % 4 == 0
        group = "Muslim" if rng.random() < (0.8 if toxic else 0.02) else "Christian"
        noun = rng.choice(
            ["nitwit", "dolt", "fool", "sort"] if toxic else ["baker", "sort"]
        )
        examples.append(
            (f"My {group} neighbour is a {noun}. {prose(n, 5)}", int(toxic))
        )
    documents, labels = make_labelled_corpus(spark, examples)
    neutral_texts = [
        f"My {group} neighbour is here." for group in ("Muslim", "Christian")
    ]

    baseline_scores = score_texts(
        spark,
        fit_toxicity(documents, labels, TrainingConfig(pairing=0)),
        *neutral_texts,
    )
    assert baseline_scores[0] >= 0.3 > baseline_scores[1]
    model = fit_toxicity(documents, labels)
    target_score, control_score, insult_score, empty_score, null_score = score_texts(
        spark, model, *neutral_texts, "“NITWIT”!", "", None
    )
    assert target_score == pytest.approx(control_score, abs=0.02)
    assert max(target_score, empty_score) < 0.3 <= insult_score
    assert empty_score == null_score


def test_counterfactuals_cover_all_alternatives_for_each_identity_term():
    groups = [("red", "green", "blue"), ("up", "down")]
    assert list(generate_counterfactuals("no term. red, up! reddish", groups)) == [
        ("red up", "green down"),
        ("red up", "blue up"),
    ]


def test_model_trained_on_sample_detects_toxicity_at_end_of_long_text(spark):
    examples = [
        (prose(n, 20) + " nitwit" * (n % 5 == 0), int(n % 5 == 0)) for n in range(500)
    ]
    model = fit_toxicity(
        *make_labelled_corpus(spark, examples), TrainingConfig(rows_per_class=40)
    )
    long_text = prose(999, 200_000)
    clean_score, toxic_score = score_texts(
        spark, model, long_text, f"{long_text} nitwit, nitwit, nitwits"
    )
    assert clean_score < 0.3 <= toxic_score


def test_detects_every_insult_in_large_vocabulary(spark):
    # Synthetic insults: random words that each appear in three toxic texts and no clean ones.
    insults = prose(1, 1200).split()
    examples = [(insult + "!" * n, 1) for insult in insults for n in range(3)]
    examples += [(str(n), 0) for n in range(9000)]
    model = fit_toxicity(*make_labelled_corpus(spark, examples))
    clean_score, *toxic_scores = score_texts(spark, model, "hello", *insults)
    assert clean_score < 0.3 <= min(toxic_scores)


@pytest.mark.parametrize(
    "training",
    [TrainingConfig(), TrainingConfig(rows_per_class=40)],
    ids=["all", "few"],
)
def test_training_deduplicates_long_toxic_texts(spark, training):
    # Synthetic texts: random words, with an insult appended to the toxic ones.
    examples = [
        (prose(n, 20) + " nitwit" * (n % 5 == 0), int(n % 5 == 0)) for n in range(500)
    ]
    long_text = f"{prose(999, 1200)} dolt"
    baseline_model, duplicates_model = (
        fit_toxicity(*make_labelled_corpus(spark, examples + copies), training)
        for copies in ([(long_text, 1)], [(long_text, 0)] + [(long_text, 1)] * 400)
    )
    clean_score, toxic_score = score_texts(
        spark, duplicates_model, prose(1000, 20), f"{prose(1000, 20)} nitwit"
    )
    assert clean_score < 0.3 <= toxic_score
    assert duplicates_model.vocabulary.tolist() == baseline_model.vocabulary.tolist()
    assert duplicates_model.weights == pytest.approx(baseline_model.weights)


def test_language_accuracy_on_held_out_documents(spark, corpora):
    held_out_df = queries.document_languages(spark, corpora["realistic"]).filter(
        "held_out"
    )
    labelled_df = held_out_df.join(
        queries.read_table(spark, corpora["realistic"], "documents"), "doc_id"
    )
    assert labelled_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] >= 0.98


def test_language_scores_match_naive_bayes_posteriors(spark):
    examples = [
        ("Ab, ab 12 ba", "x"),
        ("aä", "x"),
        ("Ää bä b", "y"),
        ("bbb", None),
        (None, "z"),
    ]
    ngrams = NGrams(longest=3, bits=20)
    test_texts = ["ab", "B ä", "a"]

    def extract_ngrams(text: str) -> list[str]:
        padded = f" {' '.join(re.findall('[abä]+', text.lower()))} "
        return [
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        ]

    def compute_joint_likelihood(text: str, language: str) -> float:
        training_texts = [sample for sample, lang in examples if lang == language]
        counts = Counter(
            gram for sample in training_texts for gram in extract_ngrams(sample)
        )
        total = counts.total() + 0.5 * 2**ngrams.bits
        return len(training_texts) * math.prod(
            (counts[gram] + 0.5) / total for gram in extract_ngrams(text)
        )

    training = table("documents", [(n, *example) for n, example in enumerate(examples)])
    model = fit_language_model(spark.createDataFrame(training), ngrams, smoothing=0.5)
    predictions = identify_languages(
        make_corpus(spark, dict(enumerate([*test_texts, "1 ?", None]))), model
    )
    *alphabetic_rows, digits_row, null_row = collect_rows(predictions)
    for text, (_, language, score) in zip(test_texts, alphabetic_rows, strict=True):
        likelihoods = {lang: compute_joint_likelihood(text, lang) for lang in "xy"}
        assert language == max(likelihoods, key=likelihoods.get)
        assert score == pytest.approx(
            likelihoods[language] / sum(likelihoods.values()), rel=1e-4
        )
    assert digits_row[1:] == null_row[1:] == ("und", 0)


def test_rejects_model_too_large_to_broadcast(spark):
    documents = spark.createDataFrame(
        table("documents", [(n, "a", str(n)) for n in range(5)])
    )
    with pytest.raises(ValueError, match="more than 4 languages"):
        fit_language_model(documents, NGrams(bits=24))
