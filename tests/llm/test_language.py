import numpy as np
import pytest

from statmarts.llm.language import fit_language_tagger, identify_language
from statmarts.llm.queries import predicted_languages
from statmarts.llm.recurrent import PADDING_ID, ByteTagger
from tests.llm.corpora import SYLLABLES, documents, edge_case_rows, generate_text


@pytest.fixture(scope="module")
def training(spark):
    languages = ["en"] * 8 + ["de", "es"]
    return documents(
        spark,
        [(n, generate_text(n, 60, lang), lang) for n, lang in enumerate(languages * 9)],
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_tagger(training, steps=40)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteTagger(labels=3, units=4, seed=0, precision=np.float64)
    input_ids = rng.integers(0, 5, (7, 4))
    labels = np.array([0, 1, 2, 1])
    input_ids[4:, 1] = PADDING_ID

    def compute_loss() -> float:
        label_probs = network.probabilities(input_ids)[:, labels, np.arange(4)]
        return -np.log(label_probs[input_ids != PADDING_ID]).mean()

    for weights, gradient in zip(network.weights, network.gradients(input_ids, labels)):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_padding_does_not_change_predictions():
    network = ByteTagger(labels=3, units=4, seed=0)
    input_ids = np.array([[1], [2], [3]])
    padded_ids = np.vstack([input_ids, np.full((5, 1), PADDING_ID)])
    assert network.probabilities(padded_ids)[:3] == pytest.approx(
        network.probabilities(input_ids), abs=1e-6
    )


def test_held_out_accuracy(spark, small_source):
    docs_df = spark.read.parquet(f"{small_source}/documents.parquet")
    rows = (
        predicted_languages(spark, small_source)
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97


def test_scores_are_pooled_over_full_text(spark, model):
    english_text = generate_text(1, 3000, "en")
    german_text = generate_text(2, 6000, "de")
    (row,) = identify_language(
        documents(spark, [(1, f"{english_text} {german_text}")]), model
    ).collect()
    german_fraction = len(german_text.encode()) / len(
        (english_text + german_text).encode()
    )
    assert (row.lang_pred, row.score) == (
        "de",
        pytest.approx(german_fraction, abs=0.05),
    )
    assert row.lang_scores["en"] == pytest.approx(1 - german_fraction, abs=0.05)


def test_model_is_independent_of_partitioning(training, model):
    refitted_model = fit_language_tagger(training.repartition(3), steps=40)
    assert np.array_equal(refitted_model.network.outputs, model.network.outputs)


def test_handles_edge_case_rows(odd_docs):
    rows = identify_language(odd_docs, fit_language_tagger(odd_docs, steps=5)).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_handles_empty_or_single_language_training_data(spark, no_docs, model):
    docs_df = documents(spark, [(1, "some words", "de")])
    for train_df, expected in ((no_docs, ("und", 0)), (docs_df, ("de", 1))):
        (row,) = identify_language(docs_df, fit_language_tagger(train_df)).collect()
        assert (row.lang_pred, row.score) == expected
    assert identify_language(no_docs, model).collect() == []
