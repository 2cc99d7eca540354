import numpy as np
import pytest

from statmarts.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from statmarts.llm.quality import fit_quality_model, grade_quality, ratings_from_labels
from statmarts.llm.queries import quality_grades
from tests.llm.corpora import documents, edge_case_rows, generate_text


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def test_fit_recovers_known_weights_and_thresholds():
    rng, n_samples = np.random.default_rng(0), 20_000
    true_model = OrdinalModel(
        np.array([1, 2, 4, 5]), np.array([-1, 0.5, 2]), np.array([1.5, -2.0])
    )
    values = rng.normal(size=2 * n_samples)
    features = SparseRows(
        2 * np.arange(n_samples + 1), np.tile([0, 1], n_samples), values
    )
    cumulative_probs = true_model.probabilities(
        features.times(true_model.weights)
    ).cumsum(axis=1)
    grades = true_model.grades[
        (rng.random((n_samples, 1)) > cumulative_probs).sum(axis=1)
    ]
    fitted_model = fit_ordinal(features, grades, width=2, penalty=0, iterations=50)
    assert fitted_model.weights == pytest.approx(true_model.weights, abs=0.08)
    assert fitted_model.thresholds == pytest.approx(true_model.thresholds, abs=0.08)


def test_predicts_five_grades_for_unseen_texts(spark):
    rows = [
        (n, generate_text(n, 100) + " sale!!" * 8 * (4 - n % 5)) for n in range(400)
    ]
    docs_df = documents(spark, rows)
    model = fit_quality_model(
        docs_df, make_ratings_df(spark, [(n, n % 5) for n in range(300)])
    )
    for row in grade_quality(
        docs_df.filter("doc_id >= 300"), model, min_grade=3
    ).collect():
        assert row.expected_grade == pytest.approx(row.doc_id % 5, abs=1.01)
        assert row.kept == (row.tail_probability >= 0.5) == (row.expected_grade >= 2.5)


def test_held_out_accuracy(spark, small_source):
    labels_df = spark.read.parquet(f"{small_source}/labels.parquet")
    rows = (
        quality_grades(spark, small_source)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        np.mean([row.kept == (row.quality == 1 and not row.toxic) for row in rows])
        >= 0.9
    )


@pytest.mark.parametrize("bound", [{"max_examples": 3}, {"max_entries": 10}])
def test_training_sample_respects_size_limits(spark, bound):
    docs_df = documents(spark, [(n, "word") for n in range(30)])
    model = fit_quality_model(
        docs_df, make_ratings_df(spark, [(n, n) for n in range(30)]), **bound
    )
    assert len(model.grades) == 3


def test_handles_edge_case_rows(spark, odd_docs, odd_source):
    ratings_df = ratings_from_labels(spark.read.parquet(f"{odd_source}/labels.parquet"))
    rows = grade_quality(
        odd_docs, fit_quality_model(odd_docs, ratings_df), min_grade=2
    ).collect()
    assert len(rows) == len(edge_case_rows())
    assert all(
        0 <= row.expected_grade <= 2 and 0 <= row.tail_probability <= 1 for row in rows
    )
    pairs = {(row.text or "", row.expected_grade) for row in rows}
    assert len(pairs) == len(dict(pairs))
    assert all(row.kept == (row.doc_id == 1) for row in rows if row.doc_id in (1, 9))


def test_keeps_all_documents_without_ratings(spark, odd_docs, no_docs):
    model = fit_quality_model(no_docs, make_ratings_df(spark, []))
    graded_df = grade_quality(odd_docs, model, min_grade=1).select(
        "expected_grade", "kept"
    )
    assert set(graded_df.collect()) == {(None, True)}
    assert grade_quality(no_docs, model, min_grade=1).collect() == []
