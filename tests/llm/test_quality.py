import numpy as np
import pytest

from annals.llm import queries
from annals.llm.ordinal import fit_ordinal
from annals.llm.quality import fit_quality_model, grade_documents
from tests.helpers import create_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

RATINGS_SCHEMA = "doc_id bigint, grade int"


def make_rated_text(doc_id):
    """Generate text of grade 0 (all caps), 1 (placeholder insult "grawlix") or 2 (plain prose)."""
    text = generate_text(doc_id, 20 + doc_id % 200)
    return [text.upper().replace(" ", "!! "), f"{text} Grawlix.", text][doc_id % 3]


def test_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    feature_matrix = rng.random((20_000, 3)) < 0.4
    latent = feature_matrix @ [2.0, -1.5, 0.7] + rng.logistic(size=len(feature_matrix))
    model = fit_ordinal(
        *np.nonzero(feature_matrix), np.digitize(latent, [-1, 0.5, 2]), n_grades=4
    )
    assert model.weights == pytest.approx([2.0, -1.5, 0.7], abs=0.1)
    assert model.thresholds == pytest.approx([-1, 0.5, 2], abs=0.1)


def test_learns_all_words_in_large_predictive_vocabulary():
    word_ids = np.arange(700)
    features = np.repeat(word_ids, 10)
    grades = np.repeat([0, 1], [len(features), 3 * len(features)])
    model = fit_ordinal(np.arange(len(features)), features, grades, n_grades=2)
    assert len(model.features) == len(word_ids)
    assert (model.tails(word_ids, word_ids, len(word_ids)) < 0.5).all()


def test_model_trained_on_bounded_sample_grades_held_out_texts(spark):
    rows = [(doc_id, make_rated_text(doc_id)) for doc_id in range(600)]
    ratings = [(doc_id, doc_id % 3) for doc_id in range(450)]
    ratings += [(0, 2), (1, None), (None, 1), (2, 7), (901, 0), (5_000, 1)]
    trailing_insult_row = (700, generate_text(700, 40_000) + " grawlix")
    docs_df = documents(spark, [*rows, trailing_insult_row, *EDGE_CASE_ROWS])
    model = fit_quality_model(
        docs_df, create_df(spark, ratings, RATINGS_SCHEMA), n_grades=3, max_rows=300
    )
    graded_rows = grade_documents(docs_df, model, min_grade=2).collect()
    assert len(graded_rows) == docs_df.count()
    actual = {row.doc_id: (round(row.expected_grade), row.keep) for row in graded_rows}
    assert all(
        actual[doc_id] == (doc_id % 3, doc_id % 3 == 2) for doc_id in range(450, 600)
    )
    assert [actual[doc_id] for doc_id in (901, 902, 903)] == [(0, False)] * 3
    assert (actual[700], actual[-909], actual[None]) == (
        (1, False),
        (2, True),
        (2, True),
    )


def test_predicts_held_out_labels(spark, medium_tables):
    labels_df = queries.read(spark, medium_tables, "labels").where(queries.held_out())
    result = (
        queries.quality_grades(spark, medium_tables)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    is_clean = (result.quality == 1) & (result.toxic == 0)
    assert (result.keep == is_clean).mean() >= 0.95
    assert result.keep[is_clean].mean() >= 0.98


def test_handles_empty_ratings_or_documents(spark):
    model = fit_quality_model(
        documents(spark, EDGE_CASE_ROWS),
        create_df(spark, [], RATINGS_SCHEMA),
        n_grades=3,
    )
    assert not len(model.weights) and model.thresholds[0] < model.thresholds[1]
    assert grade_documents(documents(spark, EDGE_CASE_ROWS), model, 1).count() == len(
        EDGE_CASE_ROWS
    )
    assert (
        grade_documents(documents(spark, EDGE_CASE_ROWS[:1]), model, 1)
        .first()
        .expected_grade
        == 0
    )
    assert grade_documents(documents(spark, []), model, 1).isEmpty()
