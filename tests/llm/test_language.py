import math
from collections import Counter

import pyarrow as pa
import pytest

from annals.llm import queries
from annals.llm.language import (
    NgramHasher,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

OTHER_LANGUAGE_SYLLABLES = "shch ggr yx qw üü fj"
TRAINING_ROWS = [(generate_text(n, 50), "one") for n in range(9)] + [
    (generate_text(9, 50, OTHER_LANGUAGE_SYLLABLES), "two")
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_ROWS, (None, "three"), ("unlabelled", None)]
    return fit_language_model(create_df(spark, rows, "text string, lang string"))


def test_identifies_language_of_held_out_documents(spark, medium_tables):
    docs_df = queries.read(spark, medium_tables, "documents")
    result = (
        queries.language_id(spark, medium_tables).join(docs_df, "doc_id").toPandas()
    )
    held_out = result[result.held_out]
    assert len(result) == docs_df.count() and 0.1 < result.held_out.mean() < 0.3
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
    assert result.score.between(0, 1).all()


def test_scores_match_reference_naive_bayes(spark):
    def extract_ngrams(text):
        padded = f" {text} "
        return [padded[i : i + n] for n in (1, 2) for i in range(len(padded) - n + 1)]

    rows = [("ab ab", "x"), ("abc", "x"), ("cb", "y")]
    counts = {
        "x": Counter(extract_ngrams("ab ab") + extract_ngrams("abc")),
        "y": Counter(extract_ngrams("cb")),
    }
    vocabulary = set(counts["x"]) | set(counts["y"])

    def score_language(language, prior):
        ngram_counts = counts[language]
        total = counts[language].total() + 0.5 * len(vocabulary)
        likelihoods = (
            (ngram_counts[ngram] + 0.5) / total
            for ngram in extract_ngrams("cb bz")
            if ngram in vocabulary
        )
        return prior * math.sqrt(math.prod(likelihoods))

    fitted_model = fit_language_model(
        create_df(spark, rows, "text string, lang string"), NgramHasher(order=2)
    )
    _, prediction, _ = fitted_model.predict(
        pa.array(["ab", "CB,  bz!", "ab"])
    ).to_pylist()
    posterior = score_language("y", 1) / (
        score_language("y", 1) + score_language("x", 2)
    )
    assert prediction == {"lang_pred": "y", "score": pytest.approx(posterior)}


def test_prediction_uses_full_text(model):
    text = (
        generate_text(1, 2_000)
        + " "
        + generate_text(2, 200_000, OTHER_LANGUAGE_SYLLABLES)
    )
    assert model.predict(pa.array([text])).field("lang_pred").to_pylist() == ["two"]


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    expected = [
        (doc_id, "und" if doc_id in range(901, 905) else "one")
        for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert to_multiset(identify_languages(docs_df, model).drop("score")) == to_multiset(
        expected
    )
    assert to_multiset(filter_by_language_score(docs_df, model)) == to_multiset(
        documents(spark, EDGE_CASE_ROWS[4:])
    )


@pytest.mark.parametrize(
    "training", [TRAINING_ROWS[:-1], TRAINING_ROWS], ids=["one", "two"]
)
def test_rejects_texts_in_unseen_languages(spark, training):
    fitted_model = fit_language_model(
        create_df(spark, training, "text string, lang string")
    )
    # The foreign-language texts and the gibberish are synthetic.
    alphabets = (
        "жи ло ну да ше",
        "山 川 水 火 木",
        " ".join("abcdefghijklmnopqrstuvwxyz"),
    )
    unseen_lang_texts = [generate_text(1, 200, syllables) for syllables in alphabets]
    known_lang_texts = [
        generate_text(20 + n_words, n_words) for n_words in (1, 2, 5, 30, 2_000)
    ]
    known_lang_texts.append(
        f"{generate_text(3, 60)} {generate_text(4, 5, alphabets[0])}"
    )
    filtered_df = filter_by_language_score(
        documents(spark, enumerate(unseen_lang_texts + known_lang_texts)), fitted_model
    )
    assert to_multiset(filtered_df.select("text")) == to_multiset(zip(known_lang_texts))


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_model = fit_language_model(create_df(spark, [], "text string, lang string"))
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert set(
        to_multiset(identify_languages(docs_df, empty_model).drop("doc_id"))
    ) == {("und", 0.0)}
    assert (
        filter_by_language_score(docs_df, empty_model).count()
        == len(EDGE_CASE_ROWS) - 4
    )


def test_raises_if_model_is_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="hash bits"):
        fit_language_model(
            create_df(spark, TRAINING_ROWS, "text string, lang string"),
            NgramHasher(bits=25),
        )
