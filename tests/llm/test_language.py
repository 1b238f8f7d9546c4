"""Test language identification on held-out texts in synthetic languages."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from swipewatch.llm import language
from swipewatch.llm.language import (
    OneVsOneClassifier,
    LanguageSettings,
    fit_language_model,
    fit_linear_svm,
)
from tests.llm.samples import make_documents, generate_text, table, with_extra_columns

LABELLED_SCHEMA = "lang string, text string"
# Related languages differ in two letters only.
LETTERS = {
    "en": "aethnsw",
    "de": "aethnzü",
    "nl": "aethnjk",
    "fr": "oiurléç",
    "es": "oiurlñó",
    "xx": "κλμνξ",
}


def predictions(spark, model, texts):
    predictions_df = make_documents(spark, texts).select(
        "doc_id", model.predict(F.col("text"))
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (lang, generate_text(seed, 40, letters))
        for lang, letters in LETTERS.items()
        for seed in range(60)
    ]
    rows += [rows[0]] * 200 + [(None, "unlabelled"), ("en", None), ("digits", "12345")]
    return with_extra_columns(
        table(spark, LABELLED_SCHEMA, rows), "draw", "rank", "features", "side"
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, LanguageSettings(max_examples=30))


def test_each_family_has_one_svm_per_language_pair(model):
    assert (model.families.classes, len(model.families.machines)) == (
        ["germanic", "romance", "xx"],
        3,
    )
    assert {
        family: (classifier.classes, len(classifier.machines))
        for family, classifier in model.languages.items()
    } == {
        "germanic": (["de", "en", "nl"], 3),
        "romance": (["es", "fr"], 1),
        "xx": (["xx"], 0),
    }


def test_predicts_language_of_holdout_texts(spark, model):
    holdout = [
        (lang, generate_text(seed, 25, letters))
        for lang, letters in LETTERS.items()
        for seed in range(100, 160)
    ]
    predicted = predictions(spark, model, [text for _, text in holdout])
    assert [row.lang for row in predicted] == [lang for lang, _ in holdout]
    assert all(0.5 < row.score <= 1 for row in predicted)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mostly_french = generate_text(1, 5_000, LETTERS["de"]) + generate_text(
        2, 80_000, LETTERS["fr"]
    )
    *no_letter_preds, long_pred, unseen_pred = predictions(
        spark, model, [None, "", " 12, 34! 😀", mostly_french, "漢"]
    )
    assert no_letter_preds == [("und", "und", 0.0)] * 3
    assert long_pred[:2] == ("romance", "fr") and unseen_pred.lang in LETTERS
    assert predictions(spark, model, []) == []


def test_model_is_invariant_to_partitioning_and_duplicates(training, model):
    refitted_model = fit_language_model(
        training.distinct().repartition(5), LanguageSettings(max_examples=30)
    )
    assert np.array_equal(refitted_model.families.machines, model.families.machines)


def test_linear_svm_maximizes_margin():
    points = np.array([[2.0, 0], [3, 5], [-2, 0], [-4, -3]])
    labels = np.array([1, 1, -1, -1])
    assert fit_linear_svm(points, labels, LanguageSettings()) == pytest.approx(
        [0.5, 0], abs=0.02
    )


def test_one_vs_one_tie_resolves_to_first_class():
    predicted, confidences = OneVsOneClassifier(
        ["a", "b", "c"], np.zeros((3, 2))
    ).decide(np.ones((1, 2)))
    assert (predicted.tolist(), confidences.tolist()) == (["a"], [0.5])


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([("fr", "un seul texte")], "fr")]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    assert (
        predictions(
            spark, fit_language_model(table(spark, LABELLED_SCHEMA, rows)), ["words"]
        )[0].lang
        == expected
    )


def test_rejects_too_many_languages(training, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 5)
    with pytest.raises(ValueError, match="more than 5"):
        fit_language_model(training)
