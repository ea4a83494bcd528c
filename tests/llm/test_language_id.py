"""Tests for language identification: held-out accuracy, rejection and edge cases."""

import pytest

from tests.llm.corpora import create_test_df, edge_case_rows, read_sample_rows
from wardsight.llm import language_id, queries

DOCS_SCHEMA = "doc_id long, text string, lang string"
SENTENCES = {
    "en": [
        "the weather is fine this morning",
        "they walked through the old town",
        "there is nothing in the house",
    ],
    "de": [
        "das Wetter ist heute schön",
        "sie gingen durch die alte Stadt",
        "es ist nichts in dem großen Haus",
    ],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, " ".join(texts[:n] + texts[n + 1 :]), lang)
        for lang, texts in SENTENCES.items()
        for n in range(3)
    ]
    invalid_rows = [(1, None, "fr"), (2, "123", "es"), (None, "sans langue", None)]
    return language_id.fit(
        create_test_df(spark, rows * 2 + invalid_rows, DOCS_SCHEMA),
        centroids_per_language=2,
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_fits_multiple_centroids_per_language_with_valid_rows(model):
    assert model.languages == ["de", "de", "en", "en"]


def test_rejects_text_far_from_all_centroids(spark, model):
    texts = [
        "The old house is in the town",
        "die Stadt ist schön heute",
        "совсем другой язык",
        "42 !",
        None,
    ]
    predictions = (
        language_id.identify_languages(create_test_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang for row in predictions] == ["en", "de", "und", "und", "und"]
    assert predictions[2].nearest in SENTENCES
    assert [(row.nearest, row.cosine) for row in predictions[3:]] == [("und", 0.0)] * 2


def test_returns_prediction_for_every_edge_case_row(spark, model):
    predictions = language_id.identify_languages(
        create_test_df(spark, edge_case_rows(0)), model
    ).collect()
    assert len(predictions) == len(edge_case_rows(0))
    assert all(0 <= row.cosine <= 1 for row in predictions)


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_df = create_test_df(spark, [], DOCS_SCHEMA)
    empty_model = language_id.fit(empty_df)
    assert language_id.identify_languages(empty_df, empty_model).collect() == []
    assert empty_model.nearest("some words") == ("und", 0.0, True)
