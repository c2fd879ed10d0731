"""Test the language classifier against held-out data, a reference CNN and numerical gradients."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stallwatch.llm.language import (
    LanguageSettings,
    split_into_windows,
    fit_language_model,
    identify_languages,
    filter_by_language,
    train_network,
)
from stallwatch.llm.queries import document_languages, read_table
from tests.llm import corpora

FAST_SETTINGS = LanguageSettings(steps=100, sample_documents=90)


@pytest.fixture(scope="module")
def training(spark):
    return corpora.documents(
        spark, corpora.make_clean_documents(200) + corpora.make_edge_case_documents()
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, FAST_SETTINGS)


def reference_probabilities(model, window):
    """Run a naive forward pass: one-hot bytes, convolution, max pooling and softmax."""
    one_hot, pooled = np.eye(256)[window], []
    for width in model.settings.widths:
        offsets = range(len(window) - width + 1)
        activations = [
            np.tensordot(one_hot[offset : offset + width], model.weights[width])
            for offset in offsets
        ]
        pooled += list(np.max(activations, axis=0))
    exp_logits = np.exp(
        np.maximum(0, pooled) @ model.weights["dense"] + model.weights["bias"]
    )
    return exp_logits / exp_logits.sum()


def test_classifies_held_out_documents_accurately(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    predictions_df = document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    [[count, accuracy]] = (
        predictions_df.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .collect()
    )
    assert count > 300
    assert accuracy > 0.98


def test_handles_edge_case_rows(spark, model):
    rows = identify_languages(
        corpora.documents(spark, corpora.make_edge_case_documents()), model
    ).collect()
    assert len(rows) == len(corpora.make_edge_case_documents())
    assert all(0 <= row.score <= 1 for row in rows)
    undetermined = {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"}
    assert undetermined == {(doc_id, 0) for doc_id in (9000, 9001, 9002, 9003)}


def test_filters_by_language_and_score_of_full_text(spark, model):
    rng = Random(12)
    north, south, east = (
        corpora.generate_text(rng, 3000, lang) for lang in corpora.SYLLABLES
    )
    texts = [
        north[:3000] + south,
        north,
        north[:2000] + south[:2000] + east[:1000],
        None,
    ]
    docs_df = corpora.documents(
        spark, [(i, text, None, None) for i, text in enumerate(texts)]
    )
    filtered_df = filter_by_language(docs_df, model, min_score=0.5)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [0, 1]
    assert [
        row.doc_id
        for row in filter_by_language(docs_df, model, 0.5, ["south"]).collect()
    ] == [0]


def test_training_does_not_depend_on_partitioning(training, model):
    refit_model = fit_language_model(training.repartition(3), FAST_SETTINGS)
    assert all(
        np.array_equal(refit_model.weights[name], model.weights[name])
        for name in model.weights
    )


def test_predictions_and_gradients_match_reference_network():
    settings = LanguageSettings(widths=(1, 2, 5), filters=3, window_bytes=24, steps=5)
    texts = pa.array(["the thin shore", "ciónra llaque"])
    model = train_network(texts, ["a", "b"], settings)
    windows, _ = split_into_windows(texts, settings)
    [predicted] = model.predict([texts])
    expected = [reference_probabilities(model, window).max() for window in windows]
    assert predicted.field("score").to_pylist() == pytest.approx(expected, rel=1e-5)

    for name, gradient in model.gradients(windows, np.arange(2)).items():
        max_grad_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for delta in (1e-4, -2e-4, 1e-4):
            model.weights[name][max_grad_index] += delta
            losses.append(
                -np.mean(
                    [
                        np.log(reference_probabilities(model, windows[i])[i])
                        for i in (0, 1)
                    ]
                )
            )
        assert gradient[max_grad_index] == pytest.approx(
            (losses[0] - losses[1]) / 2e-4, rel=0.02
        )


def test_handles_empty_input_and_empty_training_set(spark, training, model):
    empty_df = corpora.documents(spark, [])
    assert identify_languages(empty_df, model).isEmpty()
    predictions_df = identify_languages(training, fit_language_model(empty_df))
    assert predictions_df.select("lang_pred", "score").distinct().collect() == [
        ("und", 0)
    ]
