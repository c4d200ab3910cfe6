"""Test GRU gradients and language identification on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pedalflow.llm import gru, queries
from pedalflow.llm.language_id import (
    LanguageTrainingConfig,
    identify_language,
    filter_by_language,
    train_language_model,
)
from tests.comparison import row_multiset, to_sorted_pandas

FAST_TRAINING_CONFIG = LanguageTrainingConfig(sample_size=300, units=8, steps=120)
# Two synthetic languages use the same letters in opposite orders, so only a sequence model can distinguish them.
FORWARD, BACKWARD = "abc", "cba"


@pytest.fixture(scope="module")
def labelled(rows):
    valid_rows = [
        (lang * repeats, lang)
        for lang in (FORWARD, BACKWARD)
        for repeats in range(5, 60)
    ]
    invalid_rows = [(None, "xx"), ("12 34", "xx"), ("abc", None), ("a", "und")]
    return rows("text string, lang string", *valid_rows, *invalid_rows)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, FAST_TRAINING_CONFIG)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.Network.random(3, 2, rng))
    )
    symbols = np.array([[1, 2], [2, 0], [0, gru.PAD], [1, gru.PAD]])
    labels = np.array([0, 1])

    def compute_loss() -> float:
        return -np.log(
            gru.predict_position_probabilities(network, symbols)[:, labels, [0, 1]][
                symbols != gru.PAD
            ]
        ).mean()

    for weights, gradient in zip(
        network, gru.compute_gradient(network, symbols, labels)
    ):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        if weights is network.inputs:
            perturbation[:, :, gru.PAD] = 0
        initial_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - initial_loss == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )
        weights -= perturbation


def test_predicts_language_of_held_out_documents(spark, small_archive, sample_docs):
    predictions = to_sorted_pandas(queries.language_id(spark, small_archive), "doc_id")
    assert 0.15 < predictions.held_out.mean() < 0.35
    assert (predictions.lang_pred == sample_docs.lang)[
        predictions.held_out
    ].mean() >= 0.97
    assert predictions.score.between(0, 1).all()


def test_probabilities_use_full_text_and_are_independent_of_batch(model):
    texts = [FORWARD * 20_000 + BACKWARD * 60_000, BACKWARD * 4, FORWARD * 90]
    batch_probabilities = model.probabilities(pa.array(texts))
    assert model.languages == (FORWARD, BACKWARD)
    np.testing.assert_allclose(
        batch_probabilities, [[0.25, 0.75], [0, 1], [1, 0]], atol=0.03
    )
    np.testing.assert_allclose(
        model.probabilities(pa.array(texts)[1:2]), batch_probabilities[1:2], rtol=1e-4
    )


def test_model_is_independent_of_partitioning(labelled, model, shuffle_joins):
    retrained_model = train_language_model(
        labelled.repartition(5), FAST_TRAINING_CONFIG
    )
    assert all(map(np.array_equal, retrained_model.network, model.network))


def test_texts_without_letters_are_undetermined_and_rejected(odd_docs, model):
    predictions_df = identify_language(
        odd_docs.withColumn("lang_pred", F.lit(0)), model
    )
    undetermined = row_multiset(
        predictions_df.where("lang_pred = 'und'"), "doc_id", "lang_score", "record"
    )
    assert undetermined == {(doc_id, 0, "mine"): 1 for doc_id in (3, 4, 5, None, -7)}
    filtered_df = filter_by_language(odd_docs, model, min_score=0)
    assert row_multiset(filtered_df) == row_multiset(
        odd_docs.where("text RLIKE '[a-z]'")
    )


def test_mixed_language_text_is_rejected(corpus, model):
    docs_df = corpus(FORWARD * 99, FORWARD * 99 + BACKWARD * 99)
    assert row_multiset(
        filter_by_language(docs_df, model, min_score=0.8), "doc_id"
    ) == {(0,): 1}


def test_handles_empty_input_and_empty_training_data(no_docs, corpus, model):
    assert identify_language(no_docs, model).count() == 0
    assert (
        identify_language(corpus("words"), train_language_model(no_docs))
        .first()
        .lang_pred
        == "und"
    )
