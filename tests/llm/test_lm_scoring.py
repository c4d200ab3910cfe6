"""Tests for language model scoring against a unigram baseline and on held-out documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from pedalflow.llm import queries
from pedalflow.llm.lm_scoring import (
    LmTrainingConfig,
    score_documents,
    train_scoring_model,
)
from pedalflow.llm.maxent import MaxEnt
from tests.comparison import to_sorted_pandas
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, words

SMALL_MODEL_PARAMS = {"width": 16, "table_rows": 4096, "rounds": 1}


def reference_add_one_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, float]]:
    """Return each text's token count, in-vocabulary count and add-one score. The empty string is the end token."""
    counts = Counter(token for text in train_texts for token in [*words(text), ""])
    denominator = counts.total() + len(counts) + 1
    freqs_by_text = [[counts[token] for token in [*words(text), ""]] for text in texts]
    return [
        (
            len(freqs),
            np.count_nonzero(freqs),
            sum(math.log10((c + 1) / denominator) for c in freqs),
        )
        for freqs in freqs_by_text
    ]


def test_model_beats_unigram_baseline_on_held_out_documents(
    spark, small_archive, sample_docs
):
    actual = to_sorted_pandas(queries.lm_scoring(spark, small_archive), "doc_id")
    expected = reference_add_one_scores(
        sample_docs.text[~actual.held_out], sample_docs.text
    )
    np.testing.assert_allclose(
        actual[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-10
    )
    assert set(actual.train_tokens) == {actual.n_tokens[~actual.held_out].sum()}
    held_out = actual[actual.held_out]
    assert (
        0.9 < (held_out.score > held_out.base_score).mean() and (actual.score < 0).all()
    )


def test_edge_case_counts_are_exact_when_most_tokens_are_looked_up_by_join(odd_docs):
    model = train_scoring_model(
        odd_docs, LmTrainingConfig(frequent_tokens=50, **SMALL_MODEL_PARAMS)
    )
    assert 0 < len(model.vocabulary.keys) <= 50
    actual = to_sorted_pandas(
        score_documents(odd_docs, model), "n_tokens", "base_score"
    )
    texts = [row[1] for row in EDGE_CASE_DOCUMENTS]
    np.testing.assert_allclose(
        actual[["n_tokens", "n_known", "base_score"]],
        sorted(reference_add_one_scores(texts, texts)),
    )
    assert np.isfinite(actual.score).all()


def test_scores_are_independent_of_frequent_token_limit(corpus):
    """Each of 3,000 rare words is always followed by the same one of 150 common words."""
    rng = random.Random(0)
    pairs = [f"rare{n} common{n % 150}" for n in range(3000)]
    docs = corpus(*(" ".join(rng.choices(pairs, k=100)) for _ in range(90)))
    models = [
        train_scoring_model(
            docs, LmTrainingConfig(frequent_tokens=limit, **SMALL_MODEL_PARAMS)
        )
        for limit in (200, 4000)
    ]
    assert (
        len(models[0].vocabulary.keys)
        < len(models[1].vocabulary.keys)
        == models[1].vocabulary.distinct
    )
    partial_vocab_scores, full_vocab_scores = (
        to_sorted_pandas(score_documents(docs, model), "doc_id").score
        for model in models
    )
    np.testing.assert_allclose(partial_vocab_scores, full_vocab_scores, rtol=1e-6)


def test_skip_gram_feature_learns_non_adjacent_dependency(corpus):
    """Training texts consist of triples where the first word determines the last and the middle word is noise."""
    rng = random.Random(0)

    def make_text(correlated: bool) -> str:
        first_letters, random_letters = (
            rng.choices("abcdefgh", k=60) for _ in range(2)
        )
        letter_pairs = zip(
            first_letters, first_letters if correlated else random_letters
        )
        return " ".join(
            f"{first}1 n{rng.randrange(100)} {last}2" for first, last in letter_pairs
        )

    model = train_scoring_model(
        corpus(*(make_text(True) for _ in range(600))),
        LmTrainingConfig(**SMALL_MODEL_PARAMS),
    )
    scores = to_sorted_pandas(
        score_documents(corpus(make_text(True), make_text(False)), model), "doc_id"
    )
    assert scores.base_score[0] == pytest.approx(scores.base_score[1], rel=0.01)
    assert scores.score[0] > scores.score[1] + 30


def test_probabilities_sum_to_one_and_contexts_respect_document_boundaries():
    rng = np.random.default_rng(0)
    model = MaxEnt(
        rng.normal(size=(256, 4)).astype("f"), rng.integers(1, 99, (4, 4)).astype("f")
    )
    context = np.array([7, 8, 9, 7, 8, 9])
    feature_rows = model.feature_rows(context, context % 3, np.array([3, 3]))
    np.testing.assert_array_equal(feature_rows[:, :3], feature_rows[:, 3:])
    for position in range(3):
        log_probs = model.log10_probabilities(
            np.tile(feature_rows[:, [position]], 16), np.arange(16)
        )
        assert np.sum(10**log_probs) == pytest.approx(1, rel=1e-5)


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(no_docs, corpus):
    model = train_scoring_model(no_docs, LmTrainingConfig(**SMALL_MODEL_PARAMS))
    assert score_documents(no_docs, model).count() == 0
    scored = score_documents(corpus("two words"), model).first()
    assert (scored.n_tokens, scored.n_known, scored.base_score) == (3, 0, 0)
    assert -math.inf < scored.score < 0
