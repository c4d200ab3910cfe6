"""Tests for data mixing on a synthetic two-topic corpus that includes ambiguous documents."""

import os
import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pedalflow.llm.domains import predict_domain_posteriors, train_domain_classifier
from pedalflow.llm.mixing import MixtureConfig, mix_corpus, compute_mixing_rates
from pedalflow.llm.recipe import MIXTURE, train_content_classifier, read_table
from tests.comparison import row_multiset, to_sorted_pandas
from tests.executed_plans import executed_operators

DOMAINS = ("food", "sport")
LABELS_SCHEMA = "doc_id bigint, domain string"


@pytest.fixture(scope="module")
def docs(rows):
    """Documents skewed towards food and one source. Every tenth contains only out-of-vocabulary words."""
    rng = random.Random(0)

    def make_text(topic: str) -> str:
        return " ".join(
            f"{topic}{rng.randrange(30)}" for _ in range(rng.randint(20, 60))
        )

    topics = ["other", "sport", "sport", *["meals"] * 7]
    records = (
        (n, make_text(topics[n % 10]), rng.choice(["hot"] * 4 + ["cold", None]))
        for n in range(2000)
    )
    return rows("doc_id bigint, text string, source string", *records).coalesce(2)


@pytest.fixture(scope="module")
def classifier(docs, rows):
    labels = [(n, "sport" if n % 10 < 3 else "food") for n in range(600) if n % 10]
    edge_case_labels = [(None, "food"), (1, None), (2, "unheard of"), *labels[:9]]
    return train_domain_classifier(
        docs, rows(LABELS_SCHEMA, *labels, *edge_case_labels), DOMAINS, sample_size=400
    )


def test_classifier_predicts_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    corpus = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    classifier = train_content_classifier(corpus, labels.where("doc_id % 4 != 0"))
    actual = to_sorted_pandas(
        predict_domain_posteriors(corpus.where("doc_id % 4 = 0"), classifier, "doc_id"),
        "doc_id",
    )
    actual = actual.merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    # A document can be labelled both toxic and low quality, in which case either prediction is correct.
    label_masks = {"low_quality": actual.quality == 0, "toxic": actual.toxic == 1}
    label_masks["clean"] = ~label_masks["low_quality"] & ~label_masks["toxic"]
    is_correct = np.choose(
        np.stack(actual.posteriors).argmax(axis=1),
        list(map(label_masks.get, classifier.domains)),
    )
    assert min(is_correct[mask].mean() for mask in label_masks.values()) > 0.9
    assert (
        np.stack(actual.posteriors)[
            label_masks["clean"], classifier.domains.index("toxic")
        ].mean()
        < 0.03
    )


def test_expected_and_sampled_token_counts_meet_targets_without_python_udfs(
    spark, docs, classifier, tmp_path
):
    mixture = MixtureConfig(
        {"food": 1, "sport": 1}, {"hot": 2, "cold": 1, None: 1}, tokens=60_000
    )
    with executed_operators(spark, tmp_path) as operators:
        actual = to_sorted_pandas(
            compute_mixing_rates(docs, classifier, mixture), "doc_id"
        )
    assert not [
        name
        for names in operators.values()
        for name in names
        if "Python" in name or "Arrow" in name
    ]

    posteriors = np.stack(actual.posteriors)
    topic = actual.doc_id % 10
    assert (posteriors[topic >= 3, 0] > 0.99).all() and (
        posteriors[topic.isin([1, 2]), 1] > 0.99
    ).all()
    assert 0.3 < np.median(posteriors[topic == 0, 0]) < 0.95
    assert actual.rate.between(0, mixture.max_rate).all()
    for weights, tolerance in [(actual.rate, 0.005), (actual.copies, 0.08)]:
        token_counts = weights * actual.n_tokens
        np.testing.assert_allclose(token_counts @ posteriors, 30_000, tolerance)
        tokens_by_source = token_counts.groupby(actual.source, dropna=False).sum()
        np.testing.assert_allclose(
            tokens_by_source, [15_000, 30_000, 15_000], tolerance
        )


def test_rates_are_clipped_and_non_convergence_warns(docs, classifier, shuffle_joins):
    mixture = MixtureConfig(
        {"sport": 1}, {"cold": 1, "absent": 1}, max_rate=2, max_steps=2
    )
    with pytest.warns(match="misses a target"), pytest.warns(match="still moving"):
        rates = compute_mixing_rates(docs, classifier, mixture)
    assert set(
        row_multiset(rates.where("source = 'cold' AND doc_id % 10 = 1"), "rate")
    ) == {(2,)}
    assert set(
        row_multiset(rates.where("source = 'hot' AND doc_id % 10 = 5"), "rate")
    ) == {(0,)}


def test_high_cardinality_sources_get_square_root_weighting(rows, no_docs):
    lengths = np.tile([4, 16], 10_000)
    records = (
        (n, "word " * length, f"host{n}" if n else None)
        for n, length in enumerate(lengths.tolist())
    )
    docs = rows("doc_id bigint, text string, source string", *records).coalesce(2)
    untrained_classifier = train_domain_classifier(
        no_docs, rows(LABELS_SCHEMA), DOMAINS
    )
    actual = to_sorted_pandas(
        compute_mixing_rates(
            docs, untrained_classifier, MixtureConfig(dict.fromkeys(DOMAINS, 1))
        ),
        "doc_id",
    )
    targets = lengths.sum() * np.sqrt(lengths) / np.sqrt(lengths).sum()
    np.testing.assert_allclose(actual.rate * actual.n_tokens, targets, rtol=0.005)


@pytest.fixture(scope="module")
def lopsided(rows, no_docs):
    """A skewed corpus with sources of 1 and 40,000 tokens, and an untrained classifier."""
    docs = rows(
        "doc_id bigint, text string, source string",
        (0, "word", "tiny"),
        (1, "w " * 40_000, "huge"),
    )
    return docs, train_domain_classifier(no_docs, rows(LABELS_SCHEMA), DOMAINS)


def test_production_mixture_upsamples_tiny_source_to_target(lopsided):
    mixed = mix_corpus(
        *lopsided, replace(MIXTURE, domain_weights=dict.fromkeys(DOMAINS, 1))
    )
    assert mixed.where("source = 'tiny'").count() == pytest.approx(
        40_001 / 201, rel=0.01
    )


def test_warns_when_max_rate_keeps_tiny_source_below_target(lopsided):
    with pytest.warns(match="misses a target .* by 98.0%"):
        compute_mixing_rates(
            *lopsided, MixtureConfig(dict.fromkeys(DOMAINS, 1), max_rate=4)
        )


@pytest.mark.filterwarnings("ignore:The mixture misses")
def test_resampling_edge_case_rows_preserves_input_columns(odd_docs, rows):
    untrained_classifier = train_domain_classifier(
        odd_docs, rows(LABELS_SCHEMA), DOMAINS
    )
    docs = odd_docs.withColumns({"rate": F.lit("mine"), "copies": F.lit("mine")})
    mixture = MixtureConfig(
        dict.fromkeys(DOMAINS, 1), {"a": 1}, tokens=10**6, max_rate=3
    )
    mixed = mix_corpus(docs, untrained_classifier, mixture)
    assert mixed.columns == docs.columns
    source_a_counts = {
        row: count
        for row, count in row_multiset(mixed, "source", "doc_id", "copies").items()
        if row[0] == "a"
    }
    assert source_a_counts == {
        ("a", 1, "mine"): 6,
        ("a", None, "mine"): 3,
        ("a", -7, "mine"): 3,
    }


def test_empty_corpus_produces_empty_mixture(no_docs, classifier):
    assert mix_corpus(no_docs, classifier, MixtureConfig({"food": 1})).count() == 0
