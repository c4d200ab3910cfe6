"""A naive Bayes domain classifier for documents, trained and applied with built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.columns import nested_literal, let, text_or_empty, split_words
from pedalflow.llm.staging import stage_small

SAMPLE_SIZE = 20_000
# Keep only this many of the most informative features, to bound the size of the broadcast weights table.
MAX_FEATURES = 100_000
# Log ratios within this value plus their standard error are zeroed, and those just beyond it are shrunk.
# Otherwise the many words that correlate with a domain by chance, or because its texts are short, would
# outweigh the informative ones.
SHRINKAGE = 0.7
# Each document-level style feature counts as this many words.
STYLE_FEATURE_WEIGHT = 3
MAX_DOMAINS = 64
CALIBRATION_STEPS = 10


@dataclass(frozen=True)
class DomainClassifier:
    """A trained model: the domains, their intercepts (baseline logits) and per-feature log-likelihood ratios."""

    domains: tuple[str, ...]
    intercepts: tuple[float, ...]
    weights: DataFrame


def train_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: tuple[str, ...],
    sample_size: int = SAMPLE_SIZE,
) -> DomainClassifier:
    """Train a classifier for ``domains`` on at most ``sample_size`` labels (``doc_id``, ``domain``).

    Labels with a null id or an unknown domain are dropped, and labels and texts are deduplicated. A domain
    without examples is never predicted; with no examples at all, every domain is equally likely.
    """
    if not 0 < len(domains) <= MAX_DOMAINS:
        raise ValueError(
            f"There must be 1 to {MAX_DOMAINS} domains, not {len(domains)}."
        )
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("domain").isin(*domains)
    )
    sample = (
        valid_labels.select("doc_id", "domain")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "domain")
    )
    sample = stage_small(sample.limit(sample_size))
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = stage_small(labelled.select("domain", "text").distinct())
    count_exprs = [
        F.count_if(F.col("domain") == name).alias(f"n{k}")
        for k, name in enumerate(domains)
    ]
    counts = stage_small(
        _extract_features(examples, "domain").groupBy("feature").agg(*count_exprs)
    )
    count_cols = [F.col(f"n{k}") for k in range(len(domains))]
    totals = [total or 0 for total in counts.agg(*map(F.sum, count_cols)).first()]

    def log_ratio(count: Column, total: int) -> Column:
        expected = sum(count_cols) * (total / max(sum(totals), 1))
        ratio = F.log((count + 1) / (expected + 1))
        threshold = SHRINKAGE + 1 / F.sqrt(F.greatest(count, expected) + 1)
        return F.when(
            F.abs(ratio) > threshold, ratio - threshold * threshold / ratio
        ).otherwise(0.0)

    ratios = [
        log_ratio(count, total).alias(f"w{k}")
        for k, (count, total) in enumerate(zip(count_cols, totals))
    ]
    importance = sum(F.abs(f"w{k}") for k in range(len(domains)))
    ranked_features = (
        counts.select("feature", *ratios)
        .filter(importance > 0)
        .orderBy(importance.desc(), "feature")
    )
    weights = stage_small(ranked_features.limit(MAX_FEATURES))
    keyed_examples = examples.withColumn("example", F.xxhash64("text"))
    scored = stage_small(
        _sum_feature_weights(keyed_examples, weights, len(domains), "domain", "example")
    )
    return DomainClassifier(domains, _calibrate_intercepts(scored, domains), weights)


def predict_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier, *keys: str
) -> DataFrame:
    """Return the row count (``rows``), ``n_tokens`` and per-domain ``posteriors``, grouped by ``keys``.

    Rows with equal keys must have equal texts. Tokens are words, and null text is treated as empty.
    """
    scored = _sum_feature_weights(
        docs, classifier.weights, len(classifier.domains), *keys
    )
    return scored.select(
        *keys,
        "rows",
        "n_tokens",
        _posteriors(classifier.intercepts).alias("posteriors"),
    )


def _sum_feature_weights(
    docs: DataFrame, weights: DataFrame, num_domains: int, *keys: str
) -> DataFrame:
    """Sum each document's feature weights per domain."""
    row_count = F.count_if(F.col("place") == 0)
    evidence = F.array(
        *(
            F.coalesce(F.sum(f"w{k}"), F.lit(0.0)) / row_count
            for k in range(num_domains)
        )
    )
    weighted = _extract_features(docs, *keys).join(
        F.broadcast(weights), "feature", "left"
    )
    return weighted.groupBy(*keys, "n_tokens").agg(
        row_count.alias("rows"), evidence.alias("evidence")
    )


def _posteriors(intercepts: Sequence[float]) -> Column:
    def softmax(logits: Column) -> Column:
        exp_logits = let(
            F.array_max(logits),
            lambda max_logit: F.transform(logits, lambda x: F.exp(x - max_logit)),
        )
        return let(exp_logits, normalize)

    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: F.transform(values, lambda x: x / denominator)
        )

    biases = nested_literal(list(intercepts), "array<double>")
    return let(
        F.zip_with("evidence", biases, lambda evidence, bias: evidence + bias), softmax
    )


def _calibrate_intercepts(
    scored: DataFrame, domains: tuple[str, ...]
) -> tuple[float, ...]:
    """Fit intercepts so that each domain's posteriors sum to approximately its number of examples.

    Log priors are not enough: naive Bayes scores the words present in a text but ignores absent informative
    ones, so every generic text would retain some probability for each domain. Damped Newton steps correct that.
    """
    counts = np.array(
        scored.agg(*(F.count_if(F.col("domain") == name) for name in domains)).first()
    )
    intercepts = np.where(counts > 0, np.log(counts.clip(min=1)), -1e9 * counts.any())
    probs = [F.col("posteriors")[k] for k in range(len(domains))]
    sum_exprs = [
        F.zeroifnull(F.sum(term))
        for term in (*probs, *(prob * (1 - prob) for prob in probs))
    ]
    for _ in range(CALIBRATION_STEPS):
        totals = (
            scored.select(_posteriors(intercepts).alias("posteriors"))
            .agg(*sum_exprs)
            .first()
        )
        expected, curvature = np.reshape(totals, (2, -1))
        intercepts += np.clip((counts - expected) / (2 * curvature + 1), -2, 2)
    return tuple(intercepts.tolist())


def _extract_features(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per feature: each distinct word, plus type-token ratio, word length and punctuation ratio."""
    text = text_or_empty()
    punct_count = F.regexp_count(text, F.lit(r"\p{Punct}")).alias("signs")
    tokenized = docs.select(
        *keep_cols,
        split_words(text).alias("words"),
        F.octet_length(text).alias("bytes"),
        punct_count,
    )
    n_tokens = F.size("words").cast("bigint")
    doc_stats = tokenized.withColumns(
        {"n_tokens": n_tokens, "words": F.array_distinct("words")}
    )

    def bin_ratio(
        name: str, numerator: Column, denominator: str, scale: float
    ) -> Column:
        # The space prevents the feature name from colliding with a word.
        return F.format_string(
            f"{name} %s", F.floor(F.try_divide(numerator * scale, denominator))
        )

    style_features = [
        bin_ratio("variety", F.size("words"), "n_tokens", 20.0),
        bin_ratio("length", F.col("bytes"), "n_tokens", 2.0),
        bin_ratio("signs", F.col("signs"), "bytes", 20.0),
    ]
    feature_names = F.concat(F.array(*style_features * STYLE_FEATURE_WEIGHT), "words")
    exploded = doc_stats.select(
        *keep_cols, "n_tokens", F.posexplode(feature_names).alias("place", "name")
    )
    return exploded.withColumn("feature", F.xxhash64("name")).drop("name")
