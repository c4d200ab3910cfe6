"""Resample a corpus to target source and domain weights, using only built-in Spark functions.

Each document belongs to one source and has a soft membership in every domain, given by a classifier's
posteriors. It is assigned a nonnegative sampling rate: its expected number of copies. The rates solve the
least-squares problem

    minimise  sum over sources and domains of (sum of rate * tokens * membership - target)^2 / size

by projected gradient descent from uniform rates, so they deviate from uniform only as much as necessary.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.columns import (
    nested_literal,
    document_key,
    deterministic_uniform,
    unique_column_name,
)
from pedalflow.llm.domains import DomainClassifier, predict_domain_posteriors
from pedalflow.llm.staging import (
    broadcast_if_few_rows,
    broadcast_if_count_within_limit,
    stage_small,
    drop_size_estimate,
)

# Documents from one source whose posteriors match to this many decimals are fitted as one row and share a rate.
POSTERIOR_DECIMALS = 3
# A document's memberships sum to 2, which bounds the curvature; any step size below 1 converges.
STEP_SIZE = 2 / 3
TARGET_MISS_THRESHOLD = 0.01


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition of the mixed corpus. Weights are relative and normalized over the groups present.

    Attributes:
        domain_weights: Token share for each of the classifier's domains. Unlisted domains get 0.
        source_weights: Token share for each source. The key ``None`` covers null and all unlisted sources
            as one group; without it they get 0. By default, shares follow ``source_exponent``.
        source_exponent: Default shares are proportional to each source's token count raised to this power:
            1 keeps the input proportions, 0 makes them uniform. Every source, including null, gets its own
            share regardless of cardinality.
        tokens: Token budget of the mixed corpus. Defaults to the input's token count.
        max_rate: Maximum expected number of copies of a document; ``math.inf`` for no limit.
        tolerance: Convergence threshold on the per-step change in any total, as a fraction of the token budget.
        max_steps: Maximum number of steps. A warning is issued if the fit has not converged by then.
        source_tolerance: Additional convergence threshold on each source's per-step change, as a fraction of
            its own target. It is needed because a small source is always within ``tolerance``.
    """

    domain_weights: Mapping[str, float]
    source_weights: Mapping[str | None, float] | None = None
    source_exponent: float = 0.5
    tokens: int | None = None
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 200
    source_tolerance: float = 1e-3

    def __post_init__(self) -> None:
        if (
            min(
                [
                    *self.domain_weights.values(),
                    *(self.source_weights or {}).values(),
                    self.max_rate,
                ]
            )
            < 0
        ):
            raise ValueError("Weights and max_rate must not be negative.")


def compute_mixing_rates(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Add ``n_tokens``, ``posteriors``, ``rate`` and ``copies``, overwriting those columns if present.

    ``copies`` is the rate stochastically rounded using a hash of the id and text, so it is unbiased and
    reproducible. Null ids, texts and sources are allowed. Duplicate rows are each counted and get the same
    result. A document with no words contributes to no total and gets no copies. If the targets are infeasible
    within ``max_rate``, the closest fit is returned, with a warning if any source or domain deviates by more
    than 1% of its own target. Empty input produces empty output.
    """
    doc_key = document_key().withField("source", F.col("source"))
    texts = docs.select(doc_key.alias("key"), "text").select("key.*", "text")
    classified = stage_small(
        predict_domain_posteriors(texts, classifier, "doc", "variant", "source")
    )
    classified = classified.withColumn("tokens", F.col("rows") * F.col("n_tokens"))
    profile_cols = {
        "group": _source_group(config),
        "shares": F.transform(
            "posteriors", lambda posterior: F.round(posterior, POSTERIOR_DECIMALS)
        ),
    }
    classified = classified.withColumns(profile_cols)
    profiles = stage_small(
        classified.groupBy(*profile_cols).agg(F.sum("tokens").alias("tokens"))
    )
    rates = _fit_rates(profiles, classifier.domains, config).select(
        *profile_cols, "rate"
    )

    join_key = unique_column_name(docs, "key")
    rate = F.when(F.col("n_tokens") > 0, F.col("rate")).otherwise(0.0)
    doc_rates = classified.join(
        broadcast_if_few_rows(rates, F.size("shares")), list(profile_cols)
    ).select(
        F.struct("doc", "variant", "source").alias(join_key),
        "n_tokens",
        "posteriors",
        rate.alias("rate"),
        F.floor(rate + deterministic_uniform("doc", "variant"))
        .cast("int")
        .alias("copies"),
    )
    return (
        docs.drop(*doc_rates.columns)
        .withColumn(join_key, doc_key)
        .join(doc_rates, join_key)
        .drop(join_key)
    )


def mix_corpus(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Resample the corpus using the copy counts from ``compute_mixing_rates``, keeping the input columns."""
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    sampled = compute_mixing_rates(packed, classifier, config).filter("copies > 0")
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _source_group(config: MixtureConfig) -> Column:
    """Return the source group that determines a row's weight, wrapped in a struct to make joins null-safe."""
    name = F.col("source").cast("string")
    if config.source_weights is not None:
        name = F.when(
            F.array_contains(
                nested_literal(list(config.source_weights), "array<string>"), name
            ),
            name,
        )
    return F.struct(name.alias("name"))


def _source_weight(config: MixtureConfig) -> Column:
    """Return the relative weight of a source ``group`` with ``size`` tokens."""
    if config.source_weights is None:
        weight = F.pow("size", F.lit(float(config.source_exponent)))
    else:
        weight_map = {
            name: float(weight)
            for name, weight in config.source_weights.items()
            if name is not None
        }
        configured_weight = F.try_element_at(
            nested_literal(weight_map, "map<string, double>"), F.col("group.name")
        )
        weight = F.coalesce(
            configured_weight, F.lit(float(config.source_weights.get(None, 0)))
        )
    return F.when(F.col("size") > 0, weight).otherwise(0.0)


def _fit_rates(
    profiles: DataFrame, domains: tuple[str, ...], config: MixtureConfig
) -> DataFrame:
    """Add the fitted ``rate``. Rates and sources stay distributed; each step collects one row of totals."""
    sources = _compute_source_totals(
        profiles.withColumn("rate", F.lit(1.0)), len(domains)
    )
    sources = sources.withColumn("size", F.col("total")).withColumn(
        "weight", _source_weight(config)
    )
    summary_aggs = F.sum("size"), F.sum("weight"), F.count("*")
    sizes, input_tokens, total_weight, source_count = _compute_domain_totals(
        sources, len(domains), *summary_aggs
    )
    budget = float(input_tokens if config.tokens is None else config.tokens)
    weights = np.array([config.domain_weights.get(name, 0) for name in domains]) * (
        sizes > 0
    )
    targets = budget * weights / (weights.sum() or 1)
    source_target = F.col("weight") * (budget / (total_weight or 1))
    # Inflate the size of a group that cannot reach its target, or its shortfall would dominate the loss.
    domain_scales = np.maximum(sizes, targets / max(config.max_rate, 1)).clip(min=1)
    source_scale = F.greatest(
        "size", F.col("target") / max(config.max_rate, 1), F.lit(1.0)
    )

    initial_rate = float(min(budget / max(input_tokens, 1), config.max_rate))
    profiles = profiles.withColumn("rate", F.lit(initial_rate))
    totals = initial_rate * sizes
    sources = sources.withColumns(
        {"total": initial_rate * F.col("size"), "target": source_target}
    )
    residual = F.col("total") - F.col("target")
    size_agg = F.sum("tokens").alias("size")
    delta_agg = F.abs(F.sum((F.col("rate") - F.col("before")) * F.col("tokens"))).alias(
        "move"
    )
    normalizer = _source_normalizer(budget)
    metrics = (
        F.max("move"),
        F.max(F.col("move") / normalizer),
        F.max(F.abs(residual) / normalizer),
    )
    source_error = _compute_domain_totals(sources, 0, metrics[-1])[1]
    for _ in range(config.max_steps):
        source_steps = sources.select(
            "group", (STEP_SIZE * residual / source_scale).alias("slope")
        )
        rate = _projected_gradient_step(
            STEP_SIZE * (totals - targets) / domain_scales, config.max_rate
        )
        joined = profiles.join(
            broadcast_if_count_within_limit(source_steps, source_count), "group"
        )
        profiles = stage_small(
            joined.withColumns({"before": F.col("rate"), "rate": rate}).drop("slope")
        )
        sources = _compute_source_totals(profiles, len(domains), size_agg, delta_agg)
        sources = sources.withColumn("weight", _source_weight(config)).withColumn(
            "target", source_target
        )
        prev_totals = totals
        totals, source_delta, relative_delta, source_error = _compute_domain_totals(
            sources, len(domains), *metrics
        )
        max_delta = max(source_delta, np.abs(totals - prev_totals).max())
        if (
            max_delta <= config.tolerance * budget
            and relative_delta <= config.source_tolerance
        ):
            break
    else:
        warnings.warn(
            f"The mixing rates were still moving after {config.max_steps} steps.",
            stacklevel=3,
        )
    domain_normalizers = np.where(
        targets > 0, targets, np.minimum(sizes, budget).clip(min=1)
    )
    if (
        max_error := max(
            source_error, (np.abs(totals - targets) / domain_normalizers).max()
        )
    ) > TARGET_MISS_THRESHOLD:
        warnings.warn(
            f"The mixture misses a target of a source or domain by {max_error:.1%}.",
            stacklevel=3,
        )
    return profiles


def _projected_gradient_step(domain_steps: np.ndarray, max_rate: float) -> Column:
    steps_col = nested_literal(domain_steps.tolist(), "array<double>")
    step = F.col("slope") + sum(
        F.col("shares")[k] * steps_col[k] for k in range(len(domain_steps))
    )
    return F.least(F.greatest(F.col("rate") - step, F.lit(0.0)), F.lit(float(max_rate)))


def _source_normalizer(budget: float) -> Column:
    """Return a source's relative-error denominator: its target if positive, else its size capped at the budget."""
    capped_size = F.greatest(F.least("size", F.lit(budget)), F.lit(1.0))
    return F.when(F.col("target") > 0, F.col("target")).otherwise(capped_size)


def _compute_source_totals(
    profiles: DataFrame, domain_count: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate expected sampled tokens by source, in ``total`` and per domain, along with ``extra_aggs``."""
    expected_tokens = F.col("rate") * F.col("tokens")
    domain_aggs = (
        F.sum(expected_tokens * F.col("shares")[k]).alias(f"domain_{k}")
        for k in range(domain_count)
    )
    totals = profiles.groupBy("group").agg(
        F.sum(expected_tokens).alias("total"), *domain_aggs, *extra_aggs
    )
    return drop_size_estimate(stage_small(totals))


def _compute_domain_totals(
    sources: DataFrame, domain_count: int, *extra_aggs: Column
) -> tuple:
    """Collect an array of expected sampled tokens per domain, followed by the values of ``extra_aggs``."""
    domain_aggs = (F.sum(f"domain_{k}") for k in range(domain_count))
    values = [
        value or 0 for value in sources.agg(*domain_aggs, *extra_aggs).collect()[0]
    ]
    return np.array(values[:domain_count], float), *values[domain_count:]
