"""Train a maximum-entropy language model on a whole corpus, and score documents with it."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.arrays import to_list_array, lengths_to_offsets
from pedalflow.llm.maxent import NUM_FEATURES, MaxEnt
from pedalflow.llm.staging import staged
from pedalflow.llm.sums import Batches, sum_over_partitions
from pedalflow.llm.vocabulary import (
    SHAPES,
    SHARED_UNITS,
    Tokens,
    Vocabulary,
    count_tokens,
    build_vocabulary,
    tokenize,
)
from pedalflow.llm.words import iter_text_slices

SLICE_BYTES = 2 * 1024 * 1024
_PARTIAL_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, log_units double, rare array<bigint>"


@dataclass(frozen=True)
class LmTrainingConfig:
    """Model size and training hyperparameters. The first three settings bound the broadcast size.

    Attributes:
        frequent_tokens: Number of tokens in the broadcast vocabulary. Other token counts come from a join.
        width: Number of classes, and number of units per class.
        table_rows: Number of rows in the hashed weight table. Larger corpora can make use of more.
        rounds: Number of parameter averaging rounds. Each document is used in exactly one round.
        rate: AdaGrad learning rate.
    """

    frequent_tokens: int = 2**18
    width: int = 32
    table_rows: int = 2**16
    rounds: int = 3
    rate: float = 0.1

    def __post_init__(self) -> None:
        if (
            self.width % 2
            or self.width**2 < SHARED_UNITS
            or self.table_rows <= NUM_FEATURES * (self.width + 1)
        ):
            raise ValueError(
                "width must be even and at least 12, and table_rows several times as large."
            )


@dataclass(frozen=True)
class ScoringModel:
    """A trained model: the full token count table, the frequent-token vocabulary and the fitted weights."""

    counts: DataFrame
    vocabulary: Vocabulary
    maxent: MaxEnt


def train_scoring_model(
    docs: DataFrame, config: LmTrainingConfig = LmTrainingConfig()
) -> ScoringModel:
    """Train a model on every token in ``docs``. Null text is treated as empty, and rows are not deduplicated.

    In each round, every task starts from the current weights and runs gradient descent on its partition.
    Each weight row is then updated by the mean delta of the tasks that changed it (McDonald, Hall and Mann,
    2010). Counts are exact; the weights depend slightly on how the input is partitioned.
    """
    counts = count_tokens(docs)
    vocabulary = build_vocabulary(counts, config.frequent_tokens, config.width**2)
    mass = vocabulary.unit_mass.astype(np.float32).reshape(config.width, -1)
    weights = np.zeros((config.table_rows, config.width), np.float32)
    for round_index in range(config.rounds):
        shared = docs.sparkSession.sparkContext.broadcast(
            (vars(vocabulary), weights, mass)
        )
        texts = docs.filter(
            F.pmod(F.xxhash64("doc_id", "text"), config.rounds) == round_index
        ).select("text")
        update_fn = partial(
            _compute_local_update, shared, config.rate / (1 + round_index)
        )
        updates = sum_over_partitions(
            texts, update_fn, (config.table_rows, config.width + 1), np.float16
        )
        weights = weights + updates[:, :-1] / np.maximum(updates[:, -1:], 1)
        shared.unpersist()
    return ScoringModel(counts, vocabulary, MaxEnt(weights, mass))


def score_documents(docs: DataFrame, model: ScoringModel) -> DataFrame:
    """Return the log10 probability of each full text, with one output row per input row regardless of id.

    The output columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (add-one smoothed unigram score) and ``score`` (model score). Tokens that share a unit split its probability
    in proportion to count + 1. Null or empty text has a single end-of-text token. Other input columns are
    ignored, and empty input produces empty output. A model trained on an empty corpus has no known tokens and
    assigns every text a base score of 0.
    """
    vocabulary = model.vocabulary
    maxent = model.maxent
    shared = docs.sparkSession.sparkContext.broadcast(
        (vars(vocabulary), maxent.weights, maxent.mass)
    )

    @F.arrow_udf(_PARTIAL_SCORE_SCHEMA)
    def score(texts: pa.Array) -> pa.Array:
        chunks = iter_text_slices(texts, SLICE_BYTES)
        return pa.concat_arrays(
            [
                _compute_partial_scores(texts[chunk], *_unpack_broadcast(shared))
                for chunk in chunks
            ]
        )

    scored = docs.select("doc_id", score("text").alias("partial"))
    scored = staged(
        scored.select(
            "doc_id", "partial.*", F.monotonically_increasing_id().alias("row")
        )
    )
    rare_token_stats = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(model.counts, "key")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    log_mass = math.log10(vocabulary.total + vocabulary.distinct + 1)
    return scored.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_mass).alias("base_score"),
        (log_counts + F.col("log_units")).alias("score"),
    )


def _unpack_broadcast(shared: Broadcast) -> tuple[Vocabulary, MaxEnt]:
    """Rebuild the vocabulary and model from a broadcast variable.

    The broadcast holds plain arrays because executors cannot import this package's classes.
    """
    vocabulary_fields, weights, mass = shared.value
    return Vocabulary(**vocabulary_fields), MaxEnt(weights, mass)


def _build_examples(
    tokens: Tokens, units: np.ndarray, maxent: MaxEnt
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's feature rows and target unit. Context features use word keys rather than units."""
    word_keys = tokens.keys[tokens.places]
    return (
        maxent.feature_rows(word_keys, word_keys % SHAPES, tokens.per_text),
        units[tokens.places],
    )


def _compute_local_update(
    shared: Broadcast, rate: float, batches: Batches
) -> np.ndarray:
    """Train on one partition and return the weight deltas, with a final column flagging the updated rows."""
    vocabulary, initial = _unpack_broadcast(shared)
    maxent = MaxEnt(initial.weights.copy(), initial.mass)
    grad_sq_sums = np.ones_like(initial.weights)
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], SLICE_BYTES):
            tokens = tokenize(batch["text"][chunk])
            units, _ = vocabulary.look_up(tokens.keys)
            maxent.learn(*_build_examples(tokens, units, maxent), grad_sq_sums, rate)
    delta = maxent.weights - initial.weights
    return np.column_stack([delta, delta.any(axis=1)])


def _compute_partial_scores(
    texts: pa.Array, vocabulary: Vocabulary, maxent: MaxEnt
) -> pa.Array:
    """Return each text's partial sums from the broadcast vocabulary, and the join keys of its rare tokens."""
    tokens = tokenize(texts)
    distinct_units, distinct_counts = vocabulary.look_up(tokens.keys)
    rows, units = _build_examples(tokens, distinct_units, maxent)
    counts = distinct_counts[tokens.places]
    log_units = maxent.log10_probabilities(rows, units) - np.log10(
        vocabulary.unit_mass[units]
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(tokens.per_text)[:-1])

    n_known = sum_per_text(np.sign(counts))
    columns = {
        "n_tokens": tokens.per_text,
        "n_known": n_known,
        "log_counts": sum_per_text(np.log10(counts + 1)),
        "log_units": sum_per_text(log_units),
        "rare": to_list_array(
            tokens.keys[tokens.places[counts == 0]], tokens.per_text - n_known
        ),
    }
    return pa.record_batch(columns).to_struct_array()
