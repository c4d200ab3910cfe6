"""Identify document languages with a byte-level bidirectional GRU."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm import gru
from pedalflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from pedalflow.llm.columns import (
    deterministic_uniform,
    unique_column_name,
    expand_struct,
)
from pedalflow.llm.staging import broadcast_if_few_rows, stage_small
from pedalflow.llm.words import byte_lengths, concat_utf8_bytes, iter_text_slices

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MIN_SCORE = 0.5
# Texts are split into windows that run in parallel, so long texts need no more sequential steps than short ones.
WINDOW_BYTES = 256
WINDOW_BATCH_SIZE = 768
EXCERPT_BYTES = 48
TRAINING_BATCH_SIZE = 64


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Hyperparameters for training the language identification model.

    Attributes:
        sample_size: Maximum number of labelled 48-byte excerpts collected for training. They are sampled
            from any position in the texts and roughly balanced across languages.
        units: Hidden state size per direction. Increase this and ``steps`` when there are many languages.
        steps: Number of gradient steps.
        rate: Initial learning rate.
        seed: Random seed for weight initialization and excerpt order.
    """

    sample_size: int = 24_000
    units: int = 16
    steps: int = 400
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language for each label. Both are unset if there was no training data."""

    languages: tuple[str, ...] = ()
    network: gru.Network | None = None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a (text, language) matrix of probabilities, averaged over each text's byte positions."""
        data = concat_utf8_bytes(texts)
        lengths = byte_lengths(texts)
        window_counts = -(-lengths // WINDOW_BYTES)
        text_ids = lengths_to_segment_ids(window_counts)
        offsets = lengths_to_offsets(lengths)
        starts = offsets[text_ids] + concat_ranges(0, window_counts) * WINDOW_BYTES
        sizes = np.minimum(offsets[text_ids + 1] - starts, WINDOW_BYTES)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        # Batch windows of similar size together to minimize padding.
        size_order = np.argsort(sizes, kind="stable")
        for batch_start in range(0, len(size_order), WINDOW_BATCH_SIZE):
            window_ids = size_order[batch_start : batch_start + WINDOW_BATCH_SIZE]
            position_probs = gru.predict_position_probabilities(
                self.network,
                _build_padded_windows(data, starts[window_ids], sizes[window_ids]),
            )
            np.add.at(prob_sums, text_ids[window_ids], position_probs.sum(axis=0).T)
        return np.minimum(prob_sums / np.maximum(lengths, 1)[:, None], 1)


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows with a null or 'und' language or with no letters.

    The resulting model is independent of row order and partitioning.
    """
    sample = _sample_excerpts(docs, config.sample_size)
    if not len(sample):
        return LanguageModel()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(config.seed)
    network = gru.Network.random(config.units, len(languages), rng)
    batches = _generate_training_batches(
        sample["excerpt"].combine_chunks(), labels, rng
    )
    gru.fit(network, batches, config.steps, config.rate)
    return LanguageModel(tuple(languages), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``, replacing existing columns with those names.

    Each row is scored independently on its full ``text``, so duplicate rows and nulls in other columns pass
    through. Texts that are null or contain no letters get 'und' with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first. For mixed-language text, the score approximates
    the predicted language's share. An empty input returns an empty DataFrame.
    """
    return expand_struct(docs, _predict_language(model))


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows, unchanged, whose text scores at least ``min_score`` for one of the model's languages."""
    prediction_col = unique_column_name(docs, "prediction")
    is_accepted = (F.col(prediction_col)["lang_pred"] != UNDETERMINED) & (
        F.col(prediction_col)["lang_score"] >= min_score
    )
    return (
        docs.withColumn(prediction_col, _predict_language(model))
        .filter(is_accepted)
        .drop(prediction_col)
    )


def _predict_language(model: LanguageModel) -> Column:
    @F.arrow_udf("lang_pred string, lang_score double")
    def predict(texts: pa.Array) -> pa.Array:
        # Column 0 represents 'und', which argmax selects only when all other scores are zero.
        scores = np.zeros((len(texts), 1 + len(model.languages)))
        if model.languages:
            for text_slice in iter_text_slices(texts):
                scores[text_slice, 1:] = model.probabilities(texts[text_slice])
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).fill_null(False)
        scores[~has_letter.to_numpy(zero_copy_only=False)] = 0
        predictions = pa.array([UNDETERMINED, *model.languages]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores.max(axis=1))], ["lang_pred", "lang_score"]
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return predict.asNondeterministic()("text")


def _sample_excerpts(docs: DataFrame, sample_size: int) -> pa.Table:
    """Sample up to ``sample_size`` distinct excerpts, taking the lowest pseudorandom per-language ranks."""
    labelled = docs.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(LETTER_PATTERN)
    ).select(
        "lang",
        F.col("text").cast("binary").alias("bytes"),
        F.xxhash64("text").alias("seed"),
    )
    excerpt_count = F.ceil(F.length("bytes") / EXCERPT_BYTES)
    language_totals = stage_small(
        labelled.groupBy("lang").agg(F.sum(excerpt_count).alias("excerpts"))
    )
    return (
        labelled.join(broadcast_if_few_rows(language_totals), "lang")
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.length("bytes"), F.lit(EXCERPT_BYTES))),
        )
        .withColumn("rank", deterministic_uniform("seed", "start") * F.col("excerpts"))
        .filter(F.col("rank") < sample_size)
        .select(
            "rank",
            "lang",
            F.substring("bytes", F.col("start"), EXCERPT_BYTES).alias("excerpt"),
        )
        .distinct()
        .orderBy("rank", "lang")
        .limit(sample_size)
        .toArrow()
    )


def _generate_training_batches(
    excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random batches indefinitely, truncating about half the excerpts to also train on short texts."""
    data = concat_utf8_bytes(excerpts)
    lengths = byte_lengths(excerpts)
    starts = lengths_to_offsets(lengths)
    while True:
        indices = rng.integers(len(labels), size=TRAINING_BATCH_SIZE)
        sizes = np.minimum(
            lengths[indices], rng.integers(2, 2 * EXCERPT_BYTES, len(indices))
        )
        yield _build_padded_windows(data, starts[indices], sizes), labels[indices]


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return a padded matrix with one byte window per column."""
    positions = np.arange(sizes.max())[:, None]
    return np.where(
        positions < sizes, data.take(starts + positions, mode="clip"), np.int16(gru.PAD)
    )
