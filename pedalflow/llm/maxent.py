"""A class-based maximum-entropy model that predicts the next unit from hashed features (Goodman, 2001).

    P(unit | context) = P(class | context) * P(unit | class, context)

Both factors are a softmax over ``width`` outcomes. Each context feature hashes to one weight row for the
first factor and, combined with the class, to another for the second. The summed rows are logits that reweight
the units' unigram masses, so a model with zero weights is the unigram model.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from pedalflow.llm.arrays import concat_ranges

# Lags of the bigram, trigram and skip-bigram features. One extra feature is the previous token's shape.
WORD_FEATURES = ((1,), (1, 2), (2,))
NUM_FEATURES = len(WORD_FEATURES) + 1
BATCH_TOKENS = 2048
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MAX_LOGIT = 25


@dataclass(frozen=True)
class MaxEnt:
    """A model with ``weights`` indexed by (table row, outcome) and ``mass`` by (class, unit within class)."""

    weights: np.ndarray
    mass: np.ndarray

    def feature_rows(
        self, word_keys: np.ndarray, shapes: np.ndarray, token_counts: np.ndarray
    ) -> np.ndarray:
        """Return the index of the class-level weight row for each feature and token.

        The unit-level rows, one per class, directly follow that row. Contexts never cross text boundaries.
        Each feature hashes into its own block of the table, so that collisions from the many rare trigrams
        cannot overwhelm the other features.
        """
        positions = concat_ranges(0, token_counts)
        block_size = len(self.weights) // NUM_FEATURES
        width = len(self.mass)
        rows = np.empty((NUM_FEATURES, len(word_keys)), np.int64)
        features = [*((word_keys, lags) for lags in WORD_FEATURES), (shapes + 1, (1,))]
        for feature_index, (values, lags) in enumerate(features):
            hashes = np.zeros(len(word_keys), np.uint64)
            for lag in lags:
                hashes ^= np.where(positions >= lag, np.roll(values, lag), 0).view(
                    np.uint64
                )
                hashes *= _GOLDEN_RATIO
            rows[feature_index] = feature_index * block_size + (
                (hashes >> 32) * (block_size - width) >> 32
            )
        return rows

    def log10_probabilities(self, rows: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each unit given its context."""
        log_probs = np.zeros(len(units))
        for batch in _iter_batch_slices(len(units)):
            for _, labels, probabilities in self._factors(rows[:, batch], units[batch]):
                log_probs[batch] += np.log10(
                    probabilities[np.arange(len(labels)), labels]
                )
        return log_probs

    def learn(
        self, rows: np.ndarray, units: np.ndarray, grad_sq_sums: np.ndarray, lr: float
    ) -> None:
        """Apply one in-place AdaGrad step per mini-batch, updating only the active weight rows.

        ``grad_sq_sums`` holds each weight's running sum of squared gradients.
        """
        for batch in _iter_batch_slices(len(units)):
            for active_rows, labels, errors in self._factors(
                rows[:, batch], units[batch]
            ):
                errors[np.arange(len(labels)), labels] -= 1
                unique_rows, gradient = _sum_errors_by_row(active_rows, errors)
                grad_sq_sums[unique_rows] = sq_sum = (
                    grad_sq_sums.take(unique_rows, axis=0) + gradient**2
                )
                self.weights[unique_rows] = self.weights.take(
                    unique_rows, axis=0
                ) - lr * gradient / np.sqrt(sq_sum)

    def _factors(
        self, rows: np.ndarray, units: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (active rows, labels, probabilities) for the class factor and then the unit factor."""
        classes, unit_indices = np.divmod(units, len(self.mass))
        yield rows, classes, self._softmax(rows, self.mass.sum(axis=1))
        unit_rows = rows + 1 + classes
        yield unit_rows, unit_indices, self._softmax(
            unit_rows, self.mass.take(classes, axis=0)
        )

    def _softmax(self, rows: np.ndarray, mass: np.ndarray) -> np.ndarray:
        scores = self.weights.take(rows, axis=0).sum(axis=0)
        np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
        scores *= mass
        scores /= scores @ np.ones((scores.shape[1], 1), scores.dtype)
        return scores


def _iter_batch_slices(num_tokens: int) -> Iterator[slice]:
    return (
        slice(start, start + BATCH_TOKENS)
        for start in range(0, num_tokens, BATCH_TOKENS)
    )


def _sum_errors_by_row(
    rows: np.ndarray, errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique row indices and, for each, the summed errors of the tokens that use it."""
    unique_rows, inverse = np.unique(rows, return_inverse=True)
    # Adding two adjacent floats as one complex number halves the number of scatter writes.
    error_pairs = errors.view(np.complex64)
    sums = np.zeros((len(unique_rows), error_pairs.shape[1]), np.complex64)
    for row_indices in inverse.reshape(rows.shape):
        flat_indices = row_indices[:, None] * error_pairs.shape[1] + np.arange(
            error_pairs.shape[1]
        )
        np.add.at(sums.ravel(), flat_indices.ravel(), error_pairs.ravel())
    return unique_rows, sums.view(np.float32)
