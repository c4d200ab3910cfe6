"""Exact token counts for the language model, and the size-limited vocabulary that tasks hold in memory.

A token is an ASCII-lowercased word or the end-of-text marker. Its key is a hash whose lowest four bits are
replaced by its shape: the classes of its first and last characters. The model predicts *units*. The most
frequent tokens each get a dedicated unit; the rest are bucketed into shared units by their keys' lowest seven bits.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.arrays import lengths_to_offsets
from pedalflow.llm.staging import staged
from pedalflow.llm.sums import Batches
from pedalflow.llm.words import (
    byte_lengths,
    concat_utf8_bytes,
    dictionary_encode_words,
    hash_texts,
    split_words,
)

SHAPES = 16
SHARED_UNITS = 128
# Non-letter character classes: sentence terminators, clause separators, and digits or symbols.
CHARACTER_CLASSES = (b".!?", b",;:", b"0123456789\"#$%&'()*+-/<=>@[\\]^_`{|}~")


class Tokens(NamedTuple):
    """The flattened tokens of a batch of texts, dictionary-encoded: ``places`` indexes the distinct ``keys``."""

    keys: np.ndarray
    places: np.ndarray
    per_text: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The frequent tokens sorted by key, plus totals over all tokens.

    A unit's mass is the sum of its tokens' add-one smoothed counts. Each shared unit also includes one unseen token.
    """

    keys: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    shared_units: np.ndarray
    unit_mass: np.ndarray
    total: int
    distinct: int

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unit and count. Out-of-vocabulary tokens get a count of zero."""
        units = self.shared_units[keys % SHARED_UNITS]
        counts = np.zeros(len(keys), np.int64)
        if len(self.keys):
            indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            is_frequent = self.keys[indices] == keys
            units[is_frequent] = self.units[indices[is_frequent]]
            counts[is_frequent] = self.counts[indices[is_frequent]]
        return units, counts


def tokenize(texts: pa.Array) -> Tokens:
    """Split each text into word tokens and append an end-of-text token. A null text yields only that token."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    distinct_words, indices = dictionary_encode_words(words)
    byte_to_class = np.zeros(256, np.int64)
    for class_id, chars in enumerate(CHARACTER_CLASSES, 1):
        byte_to_class[list(chars)] = class_id
    data = concat_utf8_bytes(distinct_words)
    offsets = lengths_to_offsets(byte_lengths(distinct_words))
    shapes = (
        4 * byte_to_class[data[offsets[1:] - 1]] + byte_to_class[data[offsets[:-1]]]
    )
    keys = hash_texts(distinct_words).view(np.int64) & -SHAPES | shapes
    end_key = hash_texts(pa.array([""])).view(np.int64)
    return Tokens(
        np.append(keys, end_key),
        np.insert(indices, np.cumsum(word_counts), len(keys)),
        word_counts + 1,
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each token ``key`` across all documents."""

    def count_per_batch(batches: Batches) -> Batches:
        for batch in batches:
            tokens = tokenize(batch["text"])
            yield pa.record_batch(
                {"key": tokens.keys, "count": np.bincount(tokens.places)}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_per_batch, "key bigint, count bigint"
    )
    return staged(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))


def build_vocabulary(counts: DataFrame, max_tokens: int, unit_count: int) -> Vocabulary:
    """Collect up to ``max_tokens`` of the most frequent tokens and map all tokens to ``unit_count`` units."""
    level = F.floor(8 * F.log2("count")).alias("level")
    histogram = (
        counts.groupBy(level, F.pmod("key", F.lit(SHARED_UNITS)).alias("shared"))
        .agg(F.count("*").alias("distinct"), F.sum("count").alias("total"))
        .toArrow()
    )
    levels, shared_units, distinct_counts, total_counts = (
        column.to_numpy() for column in histogram.columns
    )
    cumulative_distinct = np.cumsum(np.bincount(levels, distinct_counts)[::-1])
    frequent_tokens = (
        counts.filter(level >= int(np.sum(cumulative_distinct > max_tokens)))
        .toArrow()
        .sort_by("key")
    )
    keys = frequent_tokens["key"].to_numpy()
    frequencies = frequent_tokens["count"].to_numpy()

    top_idx = np.argsort(-frequencies, kind="stable")[: unit_count - SHARED_UNITS]
    units = keys % SHARED_UNITS
    mass = np.bincount(shared_units, total_counts + distinct_counts, unit_count) + (
        np.arange(unit_count) < SHARED_UNITS
    )
    np.subtract.at(mass, units[top_idx], frequencies[top_idx] + 1)
    units[top_idx] = SHARED_UNITS + np.arange(len(top_idx))
    mass[units[top_idx]] = frequencies[top_idx] + 1

    # Renumber units by shape, then by mass, so that each class of adjacent units holds tokens that behave similarly.
    shapes = np.arange(unit_count) % SHAPES
    shapes[units[top_idx]] = keys[top_idx] % SHAPES
    order = np.lexsort((-mass, shapes))
    unit_ids = np.argsort(order)
    totals = int(total_counts.sum()), int(distinct_counts.sum())
    return Vocabulary(
        keys,
        frequencies,
        unit_ids[units],
        unit_ids[:SHARED_UNITS],
        mass[order],
        *totals
    )
