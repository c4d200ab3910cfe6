"""Build the per-line token set sketches used by the set-similarity join.

A line's tokens are the 64-bit hashes of its distinct ASCII-lowercased words. All lines sort their tokens in
the same global order, rarest first. Any consistent order keeps the join exact and rarity only improves speed,
so frequencies are approximated with a fixed-size hashed count table that can be broadcast.
"""

import string
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from pedalflow.llm.columns import document_key, split_words
from pedalflow.llm.staging import broadcast_if_few_rows, staged, stage_small
from pedalflow.llm.sums import Batches, sum_over_partitions
from pedalflow.llm.words import hash_words, iter_text_slices

# Line ids sort by document key, then by line number.
LINE_ID_SCHEMA = "struct<doc: bigint, variant: bigint, line_no: int>"
RARITY_SLOTS = 2**22
SIGNATURE_WORDS = 3
# Keep slices small enough for their word arrays to fit in the CPU cache.
SLICE_BYTES = 512 * 1024
_SKETCH_SCHEMA = f"digest bigint, size int, signature binary, prefix array<int>, line {LINE_ID_SCHEMA}"


def build_distinct_line_sets(
    docs: DataFrame, threshold: Fraction, rarity_slots: int = RARITY_SLOTS
) -> DataFrame:
    """Return one row per distinct token set, with its first ``line``, ``size``, ``signature`` and ``prefix``.

    The prefix holds just enough of the rarest tokens that any two sets meeting the threshold share one.
    Each token flips one signature bit, so the Hamming distance never exceeds the number of differing tokens.
    """
    broadcast_levels = docs.sparkSession.sparkContext.broadcast(
        _compute_frequency_levels(docs, rarity_slots)
    )

    def sketch_partition(batches: Batches) -> Batches:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], SLICE_BYTES):
                yield _sketch_lines(
                    batch[text_slice], broadcast_levels.value, threshold
                )

    sketches = docs.select(document_key().alias("key"), "text").mapInArrow(
        sketch_partition, _SKETCH_SCHEMA
    )
    first_occurrences = sketches.groupBy("digest", "size", "signature", "prefix").agg(
        F.min("line").alias("line")
    )
    return staged(first_occurrences.drop("digest"))


def group_line_numbers_by_document(lines: DataFrame) -> DataFrame:
    """Group the given lines by document ``key`` and collect their distinct line ``numbers``."""
    grouped = lines.groupBy("line.doc", "line.variant").agg(
        F.collect_set("line.line_no").alias("numbers")
    )
    return stage_small(
        grouped.select(F.struct("doc", "variant").alias("key"), "numbers")
    )


def get_line_tokens(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return all ``tokens`` of each requested ``line``, recomputed from ``docs`` since few lines need them."""
    line_numbers = group_line_numbers_by_document(lines)
    requested_lines = (
        docs.select(document_key().alias("key"), "text")
        .join(broadcast_if_few_rows(line_numbers, F.size("numbers")), "key")
        .select("key", "numbers", F.split("text", "\n").alias("texts"))
        .withColumn("line_no", F.explode("numbers"))
        .selectExpr(
            "struct(key.doc, key.variant, line_no) AS line", "texts[line_no] AS text"
        )
        .dropDuplicates(["line"])
    )
    words = split_words(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    )
    tokens = F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))
    return stage_small(requested_lines.select("line", tokens.alias("tokens")))


def _compute_frequency_levels(docs: DataFrame, num_slots: int) -> np.ndarray:
    """Return the corpus-wide word count of each hash slot, log-scaled to fit in one byte."""

    def count_words(batches: Batches) -> np.ndarray:
        counts = np.zeros(num_slots, np.uint32)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], SLICE_BYTES):
                hashes, _ = hash_words(pc.ascii_lower(batch["text"][text_slice]))
                np.add.at(counts, _hashes_to_slots(hashes, num_slots), np.uint32(1))
        return counts

    counts = sum_over_partitions(
        docs.select("text"), count_words, (num_slots,), np.float32
    )
    return (5 * np.log2(counts + 1)).astype(np.uint8)


def _hashes_to_slots(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    """Map hashes to slots, ignoring the lowest byte, which is reserved for the signature."""
    return ((hashes >> 8) % num_slots).astype(np.int64)


def _sketch_lines(
    docs: pa.RecordBatch, frequency_levels: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    lines = pc.split_pattern(pc.ascii_lower(docs["text"]).fill_null(""), "\n")
    line_counts = pc.list_value_length(lines).to_numpy()
    tokens, sizes = _tokenize_by_rarity(lines.flatten(), frequency_levels)
    has_tokens = sizes > 0
    starts = lengths_to_offsets(sizes)[:-1][has_tokens]
    sizes = sizes[has_tokens]

    word_indices = (tokens >> 6).astype(np.uint8) % SIGNATURE_WORDS
    bit_masks = np.uint64(1) << (tokens & 63)
    signatures = [
        np.bitwise_xor.reduceat(bit_masks * (word_indices == i), starts)
        for i in range(SIGNATURE_WORDS)
    ]
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_sizes = sizes - min_overlap + 1
    # 32 bits of the hash are enough here: a collision only adds a candidate that verification rejects.
    prefixes = (tokens[concat_ranges(starts, prefix_sizes)] >> 8).astype(np.int32)
    keys = docs["key"].take(lengths_to_segment_ids(line_counts)[has_tokens])
    line_numbers = pa.array(concat_ranges(0, line_counts)[has_tokens], pa.int32())
    return pa.record_batch(
        {
            "digest": np.add.reduceat(tokens, starts).view(np.int64),
            "size": sizes.astype(np.int32),
            "signature": to_binary_array(
                np.column_stack(signatures), np.full(len(sizes), SIGNATURE_WORDS)
            ),
            "prefix": to_list_array(prefixes, prefix_sizes),
            "line": pa.StructArray.from_arrays(
                [*keys.flatten(), line_numbers], ["doc", "variant", "line_no"]
            ),
        }
    )


def _tokenize_by_rarity(
    lines: pa.Array, frequency_levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each line's distinct tokens, rarest first, and the token count per line."""
    hashes, word_counts = hash_words(lines)
    line_ids = lengths_to_segment_ids(word_counts)
    ranks = (
        frequency_levels[_hashes_to_slots(hashes, len(frequency_levels))].astype(
            np.uint64
        )
        << 56
        | hashes >> 8
    )
    # One packed key sorts far faster than two. The line id displaces the rank's low bits, which rarely matter.
    line_id_bits = len(lines).bit_length()
    order = np.argsort(
        line_ids.view(np.uint64) << (64 - line_id_bits) | ranks >> line_id_bits
    )
    same_line = line_ids[1:] == line_ids[:-1]
    sorted_ranks = ranks[order]
    if (same_line & (sorted_ranks[1:] < sorted_ranks[:-1])).any():
        order = np.lexsort((ranks, line_ids))
    hashes = hashes[order]
    is_first = np.ones(len(line_ids), bool)
    is_first[1:] = ~same_line | (hashes[1:] != hashes[:-1])
    return hashes[is_first], np.bincount(line_ids[is_first], minlength=len(lines))
