"""Group near-duplicates with SimHash (Charikar, 2002) and keep one document per group.

Input requires ``doc_id`` and ``text``. A text that is null or has no words gets fingerprint zero and is
matched like any other. Texts are hashed without truncation, and empty input produces empty output.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from pedalflow.llm.columns import document_key, unique_column_name
from pedalflow.llm.components import find_component_roots
from pedalflow.llm.popcount_grid import link_fingerprints
from pedalflow.llm.staging import staged, stage_small
from pedalflow.llm.words import hash_texts, split_words, iter_text_slices

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHINGLE_BATCH_SIZE = 100_000


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit fingerprint, setting each bit that is set in more than half the shingle hashes.

    Shingles are word n-grams, ASCII-lowercased, joined with spaces and hashed with XXH64. Repeated shingles
    count each time, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_fingerprints(texts[text_slice], shingle_words)
            for text_slice in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(chunks))

    return fingerprint(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, a hexadecimal ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id
    in the connected component. Rows with a null or duplicate id are grouped by text like any other;
    ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = stage_small(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return members.join(component_ids, "root").select(
        "doc_id", fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each group, preserving all columns.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "key")
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(F.min("key").alias(key_col))
    )
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(canonical_keys, key_col, "left_semi").drop(key_col)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key and fingerprint ``bits``, with its component's minimum fingerprint as ``root``."""
    bits = simhash(F.col("text"), shingle_words)
    hashed = staged(
        docs.select("doc_id", document_key().alias("key"), bits.alias("bits"))
    )
    # Deduplicate fingerprints first so that exact duplicates cannot inflate the join.
    edges = link_fingerprints(
        stage_small(hashed.select("bits").distinct()), max_distance
    )
    roots = find_component_roots(edges).withColumnRenamed("node", "bits")
    return stage_small(
        hashed.join(roots, "bits", "left").withColumn(
            "root", F.coalesce("root", "bits")
        )
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_counts = split_words(pc.ascii_lower(texts))
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    text_idx = lengths_to_segment_ids(shingle_counts)
    bit_counts = np.zeros((len(texts), 64))
    for offset in range(0, len(starts), SHINGLE_BATCH_SIZE):
        batch_starts = starts[offset : offset + SHINGLE_BATCH_SIZE]
        batch_text_idx = text_idx[offset : offset + SHINGLE_BATCH_SIZE]
        shingles = to_list_array(
            words.take(concat_ranges(batch_starts, widths[batch_text_idx])),
            widths[batch_text_idx],
        )
        hashes = hash_texts(pc.binary_join(shingles, pa.scalar(" ", words.type)))
        bit_counts[batch_text_idx[0] : batch_text_idx[-1] + 1] += _count_set_bits(
            hashes, batch_text_idx - batch_text_idx[0]
        )
    majority = 2 * bit_counts > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _count_set_bits(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Count how often each bit is set in each text's hashes, using one histogram per byte position."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = text_idx * 256
    num_bins = (text_idx[-1] + 1) * 256
    byte_columns = hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(bin_offsets + byte, minlength=num_bins) for byte in byte_columns
    )
    return np.hstack(
        [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
    )
