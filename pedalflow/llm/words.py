"""Split and hash the texts of an Arrow batch inside a task."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pedalflow.llm.arrays import bounded_slices, lengths_to_offsets

# Matches the seed of Spark's xxhash64, so Python and Spark produce the same hash for a text.
HASH_SEED = 42
SLICE_BYTES = 4 * 1024 * 1024
LONG_WORD_BYTES = 64


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def concat_utf8_bytes(texts: pa.Array, separator: bytes = b"") -> np.ndarray:
    """Concatenate the UTF-8 bytes of all texts, joined by ``separator``."""
    text_list = pa.ListArray.from_arrays(
        [0, len(texts)], texts.fill_null("").cast(pa.large_binary())
    )
    joined = pc.binary_join(text_list, pa.scalar(separator, pa.large_binary()))
    return np.frombuffer(joined[0].as_buffer(), np.uint8)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, about ``target_bytes`` per slice, to bound the size of intermediate arrays."""
    return bounded_slices(byte_lengths(texts), target_bytes)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return words, np.diff(offsets)
    return words.filter(is_word), np.diff(lengths_to_offsets(is_word)[offsets])


def dictionary_encode_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct words and each word's index into it."""
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each text's UTF-8 bytes."""
    values = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64, len(values)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split like ``split_words`` but return 64-bit word hashes, which is much faster than materializing the words.

    Hashing is vectorized across all words, eight bytes at a time. Only the rare long words are hashed individually.
    """
    data = np.pad(
        concat_utf8_bytes(texts, separator=b" "), (1, 8), constant_values=ord(" ")
    )
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    hashes = _mix64(lengths.astype(np.uint64))
    remaining = slice(None)
    for offset in range(0, LONG_WORD_BYTES, 8):
        bits_past_end = 8 * np.maximum(offset + 8 - lengths[remaining], 0).view(
            np.uint64
        )
        hashes[remaining] = _mix64(
            hashes[remaining]
            ^ (uint64_windows[starts[remaining] + offset] << bits_past_end)
        )
        remaining = np.flatnonzero(lengths > offset + 8)
    for word_idx in remaining:
        hashes[word_idx] = xxhash.xxh64_intdigest(
            data[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return hashes, np.diff(
        np.searchsorted(starts, lengths_to_offsets(byte_lengths(texts) + 1))
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values
