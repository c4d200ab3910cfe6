"""Tokenize documents with a given vocabulary and split those that exceed the training sequence length."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pedalflow.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from pedalflow.llm.plain_words import (
    LetterEncoder,
    supports_plain_word_fast_path,
    split_plain_words,
)
from pedalflow.llm.sums import Batches
from pedalflow.llm.words import dictionary_encode_words, split_words, iter_text_slices

TOKEN_ID = np.dtype("<u4")
MAX_CACHED_WORDS = 1_000_000
# Keep batches small, because the tokenizer uses far more memory than the size of its input.
ENCODE_BATCH_BYTES = 16 * 1024
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


@dataclass(frozen=True)
class EncodingConfig:
    """Settings for encoding text as token ids.

    Attributes:
        tokenizer_file: Path on the driver to a vocabulary in the ``tokenizers`` JSON format.
        end_id: End-of-document token id, appended to each document.
        by_word: Encode words individually and cache their ids, which is several times faster. The output is
            identical only if the tokenizer splits on whitespace and discards it.
    """

    tokenizer_file: str
    end_id: int
    by_word: bool = False


def tokenize_into_pieces(
    docs: DataFrame, config: EncodingConfig, capacity: int
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens. The last piece may be shorter.

    The output columns are ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document,
    ``length``, and ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields one piece
    containing only the end id. Rows are processed independently, so null ids and duplicate rows pass through;
    other columns are ignored. Empty input produces empty output.
    """
    vocabulary = Path(config.tokenizer_file).read_text("utf-8")
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    def tokenize_partition(batches: Batches) -> Batches:
        # Workers reuse a broadcast value across a job's tasks, so storing the encoder there keeps its word cache.
        if "encoder" not in shared.value:
            shared.value["encoder"] = Encoder(
                shared.value["vocabulary"], config.by_word
            )
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                ids, offsets = shared.value["encoder"].encode(batch["text"][chunk])
                terminated_ids = np.insert(ids, offsets[1:], config.end_id)
                yield _pieces(
                    batch["doc_id"][chunk],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )
            pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )


class Encoder:
    """Executor-side tokenizer wrapper.

    With ``by_word``, it caches the ids of up to ``most_words`` plain words, ignoring case and trailing
    punctuation, and of up to ``most_words`` other words.
    """

    def __init__(
        self, vocabulary: str, by_word: bool, most_words: int = MAX_CACHED_WORDS
    ) -> None:
        # Spark allocates one core per task, so the tokenizer's own threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._by_word = by_word
        self._most_words = most_words
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = _WordCache(self._id_lists, most_words)
        self._letters = None
        if by_word and supports_plain_word_fast_path(
            json.loads(self._tokenizer.to_str())
        ):
            self._letters = _WordCache(
                LetterEncoder(self._tokenizer).id_lists, most_words
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        if not self._by_word:
            id_lists = self._id_lists(texts.fill_null(""))
            return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()
        words, word_counts = split_words(texts.cast(pa.string()))
        unique_words, indices = dictionary_encode_words(words)
        id_lists = self._word_ids(unique_words).take(indices)
        return (
            id_lists.flatten().to_numpy(),
            id_lists.offsets.to_numpy()[lengths_to_offsets(word_counts)],
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        if self._letters is None:
            return self._words.id_lists(words)
        letters, remainders = split_plain_words(words)
        id_lists = pa.concat_arrays(
            [self._letters.id_lists(letters), self._words.id_lists(remainders)]
        )
        interleaved = id_lists.take(
            np.arange(len(id_lists)).reshape(2, len(words)).T.ravel()
        )
        return to_list_array(
            interleaved.flatten(), np.diff(interleaved.offsets.to_numpy()[::2])
        )

    def _id_lists(self, texts: pa.Array) -> pa.Array:
        id_lists = [to_list_array(np.empty(0, TOKEN_ID), np.empty(0, int))]
        text_bytes = texts.cast(pa.large_binary())
        for chunk in iter_text_slices(text_bytes, ENCODE_BATCH_BYTES):
            strings = [
                text.decode("utf-8", "replace")
                for text in text_bytes[chunk].to_numpy(zero_copy_only=False)
            ]
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            id_lists.append(
                to_list_array(
                    np.fromiter(chain.from_iterable(ids), TOKEN_ID), list(map(len, ids))
                )
            )
        return pa.concat_arrays(id_lists)


class _WordCache:
    """Token id cache that calls ``encode_fn`` on cache misses and stops growing once it reaches ``most_words``."""

    def __init__(
        self, encode_fn: Callable[[pa.Array], pa.Array], most_words: int
    ) -> None:
        self._encode = encode_fn
        self._most_words = most_words
        self._known = self._table(pa.array([], pa.string()))

    def id_lists(self, words: pa.Array) -> pa.Array:
        unique_words, indices = dictionary_encode_words(words)
        matches = pc.index_in(self._known["word"], unique_words)
        hits = matches.drop_null().to_numpy()
        misses = np.delete(np.arange(len(unique_words)), hits)
        cached_ids = self._known["ids"].filter(matches.is_valid())
        new_entries = self._table(unique_words.take(misses))
        if len(new_entries) and len(self._known) < self._most_words:
            self._known = pa.concat_tables([self._known, new_entries])
        id_lists = pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks])
        return id_lists.take(np.argsort(np.concatenate([hits, misses]))[indices])

    def _table(self, words: pa.Array) -> pa.Table:
        return pa.table({"word": words, "ids": self._encode(words)})


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_indices = lengths_to_segment_ids(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(token_counts[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": to_binary_array(token_ids, lengths),
        }
    )
