"""Tokenizer fast path for plain words: letters followed only by optional punctuation.

A tokenizer spends most of its time on normalization and pre-tokenization. If those steps only lowercase a
plain word and split off its punctuation, the letters can be passed directly to the tokenizer's model.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from pedalflow.llm.arrays import to_list_array
from pedalflow.llm.words import byte_lengths, concat_utf8_bytes, iter_text_slices

# Latin, Greek and Cyrillic letters that are unchanged by NFC in any order and lowercase to a single letter.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ"
MAX_JOINED_BYTES = 2048
_PLAIN_WORD_PATTERN = f"^(?P<letters>[{LETTERS}]+)(?P<rest>[[:punct:]]*)$"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def supports_plain_word_fast_path(config: dict) -> bool:
    """Return whether the fast path is exact for a tokenizer, given its parsed JSON config."""
    model = config["model"]
    suffix = model.get("end_of_word_suffix") or ""
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and all(
            map(
                _is_markup,
                [suffix, *(token["content"] for token in config["added_tokens"])],
            )
        )
        and all(byte + suffix in model["vocab"] for byte in ByteLevel.alphabet())
        and not model.get("ignore_merges")
    )


def split_plain_words(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split each word into lowercased letters and a remainder. A non-plain word goes entirely in the remainder."""
    letters, remainders = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
    return pc.utf8_lower(letters.fill_null("")), pc.coalesce(remainders, words)


class LetterEncoder:
    """Encodes the letters of many plain words as one string, then splits the ids at end-of-word tokens."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._bare = Tokenizer(tokenizer.model)
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
        vocab = self._bare.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._word_ends = np.array(
            [vocab[token] for token in vocab if token.endswith(suffix)]
        )

    def id_lists(self, letters: pa.Array) -> pa.Array:
        """Return the token ids for each letter string produced by ``split_plain_words``."""
        id_chunks = [np.empty(0, np.uint32)]
        for chunk in iter_text_slices(letters, MAX_JOINED_BYTES):
            text = concat_utf8_bytes(letters[chunk], separator=b" ").tobytes().decode()
            id_chunks.append(
                np.array(self._bare.encode_batch_fast([text])[0].ids, np.uint32)
            )
        ids = np.concatenate(id_chunks)
        token_counts = np.zeros(len(letters), np.int64)
        token_counts[byte_lengths(letters) > 0] = np.diff(
            np.flatnonzero(np.isin(ids, self._word_ends)), prepend=-1
        )
        return to_list_array(ids, token_counts)


def _is_markup(token: str) -> bool:
    """Return whether a token starts with ``<`` or ``[`` and has a letter, so it cannot occur in a plain word."""
    return re.match(r"[<\[].*[A-Za-z]", token) is not None
