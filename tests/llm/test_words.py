"""Tests for word splitting and hashing on Arrow batches."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalflow.llm.words import hash_words, split_words
from tests.llm.corpora import words

TEXT_FRAGMENTS = [*"ab\x00\x08\t\r\x0e \n\N{NO-BREAK SPACE}", "sevenxx", "y" * 63]
TEXTS = st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    batch = pa.array(["cut off", *texts], pa.string())[1:]
    expected = [word for text in texts for word in words(text)]
    (actual, word_counts), (hashes, hash_counts) = split_words(batch), hash_words(batch)
    assert actual.to_pylist() == expected
    assert (
        list(word_counts) == list(hash_counts) == [len(words(text)) for text in texts]
    )
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))
