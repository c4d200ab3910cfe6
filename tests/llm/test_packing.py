"""Tests for sequence packing: exact token round trips and sequence counts relative to the lower bound."""

import json
import os
import zlib
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pedalflow.llm import queries
from pedalflow.llm.linear_grouping import (
    solve_configuration_lp,
    pack_lengths,
    round_up_sizes,
)
from pedalflow.llm.packing import assemble_sequences, pack_pieces
from pedalflow.llm.pieces import TOKEN_ID, Encoder, EncodingConfig, tokenize_into_pieces
from tests.comparison import row_multiset, to_sorted_pandas
from tests.llm.corpora import EDGE_CASE_DOCUMENTS

TRICKY_TEXT = "It's  ΟΔΟΣ ́é İ\x1c\x85 <|endoftext|>x 12.5\x0b'll 漢字"


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(
    docs: list[tuple], tokenizer_path: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text, *_ in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], TOKEN_ID
        )
        starts = enumerate(range(0, len(ids), capacity))
        pieces += [
            (doc_id, index, start, ids[start:][:capacity].tobytes())
            for index, start in starts
        ]
    return pieces


def test_query_packs_all_pieces_contiguously_in_near_minimal_sequences(
    spark, small_archive, sample_docs
):
    actual = to_sorted_pandas(
        queries.sequence_packing(spark, small_archive), "sequence_id", "offset"
    )
    pieces = reference_pieces(sample_docs.values.tolist(), vocabulary(), 4096)
    expected = [
        [*piece_key, len(ids) // 4, zlib.crc32(ids)] for *piece_key, ids in pieces
    ]
    assert (
        sorted(
            actual[["doc_id", "piece", "start", "length", "ids_crc32"]].values.tolist()
        )
        == expected
    )
    end_offsets = actual.groupby("sequence_id").length.cumsum()
    assert (
        actual.offset + actual.length == end_offsets
    ).all() and end_offsets.max() <= 4096
    assert actual.sequence_id.nunique() <= actual.length.sum() / 4096 + 2


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_through_packed_sequences(
    odd_docs, corpus, name, by_word
):
    docs = odd_docs.unionByName(corpus(TRICKY_TEXT), allowMissingColumns=True)
    pieces = tokenize_into_pieces(
        docs, EncodingConfig(vocabulary(name), 1, by_word), 64
    )
    packed = pack_pieces(pieces, 64, shard_pieces=900)
    sequences = {
        row.sequence_id: bytes(row.ids) for row in assemble_sequences(packed).collect()
    }
    unpacked = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in packed.collect()
    )
    assert unpacked == Counter(
        reference_pieces([*EDGE_CASE_DOCUMENTS, (0, TRICKY_TEXT)], vocabulary(name), 64)
    )
    assert max(map(len, sequences.values())) == 4 * 64


def test_full_word_cache_does_not_change_token_ids():
    with open(vocabulary(), encoding="utf-8") as file:
        tokenizer_json = file.read()
    baseline = Encoder(tokenizer_json, by_word=False)
    small_cache_encoder = Encoder(tokenizer_json, by_word=True, most_words=3)
    for texts in (
        ["one two"],
        ["two three four", None],
        [TRICKY_TEXT, "four one"],
        [TRICKY_TEXT],
    ):
        assert all(
            map(
                np.array_equal,
                baseline.encode(pa.array(texts)),
                small_cache_encoder.encode(pa.array(texts)),
            )
        )


def assert_word_encoding_matches(tokenizer_json: str, *batches: pa.Array) -> None:
    baseline = Encoder(tokenizer_json, by_word=False)
    word_encoder = Encoder(tokenizer_json, by_word=True)
    for texts in batches:
        assert all(
            map(np.array_equal, baseline.encode(texts), word_encoder.encode(texts))
        )


def test_uncached_words_are_batched_and_encoded_once_across_case_variants(monkeypatch):
    recorded_texts = []
    original_encode = Tokenizer.encode_batch_fast

    def encode_spy(tokenizer, texts, **kwargs):
        recorded_texts.extend(texts)
        return original_encode(tokenizer, texts, **kwargs)

    monkeypatch.setattr(Tokenizer, "encode_batch_fast", encode_spy)
    words = list(map("".join, product("abcdé", repeat=5)))
    encoder = Encoder(Path(vocabulary()).read_text("utf-8"), by_word=True)
    for text in (" ".join(words), ", ".join(words).title(), ". ".join(words).upper()):
        encoder.encode(pa.array([text]))
    assert Counter(" ".join(recorded_texts).split()) == Counter([*words, ",", "."])
    assert len(recorded_texts) < len(words) / 100


def test_word_encoding_matches_baseline_across_unicode_characters():
    characters = list(
        map(chr, [*range(0x600), *range(0x1E00, 0x2200), 0xFB01, 0x1F600])
    )
    templates = ["{0}", "J{0}", "{0}a.", "A{0}{0}!?", "it{0}s", "a<{0}"]
    batches = [
        pa.array([template.format(char) for char in characters])
        for template in templates
    ]
    special_cases = pa.array(
        ["a<|endoftext|>", "<|ENDOFTEXT|>", "endoftext|>", "dogs' 'S", TRICKY_TEXT]
    )
    # Deliberately malformed UTF-8 (synthetic data).
    invalid_utf8 = pa.array([b"caf\xc3 ab\xffcd. \xe2\x82 Ok.", b"a\xc1\x81"]).view(
        pa.string()
    )
    blank_texts = pa.array([None, "", " "])
    assert_word_encoding_matches(
        Path(vocabulary()).read_text("utf-8"),
        blank_texts,
        *batches,
        special_cases,
        invalid_utf8,
        special_cases,
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["normalizer"]["normalizers"].pop(),
        lambda config: config["pre_tokenizer"]["pretokenizers"][0].update(
            pattern={"Regex": r"\S+"}
        ),
        lambda config: config["added_tokens"][0].update(content="Wo"),
        lambda config: config["model"].update(end_of_word_suffix=None),
        lambda config: config["model"].update(ignore_merges=True),
    ],
    ids=[
        "cased",
        "split at spaces",
        "added letters",
        "no word ends",
        "whole words first",
    ],
)
def test_word_encoding_matches_baseline_for_other_tokenizer_configs(change):
    config = json.loads(Path(vocabulary()).read_text("utf-8"))
    change(config)
    assert_word_encoding_matches(
        json.dumps(config), pa.array(["The Word, the word and the WORD."])
    )


def test_invalid_lengths_get_null_placement_and_other_columns_are_preserved(
    rows, no_docs, corpus
):
    lengths = (5, 5, None, 0, 11)
    pieces = rows(
        "length int, row string, offset string",
        *((length, "mine", "") for length in lengths),
    )
    actual = row_multiset(pack_pieces(pieces, 10), "row", "sequence_id", "offset")
    assert actual == {("mine", 0, 0): 1, ("mine", 0, 5): 1, ("mine", None, None): 3}
    encoding = EncodingConfig(vocabulary(), 1, by_word=True)
    assert pack_pieces(tokenize_into_pieces(no_docs, encoding, 10), 10).count() == 0
    assert row_multiset(
        tokenize_into_pieces(corpus(None, " "), encoding, 10), "length"
    ) == {(1,): 2}


def test_large_lengths_are_rounded_up_within_groups_of_equal_size():
    sizes, demand = round_up_sizes(np.array([9, 8, 7, 7, 7, 5, 4]), groups=4)
    assert (list(sizes), list(demand)) == ([9, 7, 4], [2, 4, 1])


def test_configuration_lp_solution_is_optimal():
    sizes = np.array([71, 55, 44, 37, 31, 27])
    demand = np.array([10, 25, 7, 30, 18, 40])
    configurations, bin_counts = solve_configuration_lp(sizes, demand, 100)
    np.testing.assert_allclose(configurations @ bin_counts, demand, atol=1e-4)
    assert (sizes @ configurations <= 100).all()
    dual_prices = np.linalg.solve(configurations.T, np.ones(len(sizes)))
    assert (
        max(
            dual_prices @ counts
            for counts in product(range(4), repeat=6)
            if sizes @ counts <= 100
        )
        < 1 + 1e-6
    )


def test_configuration_lp_uses_fewer_bins_than_best_fit():
    """Best fit would pair the 40s and need 350 bins."""
    assert pack_lengths(np.repeat([40, 30], [300, 600]), 100, groups=9).max() + 1 == 300


def test_padding_overhead_is_under_half_a_percent_for_realistic_lengths():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 20_000).astype(int) % 4096 + 1
    assert pack_lengths(lengths, 4096).max() + 1 < 1.005 * lengths.sum() / 4096


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=120), st.integers(1, 20))
def test_bins_are_non_empty_and_within_capacity(lengths, groups):
    loads = np.bincount(pack_lengths(np.array(lengths, int), 40, groups), lengths)
    assert ((loads > 0) & (loads <= 40)).all()
