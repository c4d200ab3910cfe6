"""Test line deduplication against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import pytest

from pedalflow.llm.line_dedup import remove_duplicate_lines
from tests.comparison import row_multiset, to_sorted_pandas
from tests.llm.corpora import LONG_TEXT, PROSE, random_words, words


def brute_force_dedup_lines(texts: list[str], threshold: str) -> list[str]:
    seen_token_sets, deduped_texts = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            tokens = set(words(line))
            if not tokens or all(
                len(tokens & seen) < Fraction(threshold) * len(tokens | seen)
                for seen in seen_token_sets
            ):
                retained_lines.append(line)
            seen_token_sets.append(tokens)
        deduped_texts.append("\n".join(retained_lines))
    return deduped_texts


def texts_with_near_duplicates() -> list[str]:
    """Generate texts of variable-length lines from a small vocabulary, mostly near-duplicates of each other."""
    rng = random.Random(0)
    lines = [
        random_words(seed, size, 60 + 2 * size)
        for seed, size in enumerate([*range(30), 80, 300, 900])
    ]
    for _ in range(400):
        line = rng.choice(lines)
        max_edits = rng.choice([0, 1, 1, len(line) // 9, len(line) // 6])
        retained_words = rng.sample(line, max(len(line) - rng.randint(0, max_edits), 0))
        added_words = random_words(len(lines), rng.randint(0, max_edits), 200)
        lines.append([word.upper() for word in retained_words] + added_words)
    rng.shuffle(lines)
    return [
        "\n".join(map(" ".join, lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]


@pytest.mark.parametrize(
    "threshold, slots, tile_entries", [("0.8", 4096, 10**5), ("0.6", 7, 64)]
)
def test_line_deduplication_matches_brute_force(corpus, threshold, slots, tile_entries):
    texts = texts_with_near_duplicates()
    actual = to_sorted_pandas(
        remove_duplicate_lines(corpus(*texts), float(threshold), slots, tile_entries),
        "doc_id",
    )
    assert list(actual.text) == brute_force_dedup_lines(texts, threshold)
    assert list(actual.n_chars) == list(map(len, actual.text))


def test_finds_duplicate_among_many_false_positive_candidates(corpus, shuffle_joins):
    """The lines are too long for their signatures to distinguish them, and the only true match is scanned last."""
    rng = random.Random(1)
    vocabulary = [f"w{index}" for index in range(3000)]
    distinct_lines = [rng.sample(vocabulary, 1500 + index) for index in range(120)]
    texts = [" ".join(line) for line in [*distinct_lines, distinct_lines[-1][:-20]]]
    actual = to_sorted_pandas(
        remove_duplicate_lines(corpus(*texts), rarity_slots=4096), "doc_id"
    )
    assert list(actual.text) == [*texts[:-1], ""]


def test_handles_edge_case_rows_and_preserves_columns(odd_docs):
    deduped_df = remove_duplicate_lines(odd_docs, rarity_slots=4096)
    assert set(deduped_df.columns) == {*odd_docs.columns, "n_lines", "removed_lines"}
    actual = row_multiset(
        deduped_df.selectExpr(
            "doc_id", "text", "n_lines", "size(removed_lines)", "kept"
        )
    )
    assert actual.total() == odd_docs.count()
    assert actual.items() >= {
        ((1, PROSE, 2, 0, "mine"), 2),
        ((2, "", 2, 2, "mine"), 1),
        ((3, None, 0, 0, "mine"), 1),
        ((4, "", 1, 0, "mine"), 1),
        ((5, " \t\r\n\n", 3, 0, "mine"), 1),
        ((None, "a text without an id", 1, 0, "mine"), 1),
        ((2**62, LONG_TEXT, 1, 0, "mine"), 1),
    }


def test_empty_input_and_blank_texts_are_unchanged(no_docs, corpus):
    assert remove_duplicate_lines(no_docs, rarity_slots=16).count() == 0
    deduped_df = remove_duplicate_lines(corpus(None, "\n"), rarity_slots=16)
    assert row_multiset(deduped_df, "text") == {(None,): 1, ("\n",): 1}
