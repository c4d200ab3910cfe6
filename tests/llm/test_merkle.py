"""Tests for Merkle fingerprints against a pure-Python reference implementation."""

import re
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from pedalflow.llm.merkle import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.comparison import row_multiset, values
from tests.llm.corpora import EDGE_CASE_DOCUMENTS

PARAGRAPHS = [
    f"Paragraph {number} begins. It ends with {number}." for number in range(200)
]
FULL_TEXT = "\n".join(PARAGRAPHS)


def root(text: str) -> str:
    def digest(level: str, parts: list[str]) -> str:
        return sha256(f"{level}:{''.join(parts)}".encode()).hexdigest()

    sections = [[]]
    for line in text.split("\n"):
        sentences = re.split("(?<=[.!?] )(?=.)", line)
        sections[-1].append(
            digest("paragraph", [digest("sentence", [text]) for text in sentences])
        )
        if not line or sections[-1][-1][0] in "01":
            sections.append([])
    return digest(
        "root", [digest("section", section) for section in sections if section]
    )


def test_edge_case_fingerprints_match_reference_root_hash(odd_docs, no_docs):
    actual = fingerprint_documents(odd_docs.withColumn("tree", F.lit(1)))
    expected = Counter(
        (doc_id, root(text or "")) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    assert row_multiset(actual, "doc_id", "fingerprint") == expected
    assert fingerprint_documents(no_docs).count() == 0


def test_distinct_texts_have_distinct_fingerprints(corpus):
    texts = [
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\nb\n",
        "a b",
        "a. b",
        "a.  b",
        "a\nb\nb",
        "A\nb",
        FULL_TEXT,
    ]
    actual = values(fingerprint_documents(corpus(*texts)).select("fingerprint"))
    assert actual == list(map(root, texts)) and len(set(actual)) == len(texts)


def test_tree_similarity_reflects_fraction_of_shared_content(rows):
    variants = [
        FULL_TEXT,
        "\n".join(["New.", *PARAGRAPHS]),
        "\n".join(PARAGRAPHS[:100]),
        "Something else.",
    ]
    pairs = rows(
        "left string, right string", *((FULL_TEXT, variant) for variant in variants)
    )
    similarities = pairs.select(
        tree_similarity(
            build_merkle_tree(F.col("left")), build_merkle_tree(F.col("right"))
        )
    )
    identical, inserted, halved, unrelated = values(similarities)
    assert identical == 1 > inserted > 0.99 > 0.7 > halved > 0.6 > unrelated == 0


def test_locate_edits_reports_added_and_removed_paragraphs(rows):
    def make_snapshot(*docs: tuple):
        return fingerprint_documents(rows("doc_id bigint, text string", *docs))

    edited = [
        *PARAGRAPHS[:20],
        "Inserted.",
        *PARAGRAPHS[20:150],
        "Rewritten.",
        *PARAGRAPHS[151:],
    ]
    before = make_snapshot(
        (1, FULL_TEXT), (2, "same"), (2, "same"), (3, "x\nx"), (4, "gone"), (None, "a")
    )
    after = make_snapshot(
        (1, "\n".join(edited)), (2, "same"), (3, "x"), (5, None), (None, "b")
    )
    edits = row_multiset(
        locate_edits(before, after), "doc_id", "change", "paragraph", "n_chars"
    )
    assert sorted(edits.elements()) == [
        (1, "added", 20, 9),
        (1, "added", 151, 10),
        (1, "removed", 150, len(PARAGRAPHS[150])),
        (3, "removed", 1, 1),
        (4, "removed", 0, 4),
        (5, "added", 0, 0),
    ]
    assert locate_edits(make_snapshot(), make_snapshot()).count() == 0
