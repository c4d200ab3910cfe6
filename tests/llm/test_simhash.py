"""Tests for SimHash fingerprints, links and near-duplicate groups against brute-force references."""

import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pedalflow.llm.components import find_component_roots
from pedalflow.llm.popcount_grid import (
    hamming_distance,
    link_fingerprints,
    manhattan_distance,
)
from pedalflow.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.comparison import row_multiset
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCUMENTS, random_words, words


def reference_simhash(text: str | None) -> int:
    tokens = words(text)
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def pairs_within_hamming_distance(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_brute_force_for_edge_cases_and_near_duplicates(
    odd_docs, rows, shuffle_joins
):
    base_words = random_words(1, 400)
    edited_docs = [
        (100 + n, " ".join(base_words[:n] + ["edit"] + base_words[n + 1 :]))
        for n in range(0, 400, 10)
    ]
    edited_docs.append((99, LONG_TEXT + " and a little more"))
    docs = odd_docs.unionByName(
        rows("doc_id bigint, text string", *edited_docs), allowMissingColumns=True
    )
    doc_hashes = [
        (row[0], reference_simhash(row[1])) for row in EDGE_CASE_DOCUMENTS + edited_docs
    ]
    distinct_hashes = {simhash for _, simhash in doc_hashes}
    roots = reference_connected_components(
        distinct_hashes, pairs_within_hamming_distance(distinct_hashes, 3)
    )
    assert len(set(roots.values())) < len(distinct_hashes) - 20

    def get_group_id(simhash: int) -> int | None:
        group = {
            doc_id
            for doc_id, other_hash in doc_hashes
            if roots[other_hash] == roots[simhash]
        }
        return min(group - {None}, default=None)

    expected = Counter(
        (doc_id, f"{simhash:016x}", get_group_id(simhash))
        for doc_id, simhash in doc_hashes
    )
    assert row_multiset(find_near_duplicate_groups(docs)) == expected


@pytest.mark.parametrize("distance, tile_side", [(1, 10_000), (3, 64), (6, 10_000)])
def test_grid_preserves_connected_components_even_when_cells_are_split(
    rows, distance, tile_side
):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size in [120, *[2] * 150]:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(distance, distance + 1))
            for _ in range(cluster_size)
        )
        fingerprints |= {
            centre - 2**63,
            *((centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips),
        }
    edges = link_fingerprints(
        rows("bits bigint", *zip(fingerprints)), distance, tile_side
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, distance)
    )


def test_manhattan_distance_of_popcounts_never_exceeds_hamming_distance():
    fingerprints = np.random.default_rng(0).integers(
        2**64, size=(2, 500), dtype=np.uint64
    )
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    popcounts = np.bitwise_count(fingerprints[..., None] >> shifts & 3)
    points = (popcounts.astype(np.uint64) << shifts).sum(axis=-1).view(np.int64)
    expected = np.abs(popcounts[0].astype(int) - popcounts[1]).sum(axis=-1)
    np.testing.assert_array_equal(manhattan_distance(*points), expected)
    assert (expected <= hamming_distance(*fingerprints)).all()


def test_chain_and_star_graphs_each_resolve_to_one_root(rows):
    chain = random.Random(0).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (900, n) for n in range(500, 900)
    ]
    roots = dict(
        row_multiset(
            find_component_roots(rows("node bigint, parent bigint", *edges))
        ).keys()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        range(501, 901), 500
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduped = drop_near_duplicates(odd_docs)
    assert deduped.columns == odd_docs.columns
    actual = Counter((row.doc_id, row.key) for row in deduped.collect())
    assert actual == Counter(
        (doc_id, "mine") for doc_id in [1, 3, 6, 6, None, -7, 2**62]
    )


def test_empty_corpus_produces_no_groups(no_docs):
    assert (
        find_near_duplicate_groups(no_docs).count()
        == drop_near_duplicates(no_docs).count()
        == 0
    )
