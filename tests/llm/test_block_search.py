"""Test block-max search against SQL and brute-force reference implementations."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pedalflow.llm import queries
from pedalflow.llm.block_search import BlockIndex, SearchLayout, quantize, top_k_search
from pedalflow.sql_checks import get_sql_path
from tests.comparison import assert_same_table, row_multiset

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    scores = (vectors @ vectors[query_id]).tolist()
    ranked_ids = sorted(
        set(range(len(vectors))) - {query_id},
        key=lambda vec_id: (-scores[vec_id], vec_id),
    )
    return [(vec_id, scores[vec_id]) for vec_id in ranked_ids[:k]]


def test_exact_search_matches_reference_sql(spark, small_archive):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{small_archive}/embeddings.parquet'"
        )
        expected = pa.table(
            connection.sql(get_sql_path(queries.exact_search).read_text())
        )
    assert_same_table(queries.exact_search(spark, small_archive).toArrow(), expected)


@pytest.mark.parametrize("scale", [1, 10**8 + 1])
def test_ties_and_large_weights_are_ranked_exactly_across_many_tiles(rows, scale):
    vectors = np.random.default_rng(0).integers(-2, 3, (300, 3)) * scale
    vectors_df = rows(VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    hits_df = top_k_search(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 6, SearchLayout(2, 25, 15)
    )
    ranked_hits = (
        (query_id, enumerate(brute_force_top_k(vectors, query_id, 6), 1))
        for query_id in range(0, 300, 7)
    )
    expected = [
        (query_id, rank, *hit) for query_id, hits in ranked_hits for rank, hit in hits
    ]
    assert sorted(row_multiset(hits_df).elements()) == expected


def test_prunes_most_blocks_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-99, 99, (100, 24)), 32, axis=0) + rng.integers(
        -5, 5, (3200, 24)
    )
    query_ids = np.arange(0, 3200, 160)
    ids, scores, blocks_scored = BlockIndex(np.arange(3200), vectors, 16).search(
        query_ids, vectors[query_ids], 5
    )
    actual = [list(zip(*row)) for row in zip(ids, scores)]
    assert actual == [brute_force_top_k(vectors, query_id, 5) for query_id in query_ids]
    assert blocks_scored < 0.05 * len(query_ids) * 200


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(rows):
    embeddings_df = rows(
        "vec_id bigint, embedding array<float>",
        *[(0, [1.0, -0.001]), (1, [0.5]), (1, [0.5]), (2, []), (3, [-1.0, 1.0, 9.0])],
        *[(None, [1.0]), (4, None), (5, [1.0, None])],
        *[(6, [np.nan]), (7, [-np.inf]), (8, [1e30]), (9, [1e12])],
    )
    vectors_df = embeddings_df.withColumns(
        {"vector": quantize(F.col("embedding"), 256), "shard": F.lit("mine")}
    )
    hits_df = top_k_search(vectors_df.filter("vec_id IN (0, 5, 6)"), vectors_df, 5)
    assert sorted(row_multiset(hits_df).elements()) == [
        (0, 1, 1, 32768),
        (0, 2, 2, 0),
        (0, 3, 3, -65792),
    ]


def test_empty_queries_or_candidates_return_no_hits(rows):
    vectors_df = rows(VECTORS_SCHEMA, (0, [1]))
    empty_df = rows(VECTORS_SCHEMA)
    assert (
        top_k_search(vectors_df, empty_df, 5).count()
        == top_k_search(empty_df, vectors_df, 5).count()
        == 0
    )
