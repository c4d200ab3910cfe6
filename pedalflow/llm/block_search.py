"""Exact top-k search by inner product with block-max pruning, after Mallia, Suel and Tonellotto (2024).

Documents are split into blocks of consecutive ids. Each block stores its vectors (the forward index) and the
maximum weight of each term. The query-weighted sum of these maxima is an upper bound on the block's scores.
Each query visits blocks in descending order of upper bound and stops once a bound falls below its k-th score.
Weights may be negative, so each dimension yields two terms: itself and its negation.

Pruning depends on the data: most blocks are skipped for sparse vectors or when neighbouring ids have similar
vectors, and almost none for dense random vectors. The result is exact either way.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.arrays import lengths_to_segment_ids, concat_ranges
from pedalflow.llm.staging import staged

NO_SCORE = np.iinfo(np.int64).min + 1
# If every vector's squared norm is below this, every score fits in 64 bits.
MAX_SQUARED_NORM = 0.99 * 2**63
QUERY_BATCH_SIZE = 64
BLOCK_BATCH_SIZE = 4


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings for the search. None of them affects the result.

    Attributes:
        block_rows: Number of documents per block, which share one upper bound.
        shard_rows: Average number of documents indexed per task.
        query_rows: Average number of queries that each task runs against its shard.
    """

    block_rows: int = 16
    shard_rows: int = 16_384
    query_rows: int = 16_384


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null, not finite or out of range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < float(2**62), F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. A query never
    matches the document with its own id, ties go to the smaller id, and a query with fewer than ``k``
    candidates returns them all. Shorter vectors are zero-padded. Rows are dropped if their id, their vector
    or a component is null, or if the norm is so large that a score could overflow. Rows are deduplicated by
    id, keeping the lexicographically smallest vector. If either input is empty, so is the result.

    Neither side is broadcast: each pair of query group and document shard is processed in its own task.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    queries = _prepare_vectors(queries)
    documents = _prepare_vectors(documents)
    num_groups = max(1, math.ceil(queries.count() / layout.query_rows))
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(parallelism / num_groups),
        math.ceil(documents.count() / layout.shard_rows),
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        # Hash by id range, so that blocks preserve any similarity between neighbouring documents.
        id_range = F.expr(f"vec_id DIV {layout.block_rows}")
        bucketed = df.withColumn(
            bucket_col, F.pmod(F.xxhash64(id_range), F.lit(num_buckets)).cast("int")
        )
        return bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    query_groups = bucket_and_replicate(
        queries, "group", num_groups, "shard", num_shards
    ).groupBy("group", "shard")
    doc_shards = bucket_and_replicate(
        documents, "shard", num_shards, "group", num_groups
    ).groupBy("group", "shard")
    hits = query_groups.cogroup(doc_shards).applyInArrow(
        lambda group, shard: _search_shard(group, shard, k, layout.block_rows),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class BlockIndex:
    """Block-max index of one shard, holding each block's forward index and term maxima."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> None:
        positions = np.arange(math.ceil(len(ids) / block_rows) * block_rows).reshape(
            -1, block_rows
        )
        # Pad the last block by repeating its last document, which leaves its maxima unchanged.
        row_indices = np.argsort(ids).take(positions, mode="clip")
        self.is_filler = positions >= len(ids)
        self.ids = ids[row_indices]
        self.forward = vectors[row_indices]
        self.maxima = np.hstack(
            [self.forward.max(axis=1), -self.forward.min(axis=1)]
        ).astype(float)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top-k document ids and scores, and the total number of blocks scored."""
        bounds = self._bounds(queries)
        block_order = np.argsort(-bounds, axis=1)
        best_ids = np.zeros((len(ids), k), np.int64)
        best_scores = np.full((len(ids), k), NO_SCORE)
        active, blocks_scored = np.arange(len(ids)), 0
        for start in range(0, block_order.shape[1], BLOCK_BATCH_SIZE):
            # A block whose bound equals the k-th score may still hold a tie with a smaller id.
            active = active[
                bounds[active, block_order[active, start]] >= best_scores[active, -1]
            ]
            if not active.size:
                break
            blocks = block_order[active, start : start + BLOCK_BATCH_SIZE]
            blocks_scored += blocks.size
            doc_ids, scores = self._score(ids[active], queries[active], blocks)
            can_improve = scores.max(axis=1) >= best_scores[active, -1]
            rows = active[can_improve]
            doc_ids = np.hstack([best_ids[rows], doc_ids[can_improve]])
            scores = np.hstack([best_scores[rows], scores[can_improve]])
            top_indices = np.lexsort((doc_ids, -scores))[:, :k]
            best_ids[rows] = np.take_along_axis(doc_ids, top_indices, axis=1)
            best_scores[rows] = np.take_along_axis(scores, top_indices, axis=1)
        return best_ids, best_scores, blocks_scored

    def _bounds(self, queries: np.ndarray) -> np.ndarray:
        """Compute the score upper bound per query and block, with a margin for floating-point error."""
        weights = np.maximum(np.hstack([queries, -queries]), 0).astype(float)
        return weights @ (self.maxima + 1e-9 * np.abs(self.maxima)).T

    def _score(
        self, ids: np.ndarray, queries: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        doc_ids = self.ids[blocks].reshape(len(ids), -1)
        vectors = self.forward[blocks].reshape(*doc_ids.shape, -1)
        scores = (vectors @ queries[:, :, None])[:, :, 0].astype(np.int64)
        scores[
            self.is_filler[blocks].reshape(doc_ids.shape) | (doc_ids == ids[:, None])
        ] = NO_SCORE
        return doc_ids, scores


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid = typed.filter(
        F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )
    return staged(valid.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _search_shard(
    queries: pa.Table, documents: pa.Table, k: int, block_rows: int
) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    doc_ids = np.zeros((len(queries), k), np.int64)
    scores = np.full((len(queries), k), NO_SCORE)
    if len(queries) and len(documents):
        vectors = _to_padded_matrix(
            pa.concat_arrays(queries["vector"].chunks + documents["vector"].chunks)
        )
        query_vectors, doc_vectors = np.split(vectors, [len(queries)])
        index = BlockIndex(documents["vec_id"].to_numpy(), doc_vectors, block_rows)
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            doc_ids[batch], scores[batch], _ = index.search(
                query_ids[batch], query_vectors[batch], k
            )
    hits = np.nonzero(scores != NO_SCORE)
    return pa.table(
        {"query_id": query_ids[hits[0]], "vec_id": doc_ids[hits], "score": scores[hits]}
    )


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Zero-pad the vectors into a matrix, using the fastest dtype that keeps all inner products exact."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), np.int64)
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    max_score = np.square(matrix).sum(axis=1).max()
    return matrix.astype(np.float32) if max_score <= 2**24 else matrix
