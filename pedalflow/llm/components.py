"""Distributed connected components for graphs too large for a single task or machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.staging import bucket_count, stage_small

EDGES_PER_BUCKET = 500_000


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` holds edges from a ``node`` to a smaller ``parent``. Roots themselves get no output row. Each
    iteration repoints every edge to its grandparent (pointer jumping) and then contracts each bucket's edges
    to stars, until convergence. Path lengths halve with each iteration, and the edge count never grows. Edges
    are partitioned by child node, so a huge component does not cause skew.
    """
    links = stage_small(links.select("node", "parent").distinct())
    num_buckets = bucket_count(links.sparkSession, links.count(), EDGES_PER_BUCKET)
    while True:
        grandparents = links.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        # AQE splits a skewed parent key only if both sides of the join come directly from a shuffle.
        repointed = links.join(stage_small(grandparents), "parent", "left").select(
            F.pmod(F.xxhash64("node"), F.lit(num_buckets)).alias("bucket"),
            "node",
            F.coalesce("grandparent", "parent").alias("parent"),
            F.col("grandparent").isNotNull().alias("moved"),
        )
        schema = "node bigint, parent bigint, moved boolean"
        links = stage_small(
            repointed.groupBy("bucket").applyInArrow(_contract_edges, schema)
        )
        if links.filter("moved").isEmpty():
            return links.select("node", F.col("parent").alias("root"))


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list with the same connectivity, linking each node to its component's smallest."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def _contract_edges(links: pa.Table) -> pa.Table:
    node, parent = build_star_edges(
        links["node"].to_numpy(), links["parent"].to_numpy()
    )
    has_multiple_parents = len(links["node"].unique()) < len(links)
    changed = has_multiple_parents or links["moved"].to_numpy().any()
    return pa.table(
        {"node": node, "parent": parent, "moved": np.full(len(node), changed)}
    )
