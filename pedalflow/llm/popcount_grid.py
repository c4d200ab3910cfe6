"""Link 64-bit fingerprints within a Hamming distance using a range join on their per-segment popcounts.

A fingerprint is split into 32 two-bit segments, whose popcounts are its coordinates on a grid. Flipping a bit
moves the point by one step, so Manhattan distance is a lower bound on Hamming distance.

In 32 dimensions there are far too many cells within three steps to enumerate. The axes are therefore
partitioned across ``max_distance // 2 + 1`` grids: two points in range are at most one step apart on at least
one of them. On each grid, a point is assigned to its own cell and also probes the cells one step below. At
distance 3 this averages 26 rows per fingerprint, and two unrelated fingerprints collide with a probability of
7 in a million. Wider segments would lose more information; four-bit segments would cause over a hundred times
as many collisions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.arrays import bounded_slices, concat_ranges
from pedalflow.llm.components import build_star_edges
from pedalflow.llm.staging import bucket_count
from pedalflow.llm.tiles import assign_covering_tiles, find_skewed_buckets

SEGMENTS = 32
LOW_BIT_OF_EACH_SEGMENT = 0x5555_5555_5555_5555
TILE_SIZE = 32_768
PAIR_BATCH_SIZE = 500_000


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``node``, ``parent``) with the same connected components as all pairs within ``max_distance``.

    The ``bits`` column of ``fingerprints`` must hold distinct values. Each tile returns a spanning forest of its
    verified pairs, so the output for a near-duplicate cluster is linear rather than quadratic in its size.
    """
    if not 0 <= max_distance < 2 * SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to 63, not {max_distance}.")
    num_buckets = bucket_count(
        fingerprints.sparkSession, fingerprints.count() * SEGMENTS, tile_size
    )
    points = fingerprints.select(
        "bits", _segment_popcounts(F.col("bits")).alias("point")
    )
    assignments = points.select(
        "*", F.inline(F.array(*_grid_cell_assignments(F.col("point"), max_distance)))
    ).dropna()
    bucketed = assignments.withColumns(
        {"bucket": F.pmod("cell", F.lit(num_buckets)), "is_probe": F.lit(True)}
    )
    tiles = assign_covering_tiles(
        bucketed, find_skewed_buckets(bucketed, tile_size), salt=F.xxhash64("bits")
    )
    return tiles.groupBy("bucket", "tile").applyInArrow(
        lambda tile: _link_tile(tile, max_distance), "node bigint, parent bigint"
    )


def manhattan_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Manhattan distance between points packed as one popcount per two-bit segment."""

    def to_unary(points: np.ndarray) -> np.ndarray:
        # In unary code (00, 01, 11), the Hamming distance between two counts equals their absolute difference.
        return points | ((points >> 1) & LOW_BIT_OF_EACH_SEGMENT)

    return hamming_distance(to_unary(left), to_unary(right))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits between each pair of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64))


def _segment_popcounts(bits: Column) -> Column:
    """Map a fingerprint to its grid point by replacing each two-bit segment with its popcount."""
    low = bits.bitwiseAND(LOW_BIT_OF_EACH_SEGMENT)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(LOW_BIT_OF_EACH_SEGMENT)
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def _grid_cell_assignments(point: Column, max_distance: int) -> Iterator[Column]:
    """For each grid, yield the point's own cell as a target, then the cell one step below on each axis, if any."""
    num_grids = max(2, max_distance // 2 + 1)
    for grid, axes in enumerate(np.array_split(np.arange(SEGMENTS), num_grids)):
        coords = F.shiftrightunsigned(point, 2 * int(axes[0])).bitwiseAND(
            4 ** len(axes) - 1
        )
        yield F.struct(
            F.xxhash64(F.lit(grid), coords).alias("cell"),
            F.lit(True).alias("is_target"),
        )
        for axis in range(len(axes) if max_distance >= num_grids else 0):
            lower_cell = F.when(
                coords.bitwiseAND(3 * 4**axis) != 0,
                F.xxhash64(F.lit(grid), coords - 4**axis),
            )
            yield F.struct(lower_cell.alias("cell"), F.lit(False).alias("is_target"))


def _link_tile(tile: pa.Table, max_distance: int) -> pa.Table:
    """Link probes to targets in the same cell, pruning by Manhattan distance and verifying by Hamming distance."""
    probes = tile.filter(tile["is_probe"])
    targets = tile.filter(tile["is_target"]).sort_by("cell")
    probe_cell, probe_point, probe_bits = (
        probes[name].to_numpy() for name in ("cell", "point", "bits")
    )
    target_cell, target_point, target_bits = (
        targets[name].to_numpy() for name in ("cell", "point", "bits")
    )
    starts = np.searchsorted(target_cell, probe_cell)
    counts = np.searchsorted(target_cell, probe_cell, "right") - starts
    node = parent = np.empty(0, np.int64)
    for batch in bounded_slices(counts, PAIR_BATCH_SIZE):
        i = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
        j = concat_ranges(starts[batch], counts[batch])
        is_candidate = (
            manhattan_distance(probe_point[i], target_point[j]) <= max_distance
        )
        left = probe_bits[i[is_candidate]]
        right = target_bits[j[is_candidate]]
        is_match = (left != right) & (hamming_distance(left, right) <= max_distance)
        node, parent = build_star_edges(
            np.append(node, left[is_match]), np.append(parent, right[is_match])
        )
    return pa.table({"node": node, "parent": parent})
