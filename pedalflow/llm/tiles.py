"""Split the skewed buckets of a similarity join into tiles so that no task has to hold one in full.

Input rows have a ``bucket`` and the flags ``is_probe`` and ``is_target``; both may be true. These functions
add a ``tile`` column to group by along with the bucket, distributing the rows of a skewed bucket by ``salt``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.staging import broadcast_if_few_rows, stage_small


def find_skewed_buckets(df: DataFrame, max_rows_per_side: int) -> DataFrame:
    """Return buckets with more than ``max_rows_per_side`` probes or targets, with a slice count for each side."""

    def count_slices(role: str) -> Column:
        return F.greatest(
            F.ceil(F.count_if(f"is_{role}") / max_rows_per_side), F.lit(1)
        ).alias(f"{role}_slices")

    slice_counts = df.groupBy("bucket").agg(
        count_slices("probe"), count_slices("target")
    )
    return broadcast_if_few_rows(
        stage_small(slice_counts.filter("probe_slices * target_slices > 1"))
    )


def assign_covering_tiles(
    df: DataFrame, skewed_buckets: DataFrame, salt: Column
) -> DataFrame:
    """Assign tiles so that each probe-target pair in a bucket occurs in exactly one tile.

    The tiles of a skewed bucket form a grid: each probe is replicated across one row and each target down one column.
    """
    height = F.col("probe_slices")
    width = F.col("target_slices")
    tile = F.col("tile")
    grid_row = F.pmod(salt, height)
    grid_col = F.pmod(salt, width)
    probe_tiles = F.when(
        F.col("is_probe"), F.sequence(grid_row * width, (grid_row + 1) * width - 1)
    )
    target_tiles = F.when(
        F.col("is_target"), F.sequence(grid_col, height * width - 1, width)
    )
    tiles = F.array_union(
        probe_tiles.otherwise(F.array()), target_tiles.otherwise(F.array())
    )
    tiled_df = _with_slice_counts(df, skewed_buckets).withColumn(
        "tile",
        F.explode(F.when(height * width > 1, tiles).otherwise(F.array(F.lit(0)))),
    )
    role_flags = {
        "is_probe": F.col("is_probe") & (F.floor(tile / width) == grid_row),
        "is_target": F.col("is_target") & (tile % width == grid_col),
    }
    return tiled_df.withColumns(role_flags).select(*df.columns, "tile")


def assign_disjoint_tiles(
    df: DataFrame, skewed_buckets: DataFrame, salt: Column
) -> DataFrame:
    """Assign tiles without replicating rows. ``is_partial`` marks tiles with only some of the bucket's targets."""
    num_slices = F.greatest("probe_slices", "target_slices")
    return _with_slice_counts(df, skewed_buckets).select(
        *df.columns,
        F.pmod(salt, num_slices).alias("tile"),
        (num_slices > 1).alias("is_partial"),
    )


def _with_slice_counts(df: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    return df.join(skewed_buckets, "bucket", "left").fillna(
        1, ["probe_slices", "target_slices"]
    )
