"""Skew-tolerant group operations that never send all rows of a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.runtime import broadcast_if_small, checkpoint_reliably
from pedalflow.sources.tables import Table

# A group with at least this many rows is too large to sort in a single task.
HOT_KEY_MIN_ROWS = 50_000


def find_frequent_keys(df: DataFrame, key: str, at_least: int) -> DataFrame:
    """Return the non-null values of ``key`` that occur in ``at_least`` rows or more, for use in a join.

    The result is written to shared storage so that its actual size decides between a broadcast and a shuffle join.
    """
    counts = df.filter(F.isnotnull(key)).groupBy(key).count()
    frequent_keys = counts.filter(F.col("count") >= at_least).select(key)
    return broadcast_if_small(
        Table.scratch(df.sparkSession, "frequent-keys").store(frequent_keys)
    )


def select_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate ``key``, detected on that column alone before wide rows are shuffled."""
    duplicates = df.join(find_frequent_keys(df, key, at_least=2), key, "left_semi")
    # AQE splits a hot key in a shuffle join only if nothing downstream relies on the join's partitioning.
    return duplicates.hint("rebalance")


def distinct_with_previous(
    df: DataFrame, key: str, order: Sequence[str], crowded: DataFrame, slice_by: Column
) -> DataFrame:
    """Return the distinct ``key`` and ``order`` rows, each with its predecessor in the group as ``previous``.

    Regular keys use a single window. The hot keys in ``crowded`` are deduplicated before the shuffle
    and then split into slices by ``slice_by``, which must be non-decreasing along ``order``.
    """
    df = df.select(key, *order)
    current_row = F.struct(*order)
    regular_df = (
        df.join(crowded, key, "left_anti")
        .withColumn(
            "previous", F.lag(current_row).over(Window.partitionBy(key).orderBy(*order))
        )
        .filter(~current_row.eqNullSafe(F.col("previous")))
    )
    hot_key_df = (
        df.join(crowded, key, "left_semi").distinct().withColumn("slice", slice_by)
    )
    return regular_df.unionByName(_lag_across_slices(hot_key_df, key, order))


def with_global_aggregate(
    summary: DataFrame, name: str, aggregate: Column
) -> DataFrame:
    """Add an aggregate over all rows as a column, without moving the rows to a single partition.

    ``summary`` is read twice, so it is checkpointed to scan its source data only once.
    """
    summary = checkpoint_reliably(summary)
    return summary.withColumn(name, summary.agg(aggregate).scalar())


def _lag_across_slices(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Compute the lag per slice in parallel, then link slices with a window over only their first and last rows."""
    slice_window = Window.partitionBy(key, "slice").orderBy(*order)
    previous = F.lag(F.struct(*order))
    flagged = df.withColumns(
        {
            "previous": previous.over(slice_window),
            "opens_slice": F.lag("slice").over(slice_window).isNull(),
            "closes_slice": F.lead("slice").over(slice_window).isNull(),
        }
    )
    slice_starts = (
        flagged.filter("opens_slice OR closes_slice")
        .withColumn("previous", previous.over(Window.partitionBy(key).orderBy(*order)))
        .filter("opens_slice")
    )
    return (
        flagged.filter("NOT opens_slice")
        .union(slice_starts)
        .select(key, *order, "previous")
    )
