"""Store micro-batch output with leveled compaction, avoiding a full rewrite on every batch.

Each level is a directory that acts as one bit of a binary counter: level ``n`` holds ``2**n`` compacted batches.
A new batch is merged with all lower levels and written to the lowest free level. Half of the batches therefore
write only their own rows, and a million batches need twenty directories. A batch overwrites only a stale level
and never modifies the levels it reads, so failures and replays are safe.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from pedalflow.sources.tables import Schema, Table


def add_batch(
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    compact: Callable[[DataFrame], DataFrame],
) -> None:
    """Write the batch with the given zero-based ID, applying ``compact`` when merging it with lower levels."""
    target_level = ((batch_id + 1) & ~batch_id).bit_length() - 1
    lower_dfs = [
        _level_table(table, level).read(batch_df.schema)
        for level in range(target_level)
    ]
    _level_table(table, target_level).replace(
        compact(reduce(DataFrame.unionByName, lower_dfs, batch_df))
        if lower_dfs
        else batch_df
    )


def read_through_batch(table: Table, schema: Schema, batch_id: int) -> DataFrame:
    """Read the output of every batch through ``batch_id`` exactly once, skipping the table's stale levels."""
    active_levels = (
        level
        for level in range((batch_id + 1).bit_length())
        if (batch_id + 1) >> level & 1
    )
    return reduce(
        DataFrame.unionByName,
        (_level_table(table, level).read(schema) for level in active_levels),
    )


def _level_table(table: Table, level: int) -> Table:
    return table.child(f"level={level}")
