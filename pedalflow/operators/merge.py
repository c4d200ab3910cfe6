"""Row-level upserts and replacements for partitioned tables.

Only affected partitions are written, and all operations are idempotent, so a failed job can be
retried safely.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.runtime import (
    broadcast_if_small,
    cached,
    checkpoint_reliably,
    estimate_size_bytes,
)
from pedalflow.sources.tables import Table

SHARD = "shard"
SHARD_BYTES = 32 * 1024 * 1024
SALT_BUCKETS = 8
# The Bloom filter on incoming keys has at most 2**19 64-bit words, so it can be broadcast.
FILTER_BITS = 2**25


@dataclass(frozen=True)
class Sharding:
    """Hash partitioning for a table with no natural partition column. Fixed for the lifetime of the table.

    Attributes:
        key: The column whose string value is hashed to select the shard.
        count: The maximum number of shards.
        block_digits: The number of trailing key characters ignored when hashing. Keys with the same
            remaining prefix form a block and share a shard.
        spread_by: Salt columns that spread each block over several shards to mitigate skew.
    """

    key: str
    count: int
    block_digits: int = 0
    spread_by: tuple[str, ...] = ()

    @classmethod
    def sized_for(
        cls, df: DataFrame, key: str, min_shards: int = 8, max_shards: int = 65536
    ) -> "Sharding":
        """Choose a shard count from the estimated size of ``df`` so that each shard is cheap to rewrite."""
        return cls(
            key,
            min(
                max(math.ceil(estimate_size_bytes(df) / SHARD_BYTES), min_shards),
                max_shards,
            ),
        )

    def assign(self, df: DataFrame, table: Table) -> DataFrame:
        """Add the ``shard`` partition column to rows that will be written to ``table``."""
        table.require_layout(
            "-".join(
                map(str, [self.key, self.count, self.block_digits, *self.spread_by])
            )
        )
        salt = (
            [F.pmod(F.xxhash64(*self.spread_by), SALT_BUCKETS)]
            if self.spread_by
            else []
        )
        return df.withColumn(
            SHARD, F.pmod(F.xxhash64(self._block(), *salt), self.count).cast("int")
        )

    def narrow(self, existing_df: DataFrame, delivery: DataFrame) -> DataFrame:
        """Prefilter existing rows to the keys in ``delivery`` without shuffling them. False positives may remain.

        Applies partition pruning, then a Bloom filter on the incoming keys. The filter also covers key
        blocks, which stay selective when a very large batch saturates the per-key bits.
        """
        bit_indexes = [
            F.pmod(F.xxhash64(value), FILTER_BITS).cast("int")
            for value in (self._block(), self.key)
        ]
        set_bits_df = delivery.select(
            F.posexplode(F.array(*bit_indexes)).alias("kind", "bit")
        )
        # Blocks use the even words and keys use the odd words, so neither can saturate the other's bits.
        bloom_filter_df = set_bits_df.groupBy(
            F.expr("shiftright(bit, 7) * 2 + kind AS word_no")
        ).agg(F.expr("bit_or(shiftleft(1L, bit % 64)) AS word"))
        existing_df = prune_to_partitions(existing_df, delivery, SHARD)
        for kind, bit in enumerate(bit_indexes):
            is_set = (F.col("word_no") == F.shiftright(bit, 7) * 2 + kind) & (
                F.getbit("word", bit % 64) == 1
            )
            existing_df = existing_df.join(
                F.broadcast(bloom_filter_df), is_set, "left_semi"
            )
        return existing_df

    def _block(self) -> Column:
        key_str = F.col(self.key).cast("string")
        return F.left(key_str, F.length(key_str) - self.block_digits)


# Rental ids are sequential, so an extract spans few blocks. Non-sequential ids are distributed evenly.
RENTAL_SHARDING = Sharding("rental_id", 4096, block_digits=5)


def prune_to_partitions(
    existing_df: DataFrame, incoming_df: DataFrame, partition_col: str
) -> DataFrame:
    """Filter ``existing_df`` to the partitions present in ``incoming_df``."""
    return existing_df.filter(
        F.col(partition_col).isin(_collect_partition_values(incoming_df, partition_col))
    )


def upsert(
    table: Table, changes_df: DataFrame, keys: Sequence[str], partition_col: str
) -> None:
    """Upsert ``changes_df`` on non-null ``keys``, replacing matching rows and appending new ones.

    The partition value must be derived from the keys, so that a row never moves between partitions.
    ``changes_df`` is evaluated more than once, so it should be materialized or cheap to compute.
    """
    replace_groups(
        table, changes_df, changes_df.select(partition_col, *keys), partition_col
    )


def replace_groups(
    table: Table, incoming_df: DataFrame, groups_df: DataFrame, partition_col: str
) -> None:
    """Replace entire groups of existing rows, such as all trips from one file, with ``incoming_df``.

    ``groups_df`` holds the partition column and group keys, with one row per group and partition to delete.
    A partition is rewritten only if it contains such a group, which is checked using only the key columns.
    New groups therefore cost little more than an append and leave existing files untouched. The table is
    created if it does not exist.
    """
    table.recover()
    if table.exists():
        with cached(groups_df):
            existing_df = prune_to_partitions(
                table.read(incoming_df.schema), groups_df, partition_col
            )
            delete_keys_df = broadcast_if_small(groups_df)
            if affected := _collect_partition_values(
                existing_df.join(delete_keys_df, groups_df.columns, "left_semi"),
                partition_col,
            ):
                incoming_df, is_affected = checkpoint_reliably(incoming_df), F.col(
                    partition_col
                ).isin(affected)
                retained_df = existing_df.filter(is_affected).join(
                    delete_keys_df, groups_df.columns, "left_anti"
                )
                _overwrite_partitions(
                    table,
                    incoming_df.filter(is_affected),
                    retained_df,
                    partition_col,
                    affected,
                )
                incoming_df = incoming_df.filter(~is_affected)
    table.append(incoming_df, partition_col)


def _collect_partition_values(df: DataFrame, partition_col: str) -> set:
    """Collect the distinct values of a partition column, one per partition directory."""
    return {value for (value,) in df.select(partition_col).distinct().collect()}


def _overwrite_partitions(
    table: Table,
    incoming_df: DataFrame,
    retained_df: DataFrame,
    partition_col: str,
    partition_values: set,
) -> None:
    """Overwrite the given partitions with the union of the incoming and retained rows."""
    if empty_partitions := partition_values - _collect_partition_values(
        incoming_df, partition_col
    ):
        empty_partitions -= _collect_partition_values(
            retained_df.filter(F.col(partition_col).isin(empty_partitions)),
            partition_col,
        )
    table.rewrite(incoming_df.unionByName(retained_df), partition_col)
    # A dynamic partition overwrite skips partitions with no output rows, so clear those explicitly.
    for value in empty_partitions:
        table.child(f"{partition_col}={value}").replace(
            incoming_df.drop(partition_col).limit(0)
        )
