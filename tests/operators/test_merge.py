"""Tests for upserts, group replacement and sharding on partitioned tables."""

from pathlib import Path

import pytest

from pedalflow.operators.merge import SHARD, Sharding, replace_groups, upsert
from pedalflow.sources.tables import Table
from tests.comparison import row_multiset, values

SCHEMA = "key string, amount int, part int"


def test_upsert_updates_and_inserts_without_rewriting_other_partitions(rows, folder):
    upsert(folder, rows(SCHEMA, ("a", 1, 0), ("b", 1, 0), ("c", 1, 1)), ["key"], "part")
    original_files = set(Path(folder.path, "part=1").iterdir())
    for _ in range(2):
        upsert(folder, rows(SCHEMA, ("a", 2, 0), ("d", 2, 2)), ["key"], "part")
    assert sorted(row_multiset(folder.read(SCHEMA)).elements()) == [
        ("a", 2, 0),
        ("b", 1, 0),
        ("c", 1, 1),
        ("d", 2, 2),
    ]
    assert set(Path(folder.path, "part=1").iterdir()) == original_files


def test_upsert_appends_new_keys_without_rewriting_existing_files(rows, folder):
    upsert(folder, rows(SCHEMA, ("a", 1, 0)), ["key"], "part")
    original_files = set(Path(folder.path).glob("*/part-*"))
    upsert(folder, rows(SCHEMA, ("b", 1, 0)), ["key"], "part")
    assert original_files < set(Path(folder.path).glob("*/part-*"))


def test_upsert_recovers_from_crash_during_partition_swap_without_data_loss(
    spark, rows, folder
):
    class CrashingTable(Table):
        def _publish(self, rows, partition):
            Table(spark, f"{self.path}/part=0").replace(rows.drop(partition).limit(0))
            raise OSError(
                "killed with the old rows gone and the new ones not yet in place"
            )

    upsert(folder, rows(SCHEMA, ("a", 1, 0), ("b", 1, 0), ("c", 1, 1)), ["key"], "part")
    with pytest.raises(OSError, match="killed"):
        upsert(
            CrashingTable(spark, folder.path),
            rows(SCHEMA, ("a", 2, 0)),
            ["key"],
            "part",
        )
    assert row_multiset(folder.read(SCHEMA)) == {("c", 1, 1): 1}
    for record in [("a", 2, 0), ("b", 3, 0), ("d", 4, 1)]:
        upsert(folder, rows(SCHEMA, record), ["key"], "part")
    assert sorted(row_multiset(folder.read(SCHEMA)).elements()) == [
        ("a", 2, 0),
        ("b", 3, 0),
        ("c", 1, 1),
        ("d", 4, 1),
    ]


def test_narrow_filters_table_to_incoming_batch_keys(spark, folder):
    sharding = Sharding("key", 2, block_digits=3)
    sharded = sharding.assign(spark.range(5000).selectExpr("string(id) AS key"), folder)
    filtered = sharding.narrow(sharded, delivery=sharded.filter("key IN ('7', '4100')"))
    assert row_multiset(filtered, "key") == {("7",): 1, ("4100",): 1}


def test_replace_groups_inserts_replaces_and_deletes_in_one_call(rows, folder):
    folder.append(
        rows(SCHEMA, ("a", 1, 0), ("a", 1, 0), ("b", 1, 0), ("c", 1, 1)), "part"
    )
    group_keys = rows("key string, part int", ("a", 0), ("c", 1), ("d", 2))
    for _ in range(2):
        replace_groups(
            folder, rows(SCHEMA, ("a", 2, 0), ("d", 2, 2)), group_keys, "part"
        )
        assert row_multiset(folder.read(SCHEMA)) == {
            ("a", 2, 0): 1,
            ("b", 1, 0): 1,
            ("d", 2, 2): 1,
        }


def test_ids_in_same_block_share_a_shard(rows, folder):
    ids = rows("key string", ["1200"], ["1299"], ["1300"], [None])
    first_shard, same_block_shard, next_block_shard, null_key_shard = values(
        Sharding("key", 64, block_digits=2).assign(ids, folder)[[SHARD]]
    )
    assert first_shard == same_block_shard != next_block_shard
    assert null_key_shard in range(64)


def test_rejects_mismatched_sharding_layout(rows, folder):
    ids = rows("key string", ["1"])
    Sharding("key", 4).assign(ids, folder)
    with pytest.raises(ValueError, match="layout"):
        Sharding("key", 8).assign(ids, folder)
