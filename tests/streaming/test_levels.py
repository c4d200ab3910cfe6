"""Tests for compaction of streaming micro-batch output."""

from pathlib import Path

from pyspark.sql import functions as F

from pedalflow.streaming.levels import add_batch, read_through_batch
from tests.comparison import row_multiset

SCHEMA = "key string, amount bigint"


def summed(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_batches_are_compacted_and_counted_once_despite_replays(rows, folder):
    for batch_id in [0, 1, 1, 2, 3, 3, 4, 5, 6]:
        add_batch(folder, rows(SCHEMA, ("a", 10**batch_id)), batch_id, summed)
    assert row_multiset(summed(read_through_batch(folder, SCHEMA, 6))) == {
        ("a", 1111111): 1
    }
    assert len(list(Path(folder.path).iterdir())) == 3


def test_new_batch_does_not_rewrite_compacted_files(rows, folder):
    for batch_id in range(2):
        add_batch(folder, rows(SCHEMA, ("early", 1)), batch_id, summed)
    compacted_files = set(Path(folder.path, "level=1").iterdir())
    add_batch(folder, rows(SCHEMA, ("new", 1)), 2, summed)
    assert set(Path(folder.path, "level=1").iterdir()) == compacted_files
    assert row_multiset(read_through_batch(folder, SCHEMA, 2)) == {
        ("early", 2): 1,
        ("new", 1): 1,
    }
