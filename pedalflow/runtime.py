"""Spark runtime helpers for shared storage, reliable checkpoints and size-checked broadcasts."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Rows in a sort or a hash table take over ten times the space that they do in compressed files.
TASK_INPUT_BYTES = 8 * 1024 * 1024
# The optimizer reports a very large value when the size is unknown.
UNKNOWN_SIZE_BYTES = 2**50
MAX_TASKS = 50_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that ends with the process.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_temp_dir().name


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``rows`` if its estimated size is within the limit.

    If it is larger or its size is unknown, it is left to a shuffle join with adaptive skew handling.
    """
    return rows.hint("broadcast") if estimate_size_bytes(rows) <= limit_bytes else rows


def default_partition_count(spark: SparkSession) -> int:
    """Return the partition count for work that AQE cannot size, such as model fitting and streaming state.

    In local mode it is capped at the core count. On a cluster it is not, since the cluster may scale out.
    """
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if _is_local(spark)
        else num_partitions
    )


def partition_count_for_size(rows: DataFrame) -> int:
    """Return a partition count that limits per-task input for a shuffle that retains most rows.

    The count is based on source sizes, because the optimizer greatly overestimates the size of joins.
    """
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    num_partitions = math.ceil(
        sum(size for size in sizes if size < UNKNOWN_SIZE_BYTES) / TASK_INPUT_BYTES
    )
    return max(
        min(num_partitions, MAX_TASKS), default_partition_count(rows.sparkSession)
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_sized_partitions(rows: DataFrame) -> AbstractContextManager:
    """Temporarily size scan and shuffle partitions so that each task can sort its partition of ``rows``."""
    spark = rows.sparkSession
    num_tasks = partition_count_for_size(rows)
    num_partitions = max(num_tasks, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    return session_settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": num_tasks,
            SHUFFLE_PARTITIONS_KEY: num_partitions,
        },
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="pedalflow-", ignore_cleanup_errors=True)
