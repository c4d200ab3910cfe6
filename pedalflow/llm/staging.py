"""Checkpoint intermediate results so they survive executor loss, and size downstream joins and buckets."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.runtime import (
    checkpoint_reliably,
    session_settings,
    default_partition_count,
)

# Assumes rows of a few numeric values, which gives a hash table of tens of megabytes.
BROADCAST_ROWS = 400_000
# Maximum number of shuffle partitions coalesced into one task when staging a small result.
PARTITIONS_PER_SMALL_FILE = 32
_STAGING_CONF = {
    # Shuffle files upstream of a checkpoint are never needed again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: several copies of each text batch are held off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def staged(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and have Spark clean up the upstream shuffle files."""
    with session_settings(rows.sparkSession, _STAGING_CONF):
        return checkpoint_reliably(rows.select("*"))


def stage_small(rows: DataFrame) -> DataFrame:
    """Coalesce into fewer files and stage. Intended for shuffle output that is tiny relative to the corpus."""
    spark = rows.sparkSession
    num_files = max(
        spark.sparkContext.defaultParallelism,
        default_partition_count(spark) // PARTITIONS_PER_SMALL_FILE,
    )
    return staged(rows.coalesce(num_files))


def broadcast_if_few_rows(rows: DataFrame, weight: Column | None = None) -> DataFrame:
    """Count staged rows and add a broadcast hint if within the limit; otherwise leave them to a shuffle join.

    For variable-width rows, pass a ``weight``, such as an array length, to sum instead of counting rows.
    """
    total = rows.agg(F.sum(F.lit(1) if weight is None else weight)).first()[0] or 0
    return broadcast_if_count_within_limit(rows, total)


def broadcast_if_count_within_limit(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint like ``broadcast_if_few_rows``, using a precomputed ``count``."""
    return rows.hint("broadcast") if count <= BROADCAST_ROWS else rows


def drop_size_estimate(rows: DataFrame) -> DataFrame:
    """Rebuild a staged DataFrame without the size estimate inherited by its checkpoint.

    A join multiplies the estimates of its inputs, so a loop that joins rows to their own aggregates would
    double the number of digits in the estimate on every iteration, until query planning stalls.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )


def bucket_count(spark: SparkSession, rows: int, rows_per_bucket: int) -> int:
    """Return enough hash buckets to average at most ``rows_per_bucket`` rows, and at least one per partition."""
    return max(default_partition_count(spark), math.ceil(rows / rows_per_bucket))
