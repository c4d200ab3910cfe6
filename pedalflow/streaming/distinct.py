"""Deduplicate records from overlapping or redelivered extracts."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalflow.operators.merge import RENTAL_SHARDING, SHARD, Sharding
from pedalflow.runtime import partition_count_for_size
from pedalflow.schemas import RAW_TRIP_COLUMNS, string_schema
from pedalflow.sources.tables import Table
from pedalflow.streaming.runner import StreamRun

RECORDS_SCHEMA = string_schema(*RAW_TRIP_COLUMNS)


def start_distinct_records(
    raw_df: DataFrame,
    output: Table,
    run: StreamRun,
    sharding: Sharding = RENTAL_SHARDING,
) -> StreamingQuery:
    """Append the first occurrence of each raw record. Records with a null rental id are always appended.

    Duplicates can arrive arbitrarily late, so streaming state would have to hold every record ever seen.
    Instead, each batch is deduplicated by exact match against the stored records for its rental ids.
    """

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        keyed_df = batch_df.filter("rental_id IS NOT NULL")
        combined_df = keyed_df.withColumn("is_seen", F.lit(False))
        if output.exists():
            existing_df = output.read_other_loads(batch_df.schema, load_id).filter(
                "rental_id IS NOT NULL"
            )
            existing_df = sharding.narrow(existing_df, keyed_df)
            combined_df = combined_df.unionByName(
                existing_df.withColumn("is_seen", F.lit(True))
            )
        # Deduplicate and write with one shuffle: range partitioning keeps a shard together unless it is large.
        new_df = (
            combined_df.repartitionByRange(
                partition_count_for_size(batch_df), SHARD, *RAW_TRIP_COLUMNS
            )
            .groupBy(*batch_df.columns)
            .agg(F.max("is_seen").alias("is_seen"))
            .filter("NOT is_seen")
            .drop("is_seen")
        )
        null_key_df = batch_df.filter("rental_id IS NULL").hint("rebalance")
        replace(output, rebalance=False).append_load(
            new_df.union(null_key_df), load_id, SHARD
        )

    return run.start(
        sharding.assign(raw_df.select(*RAW_TRIP_COLUMNS), output), write_batch
    )
