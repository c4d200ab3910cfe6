"""Load trip files as they arrive in a watched directory."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalflow.plans.load import LoadTargets
from pedalflow.runtime import cached, partition_count_for_size
from pedalflow.sources.extracts import (
    NO_HEADER_REASON,
    Extracts,
    parse_file_contents,
    read_stations,
    read_weather,
)
from pedalflow.sources.tables import Table
from pedalflow.streaming.runner import StreamRun, parse_batch_number

OUTCOME_SCHEMA = "source_file string, status string, reason string"
# Spark keeps a batch's file names in memory to plan its scans, so batch size is always limited.
FILES_PER_BATCH = 10_000

log = logging.getLogger(__name__)


def start_arrival_load(
    spark: SparkSession,
    source: Extracts,
    station_file: str,
    weather_file: str,
    targets: LoadTargets,
    run: StreamRun,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
    outcomes: Table | None = None,
) -> StreamingQuery:
    """Append each new file's trips and its daily rollup. Files that were loaded before a restart are skipped.

    Each file is parsed independently using its own header, so an invalid file does not block the others.
    ``outcomes``, by default a subdirectory of the checkpoint, records each file as 'loaded', or as 'rejected'
    with a reason. Multi-part extracts are Spark's own exports, so they are neither validated nor split across
    batches.

    Stations and weather are reloaded for every batch. If the job fails between writes, the restart replays
    the batch and overwrites the earlier attempt, so no rows are duplicated or lost.
    """
    outcomes = outcomes or Table(spark, run.checkpoint).child("outcomes")

    def load_trips(raw_df: DataFrame, load_id: str) -> None:
        targets.load(
            raw_df,
            read_stations(spark, station_file),
            read_weather(spark, weather_file),
            load_id,
        )

    def load_files(files: DataFrame, load_id: str) -> None:
        with cached(
            files.repartition(partition_count_for_size(files), "uri")
        ) as cached_files:
            raw_df, validation_df = parse_file_contents(
                cached_files.filter("content IS NOT NULL")
            )
            uris = [
                uri
                for (uri,) in cached_files.filter("content IS NULL")
                .select("uri")
                .collect()
            ]
            if uris:
                scanned_df, reasons = source.read_files(spark, uris)
                raw_df = raw_df.unionByName(scanned_df)
                validation_df = validation_df.unionByName(
                    _reasons_to_dataframe(spark, dict.fromkeys(uris) | reasons)
                )
            load_trips(raw_df, load_id)
            _record_outcomes(
                outcomes,
                load_id,
                validation_df,
                _read_checkpoint_file_list(spark, run, load_id),
            )

    if source.in_parts:
        if files_per_batch or bytes_per_batch:
            raise ValueError(
                "A limit per batch would split an extract's parts between batches."
            )
        return run.start(source.read_stream(spark), load_trips)
    if not bytes_per_batch:
        files_per_batch = files_per_batch or FILES_PER_BATCH
    return run.start(
        source.arriving_files(spark, files_per_batch, bytes_per_batch), load_files
    )


def _reasons_to_dataframe(
    spark: SparkSession, reasons: dict[str, str | None]
) -> DataFrame:
    columns = [
        pa.array(values, pa.string()) for values in (reasons.keys(), reasons.values())
    ]
    return spark.createDataFrame(pa.table(columns, ["source_file", "reason"]))


def _record_outcomes(
    outcomes: Table, load_id: str, validation_df: DataFrame, listed_df: DataFrame
) -> None:
    """Record each file's status and any rejection reason, including files that were listed but never read."""
    processed_df = validation_df.select("source_file").union(
        outcomes.read_other_loads("source_file string", load_id)
    )
    # Use a sort-merge join: a broadcast would collect all earlier file names again for every batch.
    unread_df = listed_df.join(
        processed_df.hint("merge"), "source_file", "left_anti"
    ).distinct()
    files = validation_df.union(unread_df.withColumn("reason", F.lit(NO_HEADER_REASON)))
    status = F.when(F.isnull("reason"), "loaded").otherwise("rejected").alias("status")
    stored_df = outcomes.append_load(
        files.select("source_file", status, "reason").hint("rebalance"), load_id
    )
    for uri, reason in (
        stored_df.filter("reason IS NOT NULL").select("source_file", "reason").collect()
    ):
        log.error("Not loaded: %s %s.", uri, reason)


def _read_checkpoint_file_list(
    spark: SparkSession, run: StreamRun, load_id: str
) -> DataFrame:
    """Read a batch's file list from the checkpoint's source log, the only place that records empty files."""
    batch_id = parse_batch_number(load_id)
    source_log_glob = f"{run.checkpoint}/sources/0/{{{batch_id},{batch_id}.compact}}"
    entries = spark.read.json(source_log_glob, "path string, batchId bigint").filter(
        F.col("batchId") == batch_id
    )
    return entries.select(
        F.regexp_replace("path", "^(\\w+):///", "$1:/").alias("source_file")
    )
