"""Start checkpointed streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pedalflow.operators.merge import upsert
from pedalflow.runtime import (
    SHUFFLE_PARTITIONS_KEY,
    session_settings,
    default_partition_count,
)
from pedalflow.sources.tables import Table

# Writes one micro-batch under a load ID.
BatchWriter = Callable[[DataFrame, str], object]


def parse_batch_number(load_id: str) -> int:
    """Extract the zero-based micro-batch number from a streaming load ID."""
    return int(load_id.rpartition("-")[2])


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. Reuse it to resume the query.
        interval: Trigger interval, such as ``"1 minute"``. If unset, the query processes all available
            data and stops.
        state_partitions: State partition count for a new checkpoint. Uses the shuffle default if unset.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self, stream: DataFrame, write_batch: BatchWriter, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch(batch_df, load_id)`` for each micro-batch.

        Load IDs are stable across replays and unique across checkpoints, even though every checkpoint
        numbers its batches from 0.
        """
        spark_context = stream.sparkSession.sparkContext

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(
                batch_df,
                f"{spark_context.getLocalProperty('sql.streaming.queryId')}-{batch_id:08}",
            )

        return (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(
                **(
                    {"processingTime": self.interval}
                    if self.interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def start_stateful(
        self, stream: DataFrame, write_batch: BatchWriter, output_mode: str
    ) -> StreamingQuery:
        """Start a stateful query, such as an aggregation or deduplication. See ``start``.

        Each batch's output is first staged in the checkpoint directory. State is thus updated only once however
        often ``write_batch`` reads the batch, and downstream joins get accurate size statistics.
        """
        spark = stream.sparkSession
        staging_table = Table(spark, self.checkpoint).child("staged")
        # A query copies the session config when it starts, and never coalesces its state partitions.
        with session_settings(
            spark,
            {
                SHUFFLE_PARTITIONS_KEY: self.state_partitions
                or default_partition_count(spark)
            },
        ):
            return self.start(
                stream,
                lambda df, load_id: write_batch(staging_table.store(df), load_id),
                output_mode,
            )

    def start_upserts(
        self,
        aggregates: DataFrame,
        table: Table,
        keys: Sequence[str],
        partition_col: str,
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into ``table`` on ``keys``.

        Each batch emits the updated totals for its changed keys, so the write is idempotent.
        """
        return self.start_stateful(
            aggregates, lambda df, _: upsert(table, df, keys, partition_col), "update"
        )
