"""Sum fixed-size arrays computed per partition, such as hashed counts or gradients."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pedalflow.llm.arrays import to_binary_array, from_binary_array
from pedalflow.llm.staging import stage_small

CHUNK_VALUES = 4096
_CHUNKS_SCHEMA = "chunk bigint, values binary"

Batches = Iterator[pa.RecordBatch]


def sum_over_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
    shuffle_dtype: type,
) -> np.ndarray:
    """Sum ``aggregate_partition(batches)`` over all non-empty partitions.

    The partial arrays are split into chunks and summed on the executors, so the driver collects only one
    array regardless of the number of tasks. They are cast to ``shuffle_dtype`` for the shuffle.
    """

    def emit_chunks(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is not None:
            partial_sum = (
                aggregate_partition(chain([first_batch], batches))
                .astype(shuffle_dtype)
                .ravel()
            )
            lengths = np.minimum(
                CHUNK_VALUES,
                partial_sum.size - np.arange(0, partial_sum.size, CHUNK_VALUES),
            )
            yield pa.record_batch(
                {
                    "chunk": np.arange(len(lengths)),
                    "values": to_binary_array(partial_sum, lengths),
                }
            )

    def sum_chunks(batches: Batches) -> Batches:
        totals = defaultdict(float)
        for batch in batches:
            for chunk_id, values in zip(batch["chunk"].to_pylist(), batch["values"]):
                totals[chunk_id] += np.frombuffer(
                    values.as_buffer(), shuffle_dtype
                ).astype(float)
        if totals:
            values = [total.astype(np.float32).tobytes() for total in totals.values()]
            yield pa.record_batch({"chunk": list(totals), "values": values})

    totals = (
        df.mapInArrow(emit_chunks, _CHUNKS_SCHEMA)
        .repartition("chunk")
        .mapInArrow(sum_chunks, _CHUNKS_SCHEMA)
    )
    chunks = stage_small(totals).toArrow()
    if not len(chunks):
        return np.zeros(shape, np.float32)
    return from_binary_array(chunks.sort_by("chunk")["values"], np.float32).reshape(
        shape
    )
