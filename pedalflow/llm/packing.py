"""Bin-pack document pieces into as few training sequences as possible, without splitting them further."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.arrays import lengths_to_offsets
from pedalflow.llm.columns import unique_column_name
from pedalflow.llm.linear_grouping import GROUPS, pack_lengths
from pedalflow.llm.staging import staged, stage_small

SHARD_PIECES = 32_768


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    num_groups: int = GROUPS,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Add each row's ``sequence_id`` and its ``offset`` in that sequence, overwriting those columns if present.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Only ``length`` is read, so duplicate
    rows and rows with nulls in other columns are packed normally. Rows whose length is null or outside 1 to
    ``capacity`` cannot be packed and get nulls. Empty input produces empty output.

    Rows are hash-partitioned into shards of about ``shard_pieces`` rows, independent of id, source and length.
    Each shard therefore has the corpus's length distribution, and packing shards independently wastes about one
    sequence per shard. Packing tasks receive only the lengths. Sequence assignment depends on how the input is
    partitioned.
    """
    row_id_col = unique_column_name(pieces, "row")
    indexed = staged(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    lengths = indexed.filter(F.col("length").between(1, capacity)).select(
        F.col(row_id_col).alias("row"), "length"
    )
    num_shards = max(1, math.ceil(lengths.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row")
        sizes = shard["length"].to_numpy().astype(np.int64)
        bin_ids = pack_lengths(sizes, capacity, num_groups)
        order = np.argsort(bin_ids, kind="stable")
        bin_ids = bin_ids[order]
        starts = lengths_to_offsets(sizes[order])[:-1]
        return pa.table(
            {
                row_id_col: shard["row"].take(order),
                "sequence_id": bin_ids * num_shards + shard["shard"][0].as_py(),
                "offset": starts - starts[np.searchsorted(bin_ids, bin_ids)],
            }
        )

    shards = lengths.withColumn(
        "shard", F.pmod(F.xxhash64("row"), F.lit(num_shards))
    ).groupBy("shard")
    assignments = shards.applyInArrow(
        pack_shard, f"{row_id_col} bigint, sequence_id bigint, offset bigint"
    )
    # Stage the assignments: a shard recomputed after executor loss could differ from the rows already joined.
    return indexed.join(stage_small(assignments), row_id_col, "left").drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, total ``length`` and piece ``offsets``."""
    grouped = packed_pieces.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    sequences = grouped.agg(
        F.sum("length").alias("length"),
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
    )
    ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "length",
        F.col("parts.offset").alias("offsets"),
    )
