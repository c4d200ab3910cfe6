"""Descriptive statistics with exact quantiles, and counts of missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bounds both the distinct integers per block and the number of blocks needed for 32-bit values.
BLOCK_WIDTH = 65536


def rank_values(
    counts_df: DataFrame, keys: Sequence[str], block_width: float = BLOCK_WIDTH
) -> DataFrame:
    """Rank a histogram (``keys``, ``value``, ``count``) without sorting an entire group in one task.

    Values are bucketed into blocks of ``block_width``. A prefix sum over the small table of block sizes gives
    each block its rank offset, and the blocks are then ranked in parallel. Use a smaller width for
    high-cardinality fractional data.

    Adds ``rank_end``, the cumulative count up to and including the row's value, and the group's ``total`` and
    ``mean``. Rows with a null value, including one offset row per block, do not count towards ranks.
    """
    value = F.col("value")
    group_window = Window.partitionBy(*keys)
    histogram_df = counts_df.withColumns(
        {
            "block": F.floor(value / block_width),
            "weight": F.nvl2(value, "count", F.lit(0)),
        }
    )
    offsets_df = (
        histogram_df.groupBy(*keys, "block")
        .agg(
            F.sum("weight").alias("size"),
            F.sum(value.cast("double") * F.col("weight")).alias("mass"),
        )
        .select(
            *keys,
            "block",
            (F.sum("size").over(group_window.orderBy("block")) - F.col("size")).alias(
                "weight"
            ),
            F.sum("size").over(group_window).alias("total"),
            F.try_divide(
                F.sum("mass").over(group_window), F.sum("size").over(group_window)
            ).alias("mean"),
        )
    )
    # Each block's offset row sorts first, so running aggregates propagate its values to the following rows.
    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return histogram_df.unionByName(offsets_df, allowMissingColumns=True).select(
        *counts_df.columns,
        F.sum("weight").over(running_window).alias("rank_end"),
        F.max("total").over(running_window).alias("total"),
        F.max("mean").over(running_window).alias("mean"),
    )


def exact_quantile(probability: float) -> Column:
    """Aggregate ``rank_values`` output to the interpolated value at zero-based position ``probability * (n - 1)``."""
    value = F.col("value").cast("double")
    rank_end = F.col("rank_end")
    position = probability * (F.col("total") - 1)
    lower = F.min(F.when(rank_end > F.floor(position), value))
    upper = F.min(F.when(rank_end > F.ceil(position), value))
    return lower + (upper - lower) * F.max(position % 1)


def describe_by(
    df: DataFrame, keys: Sequence[str], column: str, block_width: float = BLOCK_WIDTH
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per group, ignoring null and NaN."""
    counts_df = df.groupBy(
        *keys, _nan_to_null(F.col(column).cast("double")).alias("value")
    ).count()
    squared_deviations = F.sum(
        F.col("count") * F.pow(F.col("value") - F.col("mean"), 2)
    )
    return (
        rank_values(counts_df, keys, block_width)
        .groupBy(*keys)
        .agg(
            F.coalesce(F.max("total"), F.lit(0)).alias("value_count"),
            F.max("mean").alias("mean"),
            F.sqrt(F.try_divide(squared_deviations, F.max("total") - 1)).alias("std"),
            F.min("value").alias("min_value"),
            exact_quantile(0.25).alias("p25"),
            exact_quantile(0.5).alias("p50"),
            exact_quantile(0.75).alias("p75"),
            F.max("value").alias("max_value"),
        )
    )


def describe(
    df: DataFrame, columns: Sequence[str], block_width: float = BLOCK_WIDTH
) -> DataFrame:
    """Return the ``describe_by`` statistics with one row per ``column_name``, even for empty input."""
    null_row_df = df.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(None) for _ in columns)
    )
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns)).union(
        null_row_df
    )
    unpivoted_df = numeric_df.unpivot([], list(columns), "column_name", "value")
    return describe_by(unpivoted_df, ["column_name"], "value", block_width)


def count_missing_values(
    df: DataFrame, parsed_from: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per column with its count and fraction of null or NaN values, in a single pass.

    ``parsed_from`` maps a typed column to its raw string column. A missing value whose raw string is non-null
    counts as ``unreadable``. The raw columns are excluded from the output.
    """
    parsed_from = parsed_from or {}

    def build_count_struct(name: str, data_type: str) -> Column:
        non_null_count = F.count(
            _nan_to_null(F.col(name)) if data_type in ("float", "double") else name
        )
        raw_count = (
            F.count(parsed_from[name]) if name in parsed_from else non_null_count
        )
        return F.struct(F.lit(name), non_null_count, raw_count)

    count_structs = [
        build_count_struct(*column)
        for column in df.dtypes
        if column[0] not in parsed_from.values()
    ]
    return (
        df.agg(
            F.count("*").alias("total_rows"), F.array(*count_structs).alias("counters")
        )
        .selectExpr(
            "total_rows", "inline(counters) AS (column_name, present, delivered)"
        )
        .selectExpr(
            "column_name",
            "total_rows",
            "total_rows - present AS missing",
            "delivered - present AS unreadable",
            "try_divide(missing, total_rows) AS missing_share",
        )
    )


def _nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None))
