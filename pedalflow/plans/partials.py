"""Incrementally merge the daily table's per-file partial aggregates into one row per day and station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.merge import prune_to_partitions
from pedalflow.operators.rollup import merge_rollups
from pedalflow.runtime import broadcast_if_small, cached
from pedalflow.sources.tables import Table

MERGED_SCHEMA = (
    "start_date date, start_station_id string, start_station_name string, start_location string, "
    "total_duration bigint, hire_count bigint, tavg float, prcp float, files bigint"
)
# With only one row per station and day, partitioning by year gives reasonably sized partitions.
YEAR_COLUMN = "start_year"


def merge_delivery(daily: DataFrame, batch: DataFrame, target: Table) -> None:
    """Update ``target`` after the rows in ``batch`` have been appended to the stored ``daily`` table.

    Affected days are recomputed from all their per-file rows rather than by incrementing stored totals,
    so the merge is idempotent and independent of delivery order.
    """
    target.recover()
    with cached(
        batch.select("start_date", F.year("start_date").alias(YEAR_COLUMN)).distinct()
    ) as batch_days:
        existing = prune_to_partitions(
            target.read(f"{MERGED_SCHEMA}, {YEAR_COLUMN} int"), batch_days, YEAR_COLUMN
        )
        affected_days = broadcast_if_small(batch_days.select("start_date"))
        # A range predicate is pushed down to the scan, which can then skip files outside the date range.
        min_date, max_date = batch_days.agg(
            F.min("start_date"), F.max("start_date")
        ).first()
        daily_in_range = daily.filter(F.col("start_date").between(min_date, max_date))
        recomputed = merge_rollups(
            daily_in_range.join(affected_days, "start_date", "left_semi")
        )
        unchanged = existing.join(affected_days, "start_date", "left_anti")
        target.rewrite(
            unchanged.unionByName(
                recomputed.withColumn(YEAR_COLUMN, F.year("start_date"))
            ),
            YEAR_COLUMN,
        )
