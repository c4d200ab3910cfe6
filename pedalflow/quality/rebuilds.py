"""Report the data a rebuild would lose because extracts were deleted from the object store after loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.trips import enrich_trips
from pedalflow.runtime import broadcast_if_small
from pedalflow.sources.notifications import get_latest_object_states
from pedalflow.sources.tables import Table


def compute_rebuild_losses(
    hires: DataFrame, stations: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each loaded file's storage ``status`` and trip count, plus the count and date range of lost trips.

    A file is 'present', 'deleted', or 'unknown' if no notification references it. A trip is lost if its file
    is deleted and no non-deleted file has a trip with the same rental id. At-risk rentals are computed first,
    so when they are small enough to broadcast, the remaining trips are scanned without a shuffle.
    """
    scratch = Table.scratch(hires.sparkSession, "rebuild-losses")
    trips = enrich_trips(hires, stations)
    object_states = get_latest_object_states(events).withColumnRenamed(
        "object_name", "source_file"
    )
    status = (
        F.when(F.col("is_deleted"), "deleted")
        .when(~F.col("is_deleted"), "present")
        .otherwise("unknown")
    )
    files = (
        hires.select("source_file")
        .distinct()
        .join(object_states, "source_file", "left")
    )
    files = scratch.child("files").store(
        files.select("source_file", status.alias("status"))
    )
    deleted_files = broadcast_if_small(files.filter("status = 'deleted'"))

    day = F.to_date("start_date")
    at_risk = scratch.child("at-risk").store(
        trips.join(deleted_files, "source_file", "left_semi")
        .groupBy("source_file", "rental_id")
        .agg(
            F.count("*").alias("lost_rows"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    remaining_ids = trips.join(deleted_files, "source_file", "left_anti").select(
        "rental_id"
    )
    recoverable_ids = remaining_ids.join(
        broadcast_if_small(at_risk.select("rental_id")), "rental_id", "left_semi"
    )
    losses = (
        at_risk.join(recoverable_ids.distinct(), "rental_id", "left_anti")
        .groupBy("source_file")
        .agg(F.sum("lost_rows"), F.min("first_day"), F.max("last_day"))
        .toDF("source_file", "lost_rows", "first_lost_day", "last_lost_day")
    )
    trip_counts = trips.groupBy("source_file").agg(F.count("*").alias("trip_rows"))
    return (
        files.join(trip_counts, "source_file", "left")
        .join(losses, "source_file", "left")
        .fillna(0)
    )
