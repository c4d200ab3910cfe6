"""Trip parsing, rollup and table maintenance queries over the archive in ``data_dir``.

The maintenance jobs replay the archive in arrival order (history first, then the latest delivery) into new
tables in the cluster's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators.merge import Sharding
from pedalflow.operators.rollup import build_daily_table_rows
from pedalflow.operators.trips import split_by_source_file, parse_trips
from pedalflow.plans import corrections, monthly, partials, recovery, reuploads
from pedalflow.plans.datasets import Datasets
from pedalflow.plans.load import LoadTargets
from pedalflow.runtime import broadcast_if_small
from pedalflow.schemas import UPLOAD_KEYS
from pedalflow.sources.tables import Table
from pedalflow.sources.uploads import is_watched, parse_uploads


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploads into one raw table, mapping each file's columns by its own header."""
    return parse_uploads(Datasets(spark, data_dir).hire_files)


def trips_with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed trips that have a parseable duration, before any station lookup."""
    return parse_trips(
        Datasets(spark, data_dir).hires.drop("source_file"), drop_missing_duration=True
    )


def daily_station_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all trips by day and start station. Undated trips form one null-date row per station."""
    return Datasets(spark, data_dir).rollup()


def daily_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hire count, total duration and weather per day and start station."""
    data = Datasets(spark, data_dir)
    return build_daily_table_rows(data.rollup(), data.weather)


def merge_daily_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored per-file rollups into one row per day and station without rereading trips."""
    data = Datasets(spark, data_dir)
    scratch = Table.scratch(spark, "daily-partials")
    daily = scratch.child("daily").store(data.daily)
    merged_table = scratch.child("merged")
    history, latest_batch = split_by_source_file(daily, data.newest_extract)
    partials.merge_delivery(history, history, merged_table)
    partials.merge_delivery(daily, latest_batch, merged_table)
    return merged_table.read(partials.MERGED_SCHEMA)


def upsert_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert duplicate and corrected rentals from later extracts, and return one current row per rental."""
    data = Datasets(spark, data_dir)
    scratch = Table.scratch(spark, "rentals")
    rental_table = scratch.child("current")
    for batch in split_by_source_file(data.hires, data.newest_extract):
        corrections.merge_rentals(batch, rental_table, scratch.child("rejects"))
    return rental_table.read(corrections.RENTAL_SCHEMA)


def daily_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily station totals that change when corrected rentals replace their original records."""
    return corrections.compute_restated_totals(Datasets(spark, data_dir).hires)


def replace_reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load first versions, then re-uploads, and return the trips of each watched file's current version."""
    data = Datasets(spark, data_dir)
    scratch = Table.scratch(spark, "reuploads")
    uploads = data.hire_files.filter(is_watched())
    trip_table = scratch.child("trips")
    sharding = Sharding.sized_for(uploads, "object_name")
    min_versions = uploads.groupBy("object_name").agg(
        F.min("object_version").alias("object_version")
    )
    first_versions = broadcast_if_small(
        scratch.child("first-versions").store(min_versions)
    )
    for join_type in ("left_semi", "left_anti"):
        batch = uploads.join(first_versions, list(UPLOAD_KEYS), join_type)
        reuploads.apply_uploads(
            batch, data.stations, trip_table, scratch.child("versions"), sharding
        )
    return trip_table.read(reuploads.UPLOADED_TRIP_SCHEMA)


def month_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-month totals of the monthly trip table, including the rows added by the latest extract."""
    data = Datasets(spark, data_dir)
    table = Table.scratch(spark, "monthly-trips")
    for batch in split_by_source_file(data.trips, data.newest_extract):
        monthly.add_extracts(batch, table)
    return (
        table.read(monthly.MONTHLY_SCHEMA)
        .groupBy(monthly.MONTH_COLUMN)
        .agg(
            F.count("*").alias("trip_rows"),
            F.count_if(F.col("source_file") == data.newest_extract).alias("added_rows"),
            F.sum("duration").alias("total_duration"),
        )
    )


def dropped_trip_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover trips that a load dropped for a malformed station id, and return them with their raw ids."""
    data = Datasets(spark, data_dir)
    scratch = Table.scratch(spark, "recovery")
    targets = LoadTargets(*map(scratch.child, ["trips", "daily", "dropped"]))
    targets.load(data.hires, data.stations, data.weather, "archive")
    recovered = recovery.recover_dropped_trips(
        targets.dropped, data.stations, data.weather, targets, scratch
    )
    return recovered.drop("came_with")
