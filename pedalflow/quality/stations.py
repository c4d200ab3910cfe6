"""Consistency checks between the station list and the stations referenced by trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.parsing import (
    normalize_id,
    readable_day,
    readable_number,
    readable_time,
)
from pedalflow.operators.trips import join_stations, count_station_listings
from pedalflow.runtime import checkpoint_reliably


def find_unlisted_stations(hires: DataFrame, stations: DataFrame) -> DataFrame:
    """Find unlisted station ids that cause the load to drop trips, with each one's likely match in the list."""
    listed_ids = count_station_listings(stations).select("id")
    unlisted = (
        join_stations(
            _explode_trip_endpoints(hires), "station_id", listed_ids, "left_anti"
        )
        .withColumn("start_day", readable_day("start_date"))
        .groupBy("station_id")
        .agg(
            F.max("station_name").alias("station_name"),
            F.count_if("is_start").alias("start_rows"),
            F.count_if(~F.col("is_start")).alias("end_rows"),
            F.min("start_day").alias("first_day"),
            F.max("start_day").alias("last_day"),
        )
    )
    return unlisted.join(
        listed_ids.toDF("likely_id"),
        normalize_id("station_id") == F.col("likely_id"),
        "left",
    )


def audit_station_list(hires: DataFrame, stations: DataFrame) -> DataFrame:
    """Check each listed id for duplicates (join fan-out), conflicting or missing coordinates, or no trips."""
    position_count = F.count_distinct(
        readable_number("latitude"), readable_number("longitude")
    )
    listings = (
        stations.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.count("*").alias("listings"), position_count.alias("positions"))
    )
    referenced_ids = F.array(
        "start_station_id", F.nullif("end_station_id", "start_station_id")
    )
    usage = (
        hires.select(F.explode(referenced_ids).alias("id"))
        .groupBy("id")
        .agg(F.count("*").alias("hire_rows"))
    )
    status = (
        F.when(F.col("positions") > 1, "conflicting")
        .when(F.col("listings") > 1, "repeated")
        .when(F.col("positions") == 0, "no_position")
        .when(F.col("hire_rows") == 0, "unused")
        .otherwise("ok")
    )
    return (
        listings.join(usage, "id", "left")
        .fillna(0, ["hire_rows"])
        .withColumn("status", status)
    )


def build_name_history(hires: DataFrame) -> DataFrame:
    """Return when each station used each name, flagging its latest and lexicographically greatest names.

    The daily table uses the greatest name. Free-text notes make the number of names per station unbounded,
    so both flags are computed with an aggregation rather than a window partitioned by station.
    """
    names = checkpoint_reliably(
        _explode_trip_endpoints(hires)
        .filter("station_name IS NOT NULL")
        .withColumn("seen", readable_time("time"))
        .groupBy("station_id", "station_name")
        .agg(
            F.count("seen").alias("sightings"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
        .filter("sightings > 0")
    )
    latest_and_max_names = names.groupBy("station_id").agg(
        F.max(F.struct("last_seen", "station_name"))["station_name"].alias("latest"),
        F.max("station_name").alias("greatest"),
    )
    return names.join(latest_and_max_names, "station_id").selectExpr(
        *names.columns,
        "station_name = latest AS is_latest",
        "station_name = greatest AS is_greatest"
    )


def _explode_trip_endpoints(hires: DataFrame) -> DataFrame:
    """Unpivot raw trips into one row per endpoint, dropping endpoints with a null station id."""
    stack_expr = """stack(2,
        start_station_id, start_station_name, start_date, true,
        end_station_id, end_station_name, end_date, false
    ) AS (station_id, station_name, time, is_start)"""
    return hires.selectExpr("start_date", stack_expr).filter("station_id IS NOT NULL")
