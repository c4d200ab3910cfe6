"""Parse raw trips and enrich them with station locations. Supports batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.geo import (
    great_circle_km,
    parse_latitude,
    format_location,
    parse_longitude,
)
from pedalflow.functions.parsing import readable_duration, readable_time
from pedalflow.runtime import broadcast_if_small
from pedalflow.schemas import TRIP_COLUMNS

TRIP_ENDPOINTS = ("start", "end")


def parse_trips(raw_df: DataFrame, drop_missing_duration: bool = False) -> DataFrame:
    """Parse the duration and both timestamps. Unparseable values become null and ids remain strings."""
    parsers = {
        "duration": readable_duration,
        "start_date": readable_time,
        "end_date": readable_time,
    }
    parsed_df = _reorder_trip_columns(
        raw_df.withColumns({name: parse(name) for name, parse in parsers.items()})
    )
    return (
        drop_unparsed_trips(parsed_df, "duration")
        if drop_missing_duration
        else parsed_df
    )


def join_stations(
    df: DataFrame, join_key: str, stations_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join station columns on an exact string match of ``join_key`` and the station ``id``, which is dropped.

    Spark looks up integer keys several times faster than string keys. The join is therefore keyed by hash,
    and the strings are compared with a range predicate, which keeps them out of the equi-join key.
    """
    left_id = F.col(join_key)
    right_id = F.col("listed_id")
    join_condition = (F.hash(left_id) == F.hash(right_id)) & left_id.between(
        right_id, right_id
    )
    return df.join(
        stations_df.withColumnRenamed("id", "listed_id"), join_condition, how
    ).drop("listed_id")


def attach_station_locations(trips_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Add ``start_location`` and ``end_location`` from the station lookup table.

    Ids are matched as exact strings. Trips with a null or unmatched id at either endpoint are dropped, and a
    duplicate id in the lookup table duplicates its trips; ``pedalflow.quality`` reports both cases.
    """
    locations_df = broadcast_if_small(
        stations_df.select("id", format_location("latitude", "longitude"))
    )
    for endpoint in TRIP_ENDPOINTS:
        trips_df = join_stations(
            trips_df,
            f"{endpoint}_station_id",
            locations_df.toDF("id", f"{endpoint}_location"),
        )
    return _reorder_trip_columns(trips_df)


def find_unmatched_trips(trips_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Return the original rows that ``attach_station_locations`` would drop."""
    listings_df = count_station_listings(stations_df)
    joined_df = trips_df
    for endpoint in TRIP_ENDPOINTS:
        joined_df = join_stations(
            joined_df,
            f"{endpoint}_station_id",
            listings_df.toDF("id", f"{endpoint}_listings"),
            "left",
        )
    return joined_df.filter("start_listings IS NULL OR end_listings IS NULL").select(
        *trips_df.columns
    )


def enrich_trips(raw_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Parse raw trips and add station locations. Any extra columns follow the trip table columns."""
    return attach_station_locations(parse_trips(raw_df), stations_df)


def with_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown on a parsed column so that downstream filters and joins do not recompute it.

    Catalyst inlines a column's expression into every filter it pushes down, which would parse each string two
    or three times. It does not push filters through a generator, so the value goes through a no-op explode.
    """
    return df.withColumn(column, F.explode(F.array(column)))


def drop_unparsed_trips(trips_df: DataFrame, *columns: str) -> DataFrame:
    """Drop trips with a null in any of the given parsed columns."""
    for column in columns:
        trips_df = with_pushdown_barrier(trips_df, column).filter(F.isnotnull(column))
    return trips_df


def count_station_listings(stations_df: DataFrame) -> DataFrame:
    """Count rows per non-null station ``id`` as ``listings``, ready to be joined to trips."""
    return broadcast_if_small(
        stations_df.filter("id IS NOT NULL")
        .groupBy("id")
        .count()
        .toDF("id", "listings")
    )


def with_distance(routes_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Add ``distance_km`` between the start and end stations, using the maximum location per station id."""
    location = F.max(format_location("latitude", "longitude"))
    position = F.struct(
        parse_latitude(location).alias("latitude"),
        parse_longitude(location).alias("longitude"),
    )
    positions_df = broadcast_if_small(stations_df.groupBy("id").agg(position))
    joined_df = routes_df
    for endpoint in TRIP_ENDPOINTS:
        joined_df = join_stations(
            joined_df,
            f"{endpoint}_station_id",
            positions_df.toDF("id", f"{endpoint}_position"),
            "left",
        )
    distance = great_circle_km(F.col("start_position"), F.col("end_position"))
    return joined_df.select(*routes_df.columns, distance.alias("distance_km"))


def split_by_source_file(
    df: DataFrame, source_file: str | None
) -> tuple[DataFrame, DataFrame]:
    """Split into rows from all other extracts and rows from ``source_file``, in that order."""
    is_from_file = F.col("source_file").eqNullSafe(source_file)
    return df.filter(~is_from_file), df.filter(is_from_file)


def _reorder_trip_columns(df: DataFrame) -> DataFrame:
    trip_cols = [name for name in TRIP_COLUMNS if name in df.columns]
    return df.select(
        *trip_cols, *(name for name in df.columns if name not in trip_cols)
    )
