"""Data quality checks on raw trip records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.dates import epoch_minute
from pedalflow.functions.parsing import readable_day, readable_duration, readable_time
from pedalflow.operators.groups import select_duplicate_key_rows
from pedalflow.operators.profile import count_missing_values
from pedalflow.operators.trips import (
    TRIP_ENDPOINTS,
    enrich_trips,
    join_stations,
    count_station_listings,
    parse_trips,
)
from pedalflow.runtime import broadcast_if_small
from pedalflow.schemas import RAW_TRIP_COLUMNS

# A dock's clock reverts to this year on reset. A leap year is a safe upper bound on ride duration.
CLOCK_RESET_YEAR = 1970
MAX_RIDE_SECONDS = 366 * 24 * 3600


def find_invalid_trips(
    hires: DataFrame, stations: DataFrame, weather_days: DataFrame
) -> DataFrame:
    """Return raw trips the load would drop, exclude from counts or load with nulls, with all ``reasons``."""
    failure_conditions = {
        "no_rental_id": F.isnull("rental_id"),
        "bad_duration": readable_duration("duration").isNull(),
        "bad_start": F.isnull("start_day"),
        "bad_end": readable_time("end_date").isNull(),
        "unknown_start_station": F.isnull("start_listings"),
        "unknown_end_station": F.isnull("end_listings"),
        "no_weather": _is_missing_weather(),
    }
    reasons = F.concat_ws(
        ",",
        *(
            F.when(condition, reason)
            for reason, condition in failure_conditions.items()
        ),
    )
    with_counts = _with_match_counts(hires, stations, weather_days)
    return with_counts.select(*hires.columns, reasons.alias("reasons")).filter(
        "reasons != ''"
    )


def reconcile_load(
    hires: DataFrame, stations: DataFrame, weather_days: DataFrame
) -> DataFrame:
    """Reconcile the counts of raw rows, stored trips and daily table hires for each file.

    Each raw row is weighted by the number of trips it produces, so a single pass covers both tables.
    """
    trip_count = F.zeroifnull(F.col("start_listings") * F.col("end_listings"))
    has_weather = F.isnotnull("weather_rows")
    has_id = F.isnotnull("rental_id")

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return (
        _with_match_counts(hires, stations, weather_days)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(trip_count == 0).alias("dropped_rows"),
            sum_if(trip_count - 1, condition=trip_count > 1).alias("extra_rows"),
            F.sum(trip_count).alias("trip_rows"),
            sum_if(trip_count, condition=F.isnull("start_day")).alias("undated_rows"),
            sum_if(trip_count, condition=_is_missing_weather()).alias(
                "no_weather_rows"
            ),
            sum_if(trip_count, condition=has_weather & ~has_id).alias("no_id_rows"),
            sum_if(
                trip_count * F.col("weather_rows"), condition=has_weather & has_id
            ).alias("daily_hires"),
        )
    )


def summarise_duplicate_rentals(hires: DataFrame) -> DataFrame:
    """Summarise rentals that an append-only load would duplicate. Multiple ``versions`` indicate a correction."""
    non_key_fields = F.struct(
        *(name for name in RAW_TRIP_COLUMNS if name != "rental_id")
    )
    return (
        select_duplicate_key_rows(hires, "rental_id")
        .groupBy("rental_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct(non_key_fields).alias("versions"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
    )


def count_missing_trip_values(hires: DataFrame, stations: DataFrame) -> DataFrame:
    """Count missing values per trip table column, and how many of them are parse failures."""
    raw_columns = {
        name: f"raw_{name}" for name in ("duration", "start_date", "end_date")
    }
    raw = hires.select(
        *RAW_TRIP_COLUMNS,
        *(F.col(name).alias(raw_name) for name, raw_name in raw_columns.items()),
    )
    return count_missing_values(enrich_trips(raw, stations), parsed_from=raw_columns)


def check_durations(hires: DataFrame) -> DataFrame:
    """Count each file's records by how the reported duration compares with the elapsed time.

    Timestamps are truncated to the minute, so a difference under 60 seconds is 'consistent'. About an hour
    suggests a 'clock_change', and any other difference is 'conflicting'. A missing duration is 'recoverable'
    if the timestamps are in order. ``excess_seconds`` is the sum of reported duration minus elapsed time.

    A timestamp from a reset clock, or a start and end over a year apart, is a 'clock_fault'. These timestamps
    cannot validate the duration, so the rows are counted but their ``excess_seconds`` is null.
    """
    elapsed = 60 * (epoch_minute("end_date") - epoch_minute("start_date"))
    excess = F.col("duration") - F.col("elapsed")
    is_clock_reset = (F.year("start_date") == CLOCK_RESET_YEAR) | (
        F.year("end_date") == CLOCK_RESET_YEAR
    )
    finding = (
        F.when(is_clock_reset | (F.abs("elapsed") > MAX_RIDE_SECONDS), "clock_fault")
        .when(F.abs(excess) < 60, "consistent")
        .when(F.abs(F.abs(excess) - 3600) < 60, "clock_change")
        .when(excess.isNotNull(), "conflicting")
        .when(F.col("elapsed") >= 0, "recoverable")
        .otherwise("unverifiable")
    )
    return (
        parse_trips(hires)
        .withColumn("elapsed", elapsed)
        .groupBy("source_file", finding.alias("finding"))
        .agg(F.count("*").alias("raw_rows"), F.sum(excess).alias("excess_seconds"))
        .withColumn(
            "excess_seconds",
            F.when(F.col("finding") != "clock_fault", F.col("excess_seconds")),
        )
    )


def _with_match_counts(
    hires: DataFrame, stations: DataFrame, weather_days: DataFrame
) -> DataFrame:
    """Add station and weather match counts to each raw trip (null if unmatched), without join fan-out."""
    listings = count_station_listings(stations)
    weather = broadcast_if_small(
        weather_days.selectExpr("ds AS start_day", "weather_rows")
    )
    for endpoint in TRIP_ENDPOINTS:
        hires = join_stations(
            hires,
            f"{endpoint}_station_id",
            listings.toDF("id", f"{endpoint}_listings"),
            "left",
        )
    return hires.withColumn("start_day", readable_day("start_date")).join(
        weather, "start_day", "left"
    )


def _is_missing_weather() -> Column:
    return F.isnotnull("start_day") & F.isnull("weather_rows")
