"""Fleet utilization: bike relocations between rides and peak concurrent rides."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.dates import MINUTES_PER_DAY, epoch_minute, from_epoch_minute
from pedalflow.functions.parsing import readable_time
from pedalflow.operators.groups import (
    HOT_KEY_MIN_ROWS,
    distinct_with_previous,
    find_frequent_keys,
)
from pedalflow.operators.trips import (
    join_stations,
    count_station_listings,
    drop_unparsed_trips,
)
from pedalflow.schemas import ROUTE_KEYS

# Longer rides are treated as clock errors.
MAX_RIDE_MINUTES = 7 * MINUTES_PER_DAY


def infer_relocations(
    hires: DataFrame, stations: DataFrame, hot_key_min_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Infer relocations from rides whose start station differs from the bike's previous end station.

    A placeholder bike id can account for a large share of all rides. To handle this skew, ids with at least
    ``hot_key_min_rows`` rows are partitioned by hour and sorted in parallel.
    """
    valid_hires = hires.filter("bike_id IS NOT NULL")
    station_ids = count_station_listings(stations).select("id")
    for join_key in ROUTE_KEYS:
        valid_hires = join_stations(valid_hires, join_key, station_ids, "left_semi")
    rides = distinct_with_previous(
        _parse_trip_times(valid_hires, "bike_id", *ROUTE_KEYS),
        key="bike_id",
        order=["started", "ended", *ROUTE_KEYS],
        crowded=find_frequent_keys(hires, "bike_id", at_least=hot_key_min_rows),
        slice_by=F.floor(F.col("started") / 60),
    )
    gap_minutes = F.greatest(F.col("started") - F.col("previous.ended"), F.lit(0))
    origin = F.col("previous.end_station_id")
    destination = F.col("start_station_id")
    return (
        rides.filter(origin != destination)
        .groupBy(origin.alias("from_station_id"), destination.alias("to_station_id"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("bike_id").alias("bike_count"),
            F.sum(gap_minutes).alias("total_gap_minutes"),
        )
    )


def compute_daily_peak_usage(hires: DataFrame) -> DataFrame:
    """Compute each day's peak concurrent rides, the first minute at that peak, and total ride minutes.

    Rides are split at midnight, and each segment emits +1 at its start and -1 at its end. Days can then be
    processed independently, and each day's running sum covers at most 1,441 rows.
    """
    started = F.col("started")
    ended = F.col("ended")
    minute = F.col("minute")
    day_start = F.col("day") * MINUTES_PER_DAY
    segment_bounds = {
        "started": F.greatest(started, day_start),
        "ended": F.least(ended, day_start + MINUTES_PER_DAY),
    }
    deltas = (
        _parse_trip_times(hires, "rental_id")
        .filter((ended - started).between(1, MAX_RIDE_MINUTES))
        .distinct()
        .withColumn(
            "day", F.explode(F.sequence(_epoch_day(started), _epoch_day(ended - 1)))
        )
        .withColumns(segment_bounds)
        .selectExpr("day", "stack(2, started, 1, ended, -1) AS (minute, change)")
        .groupBy("day", "minute")
        .agg(F.sum("change").alias("change"))
    )
    peak_time = from_epoch_minute(F.max_by(minute, F.struct("under_way", -minute)))
    return (
        deltas.withColumn(
            "under_way", F.sum("change").over(Window.partitionBy("day").orderBy(minute))
        )
        .groupBy("day")
        .agg(
            F.to_date(peak_time).alias("ride_date"),
            F.max("under_way").alias("peak_rides"),
            peak_time.alias("peak_time"),
            F.sum(-minute * F.col("change")).alias("ride_minutes"),
        )
        .drop("day")
    )


def _parse_trip_times(hires: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus ``started`` and ``ended`` in epoch minutes, dropping trips if either fails to parse."""
    epoch_minutes = (
        epoch_minute(readable_time(name)) for name in ("start_date", "end_date")
    )
    parsed_trips = hires.select(*columns, *epoch_minutes).toDF(
        *columns, "started", "ended"
    )
    return drop_unparsed_trips(parsed_trips, "started", "ended")


def _epoch_day(minute: Column) -> Column:
    return F.floor(minute / MINUTES_PER_DAY)
