"""Demand by station, calendar period, hour and weather. Window functions run only on aggregated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.dates import month_start, format_month, format_year
from pedalflow.functions.geo import parse_latitude, parse_longitude
from pedalflow.operators.groups import with_global_aggregate
from pedalflow.operators.series import first_n_per_group, latest_n_per_series
from pedalflow.runtime import broadcast_if_small, partition_count_for_size
from pedalflow.schemas import STATION_KEYS

# Temperature band width in degrees, and the minimum rainfall in millimetres for a 'light' or 'heavy' day.
TEMPERATURE_BAND_DEGREES = 5
LIGHT_RAIN_MM = 1
HEAVY_RAIN_MM = 5


def build_map_points(daily: DataFrame) -> DataFrame:
    """Aggregate the daily table to one row per station with its coordinates, totals and share of all hires."""
    location = F.max("start_location")
    totals = daily.groupBy(*STATION_KEYS).agg(
        F.max("start_station_name").alias("start_station_name"),
        parse_latitude(location).alias("latitude"),
        parse_longitude(location).alias("longitude"),
        F.sum("hire_count").alias("hire_count"),
        F.sum("total_duration").alias("total_duration"),
        F.count_distinct("start_date").alias("active_days"),
    )
    share = F.try_divide("hire_count", "all_hires").alias("hire_share")
    return with_global_aggregate(totals, "all_hires", F.sum("hire_count")).select(
        *totals.columns, share
    )


def get_latest_days(station_days: DataFrame, num_days: int = 5) -> DataFrame:
    """Return each station's latest active days and their lag behind the latest date across all stations."""
    latest = latest_n_per_series(station_days, STATION_KEYS, num_days, "start_date")
    days_behind = F.datediff("newest", "start_date").alias("days_behind")
    return with_global_aggregate(latest, "newest", F.max("start_date")).select(
        *STATION_KEYS,
        "start_date",
        "recency",
        "hire_count",
        "total_duration",
        days_behind,
    )


def compute_calendar_totals(dated_trips: DataFrame) -> DataFrame:
    """Compute totals and exact distinct bike counts by month, year and 'all', per station and city-wide.

    City-wide rows have a null station. A bike rarely departs from the same station twice in a month, so
    map-side aggregation would consume memory for little benefit. Instead, trips are projected to their keys
    and measures and repartitioned, with the partition count based on input size.
    """
    trip_measures = dated_trips.select(
        month_start("start_date").alias("month"),
        *STATION_KEYS,
        "bike_id",
        F.isnotnull("rental_id").cast("int").alias("hires"),
        F.col("duration").alias("seconds"),
        F.isnotnull("duration").cast("int").alias("timed_trips"),
    ).repartition(partition_count_for_size(dated_trips), *STATION_KEYS, "bike_id")
    return _compute_period_totals(trip_measures, STATION_KEYS).unionByName(
        _compute_period_totals(trip_measures, ()), allowMissingColumns=True
    )


def get_top_stations_by_month(station_days: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` start stations by hire count for each month, with year-over-year growth."""
    prior_year_window = (
        Window.partitionBy(*STATION_KEYS, F.month("month"))
        .orderBy(F.year("month"))
        .rangeBetween(-1, -1)
    )
    counts = (
        station_days.filter("hire_count > 0")
        .groupBy(month_start("start_date").alias("month"), *STATION_KEYS)
        .agg(F.sum("hire_count").alias("hire_count"))
        .withColumn(
            "year_ago_count",
            F.coalesce(F.sum("hire_count").over(prior_year_window), F.lit(0)),
        )
    )
    return first_n_per_group(
        counts, ["month"], top_n, [F.desc("hire_count"), *STATION_KEYS], "place"
    ).select(
        format_month("month").alias("start_month"),
        "place",
        *STATION_KEYS,
        "hire_count",
        "year_ago_count",
        F.try_divide(
            F.col("hire_count") - F.col("year_ago_count"), "year_ago_count"
        ).alias("growth"),
    )


def build_hourly_profile(dated_trips: DataFrame) -> DataFrame:
    """Count hires by station, weekday (1 is Monday) and hour, with each row's share of the station total.

    ``is_peak`` flags each station's busiest hour of the week, choosing the earliest on a tie.
    """
    station_window = Window.partitionBy(*STATION_KEYS)
    rank_window = station_window.orderBy(
        F.desc("hire_count"), "day_of_week", "hour_of_day"
    )
    return (
        dated_trips.filter("rental_id IS NOT NULL")
        .withColumns(
            {
                "day_of_week": F.weekday("start_date") + 1,
                "hour_of_day": F.hour("start_date"),
            }
        )
        .groupBy(*STATION_KEYS, "day_of_week", "hour_of_day")
        .agg(F.count("*").alias("hire_count"))
        .withColumn(
            "station_share",
            F.col("hire_count") / F.sum("hire_count").over(station_window),
        )
        .withColumn("is_peak", F.row_number().over(rank_window) == 1)
    )


def aggregate_demand_by_weather(
    dated_trips: DataFrame, weather_days: DataFrame
) -> DataFrame:
    """Compute hires per day and mean duration by temperature and rain band, skipping days missing either reading."""
    rain = F.col("prcp")
    rain_band = (
        F.when(rain < LIGHT_RAIN_MM, "dry")
        .when(rain < HEAVY_RAIN_MM, "light")
        .otherwise("heavy")
    )
    temp_band = (
        F.floor(F.col("tavg") / TEMPERATURE_BAND_DEGREES)
        * float(TEMPERATURE_BAND_DEGREES)
    ).try_cast("int")
    bands = weather_days.dropna().select(
        "ds", temp_band.alias("temp_band"), rain_band.alias("rain_band")
    )
    return (
        dated_trips.groupBy(F.to_date("start_date").alias("ds"))
        .agg(*_additive_measures())
        .join(broadcast_if_small(bands), "ds")
        .groupBy("temp_band", "rain_band")
        .agg(
            F.count("*").alias("day_count"),
            F.sum("hires").alias("hire_count"),
            F.avg("hires").alias("hires_per_day"),
            _mean_duration(),
        )
    )


def _compute_period_totals(
    trip_measures: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute totals per ``group_keys`` by month, year and 'all'.

    Each bike is counted only in the first month it appears within a group and period. This makes distinct
    bike counts additive, so only the monthly totals need to be exploded into the three periods.
    """
    sums = [F.sum(name).alias(name) for name in ("hires", "seconds", "timed_trips")]
    has_bike_id = F.isnotnull("bike_id")
    previous_month = F.col("previous")
    monthly_totals = (
        trip_measures.groupBy("month", *group_keys, "bike_id")
        .agg(*sums)
        .withColumn(
            "previous",
            F.lag("month").over(
                Window.partitionBy(*group_keys, "bike_id").orderBy("month")
            ),
        )
        .groupBy("month", *group_keys)
        .agg(
            *sums,
            F.count_if(has_bike_id).alias("bikes"),
            F.count_if(
                has_bike_id & ~F.year(previous_month).eqNullSafe(F.year("month"))
            ).alias("new_in_year"),
            F.count_if(has_bike_id & previous_month.isNull()).alias("new_ever"),
        )
    )
    periods = {
        "bikes": format_month("month"),
        "new_in_year": format_year("month"),
        "new_ever": F.lit("all"),
    }
    period_structs = (
        F.struct(label.alias("period"), F.col(name).alias("added"))
        for name, label in periods.items()
    )
    return (
        monthly_totals.select("*", F.inline(F.array(*period_structs)))
        .groupBy("period", *group_keys)
        .agg(
            F.sum("hires").alias("hire_count"),
            F.sum("seconds").alias("total_duration"),
            _mean_duration(),
            F.sum("added").alias("bike_count"),
        )
    )


def _additive_measures() -> list[Column]:
    """Return additive trip aggregates that can be rolled up to any coarser grain."""
    return [
        F.count("rental_id").alias("hires"),
        F.sum("duration").alias("seconds"),
        F.count("duration").alias("timed_trips"),
    ]


def _mean_duration() -> Column:
    return F.try_divide(F.sum("seconds"), F.sum("timed_trips")).alias("mean_duration")
