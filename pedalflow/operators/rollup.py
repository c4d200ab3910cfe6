"""Hire count and ride duration aggregates per day and start station."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.parsing import (
    parse_date_text,
    extract_date_text,
    readable_duration,
)
from pedalflow.operators.trips import attach_station_locations, with_pushdown_barrier
from pedalflow.operators.weather import attach_weather
from pedalflow.schemas import STATION_KEYS

STATION_DAY_KEYS = ("start_date", *STATION_KEYS)
LABEL_COLUMNS = ("start_station_name", "start_location")
TOTAL_COLUMNS = ("total_duration", "hire_count")
# Grouping by source file makes the daily table independent of how files are batched into loads.
FILE_KEYS = ("source_file",)


def daily_totals(trips_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate parsed trips into ``total_duration`` and ``hire_count`` per start date and ``keys``.

    An overnight trip is attributed entirely to its start date. A trip with a null rental id contributes to
    the duration but not to the hire count.
    """
    return _aggregate_totals(trips_df, F.to_date("start_date"), keys)


def raw_daily_totals(
    raw_df: DataFrame, stations_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``daily_totals`` directly from raw records, excluding those without a parseable start date."""
    return _aggregate_raw_totals(raw_df, stations_df, keys).filter(
        "start_date IS NOT NULL"
    )


def daily_rollup(trips_df: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute daily totals per start station and ``extra_keys``, with the maximum station name and location."""
    return _merge_with_max_labels(
        daily_totals(trips_df, [*STATION_KEYS, *LABEL_COLUMNS, *extra_keys]), extra_keys
    )


def raw_daily_rollup(
    raw_df: DataFrame, stations_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``daily_rollup`` directly from raw records."""
    return _merge_with_max_labels(
        _aggregate_raw_totals(
            raw_df, stations_df, [*STATION_KEYS, *LABEL_COLUMNS, *extra_keys]
        ),
        extra_keys,
    )


def build_daily_table_rows(
    rollup_df: DataFrame, weather_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join a rollup to weather for the daily table. Column order is rollup, weather, then ``extra_keys``."""
    joined_df = attach_weather(rollup_df, weather_df)
    return joined_df.select(
        *(f"`{name}`" for name in joined_df.columns if name not in extra_keys),
        *extra_keys,
    )


def merge_rollups(daily_df: DataFrame) -> DataFrame:
    """Merge the daily table's per-file rows into one row per day and station, with a ``files`` count.

    Rows are first deduplicated by day, station and file, since duplicate weather rows or a repeated load can
    repeat them. The input is already aggregated, so both steps share one shuffle by station and day.
    """
    return (
        daily_df.repartition(*STATION_DAY_KEYS)
        .groupBy(*STATION_DAY_KEYS, "source_file")
        .agg(*_max_exprs(*LABEL_COLUMNS, *TOTAL_COLUMNS, "tavg", "prcp"))
        .groupBy(*STATION_DAY_KEYS)
        .agg(
            *_max_exprs(*LABEL_COLUMNS),
            *_sum_exprs(*TOTAL_COLUMNS),
            *_max_exprs("tavg", "prcp"),
            F.count("*").alias("files"),
        )
    )


def sum_hires(totals_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Roll up finer-grained daily totals to ``hire_count`` per ``start_date`` and ``keys``."""
    return totals_df.groupBy("start_date", *keys).agg(*_sum_exprs("hire_count"))


def _aggregate_totals(
    trips_df: DataFrame, date_col: Column, keys: Sequence[str]
) -> DataFrame:
    return trips_df.groupBy(date_col.alias("start_date"), *keys).agg(
        F.sum("duration").alias("total_duration"),
        F.count("rental_id").alias("hire_count"),
    )


def _aggregate_raw_totals(
    raw_df: DataFrame, stations_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Group by date string and parse it per group instead of per trip. Each invalid date becomes null."""
    trips_df = attach_station_locations(
        raw_df.withColumn("duration", readable_duration("duration")), stations_df
    )
    totals_df = _aggregate_totals(trips_df, extract_date_text("start_date"), keys)
    return with_pushdown_barrier(
        totals_df.withColumn("start_date", parse_date_text("start_date")), "start_date"
    )


def _merge_with_max_labels(
    totals_df: DataFrame, extra_keys: Sequence[str]
) -> DataFrame:
    """Merge totals that differ only in their labels.

    Taking the max of a string column forces a sort aggregate. Trips are therefore hash-aggregated first, with
    the labels in the grouping key, so that only the much smaller result is sorted.
    """
    return totals_df.groupBy(*STATION_DAY_KEYS, *extra_keys).agg(
        *_max_exprs(*LABEL_COLUMNS), *_sum_exprs(*TOTAL_COLUMNS)
    )


def _max_exprs(*columns: str) -> list[Column]:
    return [F.max(name).alias(name) for name in columns]


def _sum_exprs(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
