"""Profiling and dashboard queries over the archive in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.analytics import (
    clusters,
    demand,
    fleet,
    flows,
    ranking,
    sketches,
    weekdays,
)
from pedalflow.operators.profile import describe, describe_by
from pedalflow.plans.datasets import Datasets
from pedalflow.schemas import STATION_KEYS
from pedalflow.sources.tables import Table


def demand_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for each numeric column of the daily table."""
    return describe(
        Datasets(spark, data_dir).daily,
        ["total_duration", "hire_count", "tavg", "prcp"],
    )


def duration_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics of ride duration per start station, with exact quartiles."""
    return describe_by(Datasets(spark, data_dir).trips, STATION_KEYS, "duration")


def latest_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five most recent active days, to check data freshness."""
    return demand.get_latest_days(Datasets(spark, data_dir).totals(STATION_KEYS))


def station_map_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station coordinates and totals for the dashboard map."""
    return demand.build_map_points(Datasets(spark, data_dir).daily)


def demand_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, yearly and all-time totals, per station and city-wide."""
    return demand.compute_calendar_totals(Datasets(spark, data_dir).dated_trips)


def monthly_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest start stations of each month, with year-over-year growth."""
    return demand.get_top_stations_by_month(
        Datasets(spark, data_dir).totals(STATION_KEYS)
    )


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's hires by day of week and start hour."""
    return demand.build_hourly_profile(Datasets(spark, data_dir).dated_trips)


def weather_demand_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hires per day and mean ride duration by temperature and rain band."""
    datasets = Datasets(spark, data_dir)
    return demand.aggregate_demand_by_weather(
        datasets.dated_trips, datasets.weather_days
    )


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily station demand anomalies against recent weeks, such as outages, strikes or duplicate loads."""
    return weekdays.detect_anomalies(
        Datasets(spark, data_dir).series(STATION_KEYS), STATION_KEYS
    )


def holiday_demand_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's demand on each holiday with the same weekday in the surrounding weeks."""
    datasets = Datasets(spark, data_dir)
    return weekdays.compute_holiday_effects(
        datasets.series(STATION_KEYS), datasets.bank_holidays, STATION_KEYS
    )


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination table with hire count, median duration and distance."""
    datasets = Datasets(spark, data_dir)
    return flows.build_route_table(datasets.trips, datasets.stations)


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least one in 5,000 trips."""
    return flows.find_busy_routes(Datasets(spark, data_dir).trips)


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily net flow, and the bikes and free docks it needs at the start of the day."""
    return flows.compute_net_flow(Datasets(spark, data_dir).trips)


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by their long-run share of bike flow, using PageRank."""
    return ranking.compute_station_pagerank(Datasets(spark, data_dir).trips)


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer station-to-station bike relocations between consecutive rides."""
    datasets = Datasets(spark, data_dir)
    return fleet.infer_relocations(datasets.hires, datasets.stations)


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent rides per day, for fleet sizing."""
    return fleet.compute_daily_peak_usage(Datasets(spark, data_dir).hires)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ride duration quantiles per station and year."""
    return sketches.estimate_duration_quantiles(Datasets(spark, data_dir).dated_trips)


def approx_distinct_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bike counts per station and year from stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_bike_sketches(
        Datasets(spark, data_dir).dated_trips
    )
    return sketches.estimate_distinct_bikes(
        Table.scratch(spark, "bike-sketches").store(monthly_sketches)
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by hourly usage pattern."""
    return clusters.cluster_profiles(
        clusters.build_usage_profiles(Datasets(spark, data_dir).dated_trips)
    )
