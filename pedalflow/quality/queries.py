"""Data quality reports over the archive in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.plans.datasets import Datasets
from pedalflow.quality import calendar, rebuilds, stations, trips, uploads
from pedalflow.schemas import STATION_KEYS
from pedalflow.sources.tables import Table


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the raw trips that the load would drop, exclude from counts or load with nulls."""
    data = Datasets(spark, data_dir)
    invalid_trips = trips.find_invalid_trips(
        data.hires, data.stations, data.weather_days
    )
    return Table.scratch(spark, "quarantine").store(invalid_trips.hint("rebalance"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's raw row count with the trip table and the daily table."""
    data = Datasets(spark, data_dir)
    return trips.reconcile_load(data.hires, data.stations, data.weather_days)


def repeated_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals reported more than once, distinguishing exact duplicates from corrections."""
    return trips.summarise_duplicate_rentals(Datasets(spark, data_dir).hires)


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each trip table column, whether missing at source or caused by a parse failure."""
    data = Datasets(spark, data_dir)
    return trips.count_missing_trip_values(data.hires, data.stations)


def duration_clock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's reported durations against the start and end timestamps."""
    return trips.check_durations(Datasets(spark, data_dir).hires)


def unknown_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station ids that are referenced by trips but missing from the station list."""
    data = Datasets(spark, data_dir)
    return stations.find_unlisted_stations(data.hires, data.stations)


def station_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed station's audit status and the number of raw trips that reference it."""
    data = Datasets(spark, data_dir)
    return stations.audit_station_list(data.hires, data.stations)


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name history."""
    return stations.build_name_history(Datasets(spark, data_dir).hires)


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where the weather join drops or duplicates hires, or zero-fills missing readings."""
    data = Datasets(spark, data_dir)
    return calendar.find_weather_issues(data.totals(STATION_KEYS), data.weather_days)


def missing_trip_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days within the trip history that have no trips, and estimate their expected hires."""
    data = Datasets(spark, data_dir)
    return calendar.find_days_without_trips(data.series(), data.weather_days)


def holiday_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the supplied calendar against the holiday rules, reporting the hire count for each holiday."""
    data = Datasets(spark, data_dir)
    return calendar.audit_holidays(data.totals(), data.weather_days, data.bank_holidays)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the header and per-record field counts of every uploaded file."""
    return uploads.audit_files(Datasets(spark, data_dir).hire_files)


def upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile upload notifications with the stored files."""
    data = Datasets(spark, data_dir)
    stored_names = data.hires.select("source_file").union(
        data.hire_files.select("object_name")
    )
    return uploads.audit_notifications(data.upload_events, stored_names)


def rebuild_loss_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each loaded file is still stored and how many trips a rebuild would permanently lose."""
    data = Datasets(spark, data_dir)
    return rebuilds.compute_rebuild_losses(
        data.hires, data.stations, data.upload_events
    )
