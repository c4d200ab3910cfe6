"""Streaming job entry points. Each reads archive tables incrementally and keeps ``output`` up to date."""

from pyspark.sql.streaming import StreamingQuery

from pedalflow.forecasting.baselines import forecast_weekday_mean
from pedalflow.forecasting.spec import CUTOFF
from pedalflow.plans.datasets import Datasets
from pedalflow.plans.load import LoadTargets
from pedalflow.sources.tables import Table
from pedalflow.streaming import distinct, monitors, totals, uploads
from pedalflow.streaming.runner import StreamRun


def upload_requests(data: Datasets, output: Table, run: StreamRun) -> StreamingQuery:
    """Emit one load request per finalized upload under the watched prefix."""
    return uploads.start_load_requests(data.read_stream("upload_events"), output, run)


def upload_load(data: Datasets, output: Table, run: StreamRun) -> StreamingQuery:
    """Load each finalized upload into the trips and daily subdirectories, and record its outcome in log."""
    targets = LoadTargets(output.child("trips"), output.child("daily"))
    log_table = output.child("log")
    return uploads.start_upload_load(
        data.read_stream("upload_events"), data, targets, log_table, run
    )


def distinct_trips(data: Datasets, output: Table, run: StreamRun) -> StreamingQuery:
    """Deduplicate the raw trip records."""
    return distinct.start_distinct_records(data.read_stream("hires"), output, run)


def daily_totals(data: Datasets, output: Table, run: StreamRun) -> StreamingQuery:
    """Aggregate city-wide hires, ride time and active stations per day."""
    return totals.start_daily_totals(
        data.read_stream("hires"), data.stations, output, run
    )


def rolling_week_demand(
    data: Datasets, output: Table, run: StreamRun
) -> StreamingQuery:
    """Compute each station's demand over sliding seven-day windows."""
    return totals.start_rolling_demand(data.read_stream("hires"), output, run, days=7)


def bike_last_dock(data: Datasets, output: Table, run: StreamRun) -> StreamingQuery:
    """Track each bike's last dock and cumulative usage. Its row with the highest ride count is current."""
    return totals.start_last_dock(data.read_stream("hires"), output, run)


def arrival_lag(data: Datasets, output: Table, run: StreamRun) -> StreamingQuery:
    """Measure the lag in days between a trip and the upload that reports it."""
    raw_df = data.read_stream("hires")
    events = data.read_stream("upload_events")
    return monitors.start_arrival_lag(raw_df, events, output, run)


def forecast_monitor(data: Datasets, output: Table, run: StreamRun) -> StreamingQuery:
    """Score the forecast subdirectory against hires to date, writing results to the scores subdirectory.

    If no forecast exists, first write a baseline forecast from the weekday means before the cutoff.
    """
    forecast = output.child("forecast")
    scores = output.child("scores")
    if not forecast.exists():
        forecast.replace(
            forecast_weekday_mean(data.series(), data.weather_days, CUTOFF)
        )
    return monitors.start_forecast_monitor(
        data.read_stream("hires"), data.stations, forecast, scores, run
    )
