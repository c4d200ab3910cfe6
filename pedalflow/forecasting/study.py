"""Forecast study pipeline: profile a stored series, train before a cutoff, forecast the horizon and evaluate."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.forecasting import additive
from pedalflow.forecasting.additive import INTERVAL_COLUMNS
from pedalflow.forecasting.backtests import accuracy_metrics
from pedalflow.forecasting.frames import build_prediction_frame
from pedalflow.forecasting.spec import CUTOFF, HORIZON, MIN_TRAIN_DAYS, ModelSpec
from pedalflow.operators.holidays import flag_holidays
from pedalflow.operators.profile import describe, count_missing_values
from pedalflow.operators.rollup import merge_rollups, sum_hires
from pedalflow.operators.series import (
    attach_actuals,
    build_demand_series,
    fill_zero,
    build_regressor_table,
    split_at_cutoff,
)
from pedalflow.sources.tables import AnyTable, Table


@dataclass(frozen=True)
class BacktestConfig:
    """Backtest settings: series keys, exclusive training ``cutoff``, horizon in days and model spec."""

    keys: Sequence[str] = ()
    cutoff: date = CUTOFF
    horizon: int = HORIZON
    spec: ModelSpec = ModelSpec()


@dataclass(frozen=True)
class StudyResult:
    """Output tables of a study. ``forecast`` includes the actual ``y``; ``scores`` has one row per series."""

    models: DataFrame
    forecast: DataFrame
    scores: DataFrame


def run_backtest(
    series_table: AnyTable, regressors: DataFrame, output: Table, config: BacktestConfig
) -> StudyResult:
    """Fit each series on data before the cutoff and evaluate the horizon after its last training date.

    Writes ``models`` and the horizon's ``forecast`` under ``output``. ``regressors`` holds the observed
    values by date. A series that is too short to fit is reported in the scores and does not fail the job.
    """
    series = series_table.read()
    training, holdout = split_at_cutoff(series, config.cutoff)
    models = output.child("models").store(
        additive.fit(training, config.keys, config.spec)
    )
    predictions = additive.forecast(models, regressors, config.horizon)
    with_actuals = attach_actuals(
        additive.add_prediction_interval(predictions), holdout, config.keys
    )
    forecast = output.child("forecast").store(
        with_actuals.select(*config.keys, "ds", "y", *INTERVAL_COLUMNS, "y_mean")
    )
    return StudyResult(models, forecast, _compute_scores(series, forecast, config))


def run_study(
    series_table: AnyTable,
    weather_days: DataFrame,
    holidays: DataFrame,
    output: Table,
    config: BacktestConfig,
) -> StudyResult:
    """Run a backtest with data profiling and forecast diagnostics.

    Writes a ``profile`` of the unmodified input series under ``output``. After zero-filling missing values
    and flagging holidays, writes the ``models`` and a ``forecast`` with its components for both the
    training period and the horizon (``is_future``).
    """
    raw_series = series_table.read()
    keys = config.keys
    spec = config.spec
    measures = [name for name in ("y", *spec.regressors) if name in raw_series.columns]
    missing_counts = count_missing_values(raw_series.select(*measures)).select(
        "column_name", "total_rows", "missing"
    )
    output.child("profile").replace(
        missing_counts.join(describe(raw_series, measures), "column_name")
    )

    series = flag_holidays(fill_zero(raw_series, measures), holidays)
    training, _ = split_at_cutoff(series, config.cutoff)
    models = output.child("models").store(additive.fit(training, keys, spec))
    frame = build_prediction_frame(
        series,
        build_regressor_table(weather_days, holidays),
        keys,
        config.cutoff,
        config.horizon,
    )
    predictions = additive.add_prediction_interval(
        additive.predict(models, frame, keys)
    )
    with_actuals = attach_actuals(predictions, series, keys)
    columns = [
        *keys,
        "ds",
        "is_future",
        "y",
        *spec.regressors,
        *spec.components,
        *INTERVAL_COLUMNS,
        "y_mean",
    ]
    forecast = output.child("forecast").store(with_actuals.select(*columns))
    return StudyResult(
        models, forecast, _compute_scores(series, forecast.filter("is_future"), config)
    )


def build_series_from_daily(
    daily_rollups: DataFrame,
    weather_days: DataFrame,
    holidays: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Build the demand series from the per-file rollups written at load time, without rescanning trips."""
    return build_demand_series(
        sum_hires(merge_rollups(daily_rollups), keys), weather_days, holidays, keys
    )


def run_daily_table_study(
    daily_table: AnyTable,
    weather_days: DataFrame,
    holidays: DataFrame,
    output: Table,
    config: BacktestConfig,
) -> StudyResult:
    """Run the study on the daily table, and also write ``series`` and ``scores`` under ``output``."""
    series_table = output.child("series")
    series_table.replace(
        build_series_from_daily(daily_table.read(), weather_days, holidays, config.keys)
    )
    result = run_study(series_table, weather_days, holidays, output, config)
    return replace(result, scores=output.child("scores").store(result.scores))


def _compute_scores(
    series: DataFrame, forecast: DataFrame, config: BacktestConfig
) -> DataFrame:
    """Aggregate metrics over the union of input and forecast rows, so series without predictions still appear."""
    is_training = (F.col("ds") < config.cutoff) & F.isnotnull("y")
    train_days = F.count_if("is_training")
    status = F.when(train_days < MIN_TRAIN_DAYS, "too_short").otherwise("ok")
    return (
        series.select(*config.keys, is_training.alias("is_training"))
        .unionByName(forecast, allowMissingColumns=True)
        .groupBy(*config.keys)
        .agg(
            status.alias("status"), train_days.alias("train_days"), *accuracy_metrics()
        )
    )
