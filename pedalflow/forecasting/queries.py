"""Demand series, forecasts and backtests over the archive in ``data_dir``.

Unless stated otherwise, models are trained on data before ``CUTOFF`` and evaluated on the next ``HORIZON``
days using observed weather. Tables are written to the cluster's shared directory.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.forecasting import (
    additive,
    backtests,
    baselines,
    duration,
    effects,
    frames,
    planning,
    pooled,
)
from pedalflow.forecasting.additive import INTERVAL_COLUMNS
from pedalflow.forecasting.city import predict_city, train_city_model
from pedalflow.forecasting.refresh import refresh_models
from pedalflow.forecasting.spec import CUTOFF, HORIZON, ModelSpec
from pedalflow.forecasting.study import (
    BacktestConfig,
    StudyResult,
    run_backtest,
    run_study,
)
from pedalflow.functions.accuracy import smape
from pedalflow.functions.dates import format_date
from pedalflow.operators.holidays import extend_calendar
from pedalflow.operators.rollup import FILE_KEYS, sum_hires
from pedalflow.operators.series import (
    attach_actuals,
    attach_regressors,
    split_at_cutoff,
    label_train_holdout,
)
from pedalflow.operators.trips import split_by_source_file
from pedalflow.plans.datasets import Datasets
from pedalflow.runtime import checkpoint_reliably
from pedalflow.schemas import REGRESSORS, ROUTE_KEYS, STATION_KEYS
from pedalflow.sources.tables import Table

ROLLING_CUTOFFS = (
    date(2021, 4, 1),
    date(2021, 7, 1),
    date(2021, 10, 1),
    date(2022, 1, 1),
)
ROLLING_DAYS = 90
VALIDATION_START = date(2021, 10, 1)


def city_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the city forecast input: daily hires with zero-filled weather and a holiday flag."""
    return Table.scratch(spark, "city-series").store(Datasets(spark, data_dir).series())


def station_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the station forecast input: one daily series per station, zero-filled on days without hires."""
    return _materialize_station_series(Datasets(spark, data_dir))


def holiday_calendar_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate rule-based public holidays for the ten years after the supplied calendar."""
    return extend_calendar(Datasets(spark, data_dir).bank_holidays)


def train_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's training rows and first 250 holdout rows, with the date as a string."""
    labeled = label_train_holdout(
        Datasets(spark, data_dir).series(STATION_KEYS), STATION_KEYS, CUTOFF, HORIZON
    )
    return labeled.select(
        *STATION_KEYS,
        format_date("ds").alias("ds"),
        "split",
        "row_no",
        "y",
        *REGRESSORS,
    )


def prediction_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's prediction frame: historical and horizon dates with their regressors."""
    data = Datasets(spark, data_dir)
    frame = frames.build_prediction_frame(
        data.series(STATION_KEYS), data.regressors, STATION_KEYS, CUTOFF, HORIZON
    )
    return frame.select(*STATION_KEYS, "ds", "is_future", *REGRESSORS)


def prediction_frame_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, gaps and missing values of each station's prediction frame."""
    data = Datasets(spark, data_dir)
    return frames.check_prediction_frame(
        _materialize_station_series(data),
        data.weather_days,
        STATION_KEYS,
        CUTOFF,
        HORIZON,
    )


def city_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the city-wide study and return the forecast and actual for each horizon day, with the overall SMAPE."""
    forecast = _run_city_study(Datasets(spark, data_dir)).forecast.filter("is_future")
    return forecast.select(
        "ds", "y", *INTERVAL_COLUMNS, forecast.agg(smape()).scalar().alias("smape")
    )


def city_forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city-wide fitted values and forecasts with actuals, intervals and components for plotting."""
    return _run_city_study(Datasets(spark, data_dir)).forecast.drop("y_mean")


def city_model_train_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the city model, then store predictions for the training period and horizon using only the saved model."""
    data = Datasets(spark, data_dir)
    output = Table.scratch(spark, "city-model")
    train_city_model(
        output.child("series").store(data.series()), CUTOFF, output.child("model")
    )
    forecast = predict_city(
        output.child("model"), data.weather_days, data.bank_holidays, HORIZON
    )
    return output.child("forecast").store(forecast)


def station_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's holdout accuracy with a training-mean baseline."""
    data = Datasets(spark, data_dir)
    output = Table.scratch(spark, "station-backtest")
    series_table = output.child("series")
    series_table.replace(data.series(STATION_KEYS))
    return run_backtest(
        series_table,
        data.regressors,
        output,
        BacktestConfig(STATION_KEYS, CUTOFF, HORIZON),
    ).scores


def station_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store station models, and return their training statistics, regressor coefficients and RMSE."""
    training_columns = ("train_days", "first_ds", "last_ds", "y_mean", "y_std")
    coef_columns = (f"{name}_coef" for name in REGRESSORS)
    models = _fit_and_store_models(Datasets(spark, data_dir).series(STATION_KEYS))
    return models.select(*STATION_KEYS, *training_columns, *coef_columns, "train_rmse")


def station_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station from its saved model and store the result with 80% intervals and actuals."""
    forecast = _build_station_forecast(Datasets(spark, data_dir))
    return Table.scratch(spark, "station-forecast").store(
        forecast.select(*STATION_KEYS, "ds", "y", *INTERVAL_COLUMNS)
    )


def forecast_trend_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station forecasts with uncertainty components and 80% intervals that widen with the horizon."""
    forecast = _build_station_forecast(Datasets(spark, data_dir))
    return forecast.select(
        *STATION_KEYS,
        "ds",
        "days_ahead",
        "y",
        *INTERVAL_COLUMNS,
        *additive.UNCERTAINTY_COLUMNS,
    )


def forecast_accuracy_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station forecast error, bias and coverage by weeks ahead to assess the usable horizon."""
    forecast = _build_station_forecast(Datasets(spark, data_dir))
    return backtests.score_by_week_ahead(forecast)


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each station's fit and forecast into trend, weekly, yearly, weather and holiday components."""
    data = Datasets(spark, data_dir)
    series = _materialize_station_series(data)
    frame = frames.build_prediction_frame(
        series, data.regressors, STATION_KEYS, CUTOFF, HORIZON
    )
    forecast = additive.predict(_fit_and_store_models(series), frame, STATION_KEYS)
    return forecast.select(
        *STATION_KEYS, "ds", *REGRESSORS, *ModelSpec().components, "yhat"
    )


def future_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full history and store each active station's forecast beyond the last trip date.

    The weather table extends past the last trip and serves as the weather outlook.
    """
    data = Datasets(spark, data_dir)
    series = _materialize_station_series(data)
    (latest_date,) = series.agg(F.max("ds")).first()
    outlook = attach_regressors(data.weather_days.select("ds"), data.regressors)
    forecast = planning.forecast_ahead(
        _fit_and_store_models(series, before=date.max), outlook, latest_date, HORIZON
    )
    return Table.scratch(spark, "future-forecast").store(
        forecast.select(*STATION_KEYS, *planning.PLAN_COLUMNS)
    )


def normal_weather_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 250 days per active station, falling back to climatology beyond the weather outlook."""
    data = Datasets(spark, data_dir)
    models = _fit_and_store_models(data.series(STATION_KEYS), before=date.max)
    return planning.forecast_next(
        models, data.weather_days, data.bank_holidays, STATION_KEYS, HORIZON
    )


def normal_weather_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's accuracy under 'observed' and 'normal' weather to measure look-ahead bias."""
    data = Datasets(spark, data_dir)
    training, holdout = split_at_cutoff(_materialize_station_series(data), CUTOFF)
    climatology = planning.build_climatology_outlook(
        data.weather_days, data.bank_holidays, CUTOFF - timedelta(1), HORIZON
    )
    eval_df, _ = split_at_cutoff(holdout, CUTOFF + timedelta(HORIZON))
    return backtests.compare_outlook_accuracy(
        _fit_and_store_models(training), eval_df, climatology, STATION_KEYS
    )


def reconciled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station for 250 days from the cutoff, scaled to sum to the city forecast."""
    data = Datasets(spark, data_dir)
    totals = checkpoint_reliably(data.totals(STATION_KEYS).drop("total_duration"))
    station_series = data.series_of(totals, STATION_KEYS)
    city_series = data.series_of(sum_hires(totals))

    def forecast_from_cutoff(series: DataFrame, keys: Sequence[str]) -> DataFrame:
        origin_date = F.lit(CUTOFF - timedelta(1))
        forecast = additive.forecast(
            _fit_and_store_models(series, keys),
            data.regressors,
            HORIZON,
            after=origin_date,
        )
        return forecast.select(*keys, "ds", "yhat")

    reconciled = planning.reconcile_forecasts(
        forecast_from_cutoff(station_series, STATION_KEYS),
        forecast_from_cutoff(city_series, keys=()),
    )
    with_actuals = attach_actuals(
        reconciled, split_at_cutoff(station_series, CUTOFF)[1], STATION_KEYS
    )
    return with_actuals.select(
        *STATION_KEYS, "ds", "y", "base_yhat", "city_yhat", "yhat"
    )


def pooled_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a pooled model, then predict the holdout for all stations, including newly opened ones."""
    training, holdout = split_at_cutoff(
        _materialize_station_series(Datasets(spark, data_dir)), CUTOFF
    )
    model = Table.scratch(spark, "pooled-model")
    pooled.train_pooled(training, STATION_KEYS, model)
    eval_df, _ = split_at_cutoff(holdout, CUTOFF + timedelta(HORIZON))
    return pooled.predict_pooled(model, eval_df, STATION_KEYS).select(
        *STATION_KEYS, "ds", "y", "cold_start", "yhat"
    )


def model_refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the station models with the latest extract and report which ones were refitted."""
    data = Datasets(spark, data_dir)
    model_table = Table.scratch(spark, "refreshed-models")
    file_totals = checkpoint_reliably(
        data.totals([*STATION_KEYS, *FILE_KEYS]).drop("total_duration")
    )
    history, _ = split_by_source_file(file_totals, data.newest_extract)
    refresh_models(
        data.series_of(sum_hires(history, STATION_KEYS), STATION_KEYS),
        STATION_KEYS,
        model_table,
    )
    models = refresh_models(
        data.series_of(sum_hires(file_totals, STATION_KEYS), STATION_KEYS),
        STATION_KEYS,
        model_table,
    )
    return models.select(
        *STATION_KEYS, "action", "train_days", "last_ds", "y_std", "train_rmse"
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each station at four quarterly cutoffs to check whether accuracy is stable across seasons."""
    series = _materialize_station_series(Datasets(spark, data_dir))
    forecast = backtests.rolling_origin_forecast(
        series, STATION_KEYS, ROLLING_CUTOFFS, ROLLING_DAYS
    )
    stored_forecast = Table.scratch(spark, "rolling-forecast").store(forecast)
    return backtests.score(stored_forecast, [*STATION_KEYS, "cutoff", "train_days"])


def regressor_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much rain, temperature and holidays each contribute to per-station accuracy."""
    return backtests.ablate_regressors(
        _materialize_station_series(Datasets(spark, data_dir)),
        STATION_KEYS,
        CUTOFF,
        HORIZON,
    )


def forecast_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-station validation error by changepoint count and yearly harmonics, and store the best settings."""
    series = _materialize_station_series(Datasets(spark, data_dir))
    output = Table.scratch(spark, "tuning")
    errors = output.child("errors").store(
        backtests.tune_hyperparameters(series, STATION_KEYS, VALIDATION_START, CUTOFF)
    )
    best_params = errors.filter("chosen").select(
        *STATION_KEYS, "changepoints", "yearly_harmonics"
    )
    output.child("settings").replace(best_params)
    return errors


def weekday_baseline_smape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a day-of-week mean baseline for each station."""
    return baselines.score_weekday_mean(
        Datasets(spark, data_dir).series(STATION_KEYS), STATION_KEYS, CUTOFF, HORIZON
    )


def linear_trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend baseline per station and report its slope and holdout accuracy."""
    return baselines.score_linear_trend(
        Datasets(spark, data_dir).series(STATION_KEYS), STATION_KEYS, CUTOFF, HORIZON
    )


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each station's trend changepoints before the cutoff."""
    training, _ = split_at_cutoff(
        Datasets(spark, data_dir).series(STATION_KEYS), CUTOFF
    )
    return effects.fit_sparse_trends(training, STATION_KEYS)


def weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's change in hires per millimetre of rain, per degree and on holidays."""
    return effects.fit_linear_effects(
        Datasets(spark, data_dir).series(STATION_KEYS), STATION_KEYS
    )


def poisson_demand_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's multiplicative weather, holiday and weekend effects over the full history."""
    return effects.fit_poisson_effects(
        Datasets(spark, data_dir).series(STATION_KEYS), STATION_KEYS
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a duration model on trips before the cutoff, then predict durations from the cutoff on."""
    data = Datasets(spark, data_dir)
    model = Table.scratch(spark, "duration-model")
    trips = data.dated_trips.select("rental_id", "start_date", *ROUTE_KEYS, "duration")
    is_training = F.to_date("start_date") < CUTOFF
    duration.train_duration_model(
        trips.filter(is_training), data.stations, data.weather_days, model
    )
    return duration.predict_duration(
        model, trips.filter(~is_training), data.stations, data.weather_days
    )


def _materialize_station_series(data: Datasets) -> DataFrame:
    """Write the station series to a table so that jobs that reuse it scan the trips only once."""
    return Table.scratch(data.spark, "station-series").store(data.series(STATION_KEYS))


def _run_city_study(data: Datasets) -> StudyResult:
    output = Table.scratch(data.spark, "city-study")
    series_table = output.child("series")
    config = BacktestConfig(cutoff=CUTOFF, horizon=HORIZON)
    series_table.replace(data.series())
    return run_study(
        series_table, data.weather_days, data.bank_holidays, output, config
    )


def _fit_and_store_models(
    series: DataFrame, keys: Sequence[str] = STATION_KEYS, before: date = CUTOFF
) -> DataFrame:
    training, _ = split_at_cutoff(series, before)
    return Table.scratch(series.sparkSession, "models").store(
        additive.fit(training, keys)
    )


def _build_station_forecast(data: Datasets) -> DataFrame:
    training, holdout = split_at_cutoff(_materialize_station_series(data), CUTOFF)
    predictions = additive.forecast(
        _fit_and_store_models(training), data.regressors, HORIZON
    )
    forecast = additive.add_prediction_interval(predictions)
    return attach_actuals(forecast, holdout, STATION_KEYS)
