"""Test forecasts on realistic data for holdout accuracy and consistency with each other."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from pedalflow.forecasting.spec import CUTOFF, HORIZON, ModelSpec
from tests.comparison import select

STATION = "start_station_id"
STATION_DAY = [STATION, "ds"]


@pytest.fixture(scope="module")
def series(long_archive) -> pd.DataFrame:
    return select(long_archive, "FROM station_series")


@pytest.fixture(scope="module")
def models(result) -> pd.DataFrame:
    return result("station_model_fit").set_index(STATION).sort_index()


@pytest.fixture(scope="module")
def established(models) -> pd.Index:
    """Return stations with at least two years of history and a mean of at least two hires per day."""
    stations = models.query("train_days >= 730 and y_mean >= 2").index
    assert len(stations)
    return stations


def rmse(actual, predicted) -> float:
    return np.sqrt(np.mean((actual - predicted) ** 2))


def smape(actual, predicted) -> float:
    return np.mean(200 * abs(actual - predicted) / (abs(actual) + abs(predicted)))


def sum_squared_error(scores: pd.DataFrame, column: str) -> float:
    return (scores[column] ** 2 * scores.scored_days).sum()


def interval_coverage(forecast: pd.DataFrame) -> float:
    assert forecast.yhat.between(forecast.yhat_lower, forecast.yhat_upper).all()
    scored = forecast.dropna(subset="y")
    return scored.y.between(scored.yhat_lower, scored.yhat_upper).mean()


def test_city_forecast_beats_training_mean(result, long_archive):
    actuals = select(long_archive, "FROM city_series").set_index("ds").y
    forecast = result("city_forecast_backtest")
    training = actuals[actuals.index < CUTOFF]
    scored = forecast.dropna(subset="y")
    assert sorted(forecast.ds) == [
        training.index.max() + timedelta(day + 1) for day in range(HORIZON)
    ]
    np.testing.assert_array_equal(forecast.y, actuals.reindex(forecast.ds))
    np.testing.assert_allclose(forecast.smape, smape(scored.y, scored.yhat))
    assert rmse(scored.y, scored.yhat) <= 0.85 * rmse(scored.y, training.mean())
    assert 0.7 <= interval_coverage(forecast) <= 0.9


def test_city_components_match_backtest_forecast(result):
    components = result("city_forecast_components").sort_values("ds")
    np.testing.assert_allclose(
        components[ModelSpec().components].sum(axis=1), components.yhat
    )
    backtest = result("city_forecast_backtest").sort_values("ds")
    np.testing.assert_allclose(components[components.is_future].yhat, backtest.yhat)


def test_stored_city_model_matches_components_over_history_and_horizon(result):
    predictions = result("city_model_train_predict").sort_values(
        "ds", ignore_index=True
    )
    components = result("city_forecast_components").sort_values("ds", ignore_index=True)
    pd.testing.assert_frame_equal(predictions, components[predictions.columns])
    assert predictions.is_future.sum() == HORIZON


def test_models_report_training_stats_and_learn_weather_effects(models, series):
    eligible_rows = (
        series[series.ds < CUTOFF]
        .groupby(STATION)
        .filter(lambda group: len(group) >= 2)
    )
    training = eligible_rows.groupby(STATION)
    expected_stats = training.agg(
        train_days=("y", "size"), first_ds=("ds", "min"), last_ds=("ds", "max")
    )
    pd.testing.assert_frame_equal(models[expected_stats.columns], expected_stats)
    np.testing.assert_allclose(
        models[["y_mean", "y_std"]].T, [training.y.mean(), training.y.std(ddof=0)]
    )
    assert (models.train_rmse <= models.y_std + 1e-9).all()
    long_history_models = models[models.train_days >= 730]
    assert long_history_models.prcp_coef.sum() < 0 < long_history_models.tavg_coef.sum()


def test_station_scores_match_daily_forecast(result, series, established):
    scores = result("station_forecast_backtest").set_index(STATION)
    assert sorted(scores.index) == sorted(series[STATION].unique())
    for station, group in (
        result("station_forecast_intervals").dropna(subset="y").groupby(STATION)
    ):
        assert scores.scored_days[station] == len(group)
        assert scores.rmse[station] == pytest.approx(rmse(group.y, group.yhat))
    assert scores.rmse.isna().equals(scores.scored_days == 0)
    established_scores = scores.loc[established]
    assert sum_squared_error(established_scores, "rmse") < sum_squared_error(
        established_scores, "baseline_rmse"
    )


@pytest.mark.parametrize(
    "name", ["station_forecast_intervals", "forecast_trend_uncertainty"]
)
def test_interval_coverage_is_near_80_percent(result, models, name):
    forecast = result(name).set_index(STATION)
    assert len(forecast) == HORIZON * len(models)
    assert (
        0.6
        <= interval_coverage(forecast.loc[models.index[models.train_days >= 730]])
        <= 0.95
    )


def test_trend_uncertainty_widens_intervals_with_horizon(result, established):
    forecast = result("forecast_trend_uncertainty").eval(
        "width = yhat_upper - yhat_lower"
    )
    width_deltas = (
        forecast.pivot(index="days_ahead", columns=STATION, values="width")
        .diff()
        .dropna()
    )
    assert (width_deltas >= 0).all(axis=None)
    assert (width_deltas[established] > 0).all(axis=None)


def test_weekly_accuracy_matches_daily_forecast(result):
    forecast = result("forecast_trend_uncertainty").dropna(subset="y")
    weekly_scores = result("forecast_accuracy_by_week").set_index("weeks_ahead")[
        ["rmse", "bias", "coverage"]
    ]
    for week, group in forecast.groupby((forecast.days_ahead + 6) // 7):
        expected = [
            rmse(group.y, group.yhat),
            (group.yhat - group.y).mean(),
            interval_coverage(group),
        ]
        assert list(weekly_scores.loc[week]) == pytest.approx(expected)


def test_components_sum_to_forecast_and_satisfy_invariants(result, models):
    components = result("forecast_components").sort_values(STATION_DAY)
    np.testing.assert_allclose(
        components[ModelSpec().components].sum(axis=1), components.yhat, atol=1e-9
    )
    assert not components.holiday_effect[components.holiday == 0].any()
    future = components.groupby(STATION).tail(HORIZON)
    forecast = result("station_forecast_intervals").sort_values(STATION_DAY)
    np.testing.assert_allclose(future.yhat, forecast.yhat)
    for station, group in future.groupby(STATION):
        model = models.loc[station]
        np.testing.assert_allclose(np.diff(group.trend, 2), 0, atol=1e-9)
        np.testing.assert_allclose(group.weekly.rolling(7).sum().dropna(), 0, atol=1e-9)
        assert np.ptp(group.prcp_effect - model.prcp_coef * group.prcp) < 1e-9
        assert (model.last_ds - model.first_ds).days >= 730 or not group.yearly.any()


def test_future_forecast_covers_active_stations_with_plausible_demand(
    result, series, long_archive
):
    forecast = result("future_demand_forecast")
    latest_date = series.ds.max()
    active = series.groupby(STATION).filter(
        lambda group: len(group) > 1 and (latest_date - group.ds.max()).days < 28
    )
    future_dates = select(
        long_archive,
        f"FROM weather_days WHERE ds - DATE '{latest_date}' BETWEEN 1 AND 250",
    ).ds
    assert (set(forecast[STATION]), set(forecast.ds)) == (
        set(active[STATION]),
        set(future_dates),
    )
    assert len(forecast) == active[STATION].nunique() * len(future_dates)
    assert (
        0.5
        <= forecast.yhat.mean()
        / active.y[active.ds > latest_date - timedelta(365)].mean()
        <= 1.5
    )


def test_normal_weather_forecast_extends_beyond_weather_and_holiday_data(
    result, long_archive
):
    forecast = result("normal_weather_forecast")
    with_readings = result("future_demand_forecast").query("prcp != 0 and tavg != 0")
    joined = with_readings.merge(forecast, "left", STATION_DAY)
    np.testing.assert_allclose(joined.yhat_x, joined.yhat_y)
    assert (forecast.groupby(STATION).size() == HORIZON).all()
    good_friday = forecast[forecast.ds == date(2023, 4, 7)].iloc[0]
    weather_window = select(
        long_archive, "FROM weather_days WHERE abs(dayofyear(ds) - 97) <= 7"
    )
    expected = [weather_window.prcp.mean(), weather_window.tavg.mean(), 1]
    assert list(good_friday[["prcp", "tavg", "holiday"]]) == pytest.approx(expected)


def test_normal_weather_is_less_accurate_than_observed_but_beats_baseline(
    result, established
):
    scores = result("normal_weather_backtest").set_index(["weather", STATION])
    observed, normal = (
        scores.loc[weather].reindex(established) for weather in ("observed", "normal")
    )
    backtest = (
        result("station_forecast_backtest").set_index(STATION).reindex(established)
    )
    np.testing.assert_allclose(observed.rmse, backtest.rmse)
    assert sum_squared_error(observed, "rmse") < sum_squared_error(normal, "rmse")
    assert sum_squared_error(normal, "rmse") < sum_squared_error(
        normal, "baseline_rmse"
    )


def test_reconciled_station_forecasts_sum_to_city_forecast(result):
    reconciled = result("reconciled_forecast")
    city_forecast = result("city_forecast_backtest").set_index("ds").yhat.sort_index()
    np.testing.assert_allclose(
        reconciled.groupby("ds").yhat.sum(), city_forecast.clip(lower=0)
    )
    assert (reconciled.yhat >= 0).all()
    joined = reconciled.merge(
        result("station_forecast_intervals"), on=STATION_DAY, suffixes=("", "_own")
    )
    np.testing.assert_allclose(
        joined[["base_yhat", "y"]], joined[["yhat_own", "y_own"]]
    )


def test_pooled_model_beats_station_means_and_handles_cold_start(result, series):
    pooled = result("pooled_demand_model")
    station_means = pooled[STATION].map(
        series[series.ds < CUTOFF].groupby(STATION).y.mean()
    )
    with_history = pooled[~pooled.cold_start]
    assert (
        len(pooled) == series.ds.between(CUTOFF, CUTOFF + timedelta(HORIZON - 1)).sum()
    )
    assert pooled.cold_start.equals(station_means.isna())
    assert (pooled.yhat > 0).all()
    assert (
        rmse(with_history.y, with_history.yhat) ** 2
        <= 0.95 * rmse(with_history.y, station_means.dropna()) ** 2
    )


def test_rolling_origin_backtest_beats_baseline(result, series, established):
    scores = result("rolling_origin_backtest").set_index(STATION)
    scores = scores[scores.index.isin(established)]
    assert scores.cutoff.nunique() == 4
    for row in scores.head(8).itertuples():
        offsets = pd.Series(
            [(day - row.cutoff).days for day in series.ds[series[STATION] == row.Index]]
        )
        assert (row.train_days, row.scored_days) == (
            (offsets < 0).sum(),
            offsets.between(0, 89).sum(),
        )
    assert sum_squared_error(scores, "rmse") < sum_squared_error(
        scores, "baseline_rmse"
    )


def test_regressors_improve_forecast(result, established):
    scores = result("regressor_ablation").set_index(["variant", STATION]).sort_index()
    backtest = result("station_forecast_backtest").dropna().sort_values(STATION)
    assert len(scores) == 5 * len(backtest)
    np.testing.assert_allclose(
        scores.loc["all", ["smape", "rmse"]], backtest[["smape", "rmse"]]
    )
    np.testing.assert_allclose(
        scores.rmse["all"] + scores.rmse_change["none"], scores.rmse["none"]
    )
    all_regressors, no_regressors = (
        scores.loc[variant].reindex(established) for variant in ("all", "none")
    )
    assert sum_squared_error(all_regressors, "rmse") < sum_squared_error(
        no_regressors, "rmse"
    )


def test_tuning_selects_lowest_validation_error(result, series, established):
    trials = result("forecast_tuning").sort_values(
        ["validation_rmse", "changepoints", "yearly_harmonics"]
    )
    assert (trials.groupby(STATION).size() == 9).all()
    assert trials.chosen.equals(~trials[STATION].duplicated())
    validation_days = (
        series[series.ds.between(date(2021, 10, 1), date(2021, 12, 31))]
        .groupby(STATION)
        .size()
    )
    assert trials.validation_days.equals(trials[STATION].map(validation_days))
    best_trials = trials[trials.chosen & trials[STATION].isin(established)].eval(
        "scored_days = validation_days"
    )
    assert sum_squared_error(best_trials, "validation_rmse") < sum_squared_error(
        best_trials, "baseline_rmse"
    )


def test_trip_duration_model_beats_median_baseline(result, long_archive):
    trips = select(long_archive, "SELECT ds, duration FROM dated_trips")
    predictions = result("trip_duration_model")
    assert len(predictions) == (trips.ds >= CUTOFF).sum()
    assert (predictions.predicted_duration > 0).all()
    median = trips.duration[(trips.ds < CUTOFF) & (trips.duration > 0)].median()
    scored = predictions[predictions.duration > 0]
    assert (
        abs(scored.duration - scored.predicted_duration).mean()
        <= 0.85 * abs(scored.duration - median).mean()
    )
