"""Test per-station explanatory models against direct solutions or optimality conditions."""

import numpy as np
import pandas as pd
import pytest

from pedalflow.forecasting.solvers import solve_lasso, poisson
from pedalflow.forecasting.spec import CUTOFF
from pedalflow.schemas import REGRESSORS
from tests.comparison import select

STATION = "start_station_id"


@pytest.fixture(scope="module")
def stations(long_archive) -> dict[str, pd.DataFrame]:
    series = select(
        long_archive,
        "SELECT *, (isodow(ds) > 5)::INTEGER AS weekend FROM station_series",
    )
    return dict(iter(series.sort_values("ds").groupby(STATION)))


def eligible_stations(stations: dict[str, pd.DataFrame], least_days: int) -> set[str]:
    return {
        station
        for station, series in stations.items()
        if len(series) >= least_days and series.y.any()
    }


def with_intercept(*columns) -> np.ndarray:
    return np.column_stack([np.ones(len(columns[0])), *columns])


def assert_lasso_optimum(design, target, beta, penalty):
    negative_gradient = design.T @ (target - design @ beta)
    assert (np.abs(negative_gradient) <= penalty + 1e-6).all()
    np.testing.assert_allclose(
        negative_gradient[beta != 0], (penalty * np.sign(beta))[beta != 0], atol=1e-6
    )


def assert_poisson_optimum(features, counts, beta):
    design = with_intercept(features)
    gradient = design.T @ (np.exp(design @ beta) - counts) + np.r_[0, beta[1:]]
    np.testing.assert_allclose(
        gradient, 0, atol=1e-9 * counts.sum() * np.abs(design).max()
    )


def test_weather_regression_matches_least_squares(result, stations):
    fits = result("weather_regression").set_index(STATION)
    assert set(fits.index) == {
        station for station, series in stations.items() if len(series) >= 30
    }
    for station, fit in fits.iterrows():
        series = stations[station]
        design = with_intercept(
            *(series[name] * (series[name].nunique() > 1) for name in REGRESSORS)
        )
        beta = np.linalg.lstsq(design, series.y)[0]
        r_squared = 1 - np.var(series.y - design @ beta) / np.var(series.y)
        np.testing.assert_allclose(fit, [len(series), *beta, r_squared], atol=1e-9)


def test_poisson_models_minimise_penalised_loss(result, stations):
    fits = result("poisson_demand_fit").set_index(STATION).drop(columns="day_count")
    assert set(fits.index) == eligible_stations(stations, least_days=30)
    for station, fit in fits.iterrows():
        series = stations[station]
        assert_poisson_optimum(
            series[[*REGRESSORS, "weekend"]], series.y, fit.to_numpy()
        )


def test_sparse_trends_minimise_lasso_objective(result, stations):
    fits = result("trend_changepoints").set_index(STATION)
    training_series = {
        station: series[series.ds < CUTOFF] for station, series in stations.items()
    }
    assert set(fits.index) == eligible_stations(training_series, least_days=100)
    for station, fit in fits.iterrows():
        series = training_series[station]
        elapsed_days = np.array([(day - series.ds.iloc[0]).days for day in series.ds])
        t_scaled, y_scaled = (
            elapsed_days / elapsed_days[-1],
            series.y.to_numpy() / series.y.max(),
        )
        design = with_intercept(
            t_scaled, *(np.maximum(t_scaled - 0.8 * j / 25, 0) for j in range(1, 26))
        )
        beta = np.r_[fit.intercept, fit.slope, fit.deltas]
        penalty = np.r_[0, 0, [0.2] * 25]
        assert_lasso_optimum(design, y_scaled, beta, penalty)
        residuals = y_scaled - design @ beta
        assert fit.objective == pytest.approx(
            residuals @ residuals / 2 + penalty @ np.abs(beta)
        )


@pytest.mark.parametrize("seed", range(10))
def test_lasso_handles_collinear_columns(seed):
    rng = np.random.default_rng(seed)
    time = np.r_[rng.uniform(0, 0.05, 3), rng.uniform(0.7, 1, 60)]
    design = with_intercept(
        time, *(np.maximum(time - knot, 0) for knot in np.linspace(0.1, 0.8, 15))
    )
    target = np.sin(9 * time) + rng.normal(0, 0.1, 63)
    penalty = np.r_[0, 0, [0.01] * 15]
    assert_lasso_optimum(
        design,
        target,
        solve_lasso(design.T @ design, design.T @ target, penalty),
        penalty,
    )


def test_poisson_solver_handles_extreme_outlier():
    features = np.arange(40.0)[:, None]
    counts = np.r_[np.zeros(39), 1e7]
    assert_poisson_optimum(features, counts, poisson(features, counts))
