"""Test the additive model on synthetic time series with known components."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from pedalflow.forecasting import additive, solvers
from pedalflow.forecasting.refresh import refresh_models
from pedalflow.forecasting.spec import CUTOFF, ModelSpec
from pedalflow.forecasting.study import BacktestConfig, run_backtest, run_study
from tests.comparison import row_multiset, to_sorted_pandas

KEYS = ["id"]
SPEC = ModelSpec(train_before=CUTOFF)


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    """Generate about four years of synthetic demand with a changepoint from growth to decline on day 500."""
    day = np.arange(1346)
    components = pd.DataFrame(
        {"id": "a", "ds": [date(2019, 1, 1) + timedelta(int(n)) for n in day]}
    ).assign(
        prcp=(3.0 * day) % 11,
        tavg=(7.0 * day) % 23,
        holiday=(day % 45 == 0).astype(int),
        trend=1000 + 0.3 * day - 0.4 * np.maximum(day - 500, 0),
        weekly=50 * np.sin(2 * np.pi * day / 7),
        yearly=120 * np.cos(2 * np.pi * day / 365.25),
    )
    signal = components.eval(
        "trend + weekly + yearly + 12 * tavg - 30 * prcp - 200 * holiday"
    )
    return components.assign(
        y=signal + np.random.default_rng(0).normal(0, 10, len(day))
    )


@pytest.fixture(scope="module")
def series(spark):
    return lambda *frames: spark.createDataFrame(
        pd.concat(frames)[["id", "ds", "y", *SPEC.regressors]]
    )


def test_fit_recovers_known_coefficients_and_components(series, planted):
    series_df = series(planted)
    models = additive.fit(series_df, KEYS, SPEC)
    predictions = additive.predict(models, series_df, KEYS)
    forecast = to_sorted_pandas(
        additive.add_prediction_interval(predictions, trend_uncertainty=False), "ds"
    )
    coefficients = forecast.loc[
        0, ["prcp_coef", "tavg_coef", "holiday_coef", "noise_std"]
    ]
    assert list(coefficients) == pytest.approx([-30, 12, -200, 10], rel=0.05)
    np.testing.assert_allclose(
        forecast[["weekly", "yearly"]], planted[["weekly", "yearly"]], atol=5
    )
    assert np.ptp(forecast.trend - planted.trend) < 15
    np.testing.assert_allclose(forecast[SPEC.components].sum(axis=1), forecast.yhat)
    is_covered = forecast.y.between(forecast.yhat_lower, forecast.yhat_upper)
    assert is_covered.tail(250).mean() == pytest.approx(0.8, abs=0.08)


def test_prediction_interval_coverage_for_growing_high_volume_series(series, planted):
    """Check coverage with multiplicative seasonality, noise and autocorrelated shocks, unlike the additive model."""
    rng = np.random.default_rng(1)
    day = np.arange(len(planted))

    def make_high_volume_series(series_id: str) -> pd.DataFrame:
        shocks = np.convolve(rng.normal(0, 0.01, len(day)), np.ones(30), "same")
        daily_effects = planted.eval(
            "weekly / 500 + yearly / 600 - 0.02 * prcp"
        ) + rng.normal(0, 0.06, len(day))
        return planted.assign(
            id=series_id,
            y=rng.poisson(3000 * np.exp(day / 1500 + daily_effects + shocks)) * 1.0,
        )

    series_df = series(*map(make_high_volume_series, "abcdefghijkl"))
    models = additive.fit(series_df, KEYS, SPEC)
    forecast = to_sorted_pandas(
        additive.add_prediction_interval(additive.predict(models, series_df, KEYS)),
        "ds",
    )
    holdout = forecast[forecast.ds >= CUTOFF]
    assert (
        0.7 <= holdout.y.between(holdout.yhat_lower, holdout.yhat_upper).mean() <= 0.9
    )
    assert (abs(holdout.y - holdout.yhat) <= 1.28 * holdout.noise_std).mean() < 0.6


def test_solvers_warn_when_not_converged(monkeypatch):
    monkeypatch.setattr(solvers, "LASSO_STEPS_PER_COLUMN", 0)
    monkeypatch.setattr(solvers, "NEWTON_STEPS", 1)
    with pytest.warns(UserWarning, match="sparse fit ran out"):
        solvers.solve_lasso(np.eye(2), np.ones(2), np.full(2, 0.5))
    with pytest.warns(UserWarning, match="count model ran out"):
        solvers.poisson(np.array([[0.0], [1.0]]), np.array([1.0, 9.0]))


def test_fit_is_independent_of_row_order_other_series_and_holdout(series, planted):
    perturbed = planted.assign(y=planted.y.where(planted.ds < CUTOFF, -1.0)).sample(
        frac=1, random_state=0
    )
    multi_series_df = series(perturbed, planted.assign(id="b", y=5.0)).repartition(5)
    expected = additive.fit(series(planted), KEYS, SPEC)
    assert (
        additive.fit(multi_series_df, KEYS, SPEC).where("id = 'a'").collect()
        == expected.collect()
    )


def test_backtest_handles_short_and_constant_series(spark, series, planted, folder):
    series_table = folder.child("series")
    series_table.replace(
        series(
            planted.head(1).assign(id="one day"),
            planted.head(2).assign(id="two days"),
            planted.tail(9).assign(id="opened later"),
            planted.assign(id="idle", y=0.0),
            planted.assign(id="dry", prcp=0.0),
        )
    )
    regressors = spark.createDataFrame(planted[["ds", *SPEC.regressors]])
    study = run_backtest(series_table, regressors, folder, BacktestConfig(KEYS))
    assert set(
        row_multiset(study.scores, "id", "status", "train_days", "scored_days")
    ) == {
        ("one day", "too_short", 1, 0),
        ("two days", "ok", 2, 0),
        ("opened later", "too_short", 0, 0),
        ("idle", "ok", 1096, 250),
        ("dry", "ok", 1096, 250),
    }
    assert study.scores.where("id = 'idle'").first().smape == 0
    assert study.models.where("id = 'dry'").first().prcp_coef == 0


def test_study_profiles_series_before_imputation(spark, series, planted, folder):
    with_nulls = planted.assign(tavg=planted.tavg.where(planted.tavg > 0))
    folder.child("series").replace(series(with_nulls).drop("id", "holiday"))
    weather = spark.createDataFrame(with_nulls[["ds", "prcp", "tavg"]])
    holidays = spark.createDataFrame(planted.query("holiday == 1")[["ds"]]).toDF(
        "holiday_date"
    )
    study = run_study(
        folder.child("series"), weather, holidays, folder, BacktestConfig(horizon=30)
    )
    missing_counts = dict(
        row_multiset(folder.child("profile").read(), "column_name", "missing").keys()
    )
    assert missing_counts == {"y": 0, "prcp": 0, "tavg": with_nulls.tavg.isna().sum()}
    assert row_multiset(study.forecast, "is_future") == {(False,): 1096, (True,): 30}
    assert study.scores.first().smape < 1


def test_refresh_refits_only_changed_series_and_matches_full_refit(
    series, planted, folder
):
    unchanged, revised, removed, added = (
        planted.head(60).assign(id=series_id) for series_id in "abcd"
    )
    refresh_models(series(unchanged, revised, removed, added.head(1)), KEYS, folder)
    latest_df = series(
        unchanged, revised.assign(y=revised.y + (revised.index == 3)), added
    )
    models = refresh_models(latest_df, KEYS, folder)
    assert set(row_multiset(models, "id", "action")) == {
        ("a", "kept"),
        ("b", "refitted"),
        ("d", "new"),
    }
    expected = additive.fit(latest_df, KEYS)
    assert (
        models.select(*expected.columns).sort("id").collect()
        == expected.sort("id").collect()
    )
    new_spec_models = refresh_models(latest_df, KEYS, folder, ModelSpec(changepoints=0))
    assert row_multiset(new_spec_models, "action") == {("refitted",): 3}


@pytest.mark.parametrize(
    "setting", [{"changepoints": -1}, {"weekly_harmonics": 4}, {"effect_prior": 0}]
)
def test_model_spec_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        replace(SPEC, **setting)
