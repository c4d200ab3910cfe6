"""Explanatory models per series: weather and holiday effects on demand, and trend changepoints."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.forecasting.grouped import ColumnArrays, fit_each_series
from pedalflow.forecasting.solvers import solve_lasso, poisson
from pedalflow.forecasting.spec import CHANGEPOINT_RANGE
from pedalflow.functions.dates import is_weekend
from pedalflow.operators.regression import fit_least_squares
from pedalflow.schemas import REGRESSORS

COUNT_FEATURES = (*REGRESSORS, "weekend")
COUNT_MODEL_SCHEMA = (
    "day_count bigint, intercept double, "
    "prcp_coef double, tavg_coef double, holiday_coef double, weekend_coef double"
)
TREND_SCHEMA = "train_days bigint, y_max bigint, intercept double, slope double, deltas array<double>, objective double"


def fit_linear_effects(
    series: DataFrame, keys: Sequence[str], min_days: int = 30
) -> DataFrame:
    """Estimate the change in hires per millimetre of rain, per degree and on holidays by least squares."""
    models = fit_least_squares(series, keys, "y", REGRESSORS).withColumnRenamed(
        "row_count", "day_count"
    )
    return models.filter(F.col("day_count") >= min_days)


def fit_poisson_effects(
    series: DataFrame, keys: Sequence[str], min_days: int = 30
) -> DataFrame:
    """Estimate weather, holiday and weekend effects using Poisson regression with a unit ridge penalty.

    Effects are on the log scale, so they are comparable across high- and low-volume series. Series with no
    hires have no finite solution and are omitted.
    """
    with_weekend = series.withColumn("weekend", is_weekend("ds"))
    fit_fn = partial(_fit_poisson_model, min_days=min_days)
    return fit_each_series(
        with_weekend, keys, ["y", *COUNT_FEATURES], fit_fn, COUNT_MODEL_SCHEMA
    )


def fit_sparse_trends(
    series: DataFrame,
    keys: Sequence[str],
    changepoints: int = 25,
    penalty: float = 0.2,
    min_days: int = 100,
) -> DataFrame:
    """Fit a piecewise-linear trend per series, with an L1 penalty to keep slope changes ``deltas`` sparse.

    Time is scaled to [0, 1] and demand is divided by ``y_max``. ``objective`` is half the sum of squared
    errors plus ``penalty`` times the L1 norm of ``deltas``.
    """
    fit_fn = partial(
        _fit_trend, changepoints=changepoints, penalty=penalty, min_days=min_days
    )
    return fit_each_series(series, keys, ["y"], fit_fn, TREND_SCHEMA)


def _fit_poisson_model(series: ColumnArrays, min_days: int) -> Iterator[dict]:
    y = series["y"]
    if len(y) < min_days or y.max() <= 0:
        return
    intercept, *slopes = poisson(
        np.column_stack([series[name] for name in COUNT_FEATURES]), y
    )
    effects = {f"{name}_coef": slope for name, slope in zip(COUNT_FEATURES, slopes)}
    yield {"day_count": len(y), "intercept": intercept, **effects}


def _fit_trend(
    series: ColumnArrays, changepoints: int, penalty: float, min_days: int
) -> Iterator[dict]:
    days, y = series["day"], series["y"]
    if len(y) < min_days or y.max() <= 0:
        return
    t = (days - days[0]) / (days[-1] - days[0])
    y_scaled = y / y.max()
    knots = np.linspace(0, CHANGEPOINT_RANGE, changepoints + 1)[1:]
    design = np.column_stack([np.ones(len(t)), t, np.maximum(t[:, None] - knots, 0)])
    penalties = np.r_[0, 0, np.full(changepoints, penalty)]
    beta = solve_lasso(design.T @ design, design.T @ y_scaled, penalties)
    yield {
        "train_days": len(y),
        "y_max": int(y.max()),
        "intercept": beta[0],
        "slope": beta[1],
        "deltas": beta[2:],
        "objective": np.sum((y_scaled - design @ beta) ** 2) / 2
        + penalties @ np.abs(beta),
    }
