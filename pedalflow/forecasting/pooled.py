"""Pooled demand model for all stations: ``yhat = station level * day factor``.

The day factor is log-linear in trend, weekday, seasonality, weather and holidays and is fitted jointly across
stations. The only per-station parameter is the level, which is shrunk towards the median level. This stabilises
estimates for low-volume stations and gives new stations a forecast from their first day.
"""

import math
from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.forecasting.grouped import ColumnArrays, fit_each_series
from pedalflow.forecasting.linear import (
    COEFFICIENTS_SCHEMA,
    INTERCEPT,
    linear_predictor,
)
from pedalflow.forecasting.solvers import poisson
from pedalflow.forecasting.spec import YEAR_DAYS
from pedalflow.operators.groups import with_global_aggregate
from pedalflow.operators.series import repartition_by_series
from pedalflow.runtime import broadcast_if_small
from pedalflow.schemas import REGRESSORS
from pedalflow.sources.tables import Table

# Reference date for the growth term, chosen to keep the intercept small.
GROWTH_ORIGIN = date(2020, 1, 1)
# Centre and scale of the temperature feature. It saturates via tanh to bound the effect of faulty readings.
REFERENCE_TEMPERATURE = 10
TEMPERATURE_RANGE_DEGREES = 20
# Station levels: half-life of the recency weights, and prior strength in pseudo-days at the median level.
HALF_LIFE_DAYS = 365
PRIOR_DAYS = 2


def train_pooled(series: DataFrame, keys: Sequence[str], model: Table) -> None:
    """Fit the pooled model and write the shared ``coefficients`` and station ``levels`` under ``model``.

    Given the levels, the Poisson likelihood depends only on the daily totals of hires and levels. The shared
    coefficients are therefore fitted on one row per day, regardless of the number of stations.
    """
    series = repartition_by_series(series, keys)
    station_window = Window.partitionBy(*keys)
    features = _build_day_features()
    daily_totals = (
        series.withColumn("usual_y", F.avg("y").over(station_window))
        .groupBy("ds", *REGRESSORS)
        .agg(F.sum("y").alias("y"), F.sum("usual_y").alias("exposure"))
        .withColumns(features)
    )
    fit_fn = partial(_fit_day_factor, features=list(features))
    coefficients = fit_each_series(
        daily_totals, [], ["y", "exposure", *features], fit_fn, COEFFICIENTS_SCHEMA
    )
    model.child("coefficients").replace(coefficients)
    model.child("levels").replace(
        _estimate_station_levels(series, keys, _day_factor(model))
    )


def predict_pooled(model: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``yhat`` from a stored model, and a ``cold_start`` flag for stations not seen in training."""
    levels = model.child("levels").read()
    level = F.coalesce("level", levels.agg(F.max("typical_level")).scalar(), F.lit(0.0))
    return df.join(
        broadcast_if_small(levels.select(*keys, "level")), list(keys), "left"
    ).select(
        *df.columns,
        F.isnull("level").alias("cold_start"),
        (level * _day_factor(model)).alias("yhat"),
    )


def _build_day_features() -> dict[str, Column]:
    years = F.datediff("ds", F.lit(GROWTH_ORIGIN)) / YEAR_DAYS
    weekday = F.weekday("ds")
    return {
        "years": years,
        **{f"weekday_{day}": (weekday == day).cast("double") for day in range(1, 7)},
        **{
            f"sine_{harmonic}": F.sin(2 * math.pi * harmonic * years)
            for harmonic in (1, 2)
        },
        **{
            f"cosine_{harmonic}": F.cos(2 * math.pi * harmonic * years)
            for harmonic in (1, 2)
        },
        "rain": F.log1p(F.greatest("prcp", F.lit(0))),
        "warmth": F.tanh(
            (F.col("tavg") - REFERENCE_TEMPERATURE) / TEMPERATURE_RANGE_DEGREES
        ),
        "is_holiday": F.col("holiday"),
    }


def _fit_day_factor(days: ColumnArrays, features: list[str]) -> Iterator[dict]:
    if days["y"].max() > 0:
        beta = poisson(
            np.column_stack([days[name] for name in features]),
            days["y"],
            days["exposure"],
        )
        yield from (
            {"feature": name, "coef": coef}
            for name, coef in zip([INTERCEPT, *features], beta)
        )


def _day_factor(model: Table) -> Column:
    return F.exp(linear_predictor(model.child("coefficients"), _build_day_features()))


def _estimate_station_levels(
    series: DataFrame, keys: Sequence[str], day_factor: Column
) -> DataFrame:
    age_days = F.datediff(F.max("ds").over(Window.partitionBy(*keys)), "ds")
    weight = F.col("weight")
    weighted_sums = (
        series.withColumn("weight", F.pow(0.5, age_days / HALF_LIFE_DAYS))
        .groupBy(*keys)
        .agg(
            F.sum(weight * F.col("y")).alias("hires"),
            F.sum(weight * day_factor).alias("days"),
        )
    )
    median_level = F.percentile_approx(F.try_divide("hires", "days"), 0.5)
    level = (F.col("hires") + PRIOR_DAYS * F.col("typical_level")) / (
        F.col("days") + PRIOR_DAYS
    )
    return with_global_aggregate(weighted_sums, "typical_level", median_level).select(
        *keys, level.alias("level"), "typical_level"
    )
