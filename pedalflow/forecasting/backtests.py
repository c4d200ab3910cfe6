"""Additive model backtests: rolling-origin evaluation, regressor ablation and hyperparameter tuning."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.forecasting import additive
from pedalflow.forecasting.spec import MIN_YEARLY_SPAN, ModelSpec
from pedalflow.functions.accuracy import rmse, smape
from pedalflow.operators.series import attach_regressors


def accuracy_metrics() -> list[Column]:
    """Return accuracy aggregates over predictions with actuals. The baseline predicts the training mean."""
    return [
        F.count("y").alias("scored_days"),
        smape().alias("smape"),
        rmse().alias("rmse"),
        rmse("y", "y_mean").alias("baseline_rmse"),
    ]


def score(forecast: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy metrics for each group of predictions."""
    return forecast.groupBy(*keys).agg(*accuracy_metrics())


def score_by_week_ahead(forecast: DataFrame) -> DataFrame:
    """Compute forecast error and interval coverage by lead time in weeks."""
    y = F.col("y")
    is_covered = y.between(F.col("yhat_lower"), F.col("yhat_upper"))
    return (
        forecast.filter(y.isNotNull())
        .groupBy(F.ceil(F.col("days_ahead") / 7).cast("int").alias("weeks_ahead"))
        .agg(
            *accuracy_metrics(),
            F.avg(F.col("yhat") - y).alias("bias"),
            F.avg(is_covered.cast("int")).alias("coverage"),
        )
    )


def rolling_origin_forecast(
    series: DataFrame,
    keys: Sequence[str],
    cutoffs: Sequence[date],
    horizon: int,
    spec: ModelSpec = ModelSpec(),
) -> DataFrame:
    """For each ``cutoff``, train on earlier rows and predict the ``horizon`` days starting at the cutoff."""
    specs = {
        cutoff.isoformat(): replace(spec, train_before=cutoff, trials=0)
        for cutoff in cutoffs
    }
    models = additive.fit_variants(series, keys, specs).withColumn(
        "cutoff", F.to_date("variant")
    )
    return (
        additive.predict(
            models,
            _filter_date_range(series, min(cutoffs), max(cutoffs) + timedelta(horizon)),
            keys,
        )
        .filter(F.datediff("ds", "cutoff").between(0, horizon - 1))
        .select(*keys, "cutoff", "ds", "y", "yhat", "train_days", "y_mean")
    )


def ablate_regressors(
    series: DataFrame,
    keys: Sequence[str],
    cutoff: date,
    horizon: int,
    spec: ModelSpec = ModelSpec(),
) -> DataFrame:
    """Compare holdout accuracy with 'all' regressors, with each one excluded in turn, and with 'none'."""
    regressor_sets = {"all": spec.regressors, "none": ()}
    for excluded in spec.regressors:
        regressor_sets[f"no_{excluded}"] = tuple(
            name for name in spec.regressors if name != excluded
        )
    spec = replace(spec, train_before=cutoff, trials=0)
    specs = {
        variant: replace(spec, regressors=names)
        for variant, names in regressor_sets.items()
    }
    holdout = _filter_date_range(series, cutoff, cutoff + timedelta(horizon))
    forecast = additive.predict(
        additive.fit_variants(series, keys, specs), holdout, keys
    )
    full_model_rmse = F.max(F.when(F.col("variant") == "all", F.col("rmse"))).over(
        Window.partitionBy(*keys)
    )
    return (
        score(
            forecast.filter(F.datediff("ds", "last_ds") <= horizon), [*keys, "variant"]
        )
        .withColumn("rmse_change", F.col("rmse") - full_model_rmse)
        .drop("baseline_rmse")
    )


def compare_outlook_accuracy(
    models: DataFrame, holdout: DataFrame, outlook: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare accuracy on the same dates by ``weather``: 'observed' (holdout) versus 'normal' (outlook)."""
    observed = holdout.withColumn("weather", F.lit("observed"))
    normal = attach_regressors(
        holdout.select(*keys, "ds", "y", F.lit("normal").alias("weather")), outlook
    )
    return score(
        additive.predict(models, observed.unionByName(normal), keys), [*keys, "weather"]
    )


def tune_hyperparameters(
    series: DataFrame,
    keys: Sequence[str],
    validation_start: date,
    validation_end: date,
    changepoints: Sequence[int] = (0, 5, 25),
    yearly_harmonics: Sequence[int] = (0, 3, 10),
) -> DataFrame:
    """Run a grid search and return validation errors, flagging each series' best combination as ``chosen``.

    Ties go to the simpler model, and series too short for yearly seasonality are excluded. Rows on or after
    ``validation_end`` are never used, so they remain a holdout set.
    """
    specs = {
        f"{n_changepoints}/{n_harmonics}": ModelSpec(
            changepoints=n_changepoints,
            yearly_harmonics=n_harmonics,
            train_before=validation_start,
            trials=0,
        )
        for n_changepoints, n_harmonics in product(changepoints, yearly_harmonics)
    }
    parsed = F.split("variant", "/").cast("array<int>")
    param_cols = {"changepoints": parsed[0], "yearly_harmonics": parsed[1]}
    models = additive.fit_variants(series, keys, specs).filter(
        F.col("train_days") >= MIN_YEARLY_SPAN
    )
    validation = _filter_date_range(series, validation_start, validation_end)
    rank_window = Window.partitionBy(*keys).orderBy("validation_rmse", *param_cols)
    return (
        score(
            additive.predict(models.withColumns(param_cols), validation, keys),
            [*keys, *param_cols],
        )
        .withColumnsRenamed(
            {"scored_days": "validation_days", "rmse": "validation_rmse"}
        )
        .withColumn("chosen", F.row_number().over(rank_window) == 1)
        .drop("smape")
    )


def _filter_date_range(series: DataFrame, start: date, end: date) -> DataFrame:
    return series.filter((F.col("ds") >= start) & (F.col("ds") < end))
