"""The additive demand model: ``y = trend + weekly + yearly + regressor effects + noise``.

The model family is that of Taylor and Letham, "Forecasting at Scale" (2018): a continuous piecewise-linear
trend whose slope changes have a sparse prior, Fourier seasonality and linear regressors. Series are fitted in
parallel into a model table with one self-contained row each. Prediction pairs those rows with dates and
evaluates built-in expressions, so it needs neither Python nor the training rows.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.forecasting.estimation import fit_specs
from pedalflow.forecasting.grouped import fit_each_series
from pedalflow.forecasting.spec import COVERAGE, YEAR_DAYS, ModelSpec
from pedalflow.functions import ColumnOrName
from pedalflow.operators.series import attach_regressors
from pedalflow.runtime import broadcast_if_small

INTERVAL_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")
UNCERTAINTY_COLUMNS = ("noise_std", "trend_std", "misfit_std")

# A model row also has <regressor>_coef and <regressor>_centre. Days are counted from first_ds, and
# slope_drift is the variance that the slope gained per day during training.
MODEL_SCHEMA = """
    variant string, train_days bigint, first_ds date, last_ds date, y_mean double, y_std double,
    train_rmse double, noise_std double, level double, slope double, slope_std double, slope_drift double,
    misfit_share double, bends array<struct<day: double, change: double>>,
    weekday_effects array<double>,
    yearly_waves array<struct<cycles: int, amplitude: double, phase: double>>"""


def fit(
    series: DataFrame, keys: Sequence[str], spec: ModelSpec = ModelSpec()
) -> DataFrame:
    """The model table: one row per series with at least two training days."""
    return fit_variants(series, keys, {"only": spec}).drop("variant")


def fit_variants(
    series: DataFrame, keys: Sequence[str], specs: Mapping[str, ModelSpec]
) -> DataFrame:
    """One model per series and named ``variant``. Each series is shuffled and sent to Python only once.

    Rows without a ``y`` are skipped and a missing regressor counts as 0.
    """
    regressors = list(
        dict.fromkeys(name for spec in specs.values() for name in spec.regressors)
    )
    effects = "".join(
        f", `{name}_coef` double, `{name}_centre` double" for name in regressors
    )
    fit_all = partial(fit_specs, specs=dict(specs), regressors=regressors)
    return fit_each_series(
        series, keys, ["y", *regressors], fit_all, MODEL_SCHEMA + effects
    )


def predict(models: DataFrame, frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Predict each row of ``frame`` (``keys``, ``ds`` and the regressors) with every model of its series.

    Adds the model's columns, the components ``trend``, ``weekly``, ``yearly`` and ``<regressor>_effect``, and
    their sum ``yhat``. Without keys there can be only one model.
    """
    if keys:
        return _add_components(frame.join(broadcast_if_small(models), list(keys)))
    paired = frame.withColumn("model", models.select(F.struct("*")).scalar())
    return _add_components(
        paired.filter("model IS NOT NULL").select(*frame.columns, "model.*")
    )


def forecast(
    models: DataFrame,
    regressors: DataFrame,
    horizon: int,
    after: ColumnOrName = "last_ds",
) -> DataFrame:
    """Like ``predict``, for the ``horizon`` days that follow ``after``, numbered by ``days_ahead``.

    ``regressors`` has one row per ``ds``. Values and dates that it lacks count as 0.
    """
    days_ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon), F.lit(1)))
    days = models.withColumn("days_ahead", days_ahead).withColumn(
        "ds", F.date_add(after, "days_ahead")
    )
    return _add_components(attach_regressors(days, regressors))


def add_prediction_interval(
    predicted: DataFrame, coverage: float = COVERAGE, trend_uncertainty: bool = True
) -> DataFrame:
    """Add ``yhat_lower`` and ``yhat_upper``. They cover the daily noise, and after the training days also:

    - ``trend_std``, unless it is turned off: the final slope is only an estimate, and it goes on changing as
      much as it did in the past;
    - ``misfit_std``: what trial forecasts within the training days missed by beyond those two. It is a share
      of the trend's level, counted as at least one hire and never as less than on the last training day.
    """
    ahead = F.greatest(F.datediff("ds", "last_ds"), F.lit(0))
    level = F.greatest("trend", _trend_component("last_ds"), F.lit(1.0))
    doubts = {
        "misfit_std": F.when(ahead > 0, F.col("misfit_share") * level).otherwise(0.0)
    }
    if trend_uncertainty:
        variance = (
            F.pow(F.col("slope_std") * ahead, 2)
            + F.col("slope_drift") * F.pow(ahead, 3) / 3
        )
        doubts["trend_std"] = F.sqrt(variance)
    predicted = predicted.withColumns(doubts)
    deviation = reduce(F.hypot, doubts, F.col("noise_std"))
    yhat = F.col("yhat")
    margin = NormalDist().inv_cdf(0.5 + coverage / 2) * deviation
    return predicted.withColumns(
        {"yhat_lower": yhat - margin, "yhat_upper": yhat + margin}
    )


def _add_components(rows: DataFrame) -> DataFrame:
    """Add the components and their sum to rows that hold a model, a date and its regressors."""
    weekly = F.get("weekday_effects", F.weekday("ds"))
    components = {
        "trend": _trend_component("ds"),
        "weekly": weekly,
        "yearly": _yearly_component(),
    }
    for name in (
        column.removesuffix("_coef")
        for column in rows.columns
        if column.endswith("_coef")
    ):
        components[f"{name}_effect"] = F.col(f"{name}_coef") * (
            F.col(name) - F.col(f"{name}_centre")
        )
    return rows.withColumns(components).withColumn("yhat", sum(map(F.col, components)))


def _trend_component(day: str) -> Column:
    age = F.datediff(day, "first_ds")

    def add_bend(trend: Column, bend: Column) -> Column:
        return trend + bend["change"] * F.greatest(age - bend["day"], F.lit(0))

    return F.aggregate("bends", F.col("level") + F.col("slope") * age, add_bend)


def _yearly_component() -> Column:
    angle = F.unix_date("ds") * (2 * math.pi / YEAR_DAYS)

    def add_wave(total: Column, wave: Column) -> Column:
        return total + wave["amplitude"] * F.cos(wave["cycles"] * angle - wave["phase"])

    return F.aggregate("yearly_waves", F.lit(0.0), add_wave)
