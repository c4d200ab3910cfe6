"""Train and save the city-wide model so that later runs can predict without the training data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.forecasting import additive
from pedalflow.forecasting.spec import ModelSpec
from pedalflow.operators.series import (
    attach_regressors,
    extend_dates,
    build_regressor_table,
    split_at_cutoff,
)
from pedalflow.schemas import REGRESSORS
from pedalflow.sources.tables import AnyTable


def train_city_model(
    series: DataFrame,
    cutoff: date,
    model_table: AnyTable,
    spec: ModelSpec = ModelSpec(),
) -> None:
    """Fit on data before ``cutoff`` and save the model with its training dates.

    No model is produced if there are fewer than two training days.
    """
    training, _ = split_at_cutoff(series.filter("y IS NOT NULL"), cutoff)
    dates = training.agg(F.array_sort(F.collect_list("ds"))).scalar()
    model_table.replace(
        additive.fit(training, (), spec).withColumn("train_dates", dates)
    )


def predict_city(
    model_table: AnyTable, daily_weather: DataFrame, holidays: DataFrame, horizon: int
) -> DataFrame:
    """Predict the training dates and the next ``horizon`` days. Missing weather readings default to 0."""
    model = model_table.read()
    dates = extend_dates(
        model.select(F.explode("train_dates").alias("ds")), (), horizon
    )
    features = attach_regressors(dates, build_regressor_table(daily_weather, holidays))
    forecast = additive.add_prediction_interval(
        additive.predict(model.drop("train_dates"), features, ())
    )
    return forecast.select("ds", "is_future", *REGRESSORS, *additive.INTERVAL_COLUMNS)
