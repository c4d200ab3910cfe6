"""Trip duration model for imputing missing durations and detecting outliers.

Log duration is modelled in two stages. A linear regression on distance, time and weather covers every trip,
including those on unseen routes. A per-route mean residual is then added, shrunk towards zero for routes with
few trips. The log scale keeps predictions near the median, so multi-day rides do not skew them.
"""

import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.forecasting.linear import (
    COEFFICIENTS_SCHEMA,
    INTERCEPT,
    linear_predictor,
)
from pedalflow.functions.dates import is_weekend
from pedalflow.operators.trips import with_distance
from pedalflow.runtime import broadcast_if_small
from pedalflow.schemas import ROUTE_KEYS
from pedalflow.sources.tables import Table

ROUTES_SCHEMA = "start_station_id string, end_station_id string, residual double"
# Trip features other than the route. Boolean flags keep the aggregated training table small.
CONDITION_COLUMNS = ("weekend", "midday", "wet", "warm")
# Larger distances indicate invalid station coordinates, such as (0, 0).
MAX_PLAUSIBLE_KM = 100
# Approximate undocking and docking overhead, expressed as riding distance.
DISTANCE_OFFSET_KM = 0.25
# Shrinkage strength: a route's mean residual has a weight of 0.5 at this trip count.
PRIOR_TRIPS = 5


def train_duration_model(
    trips: DataFrame, stations: DataFrame, daily_weather: DataFrame, model_table: Table
) -> None:
    """Fit on trips with a positive duration and save ``coefficients`` and ``routes`` under ``model_table``.

    Trips are scanned once and aggregated to a count and mean per route and conditions. Weighted regression on
    these aggregates is equivalent to regression on the individual trips.
    """
    means = (
        _with_conditions(trips, daily_weather)
        .withColumn("log_duration", F.ln("duration"))
        .groupBy(*ROUTE_KEYS, *CONDITION_COLUMNS)
        .agg(
            F.count("log_duration").alias("trips"), F.avg("log_duration").alias("label")
        )
        .filter("trips > 0")
    )
    training = Table.scratch(model_table.spark, "duration-cells").store(
        with_distance(means, stations)
    )
    coefficients = model_table.child("coefficients")
    coefficients.replace(_fit_regression(training))
    weighted_residuals = F.col("trips") * (
        F.col("label") - linear_predictor(coefficients, _build_features())
    )
    route_effect = F.sum(weighted_residuals) / (F.sum("trips") + PRIOR_TRIPS)
    model_table.child("routes").replace(
        training.groupBy(*ROUTE_KEYS).agg(route_effect.alias("residual"))
    )


def predict_duration(
    model_table: Table, trips: DataFrame, stations: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Use a saved model to add ``predicted_duration`` in seconds to trips with a valid start time."""
    log_duration = linear_predictor(
        model_table.child("coefficients"), _build_features()
    ) + F.zeroifnull("residual")
    return (
        with_distance(_with_conditions(trips, daily_weather), stations)
        .join(
            broadcast_if_small(model_table.child("routes").read(ROUTES_SCHEMA)),
            list(ROUTE_KEYS),
            "left",
        )
        .select(*trips.columns, F.exp(log_duration).alias("predicted_duration"))
    )


def _with_conditions(trips: DataFrame, daily_weather: DataFrame) -> DataFrame:
    weather = broadcast_if_small(daily_weather)
    return trips.join(
        weather, F.to_date("start_date") == F.col("ds"), "left"
    ).withColumns(
        {
            "weekend": is_weekend("start_date"),
            "midday": F.hour("start_date").between(10, 15),
            "wet": F.zeroifnull("prcp") >= 1,
            "warm": F.zeroifnull("tavg") >= 15,
        }
    )


def _build_features() -> dict[str, Column]:
    distance = F.col("distance_km")
    is_round_trip = F.col("start_station_id") == F.col("end_station_id")
    has_valid_distance = ~is_round_trip & (distance <= MAX_PLAUSIBLE_KM)
    return {
        "round_trip": is_round_trip.cast("double"),
        "measured": F.when(has_valid_distance, 1.0).otherwise(0.0),
        "log_distance": F.when(
            has_valid_distance, F.ln(distance + DISTANCE_OFFSET_KM)
        ).otherwise(0.0),
        **{name: F.col(name).cast("double") for name in CONDITION_COLUMNS},
    }


def _fit_regression(training: DataFrame) -> DataFrame:
    features = _build_features()
    coefficients = {INTERCEPT: 0.0}
    if not training.isEmpty():
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        regression = LinearRegression(weightCol="trips", regParam=1e-6, solver="normal")
        model = regression.fit(assembler.transform(training.withColumns(features)))
        coefficients = {
            INTERCEPT: model.intercept,
            **dict(zip(features, model.coefficients.toArray())),
        }
    table = pa.table(
        {"feature": list(coefficients), "coef": list(coefficients.values())}
    )
    return training.sparkSession.createDataFrame(table, COEFFICIENTS_SCHEMA)
