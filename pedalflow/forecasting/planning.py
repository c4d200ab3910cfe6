"""Forecast future demand for planning, and reconcile station forecasts with the city total."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.forecasting import additive
from pedalflow.operators.holidays import extend_calendar, flag_holidays
from pedalflow.operators.weather import MEASUREMENT_COLUMNS, compute_weather_normals
from pedalflow.runtime import broadcast_if_small, checkpoint_reliably
from pedalflow.schemas import REGRESSORS

# Output columns of each series' planning forecast.
PLAN_COLUMNS = ("ds", "days_ahead", *REGRESSORS, *additive.INTERVAL_COLUMNS)


def build_climatology_outlook(
    daily_weather: DataFrame, holidays: DataFrame, as_of: date | None, horizon: int
) -> DataFrame:
    """Build regressors for the ``horizon`` days after ``as_of``, using only data available on that date.

    Weather values are climate normals for the time of year. Holidays beyond the calendar are rule-based.
    """
    offsets = daily_weather.sparkSession.range(1, horizon + 1, numPartitions=1)
    dates = offsets.select(
        F.date_add(F.lit(as_of), F.col("id").cast("int")).alias("ds")
    )
    calendar = holidays.unionByName(extend_calendar(holidays), allowMissingColumns=True)
    return flag_holidays(
        compute_weather_normals(
            daily_weather.filter(F.col("ds") <= F.lit(as_of)), dates
        ),
        calendar,
    )


def forecast_ahead(
    models: DataFrame,
    outlook: DataFrame,
    as_of: date | None,
    horizon: int,
    inactivity_days: int = 28,
) -> DataFrame:
    """Forecast the dates in ``outlook`` up to ``horizon`` days after ``as_of``, the last date with data.

    ``outlook`` has one row per ``ds`` with the expected regressors. A series whose history ends
    ``inactivity_days`` or more before ``as_of`` is treated as inactive and excluded.
    """
    active_models = models.filter(F.datediff(F.lit(as_of), "last_ds") < inactivity_days)
    predictions = additive.forecast(active_models, outlook, horizon, after=F.lit(as_of))
    forecast = additive.add_prediction_interval(predictions)
    return forecast.join(broadcast_if_small(outlook.select("ds")), "ds", "left_semi")


def forecast_next(
    models: DataFrame,
    daily_weather: DataFrame,
    holidays: DataFrame,
    keys: Sequence[str],
    horizon: int,
) -> DataFrame:
    """Forecast all ``horizon`` days after the models' latest training date.

    Uses readings from ``daily_weather`` where available and falls back to climate normals.
    """
    (as_of,) = models.agg(F.max("last_ds")).first()
    expected_weather = daily_weather.select(
        "ds", F.struct(*MEASUREMENT_COLUMNS).alias("expected")
    )
    outlook = (
        build_climatology_outlook(daily_weather, holidays, as_of, horizon)
        .join(broadcast_if_small(expected_weather), "ds", "left")
        .withColumns(
            {name: F.coalesce(f"expected.{name}", name) for name in MEASUREMENT_COLUMNS}
        )
        .drop("expected")
    )
    return forecast_ahead(models, checkpoint_reliably(outlook), as_of, horizon).select(
        *keys, *PLAN_COLUMNS
    )


def reconcile_forecasts(
    station_forecasts: DataFrame, city_forecast: DataFrame
) -> DataFrame:
    """Scale station forecasts so that each day's ``yhat`` values are non-negative and sum to the city's.

    The original predictions are kept as ``base_yhat`` and ``city_yhat``. If no station has a positive
    forecast, the city total is split equally. Each daily window partition holds one row per station.
    """
    day_window = Window.partitionBy("ds")
    weight = F.greatest("base_yhat", F.lit(0))
    share = F.coalesce(
        F.try_divide(weight, F.sum(weight).over(day_window)),
        1 / F.count("*").over(day_window),
    )
    return (
        station_forecasts.withColumnRenamed("yhat", "base_yhat")
        .join(city_forecast.selectExpr("ds", "yhat AS city_yhat"), "ds")
        .withColumn("yhat", F.greatest("city_yhat", F.lit(0)) * share)
    )
