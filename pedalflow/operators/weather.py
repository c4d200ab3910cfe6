"""City-wide daily weather transformations for the daily table and the forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.parsing import readable_date, readable_number
from pedalflow.runtime import broadcast_if_small

MEASUREMENT_COLUMNS = ("prcp", "tavg")


def parse_weather(weather_df: DataFrame) -> DataFrame:
    """Parse ``date`` into ``start_date``, and ``prcp`` and ``tavg`` as floats. Other columns remain strings."""
    measurements = {
        name: readable_number(name, "float") for name in MEASUREMENT_COLUMNS
    }
    return weather_df.withColumns(
        {"start_date": readable_date("date"), **measurements}
    ).drop("date")


def attach_weather(daily_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Inner join the parsed weather columns on ``start_date``.

    Dates without weather are dropped, and duplicate dates in the weather file produce duplicate rows.
    """
    return daily_df.join(broadcast_if_small(parse_weather(weather_df)), "start_date")


def weather_by_day(weather_df: DataFrame) -> DataFrame:
    """Return the maximum parsed ``prcp`` and ``tavg`` and a ``weather_rows`` count per valid date ``ds``."""
    max_exprs = (
        F.max(readable_number(name)).alias(name) for name in MEASUREMENT_COLUMNS
    )
    return (
        weather_df.groupBy(readable_date("date").alias("ds"))
        .agg(*max_exprs, F.count("*").alias("weather_rows"))
        .filter("ds IS NOT NULL")
    )


def compute_weather_normals(
    daily_weather_df: DataFrame, dates_df: DataFrame, radius_days: int = 7
) -> DataFrame:
    """Average the measurements within ``radius_days`` of the day of year of each ``ds`` in ``dates_df``."""
    day_of_year = F.dayofyear("ds")
    normals_df = (
        daily_weather_df.withColumn(
            "offset", F.explode(F.sequence(F.lit(-radius_days), F.lit(radius_days)))
        )
        .groupBy(F.pmod(day_of_year + F.col("offset"), 365).alias("season"))
        .agg(*(F.avg(name).alias(name) for name in MEASUREMENT_COLUMNS))
    )
    # The normals have at most 365 rows, so they are safe to broadcast.
    return dates_df.join(
        F.broadcast(normals_df), day_of_year % 365 == F.col("season"), "left"
    ).select("ds", *MEASUREMENT_COLUMNS)
