"""Find days with bad weather data, an incorrect holiday flag or no trips, and count the affected hires."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.holidays import generate_official_holidays
from pedalflow.runtime import broadcast_if_small, checkpoint_reliably


def find_weather_issues(station_days: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Find trip days the weather join drops ('missing'), duplicates ('repeated') or zero-fills ('incomplete')."""
    problem = (
        F.when(F.isnull("weather_rows"), "missing")
        .when(F.col("weather_rows") > 1, "repeated")
        .when(F.isnull("prcp") | F.isnull("tavg"), "incomplete")
    )
    weather = broadcast_if_small(weather_days.withColumnRenamed("ds", "start_date"))
    return (
        station_days.join(weather, "start_date", "left")
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .groupBy(
            "start_date", "problem", F.zeroifnull("weather_rows").alias("weather_rows")
        )
        .agg(
            F.sum("hire_count").alias("hire_count"), F.count("*").alias("station_count")
        )
    )


def find_days_without_trips(
    city_series: DataFrame, weather_days: DataFrame, weeks: int = 2
) -> DataFrame:
    """Find days within the trip history that have weather but no trips, e.g. an outage or a missing extract.

    Station series treat these days as zero demand. ``usual_hires`` estimates the missing hires by averaging
    the same weekday up to ``weeks`` weeks before and after.
    """
    observed = checkpoint_reliably(city_series.select("ds", "y"))
    min_date, max_date = (
        observed.agg(agg_func("ds")).scalar() for agg_func in (F.min, F.max)
    )
    offset = F.explode(F.lit([7 * week for week in range(-weeks, weeks + 1)]))
    shifted = observed.withColumn("offset", offset).select(
        F.date_add("ds", "offset").alias("ds"), "offset", "y"
    )
    return (
        weather_days.filter(F.col("ds").between(min_date, max_date))
        .join(shifted, "ds", "left")
        .groupBy("ds")
        .agg(
            F.count("y").alias("comparison_days"),
            F.avg("y").alias("usual_hires"),
            F.bool_or(F.col("offset").eqNullSafe(0)).alias("has_trips"),
        )
        .filter("NOT has_trips")
        .drop("has_trips")
    )


def audit_holidays(
    city_days: DataFrame, weather_days: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compare a supplied holiday calendar with the rule-based one, for every year that has trips.

    A day is 'ok' if it is in both, 'unlisted' if only the rules generate it and 'unexpected' if it is only in
    the supplied calendar. ``hire_count`` is the demand that an incorrect flag would mislabel for forecasting.
    Forecasts use only trips on days with weather data, so holidays in a year with no such trips (e.g. 1970
    after a clock reset) are 'unused' regardless of the calendar.
    """
    daily_hires = checkpoint_reliably(
        city_days.selectExpr("start_date AS holiday_date", "hire_count")
    )
    year = F.year("holiday_date")
    with_weather = daily_hires.join(
        broadcast_if_small(weather_days), F.col("holiday_date") == F.col("ds"), "left"
    )
    years = with_weather.groupBy(year.alias("year")).agg(
        (F.count("ds") > 0).alias("is_used")
    )
    status = (
        F.when(~F.col("is_used"), "unused")
        .when(F.isnull("supplied"), "unlisted")
        .when(F.isnull("derived"), "unexpected")
        .otherwise("ok")
    )
    return (
        holidays.withColumn("supplied", F.lit(True))
        .join(
            generate_official_holidays(years).withColumn("derived", F.lit(True)),
            "holiday_date",
            "full",
        )
        .join(years, year == F.col("year"))
        .join(daily_hires, "holiday_date", "left")
        .select("holiday_date", "holiday_name", status.alias("status"), "hire_count")
        .fillna(0, ["hire_count"])
    )
