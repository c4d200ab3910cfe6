"""Compare daily demand with a baseline from the same weekday in nearby weeks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.operators.series import date_ordered_window
from pedalflow.runtime import broadcast_if_small


def detect_anomalies(
    series: DataFrame, keys: Sequence[str], weeks: int = 12, threshold: float = 3.0
) -> DataFrame:
    """Return days whose absolute z-score against preceding rows for the same weekday exceeds ``threshold``.

    A day is scored only if it has ``weeks`` such rows with non-zero variance. Later days are never used.
    """
    trailing_window = date_ordered_window([*keys, "weekday"]).rowsBetween(-weeks, -1)
    baseline_aggs = {
        "expected": F.avg("y"),
        "spread": F.stddev_samp("y"),
        "weeks_seen": F.count("y"),
    }
    z_score = F.try_divide(F.col("y") - F.col("expected"), "spread")
    return (
        series.withColumn("weekday", F.weekday("ds"))
        .withColumns(
            {
                name: aggregate.over(trailing_window)
                for name, aggregate in baseline_aggs.items()
            }
        )
        .filter(
            (F.col("weeks_seen") == weeks) & (F.round(F.abs(z_score), 6) > threshold)
        )
        .select(*keys, "ds", "y", "expected", z_score.alias("z_score"))
    )


def compute_holiday_effects(
    series: DataFrame, holidays: DataFrame, keys: Sequence[str], weeks: int = 2
) -> DataFrame:
    """Compare each holiday's demand with non-holidays on the same weekday up to ``weeks`` weeks before and after."""
    days = 7 * weeks
    centred_window = (
        Window.partitionBy(*keys, "weekday").orderBy("day").rangeBetween(-days, days)
    )
    non_holiday_y = F.when(F.col("holiday") == 0, F.col("y"))
    baseline_aggs = {
        "comparison_days": F.count(non_holiday_y),
        "usual_y": F.avg(non_holiday_y),
    }
    return (
        series.withColumns({"weekday": F.weekday("ds"), "day": F.unix_date("ds")})
        .withColumns(
            {
                name: aggregate.over(centred_window)
                for name, aggregate in baseline_aggs.items()
            }
        )
        .join(
            broadcast_if_small(holidays.withColumnRenamed("holiday_date", "ds")), "ds"
        )
        .select(
            *keys,
            "ds",
            "holiday_name",
            "y",
            *baseline_aggs,
            F.try_divide("y", "usual_y").alias("ratio")
        )
    )
