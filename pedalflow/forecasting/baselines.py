"""Baseline forecasts for benchmarking models. Each runs in one pass over the series, entirely in the JVM."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.accuracy import mae, rmse, smape
from pedalflow.operators.series import split_at_cutoff

# Treat floating-point error within this tolerance as zero; otherwise an actual of 0 would give a 200% sMAPE.
ZERO_TOLERANCE = 1e-9


def forecast_weekday_mean(
    series: DataFrame, dates: DataFrame, cutoff: date
) -> DataFrame:
    """Predict ``yhat`` for each ``ds`` on or after the cutoff as a single series' weekday training mean."""
    weekday = F.weekday("ds").alias("weekday")
    training, _ = split_at_cutoff(series, cutoff)
    _, forecast_dates = split_at_cutoff(dates, cutoff)
    means = training.groupBy(weekday).agg(F.avg("y").alias("yhat"))
    return forecast_dates.select("ds", weekday).join(means, "weekday").drop("weekday")


def score_weekday_mean(
    series: DataFrame, keys: Sequence[str], cutoff: date, horizon: int
) -> DataFrame:
    """Score each series' weekday-mean baseline over the ``horizon`` days starting at the cutoff."""
    y = F.col("y")
    yhat = F.col("yhat")
    offset = F.datediff("ds", F.lit(cutoff))
    return (
        series.withColumn("weekday", F.weekday("ds"))
        .withColumn(
            "yhat",
            F.avg(F.when(offset < 0, y)).over(Window.partitionBy(*keys, "weekday")),
        )
        .filter(offset.between(0, horizon - 1) & yhat.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("scored_days"),
            F.count_if((y == 0) & (yhat == 0)).alias("zero_pairs"),
            smape().alias("smape"),
            mae().alias("mae"),
            rmse().alias("rmse"),
        )
    )


def score_linear_trend(
    series: DataFrame, keys: Sequence[str], cutoff: date, horizon: int
) -> DataFrame:
    """Fit a least-squares trend per series on day offsets from the cutoff, and score it on the holdout."""
    x, y = F.datediff("ds", F.lit(cutoff)), F.col("y")
    y_train = F.when(x < 0, y)
    trend_aggs = {
        "train_days": F.count(y_train),
        "last_x": F.max(F.when(x < 0, x)),
        "intercept": F.regr_intercept(y_train, x),
        "slope": F.regr_slope(y_train, x),
    }
    return (
        series.withColumns(
            {
                name: agg.over(Window.partitionBy(*keys))
                for name, agg in trend_aggs.items()
            }
        )
        .filter("train_days >= 2")
        .withColumn("yhat", _snap_to_zero(F.col("intercept") + F.col("slope") * x))
        .withColumn("actual", F.when(x.between(0, F.col("last_x") + horizon), y))
        .groupBy(*keys, "train_days")
        .agg(
            _snap_to_zero(F.max("intercept")).alias("intercept"),
            _snap_to_zero(F.max("slope")).alias("slope"),
            F.count("actual").alias("scored_days"),
            smape("actual").alias("smape"),
            _snap_to_zero(rmse("actual")).alias("rmse"),
        )
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)
