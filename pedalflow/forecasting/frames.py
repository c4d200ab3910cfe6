"""Build prediction input DataFrames and check their completeness before applying a model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.series import (
    attach_actuals,
    attach_regressors,
    extend_dates,
    split_at_cutoff,
)
from pedalflow.runtime import broadcast_if_small


def build_prediction_frame(
    series: DataFrame,
    regressors: DataFrame,
    keys: Sequence[str],
    cutoff: date,
    horizon: int,
) -> DataFrame:
    """Return each series' training dates and the next ``horizon`` days, joined to their regressors."""
    training, _ = split_at_cutoff(series, cutoff)
    return attach_regressors(extend_dates(training, keys, horizon), regressors)


def check_prediction_frame(
    series: DataFrame,
    daily_weather: DataFrame,
    keys: Sequence[str],
    cutoff: date,
    horizon: int,
) -> DataFrame:
    """Report row counts, date gaps, and missing weather and actuals for each series' prediction dates."""
    training, holdout = split_at_cutoff(series, cutoff)
    return (
        attach_actuals(extend_dates(training, keys, horizon), holdout, keys)
        .join(broadcast_if_small(daily_weather), "ds", "left")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("frame_rows"),
            F.max("ds").alias("last_ds"),
            (F.datediff(F.max("ds"), F.min("ds")) + 1 - F.count("*")).alias(
                "skipped_days"
            ),
            F.count_if(F.isnull("prcp")).alias("missing_prcp"),
            F.count_if(F.isnull("tavg")).alias("missing_tavg"),
            F.count_if(F.col("is_future") & F.isnull("y")).alias("missing_actuals"),
        )
    )
