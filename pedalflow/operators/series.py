"""Daily demand time series: one row per series key and date ``ds``, with the hire count ``y``.

Trips are aggregated to daily counts before any window function runs, so a series has at most one row per
calendar day regardless of trip volume. With no keys, the table is a single series.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pedalflow.functions import ColumnOrName
from pedalflow.operators.holidays import flag_holidays, holiday_flags
from pedalflow.operators.weather import MEASUREMENT_COLUMNS
from pedalflow.runtime import broadcast_if_small, default_partition_count
from pedalflow.schemas import REGRESSORS


def build_demand_series(
    totals_df: DataFrame,
    daily_weather_df: DataFrame,
    holidays_df: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Build series with weather and a holiday flag from ``hire_count`` per ``start_date`` and ``keys``.

    Dates with no weather row are dropped, and missing measurements are filled with 0. Keyed series are
    zero-filled between their first and last dates. The single city-wide series is not, because a day with no
    trips at all indicates missing data rather than zero demand.
    """
    weather_df = broadcast_if_small(daily_weather_df.select("ds", *MEASUREMENT_COLUMNS))
    series_df = totals_df.withColumnsRenamed(
        {"start_date": "ds", "hire_count": "y"}
    ).join(weather_df, "ds")
    if keys:
        series_df = fill_date_gaps(series_df, keys).join(weather_df, "ds")
    return fill_zero(flag_holidays(series_df, holidays_df), MEASUREMENT_COLUMNS).select(
        *keys, "ds", "y", *REGRESSORS
    )


def repartition_by_series(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by series key. Downstream windows, fits and aggregations by key reuse this shuffle.

    Daily counts are small but compute-heavy, so adaptive query execution alone would use too few partitions.
    """
    return (
        series_df.repartition(default_partition_count(series_df.sparkSession), *keys)
        if keys
        else series_df
    )


def date_ordered_window(keys: Sequence[ColumnOrName]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``ds``."""
    return Window.partitionBy(*keys).orderBy("ds")


def fill_date_gaps(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys, ``ds`` and ``y`` for every date in each series' range, filling gaps with 0."""
    gap_days = F.coalesce(
        F.datediff(F.lead("ds").over(date_ordered_window(keys)), "ds") - 1, F.lit(0)
    )
    return (
        repartition_by_series(series_df, keys)
        .withColumn("idle_days", gap_days)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "idle_days")))
        .select(
            *keys,
            F.date_add("ds", "offset").alias("ds"),
            F.expr("if(offset = 0, y, 0) AS y")
        )
    )


def fill_zero(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace null and NaN with 0 in the given columns, or in all numeric columns by default."""
    return df.fillna(0, None if columns is None else list(columns))


def split_at_cutoff(series_df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into training rows (before ``cutoff``) and holdout rows (on or after ``cutoff``)."""
    is_training = F.col("ds") < cutoff
    return series_df.filter(is_training), series_df.filter(~is_training)


def first_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    order_by: Sequence[ColumnOrName],
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group sorted by ``order_by``, numbered from 1 in ``rank_col``."""
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def latest_n_per_series(
    df: DataFrame, keys: Sequence[str], n: int, date_col: str = "ds"
) -> DataFrame:
    """Return the latest ``n`` rows of each series, with ``recency`` 1 for the most recent."""
    return first_n_per_group(df, keys, n, [F.desc(date_col)], "recency")


def label_train_holdout(
    series_df: DataFrame, keys: Sequence[str], cutoff: date, holdout_rows: int
) -> DataFrame:
    """Return each series' training rows and first ``holdout_rows`` holdout rows, adding ``split`` and ``row_no``.

    A single window numbers both splits, since a union of the two would compute the series twice.
    """
    is_holdout = F.col("ds") >= cutoff
    numbered_df = series_df.withColumns(
        {
            "split": F.when(is_holdout, "holdout").otherwise("train"),
            "row_no": F.row_number().over(date_ordered_window(keys)),
            "holdout_no": F.count_if(is_holdout).over(date_ordered_window(keys)),
        }
    )
    return numbered_df.filter(F.col("holdout_no") <= holdout_rows).drop("holdout_no")


def extend_dates(history_df: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """Return each series' dates extended by ``horizon`` days, with the new dates flagged ``is_future``."""
    is_last = F.lead("ds").over(date_ordered_window(keys)).isNull()
    return (
        repartition_by_series(history_df, keys)
        .select(*keys, "ds", F.when(is_last, horizon).otherwise(0).alias("reach"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), "reach")))
        .select(
            *keys,
            F.date_add("ds", "ahead").alias("ds"),
            F.expr("ahead > 0 AS is_future")
        )
    )


def build_regressor_table(
    daily_weather_df: DataFrame, holidays_df: DataFrame
) -> DataFrame:
    """Return the available ``prcp``, ``tavg`` and ``holiday`` values for each weather or holiday date."""
    combined_df = daily_weather_df.unionByName(
        holiday_flags(holidays_df), allowMissingColumns=True
    )
    return combined_df.groupBy("ds").agg(
        *(F.max(name).alias(name) for name in REGRESSORS)
    )


def attach_regressors(dates_df: DataFrame, regressors: DataFrame) -> DataFrame:
    """Left join ``regressors``, which has one row per ``ds``, by date and fill its missing values with 0."""
    regressor_cols = [name for name in regressors.columns if name != "ds"]
    return fill_zero(
        dates_df.join(broadcast_if_small(regressors), "ds", "left"), regressor_cols
    )


def attach_actuals(
    forecast_df: DataFrame, series_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join the actual ``y`` by series key and date. It is null for dates missing from the series."""
    return forecast_df.join(series_df.select(*keys, "ds", "y"), [*keys, "ds"], "left")
