"""Approximate aggregations using bounded-size sketches, for tables where exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.dates import month_start, format_year
from pedalflow.schemas import STATION_KEYS

PERCENTILES = (25, 50, 75, 99)


def estimate_duration_quantiles(
    dated_trips: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate duration quartiles and p99 per station and year, with relative rank error up to ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "duration", [percent / 100 for percent in PERCENTILES], accuracy
    )
    quantiles = (
        estimates[index].alias(f"p{percent}")
        for index, percent in enumerate(PERCENTILES)
    )
    return (
        dated_trips.groupBy(*STATION_KEYS, F.year("start_date").alias("start_year"))
        .agg(F.count("duration").alias("value_count"), *quantiles)
        .filter("value_count > 0")
    )


def build_monthly_bike_sketches(
    dated_trips: DataFrame, precision: int = 13
) -> DataFrame:
    """Build a HyperLogLog sketch of bike ids per station and month (up to about 4 KB, with about 1% error)."""
    # Hash the ids first because the sketch ignores empty strings.
    bike_sketch = F.hll_sketch_agg(F.xxhash64("bike_id"), precision)
    return (
        dated_trips.filter("bike_id IS NOT NULL")
        .groupBy(*STATION_KEYS, month_start("start_date").alias("month"))
        .agg(F.count("*").alias("trip_rows"), bike_sketch.alias("bikes"))
    )


def estimate_distinct_bikes(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct bike counts per station for each year and for 'all'."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("bikes"))
    return (
        sketches.withColumn(
            "period", F.explode(F.array(format_year("month"), F.lit("all")))
        )
        .groupBy(*STATION_KEYS, "period")
        .agg(F.sum("trip_rows").alias("trip_rows"), estimate.alias("bike_estimate"))
    )
