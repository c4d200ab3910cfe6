"""Origin-destination route statistics and net bike flow per station."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.operators.groups import with_global_aggregate
from pedalflow.operators.profile import exact_quantile, rank_values
from pedalflow.operators.trips import with_distance
from pedalflow.schemas import ROUTE_KEYS


def build_route_table(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the hire count, exact median duration and distance for each origin-destination pair."""
    is_hire = F.isnotnull("rental_id").alias("is_hire")
    duration_counts = trips.groupBy(
        *ROUTE_KEYS, F.col("duration").alias("value"), is_hire
    ).count()
    hire_count = F.sum(F.when(F.col("is_hire"), F.col("count")).otherwise(0))
    routes = (
        rank_values(duration_counts, ROUTE_KEYS)
        .groupBy(*ROUTE_KEYS)
        .agg(
            hire_count.alias("hire_count"), exact_quantile(0.5).alias("median_duration")
        )
    )
    return with_distance(routes, stations)


def find_busy_routes(trips: DataFrame, share_denominator: int = 5000) -> DataFrame:
    """Return routes that account for at least ``1 / share_denominator`` of all trips.

    Per-task aggregation state is bounded by the number of known station pairs, so a plain count is as cheap
    as a heavy-hitter sketch, merges in parallel, and makes ``trip_estimate`` exact.
    """
    counts = trips.groupBy(*ROUTE_KEYS).agg(F.count("*").alias("trip_estimate"))
    is_busy = F.col("trip_estimate") * share_denominator >= F.col("total_trips")
    return with_global_aggregate(counts, "total_trips", F.sum("trip_estimate")).filter(
        is_busy
    )


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals, net flow, and the peak running deficit and surplus per station and day.

    Events are pre-aggregated by minute, so the running sum covers at most 1,440 rows per station and day.
    """
    unpivot_expr = """stack(2,
        start_station_id, start_date, 1, 0,
        end_station_id, end_date, 0, 1
    ) AS (station_id, time, departures, arrivals)"""
    counts = [F.sum(name).alias(name) for name in ("departures", "arrivals")]
    net_flow = F.sum(F.col("arrivals") - F.col("departures"))
    station_day_keys = ("station_id", "flow_date")
    running_window = (
        Window.partitionBy(*station_day_keys)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        trips.selectExpr(unpivot_expr)
        .filter("time IS NOT NULL")
        .groupBy("station_id", "time")
        .agg(*counts)
        .withColumn("flow_date", F.to_date("time"))
        .withColumn("balance", net_flow.over(running_window))
        .groupBy(*station_day_keys)
        .agg(
            *counts,
            net_flow.alias("net_flow"),
            F.greatest(-F.min("balance"), F.lit(0)).alias("bikes_needed"),
            F.greatest(F.max("balance"), F.lit(0)).alias("docks_needed"),
        )
    )
