"""Cluster stations by hourly usage pattern, such as commuter, leisure and night use."""

import warnings

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.dates import is_weekend
from pedalflow.runtime import checkpoint_reliably
from pedalflow.schemas import STATION_KEYS

HOURS_PER_DAY = 24
MAX_ITERATIONS = 300


def build_usage_profiles(dated_trips: DataFrame, min_trips: int = 100) -> DataFrame:
    """Compute trip shares by start hour for each station with at least ``min_trips`` trips.

    Each profile holds 24 weekday values followed by 24 weekend values.
    """
    slot = F.hour("start_date") + F.when(
        is_weekend("start_date"), HOURS_PER_DAY
    ).otherwise(0)
    counts = F.map_from_entries(F.collect_list(F.struct("slot", "count")))
    slots = F.sequence(F.lit(0), F.lit(2 * HOURS_PER_DAY - 1))
    shares = F.transform(
        slots, lambda index: F.zeroifnull(F.col("counts")[index]) / F.col("trip_rows")
    )
    return (
        dated_trips.groupBy(*STATION_KEYS, slot.alias("slot"))
        .count()
        .groupBy(*STATION_KEYS)
        .agg(F.sum("count").alias("trip_rows"), counts.alias("counts"))
        .filter(F.col("trip_rows") >= min_trips)
        .select(*STATION_KEYS, "trip_rows", shares.alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 2
) -> DataFrame:
    """Run k-means to convergence and add ``cluster_id`` and the ``distance`` to the cluster centroid.

    The best of ``num_runs`` seeded runs is selected. Clusters are numbered in order of their minimum station
    id, so the numbering does not depend on the run.
    """
    points = checkpoint_reliably(profiles.sort(*STATION_KEYS))
    k = points.select("profile").distinct().limit(num_clusters).count()
    if k < 2:
        return points.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
    points = points.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(k=k, initSteps=3, tol=0.0, maxIter=MAX_ITERATIONS)
    best_model = min(
        (k_means.setSeed(seed).fit(points) for seed in range(num_runs)),
        key=_clustering_cost,
    )
    if best_model.summary.numIter >= MAX_ITERATIONS:
        warnings.warn(
            f"Stations still changed clusters after {MAX_ITERATIONS} iterations.",
            stacklevel=2,
        )
    predictions = best_model.transform(points)
    min_station_ids = (
        predictions.groupBy("prediction")
        .agg(F.min("start_station_id").alias("least"))
        .collect()
    )
    cluster_order = [
        row.prediction for row in sorted(min_station_ids, key=lambda row: row.least)
    ]
    centroids = F.array(*map(F.lit, best_model.clusterCenters()))
    return predictions.select(
        *profiles.columns,
        (F.array_position(F.lit(cluster_order), F.col("prediction")) - 1)
        .cast("int")
        .alias("cluster_id"),
        _euclidean_distance(F.col("profile"), F.get(centroids, "prediction")).alias(
            "distance"
        ),
    )


def _clustering_cost(run: KMeansModel) -> tuple[int, float]:
    """Return a sort key that ranks runs by most non-empty clusters, then by lowest training cost."""
    return -sum(size > 0 for size in run.summary.clusterSizes), run.summary.trainingCost


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = F.zip_with(left, right, lambda a, b: F.pow(a - b, 2))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
