"""Estimate the long-run distribution of bikes with PageRank over the graph of trips between stations.

The scores solve ``score = 1 + damping * inflow``. Rank mass lost at dangling nodes (stations with no
departures) would be redistributed uniformly, like the constant 1, so omitting it only changes the scale.
Normalizing the scores to sum to 1 gives the stationary distribution.
"""

import math
import warnings

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pedalflow.runtime import (
    BROADCAST_LIMIT_BYTES,
    cached,
    checkpoint_reliably,
    default_partition_count,
)
from pedalflow.schemas import ROUTE_KEYS

ITERATIONS_PER_CHECKPOINT = 6
# Broadcast size of one station's score row, excluding the station id string.
SCORE_BYTES = 32


def compute_station_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each station's ``departures``, ``arrivals`` and normalized PageRank score, ``flow_share``.

    With probability ``damping`` a bike follows one of its station's outgoing trips; otherwise, or if there
    are none, it moves to a station chosen uniformly at random.

    Trips are aggregated into edges, which are partitioned once by destination and cached. Each iteration joins
    the scores to the edges, broadcasting the scores if small enough, and sums each station's inflow within its
    partition. Scores are checkpointed every few iterations until no relative change exceeds ``tolerance``.
    """
    routes = checkpoint_reliably(trips.groupBy(*ROUTE_KEYS).count())
    stations = checkpoint_reliably(_compute_station_totals(routes))
    (score_bytes,) = stations.agg(
        F.sum(F.octet_length("station_id") + SCORE_BYTES)
    ).first()
    join_hint = "broadcast" if (score_bytes or 0) <= BROADCAST_LIMIT_BYTES else "merge"
    # Each iteration shrinks the error by at least the damping factor, so this many reach machine precision.
    max_iterations = math.ceil(math.log(1e-16 * (1 - damping), damping))
    scores = stations.select("station_id", F.lit(1 / (1 - damping)).alias("score"))
    with cached(
        _build_transition_edges(routes, stations).repartition(
            default_partition_count(trips.sparkSession), "target"
        )
    ) as edges:
        for _ in range(0, max_iterations, ITERATIONS_PER_CHECKPOINT):
            previous_scores = scores
            for _ in range(ITERATIONS_PER_CHECKPOINT):
                scores = _update_scores(edges, scores.hint(join_hint), damping)
            scores = checkpoint_reliably(scores)
            max_change, scale = _measure_convergence(
                stations, previous_scores, scores, damping
            )
            if max_change is None or max_change <= tolerance:
                break
            scores = scores.withColumn("score", F.col("score") * scale)
        else:
            warnings.warn(
                f"Scores still changed by {max_change:.1e} after {max_iterations} sweeps.",
                stacklevel=2,
            )
    share = (F.col("score") / scores.agg(F.sum("score")).scalar()).alias("flow_share")
    return stations.join(scores, "station_id").select(*stations.columns, share)


def _compute_station_totals(routes: DataFrame) -> DataFrame:
    unpivot_expr = """stack(2,
        start_station_id, count, 0L,
        end_station_id, 0L, count
    ) AS (station_id, departures, arrivals)"""
    totals = (F.sum(name).alias(name) for name in ("departures", "arrivals"))
    return routes.selectExpr(unpivot_expr).groupBy("station_id").agg(*totals)


def _build_transition_edges(routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Build edges weighted by the ``share`` of each station's departures that go to ``target``.

    A zero-weight self-loop ensures that every station gets a score, even if it has no arrivals.
    """
    route_edges = routes.toDF("station_id", "target", "trips").join(
        stations, "station_id"
    )
    self_loops = stations.select("station_id", "station_id", F.lit(0.0))
    return route_edges.selectExpr(
        "station_id", "target", "trips / departures AS share"
    ).union(self_loops)


def _update_scores(edges: DataFrame, scores: DataFrame, damping: float) -> DataFrame:
    inflow = F.sum(F.col("share") * F.col("score"))
    by_target = edges.join(scores, "station_id").groupBy("target")
    return by_target.agg(1 + damping * inflow).toDF("station_id", "score")


def _measure_convergence(
    stations: DataFrame, before: DataFrame, after: DataFrame, damping: float
) -> Row:
    """Return the maximum relative score change and the scale factor that balances rank mass lost and added.

    The sum of all scores is the slowest component to converge, and rescaling corrects it in one step.
    """
    lost_mass = F.when(F.col("departures") > 0, 1 - damping).otherwise(1) * F.col(
        "score"
    )
    joined_scores = stations.join(
        before.toDF("station_id", "before"), "station_id"
    ).join(after, "station_id")
    relative_change = F.abs(F.col("before") / F.col("score") - 1)
    return joined_scores.agg(
        F.max(relative_change), F.count("*") / F.sum(lost_mass)
    ).first()
