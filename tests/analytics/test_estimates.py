"""Test sketches, PageRank and clustering against brute-force reference results."""

import numpy as np
import pandas as pd
import pytest

from pedalflow.analytics import ranking
from pedalflow.analytics.clusters import cluster_profiles
from pedalflow.schemas import ROUTE_KEYS
from tests.comparison import to_sorted_pandas, select

STATION = "start_station_id"
# Includes a cycle, a dangling node, a node with no incoming edges and a node with only a self-loop.
EDGE_CASE_GRAPH = pd.DataFrame(
    map(list, ["ab", "ab", "bc", "ca", "cd", "ea", "ff"]), columns=ROUTE_KEYS
)


def stationary_distribution(trips: pd.DataFrame, damping: float = 0.85) -> pd.DataFrame:
    """Return departures, arrivals and stationary probabilities from a high power of the full transition matrix."""
    ids = sorted({*trips.start_station_id, *trips.end_station_id})
    counts = pd.crosstab(trips.start_station_id, trips.end_station_id).reindex(
        ids, columns=ids, fill_value=0
    )
    departures = counts.sum(axis=1)
    transition_matrix = damping * counts.div(departures, axis=0).fillna(
        1 / len(ids)
    ) + (1 - damping) / len(ids)
    shares = np.linalg.matrix_power(transition_matrix.to_numpy(), 512)[0]
    return pd.DataFrame(
        {"departures": departures, "arrivals": counts.sum(), "flow_share": shares}
    )


def test_flow_shares_match_stationary_distribution(result, long_archive):
    expected = stationary_distribution(
        select(long_archive, "SELECT start_station_id, end_station_id FROM trips")
    )
    actual = result("station_flow_rank").set_index("station_id").sort_index()
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_flow_shares_are_independent_of_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(ranking, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    ranked = ranking.compute_station_pagerank(
        spark.createDataFrame(EDGE_CASE_GRAPH), 0.3, tolerance=1e-4
    )
    np.testing.assert_allclose(
        to_sorted_pandas(ranked, "station_id").iloc[:, 1:],
        stationary_distribution(EDGE_CASE_GRAPH, 0.3),
        1e-4,
    )


def test_pagerank_warns_when_not_converged(spark):
    with pytest.warns(UserWarning, match="still changed"):
        ranking.compute_station_pagerank(
            spark.createDataFrame(EDGE_CASE_GRAPH), 0.001, tolerance=0
        )


def test_approx_quantile_rank_error_is_within_half_a_percent(result, long_archive):
    trips = select(
        long_archive, f"SELECT {STATION}, year(ds) AS year, duration FROM dated_trips"
    ).dropna()
    estimates = result("approx_duration_quantiles").set_index([STATION, "start_year"])
    groups = trips.groupby([STATION, "year"]).duration
    assert estimates.value_count.to_dict() == groups.size().to_dict()
    for group_key, durations in groups:
        for percentile in (25, 50, 75, 99):
            estimate = estimates.at[group_key, f"p{percentile}"]
            tolerance = 0.005 + 1 / len(durations)
            assert (durations == estimate).any()
            assert (durations < estimate).mean() <= percentile / 100 + tolerance
            assert (durations <= estimate).mean() >= percentile / 100 - tolerance


def test_approx_distinct_bikes_deduplicates_across_months(result, long_archive):
    exact_counts = select(
        long_archive,
        f"""SELECT {STATION}, period, count(*) AS trip_rows, count(DISTINCT bike_id) AS bikes
        FROM (SELECT *, unnest([year(ds)::VARCHAR, 'all']) AS period FROM dated_trips)
        WHERE bike_id IS NOT NULL GROUP BY ALL""",
    )
    joined = exact_counts.merge(result("approx_distinct_bikes"), "outer")
    assert (
        abs(joined.bike_estimate - joined.bikes) <= (0.05 * joined.bikes).clip(lower=2)
    ).all()


def test_stations_are_assigned_to_nearest_centroid(result, long_archive):
    actual = result("station_usage_clusters").sort_values(STATION)
    slot_expr = "hour(start_date) + if(isodow(ds) > 5, 24, 0) AS slot"
    trips = select(long_archive, f"SELECT {STATION}, {slot_expr} FROM dated_trips")
    counts = (
        pd.crosstab(trips[STATION], trips.slot)
        .reindex(columns=range(48), fill_value=0)
        .to_numpy()
    )
    eligible_counts = counts[counts.sum(axis=1) >= 100]
    profiles = np.stack(actual.profile)
    np.testing.assert_allclose(
        profiles * actual.trip_rows.to_numpy()[:, None], eligible_counts
    )

    assert list(actual.cluster_id.unique()) == [0, 1, 2, 3]
    centroids = np.stack(
        [profiles[actual.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[range(len(actual)), actual.cluster_id], atol=1e-9
    )
    assert (actual.distance <= distances.min(axis=1) + 1e-6).all()
    assert np.sum(actual.distance**2) <= 0.6 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize(
    "shares, expected", [([1, 1, 1], [0, 0, 0]), ([1, 0, 1, 0, 0], [0, 1, 0, 1, 1])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(rows, shares, expected):
    stations = (
        (str(station), [share, 1 - share]) for station, share in enumerate(shares)
    )
    actual = to_sorted_pandas(
        cluster_profiles(rows(f"{STATION} string, profile array<double>", *stations)),
        STATION,
    )
    assert list(actual.cluster_id) == expected
    assert not actual.distance.any()
