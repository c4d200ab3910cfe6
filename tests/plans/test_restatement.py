"""Tests that repaired live tables match a fresh load of the corrected inputs."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pedalflow.operators.trips import split_by_source_file
from pedalflow.plans.datasets import Datasets
from pedalflow.plans.load import LoadTargets
from pedalflow.plans.recovery import recover_dropped_trips
from pedalflow.plans.restatement import apply_weather_updates
from pedalflow.schemas import ROUTE_KEYS
from pedalflow.sources.tables import CatalogTable, Table
from tests.comparison import row_multiset


@pytest.fixture
def data(spark, odd_archive):
    return Datasets(spark, odd_archive)


@pytest.fixture
def targets(folder):
    return LoadTargets(*map(folder.child, ["trips", "daily", "dropped"]))


def data_files(targets: LoadTargets) -> set[Path]:
    return {
        path
        for table in (targets.trips, targets.daily)
        for path in Path(table.path).glob("*/part-*")
    }


def test_recovery_merges_trips_into_original_load_rollups_exactly_once(
    spark, data, targets, folder
):
    class UnreachableTable(Table):
        def _publish(self, *_):
            raise OSError("the store is unreachable")

    for load_id, batch_df in zip(
        ["2021", "02"], split_by_source_file(data.hires, data.newest_extract)
    ):
        targets.load(batch_df, data.stations, data.weather, load_id)
    args = targets.dropped, data.stations, data.weather
    with pytest.raises(OSError, match="unreachable"):
        recover_dropped_trips(
            *args,
            LoadTargets(targets.trips, UnreachableTable(spark, targets.daily.path)),
            folder
        )
    recover_dropped_trips(*args, targets, folder)

    corrected_data = Datasets(spark, data.folder)
    corrected_data.hires = data.hires.replace(
        {"01": "1", "1.0": "1", "2 ": "2"}, subset=list(ROUTE_KEYS)
    )
    assert row_multiset(targets.trips.read()) == row_multiset(corrected_data.trips)
    assert row_multiset(targets.daily.read()) == row_multiset(corrected_data.daily)
    is_unrecoverable = F.exists(
        F.array(*ROUTE_KEYS), lambda station: station.isNull() | station.isin("0", "99")
    )
    expected_df = data.hires.filter(
        is_unrecoverable | (F.col("rental_id") == "Rental Id")
    )
    assert row_multiset(
        folder.child("unrepaired").read(), *data.hires.columns
    ) == row_multiset(expected_df)

    files_before = data_files(targets)
    recover_dropped_trips(*args, targets, folder)
    assert set(
        row_multiset(apply_weather_updates(targets, data.weather), "action")
    ) == {("kept",)}
    assert data_files(targets) == files_before


def test_weather_updates_restate_loads_with_different_weather_versions(data, targets):
    first_df, second_df = split_by_source_file(data.hires, "hires/2021/09.csv")
    stale_weather_df = data.weather.filter("date != '2021-09-02'").replace(
        "2021-09-03", "2021-09-01"
    )
    inflated_tavg = F.when(F.col("date") == "2021-09-05", "40").otherwise(F.col("tavg"))
    targets.load(
        first_df,
        data.stations,
        stale_weather_df.filter("date != '2021-09-04'"),
        "first",
    )
    targets.load(
        second_df,
        data.stations,
        stale_weather_df.withColumn("tavg", inflated_tavg),
        "second",
    )

    actions_by_date = dict(
        row_multiset(apply_weather_updates(targets, data.weather)).keys()
    )
    expected = ["removed", "added", "added", "restated", "restated", "kept"]
    assert [actions_by_date[date(2021, 9, day)] for day in range(1, 7)] == expected
    assert row_multiset(targets.daily.read()) == row_multiset(data.daily)


def test_weather_updates_reject_catalog_tables(spark, data, folder):
    with pytest.raises(ValueError, match="at a path"):
        apply_weather_updates(
            LoadTargets(folder, CatalogTable(spark, "daily")), data.weather
        )
