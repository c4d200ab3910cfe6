"""End-to-end tests for the regular load and the backfill, from CSV files to output tables."""

import uuid
from datetime import date, datetime
from pathlib import Path

import pytest

from pedalflow.operators.conform import conform_to_schema
from pedalflow.operators.rollup import merge_rollups
from pedalflow.plans.backfill import run_backfill
from pedalflow.plans.load import LoadTargets, run_load, run_rebuild
from pedalflow.schemas import BACKFILL_SCHEMA, TRIP_COLUMNS
from pedalflow.sources import tables
from pedalflow.sources.extracts import Extracts
from pedalflow.sources.files import move_file
from pedalflow.sources.tables import CatalogTable, ConnectorTable, Table
from tests.comparison import row_multiset
from tests.executed_plans import executed_operators, executed_tasks
from tests.sample_files import (
    EXPECTED_DAILY_ROWS,
    FIRST_EXTRACT,
    HEADER,
    EXPECTED_BIKE_COUNTS,
    SECOND_EXTRACT,
    STATIONS_CSV,
    WEATHER_CSV,
)

# Synthetic extracts: 1,000 copies of one trip; duplicate, blank and truncated records; a mismatched header.
TRIP_LINE = SECOND_EXTRACT.removeprefix(f"{HEADER}\n")
LONG_EXTRACT = f"{HEADER}\n{TRIP_LINE * 1000}"
EDGE_CASE_EXTRACT = (
    f"{FIRST_EXTRACT}{TRIP_LINE * 2},,,,,,,,\n11,,,,2,,,1,\n12,60,b12,,,,,1,\n13,60\n"
)
INVALID_HEADER_EXTRACT = SECOND_EXTRACT.replace("Duration,Bike Id", "Bike Id,Duration")


@pytest.fixture
def targets(folder):
    return LoadTargets(folder.child("trips"), folder.child("daily"))


@pytest.fixture(params=["parquet", "orc", "catalog", "connector"])
def any_table(request, spark, folder):
    if request.param == "catalog":
        return CatalogTable(spark, f"table_{uuid.uuid4().hex}")
    path = folder.child("all trips+100%25").path
    if request.param == "connector":
        return ConnectorTable(spark, "orc", {"path": path})
    return Table(spark, path, request.param)


@pytest.fixture
def second_move_fails(monkeypatch):
    calls = []

    def flaky_move_file(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("the store is unreachable")
        move_file(*args)

    monkeypatch.setattr(tables, "move_file", flaky_move_file)


@pytest.fixture
def load(spark, files, targets):
    def load_path(path, load_id=None):
        run_load(spark, Extracts(path), files.stations, files.weather, targets, load_id)

    return load_path


@pytest.mark.parametrize("together", [True, False])
def test_load_output_is_independent_of_file_batching(files, load, targets, together):
    paths = [
        files.add_extract("b.csv", SECOND_EXTRACT),
        files.add_extract("a.csv", FIRST_EXTRACT),
    ]
    for path in [files.extracts] if together else paths:
        load(path)
    assert row_multiset(targets.trips.read(), "bike_id") == EXPECTED_BIKE_COUNTS
    assert row_multiset(targets.daily.read().drop("source_file")) == EXPECTED_DAILY_ROWS
    merged_df = merge_rollups(targets.daily.read()).filter("start_station_id = '1'")
    assert row_multiset(
        merged_df, "start_station_name", "total_duration", "hire_count"
    ) == {("Alpha, South", 2100, 3): 1}


def test_load_casts_trip_columns_and_adds_station_locations(files, load, targets):
    load(files.add_extract("a.csv", FIRST_EXTRACT))
    start = (datetime(2021, 12, 31, 7, 0), "3", "Gamma", None)
    end = (datetime(2021, 12, 31, 7, 1), "2", "Beta", "51.52, -0.12")
    trip_df = targets.trips.read().filter("bike_id = 'b7'")
    assert row_multiset(trip_df, *TRIP_COLUMNS) == {("7", 12, "b7", *start, *end): 1}


def test_duplicate_station_and_weather_join_keys_fan_out_rows(files, load, targets):
    files.write("stations.csv", STATIONS_CSV + "2,Beta again,51.53,-0.12\n")
    files.write("weather.csv", WEATHER_CSV + "2021-12-30,11,0,1\n")
    load(files.add_extract("b.csv", SECOND_EXTRACT))
    assert row_multiset(targets.trips.read(), "bike_id") == {("b10",): 2}
    assert row_multiset(targets.daily.read(), "hire_count", "tavg") == {
        (2, 10.5): 1,
        (2, 11): 1,
    }


@pytest.mark.parametrize("load_id, copies", [(None, 2), ("2021-12-30", 1)])
def test_load_is_idempotent_only_with_load_id(files, load, targets, load_id, copies):
    path = files.add_extract("b.csv", SECOND_EXTRACT)
    load(path, load_id)
    load(path, load_id)
    assert targets.trips.read().count() == targets.daily.read().count() == copies


def test_new_weather_column_is_added_to_daily_schema(files, load, targets):
    load(files.add_extract("a.csv", SECOND_EXTRACT), "first")
    files.write("weather.csv", "date,tavg,prcp,snow\n2021-12-30,1,2,deep\n")
    load(files.add_extract("b.csv", SECOND_EXTRACT), "second")
    assert row_multiset(targets.daily.read(), "wind", "snow") == {
        ("12.1", None): 1,
        (None, "deep"): 1,
    }


def test_interrupted_rebuild_completes_on_retry_and_allows_later_loads(
    spark, files, load, targets
):
    class UnreachableTable(Table):
        def append_load(self, *_):
            raise OSError("the store is unreachable")

    load(files.write("stale.csv", SECOND_EXTRACT.replace("b10", "stale")))
    args = (
        Extracts(files.add_extract("a.csv", FIRST_EXTRACT)),
        files.stations,
        files.weather,
    )
    with pytest.raises(OSError, match="unreachable"):
        run_rebuild(
            spark,
            *args,
            LoadTargets(targets.trips, UnreachableTable(spark, targets.daily.path)),
        )
    run_rebuild(spark, *args, targets)
    load(files.write("later.csv", SECOND_EXTRACT))
    assert row_multiset(targets.trips.read(), "bike_id") == EXPECTED_BIKE_COUNTS
    assert row_multiset(targets.daily.read().drop("source_file")) == EXPECTED_DAILY_ROWS


def test_rebuild_reads_each_trip_once_per_table(
    spark, files, folder, targets, tmp_path
):
    extracts = Extracts(files.add_extract("a.csv", LONG_EXTRACT))
    with executed_tasks(spark, tmp_path) as task_metrics:
        run_rebuild(spark, extracts, files.stations, files.weather, targets)
    assert 2000 <= sum(task_metrics["rows_scanned"]) < 2100
    assert row_multiset(targets.trips.read(), "bike_id") == {("b10",): 1000}
    assert sorted(path.name for path in Path(folder.path).iterdir()) == [
        "daily",
        "trips",
    ]


@pytest.mark.parametrize(
    "text", [EDGE_CASE_EXTRACT, f"{HEADER}\n"], ids=["odd", "empty"]
)
def test_rebuild_output_matches_regular_load(
    spark, files, folder, load, targets, any_table, text
):
    files.write("stations.csv", STATIONS_CSV + "2,Beta again,51.53,-0.12\n,No id,1,1\n")
    args = (
        files.stations,
        files.weather,
        LoadTargets(any_table, folder.child("rebuilt")),
    )
    run_load(spark, Extracts(files.write("stale.csv", SECOND_EXTRACT)), *args)
    run_rebuild(spark, Extracts(files.add_extract("a.csv", text)), *args)
    load(files.extracts)
    assert any_table.read().schema == targets.trips.read().schema
    assert row_multiset(any_table.read()) == row_multiset(targets.trips.read())
    assert row_multiset(folder.child("rebuilt").read()) == row_multiset(
        targets.daily.read()
    )


def test_rebuild_writes_dropped_rows_when_configured(spark, files, folder, targets):
    files.add_extract("a.csv", FIRST_EXTRACT)
    files.add_extract("b.csv", SECOND_EXTRACT)
    targets_with_dropped = LoadTargets(
        targets.trips, targets.daily, folder.child("dropped")
    )
    run_rebuild(
        spark,
        Extracts(files.extracts),
        files.stations,
        files.weather,
        targets_with_dropped,
    )
    assert (
        row_multiset(targets_with_dropped.trips.read(), "bike_id")
        == EXPECTED_BIKE_COUNTS
    )
    assert row_multiset(targets_with_dropped.dropped.read(), "bike_id") == {
        ("b4",): 1,
        ("b5",): 1,
    }


def test_rebuild_fails_on_invalid_header_before_truncating_tables(
    spark, files, load, targets
):
    load(files.add_extract("a.csv", FIRST_EXTRACT))
    rows_before = row_multiset(targets.trips.read()), row_multiset(targets.daily.read())
    files.add_extract("b.csv", INVALID_HEADER_EXTRACT)
    with pytest.raises(Exception, match="CSV header does not conform"):
        run_rebuild(
            spark, Extracts(files.extracts), files.stations, files.weather, targets
        )
    assert (
        row_multiset(targets.trips.read()),
        row_multiset(targets.daily.read()),
    ) == rows_before


def test_rebuild_completes_on_retry_after_failed_file_move(
    spark, files, targets, second_move_fails
):
    files.add_extract("a.csv", FIRST_EXTRACT)
    files.add_extract("b.csv", SECOND_EXTRACT)
    args = Extracts(files.extracts), files.stations, files.weather, targets
    with pytest.raises(OSError, match="unreachable"):
        run_rebuild(spark, *args)
    run_rebuild(spark, *args)
    assert row_multiset(targets.trips.read(), "bike_id") == EXPECTED_BIKE_COUNTS
    assert row_multiset(targets.daily.read().drop("source_file")) == EXPECTED_DAILY_ROWS


def test_backfill_overwrites_table_and_rejects_null_rental_ids(
    spark, files, folder, load, targets
):
    load(files.write("earlier.csv", SECOND_EXTRACT))
    files.add_extract("a.csv", FIRST_EXTRACT)
    for _ in range(2):
        run_backfill(
            spark,
            Extracts(files.extracts),
            files.stations,
            targets.trips,
            folder.child("rejects"),
        )
    trips_df = targets.trips.read()
    assert trips_df.schema == BACKFILL_SCHEMA.toNullable()
    assert row_multiset(trips_df, "rental_id") == dict.fromkeys(zip("123789"), 1)
    overnight_trip = (
        trips_df.filter("rental_id = '2'")
        .select("start_date", "end_date", "start_location")
        .first()
    )
    assert tuple(overnight_trip) == (
        date(2021, 12, 30),
        date(2021, 12, 31),
        "51.5, -0.1",
    )
    assert row_multiset(folder.child("rejects").read(), "bike_id") == {("b6",): 1}


def test_backfill_scans_extracts_once(spark, files, folder, targets, tmp_path):
    extracts = Extracts(files.add_extract("a.csv", FIRST_EXTRACT))
    with executed_operators(spark, tmp_path) as operators:
        run_backfill(
            spark, extracts, files.stations, targets.trips, folder.child("rejects")
        )
    # The other two scans read the station lookup, once each for the start and end station joins.
    assert sum(counts["Scan csv "] for counts in operators.values()) == 3


def test_backfill_fails_on_invalid_header_before_truncating_table(
    spark, files, folder, load, targets
):
    load(files.add_extract("a.csv", FIRST_EXTRACT))
    rows_before = row_multiset(targets.trips.read())
    files.add_extract(
        "b.csv", SECOND_EXTRACT.replace("Duration,Bike Id", "Bike Id,Duration")
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        run_backfill(
            spark,
            Extracts(files.extracts),
            files.stations,
            targets.trips,
            folder.child("rejects"),
        )
    assert row_multiset(targets.trips.read()) == rows_before


def test_backfill_reads_each_trip_once(spark, files, folder, targets, tmp_path):
    extracts = Extracts(files.add_extract("a.csv", LONG_EXTRACT))
    with executed_tasks(spark, tmp_path) as task_metrics:
        run_backfill(
            spark, extracts, files.stations, targets.trips, folder.child("rejects")
        )
    assert 1000 <= sum(task_metrics["rows_scanned"]) < 1100
    assert row_multiset(targets.trips.read(), "bike_id") == {("b10",): 1000}
    assert sorted(path.name for path in Path(folder.path).iterdir()) == [
        "rejects",
        "trips",
    ]


def test_backfill_keeps_duplicates_and_drops_trips_with_unmatched_stations(
    spark, files, folder, any_table
):
    files.write("stations.csv", STATIONS_CSV + "2,Beta again,51.53,-0.12\n,No id,1,1\n")
    extracts = Extracts(files.add_extract("a.csv", EDGE_CASE_EXTRACT))
    run_backfill(spark, extracts, files.stations, any_table, folder.child("rejects"))
    assert any_table.read().schema == BACKFILL_SCHEMA.toNullable()
    expected = {"1": 2, "2": 2, "3": 4, "7": 2, "8": 4, "9": 4, "10": 4, "11": 2}
    assert row_multiset(any_table.read(), "rental_id") == {
        (rental_id,): count for rental_id, count in expected.items()
    }


def test_rejects_are_stored_verbatim_regardless_of_station_match(
    spark, files, folder, targets
):
    # Synthetic corrupted text.
    names = [
        "",
        " padded ",
        '"a ""quoted"",\nname"',
        "back\\slash\x01",
        "Çalolme 🚲",
        "null",
        "{}",
    ]
    records = [
        f",1.5x,b,junk,{end_id},,30/12/2021 08:00,1,{name}"
        for name in names
        for end_id in ("2", "99", "")
    ]
    files.write("stations.csv", STATIONS_CSV + "2,Beta again,51.53,-0.12\n,No id,1,1\n")
    extracts = Extracts(
        files.add_extract("a.csv", EDGE_CASE_EXTRACT + "\n".join(records * 2)),
        multiline=True,
    )
    run_backfill(
        spark, extracts, files.stations, targets.trips, folder.child("rejects")
    )
    rejects_df = folder.child("rejects").read()
    expected_df = extracts.read(spark).filter("rental_id IS NULL")
    assert rejects_df.dtypes == expected_df.dtypes
    assert row_multiset(rejects_df) == row_multiset(expected_df)
    assert rejects_df.count() == 2 * len(records) + 2


def test_reject_with_oversized_field_is_not_truncated(spark, files, folder, targets):
    # Synthetic record with an oversized field.
    extracts = Extracts(
        files.add_extract("a.csv", f"{HEADER}\n,,b1,,,,,,{'x' * 21_000_000}\n")
    )
    run_backfill(
        spark, extracts, files.stations, targets.trips, folder.child("rejects")
    )
    rejects_df = (
        folder.child("rejects")
        .read()
        .selectExpr("bike_id", "length(start_station_name)")
    )
    assert row_multiset(rejects_df) == {("b1", 21_000_000): 1}


@pytest.mark.parametrize("rejected", [0, 1])
def test_backfill_without_valid_trips_writes_empty_table(
    spark, files, folder, load, targets, rejected
):
    load(files.write("earlier.csv", SECOND_EXTRACT))
    extracts = Extracts(
        files.add_extract(
            "a.csv", f"{HEADER}\n{TRIP_LINE.removeprefix('10') * rejected}"
        )
    )
    stations_path = files.write("no stations.csv", "id,latitude,longitude\n")
    run_backfill(spark, extracts, stations_path, targets.trips, folder.child("rejects"))
    assert targets.trips.read().schema == BACKFILL_SCHEMA.toNullable()
    assert (targets.trips.read().count(), folder.child("rejects").read().count()) == (
        0,
        rejected,
    )


def test_backfill_writes_success_marker_only_after_moving_all_files(
    spark, files, folder, targets, second_move_fails
):
    files.add_extract("a.csv", FIRST_EXTRACT)
    files.add_extract("b.csv", SECOND_EXTRACT)
    args = (
        Extracts(files.extracts),
        files.stations,
        targets.trips,
        folder.child("rejects"),
    )
    with pytest.raises(OSError, match="unreachable"):
        run_backfill(spark, *args)
    assert not Path(targets.trips.path, "_SUCCESS").exists()
    run_backfill(spark, *args)
    assert Path(targets.trips.path, "_SUCCESS").exists()
    assert row_multiset(targets.trips.read(), "rental_id") == dict.fromkeys(
        zip([*"123789", "10"]), 1
    )


def test_declared_schema_is_enforced(rows):
    all_nulls_df = rows(BACKFILL_SCHEMA.toNullable(), [None] * len(BACKFILL_SCHEMA))
    with pytest.raises(Exception, match="rental_id is null"):
        conform_to_schema(all_nulls_df, BACKFILL_SCHEMA).collect()
    with pytest.raises(ValueError, match="bike_id"):
        conform_to_schema(all_nulls_df.drop("bike_id"), BACKFILL_SCHEMA)
