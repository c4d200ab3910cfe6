"""Tests that incremental table maintenance is idempotent and independent of batch order."""

from pathlib import Path

import pytest

from pedalflow import runtime
from pedalflow.operators.merge import Sharding
from pedalflow.operators.trips import split_by_source_file
from pedalflow.plans import corrections, monthly, partials, queries, reuploads
from pedalflow.plans.datasets import Datasets
from pedalflow.sql_checks import build_check_sql
from tests.archives import write_archive
from tests.comparison import assert_same_table, row_multiset, run_sql
from tests.executed_plans import executed_tasks


@pytest.fixture
def data(spark, odd_archive):
    return Datasets(spark, odd_archive)


def assert_matches_reference_sql(df, data, query):
    assert_same_table(df.toArrow(), run_sql(data.folder, build_check_sql(query)))


def test_older_extract_does_not_overwrite_correction(data, folder):
    history_df, latest_df = split_by_source_file(data.hires, data.newest_extract)
    rentals = folder.child("rentals")
    rejects = folder.child("rejects")
    for batch_df in (latest_df, history_df, history_df):
        corrections.merge_rentals(
            batch_df, rentals, rejects, Sharding("rental_id", 4, block_digits=2)
        )
    assert_matches_reference_sql(
        rentals.read(corrections.RENTAL_SCHEMA), data, queries.upsert_trip_corrections
    )
    assert row_multiset(rejects.read(), *data.hires.columns) == row_multiset(
        data.hires.filter("rental_id IS NULL")
    )


def test_upserting_new_and_unchanged_rentals_does_not_rewrite_existing_files(
    data, folder
):
    rentals = folder.child("rentals")
    rejects = folder.child("rejects")
    corrections.merge_rentals(
        data.hires.filter("rental_id NOT LIKE '%3'"), rentals, rejects
    )
    files_before = set(Path(rentals.path).glob("*/part-*"))
    corrections.merge_rentals(data.hires, rentals, rejects)
    assert files_before < set(Path(rentals.path).glob("*/part-*"))
    assert_matches_reference_sql(
        rentals.read(corrections.RENTAL_SCHEMA), data, queries.upsert_trip_corrections
    )


def test_large_batch_merge_scales_task_count_not_task_size(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "TASK_INPUT_BYTES", 1024, raising=False)
    for file_index in range(16):
        hires = [
            (f"{file_index}{row_index:05}", *[None] * 8, "a.csv")
            for row_index in range(100)
        ]
        archive = write_archive(tmp_path / "archive", hires=hires)
    parallelism_conf = {"spark.sql.leafNodeDefaultParallelism": 2}
    with runtime.session_settings(spark, parallelism_conf), executed_tasks(
        spark, tmp_path
    ) as task_metrics:
        corrections.merge_rentals(
            Datasets(spark, archive).hires, *map(folder.child, ["rentals", "rejects"])
        )
    assert folder.child("rentals").read().count() == 1600
    assert max(task_metrics["rows_scanned"]) == 100


def test_partial_rollups_merge_in_any_order(data, folder):
    daily_df = folder.child("daily").store(data.daily)
    merged_table = folder.child("merged")
    history_df, latest_df = split_by_source_file(daily_df, data.newest_extract)
    for stored_df, batch_df in [
        (latest_df, latest_df),
        (daily_df, history_df),
        (daily_df, latest_df),
    ]:
        partials.merge_delivery(stored_df, batch_df, merged_table)
    assert_matches_reference_sql(
        merged_table.read(partials.MERGED_SCHEMA), data, queries.merge_daily_partials
    )


@pytest.mark.parametrize(
    "deliveries", [("IN (2, 5)", "> 0", "IN (1, 2, 3, 4)"), ("= 4", "= 5", "!= 5")]
)
def test_apply_uploads_keeps_highest_valid_version(data, folder, deliveries):
    trips = folder.child("trips")
    log = folder.child("log")
    sharding = Sharding("object_name", 3)
    uploads_df = data.hire_files.filter("startswith(object_name, 'hires/')")
    for version_filter in deliveries:
        batch_df = uploads_df.filter(f"object_version {version_filter}")
        reuploads.apply_uploads(batch_df, data.stations, trips, log, sharding)
    assert_matches_reference_sql(
        trips.read(reuploads.UPLOADED_TRIP_SCHEMA),
        data,
        queries.replace_reuploaded_files,
    )


def test_add_extracts_writes_only_affected_month_partitions(data, folder):
    def snapshot_partition(month: str) -> set:
        partition = Path(folder.path, f"start_month={month}")
        return {(path, path.stat().st_mtime_ns) for path in partition.iterdir()}

    other_trips_df, january_df = split_by_source_file(data.trips, "hires/2022/01.csv")
    monthly.add_extracts(other_trips_df, folder)
    september_snapshot = snapshot_partition("2021-09")
    for _ in range(2):
        monthly.add_extracts(january_df, folder)
    assert snapshot_partition("2021-09") == september_snapshot
    assert row_multiset(
        folder.read(monthly.MONTHLY_SCHEMA), *data.trips.columns
    ) == row_multiset(data.trips)
