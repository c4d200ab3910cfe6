"""Tests for streaming ingestion of extracts, including restarts and failure recovery."""

import gzip
import os

import pytest
from pyspark.errors import StreamingQueryException

from pedalflow.plans.load import LoadTargets
from pedalflow.sources import extracts
from pedalflow.sources.extracts import Extracts
from pedalflow.sources.tables import Table
from pedalflow.streaming.arrivals import start_arrival_load
from pedalflow.streaming.runner import StreamRun
from tests.comparison import row_multiset
from tests.sample_files import (
    EXPECTED_DAILY_ROWS,
    FIRST_EXTRACT,
    EXPECTED_BIKE_COUNTS,
    SECOND_EXTRACT,
    STATIONS_CSV,
)


class UnreachableTable(Table):
    def append_load(self, *_):
        raise OSError("the store is unreachable")


@pytest.fixture
def targets(folder):
    return LoadTargets(folder.child("trips"), folder.child("daily"))


@pytest.fixture
def start(spark, files, folder, targets):
    def start_stream(
        tables=targets,
        files_per_batch=None,
        interval=None,
        checkpoint="checkpoint",
        **read_options,
    ):
        source = Extracts(files.extracts, **read_options)
        run = StreamRun(folder.child(checkpoint).path, interval)
        return start_arrival_load(
            spark, source, files.stations, files.weather, tables, run, files_per_batch
        )

    return start_stream


def assert_both_extracts_loaded_once(targets):
    assert row_multiset(targets.trips.read(), "bike_id") == EXPECTED_BIKE_COUNTS
    assert row_multiset(targets.daily.read().drop("source_file")) == EXPECTED_DAILY_ROWS


def test_restart_loads_only_unprocessed_files_regardless_of_age(files, start, targets):
    files.add_extract("b.csv", SECOND_EXTRACT)
    start().awaitTermination()
    os.utime(files.add_extract("restored/a.csv", FIRST_EXTRACT), (10**9, 10**9))
    for _ in range(2):
        start().awaitTermination()
    assert_both_extracts_loaded_once(targets)


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_restart_recovers_from_failure_between_table_writes(
    spark, files, start, targets, files_per_batch
):
    files.add_extract("a.csv", FIRST_EXTRACT)
    files.add_extract("b.csv", SECOND_EXTRACT)
    failing_targets = LoadTargets(
        targets.trips, UnreachableTable(spark, targets.daily.path)
    )
    with pytest.raises(StreamingQueryException, match="unreachable"):
        start(failing_targets, files_per_batch).awaitTermination()
    assert targets.trips.exists() and not targets.daily.exists()
    start(targets, files_per_batch).awaitTermination()
    assert_both_extracts_loaded_once(targets)


def test_stream_resolves_columns_per_file_and_rejects_only_invalid_files(
    files, folder, start, targets, caplog
):
    files.add_extract("no bytes.csv", "")
    start().awaitTermination()
    reordered_csv = SECOND_EXTRACT.replace(
        "Duration,Bike Id", "BIKE ID,Duration"
    ).replace("240,b10", "b10,240")
    files.add_extract("b [copy].csv", reordered_csv)
    files.add_extract("a.csv", FIRST_EXTRACT)
    files.add_extract("stations.csv", STATIONS_CSV)
    files.add_extract("broken.csv.gz", "made up: not compressed at all")
    for _ in range(2):
        start().awaitTermination()
    assert_both_extracts_loaded_once(targets)
    outcomes_df = folder.child("checkpoint/outcomes").read()
    file_name_expr = "substring_index(source_file, '/', -1)"
    assert row_multiset(
        outcomes_df.selectExpr(file_name_expr, "status", "left(reason, 15)")
    ) == {
        ("a.csv", "loaded", None): 1,
        ("b%20%5Bcopy%5D.csv", "loaded", None): 1,
        ("stations.csv", "rejected", "lacks Rental Id"): 1,
        ("no%20bytes.csv", "rejected", "has no readable"): 1,
        ("broken.csv.gz", "rejected", "has no readable"): 1,
    }
    assert "hires/stations.csv lacks Rental Id" in caplog.text


def test_small_files_are_read_without_relisting(files, start, targets, monkeypatch):
    for file_index in range(40):
        files.add_extract(f"{file_index}.csv", SECOND_EXTRACT)
    globbed_uris = []
    monkeypatch.setattr(
        extracts, "_glob_of", lambda uri: globbed_uris.append(uri) or uri
    )
    start().awaitTermination()
    assert row_multiset(targets.trips.read(), "bike_id") == {("b10",): 40}
    assert targets.daily.read().count() == 40
    assert not globbed_uris


def test_small_large_and_compressed_files_load_in_one_batch(
    files, folder, start, targets, monkeypatch
):
    monkeypatch.setattr(extracts, "WHOLE_FILE_BYTES", 2 * len(SECOND_EXTRACT))
    files.add_extract("small.csv", SECOND_EXTRACT)
    files.add_extract("large.csv", FIRST_EXTRACT)
    files.add_extract("unusable.csv", FIRST_EXTRACT.replace("Duration", "Seconds"))
    (files.folder / "hires" / "packed.csv.gz").write_bytes(
        gzip.compress(SECOND_EXTRACT.encode())
    )
    start().awaitTermination()
    assert row_multiset(targets.trips.read(), "bike_id") == {
        **EXPECTED_BIKE_COUNTS,
        ("b10",): 2,
    }
    assert row_multiset(folder.child("checkpoint/outcomes").read(), "reason") == {
        (None,): 3,
        ("lacks Duration",): 1,
    }


def test_each_file_has_one_outcome_after_source_log_compaction(files, folder, start):
    """Spark compacts the file source log every tenth micro-batch."""
    for file_index in range(10):
        files.add_extract(f"{file_index}.csv", "")
    start(files_per_batch=1).awaitTermination()
    assert (
        list(
            row_multiset(
                folder.child("checkpoint/outcomes").read(), "source_file"
            ).values()
        )
        == [1] * 10
    )


def test_running_stream_picks_up_station_lookup_changes(files, start, targets):
    files.add_extract("before.csv", SECOND_EXTRACT)
    query = start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        files.write("stations.csv", STATIONS_CSV.replace("51.50", "52.000"))
        os.link(
            files.write("after.csv", SECOND_EXTRACT),
            files.folder / "hires" / "after.csv",
        )
        while query.lastProgress.batchId < 1 and query.isActive:
            query.processAllAvailable()
    finally:
        query.stop()
    assert row_multiset(targets.trips.read(), "start_location") == {
        ("51.50, -0.10",): 1,
        ("52.000, -0.10",): 1,
    }


def test_new_checkpoint_does_not_overwrite_previous_batches(files, start, targets):
    files.add_extract("b.csv", SECOND_EXTRACT)
    for checkpoint in ("first", "second"):
        start(checkpoint=checkpoint).awaitTermination()
    assert row_multiset(targets.trips.read(), "bike_id") == {("b10",): 2}
