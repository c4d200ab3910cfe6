"""Streaming tables after two input batches, where the second has late rows and is replayed after a failure.

The second batch's files are backdated by years to simulate a restore. All test data is synthetic.
"""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pedalflow.plans.datasets import Datasets
from pedalflow.streaming import distinct, jobs, monitors, totals, uploads
from pedalflow.streaming.runner import StreamRun
from tests.archives import STATIONS, write_archive
from tests.comparison import row_multiset
from tests.executed_plans import executed_tasks
from tests.sample_files import SECOND_EXTRACT


class FailingRun(StreamRun):
    """Writes a micro-batch and fails before the checkpoint commit, so the next run replays it."""

    def start(self, stream, write_batch, mode="append"):
        def write_and_fail(batch_df, load_id):
            write_batch(batch_df, load_id)
            raise OSError("lost before the commit")

        return super().start(stream, write_and_fail, mode)


def make_hire_row(rental_id, day, start_station, end_station, source_file):
    start, end = f"{day} 08:00", f"{day} 08:01"
    return (
        rental_id,
        "60",
        "bike",
        end,
        end_station,
        None,
        start,
        start_station,
        None,
        source_file,
    )


def make_finalize_notification(message_id, publish_time, object_id, version=1):
    attributes = {
        "bucket_id": "lake",
        "object_id": object_id,
        "event_type": "OBJECT_FINALIZE",
    }
    return message_id, publish_time, attributes, version, f'{{"size": "{message_id}"}}'


WEATHER_DAYS = ("2021-12-27", "2021-12-30", "2022-01-03", "2022-01-10")
FIRST_BATCH = {
    "stations": STATIONS,
    "weather": [(day, "5", None, None, "0", None) for day in WEATHER_DAYS],
    "hires": [
        make_hire_row("1", "27/12/2021", "1", "1", "hires/a.csv"),
        make_hire_row("2", "10/01/2022", "1", "2", "hires/a.csv"),
        make_hire_row(None, "10/01/2022", "1", "1", "hires/a.csv"),
    ],
    "hire_files": [
        ("hires/a.csv", 1, SECOND_EXTRACT),
        ("hires/b.csv", 1, "Rental Id\n1\n"),
    ],
    "upload_events": [
        make_finalize_notification(10, datetime(2022, 1, 20), "hires/a.csv"),
        make_finalize_notification(11, datetime(2022, 1, 12), "hires/b.csv"),
        make_finalize_notification(12, datetime(2022, 1, 12), "staging/c.csv"),
    ],
}
SECOND_BATCH = {
    "hires": [
        make_hire_row("2", "10/01/2022", "1", "2", "hires/b.csv"),
        make_hire_row("2", "10/01/2022", "2", "1", "hires/b.csv"),
        make_hire_row(None, "10/01/2022", "1", "1", "hires/b.csv"),
        make_hire_row("3", "03/01/2022", "1", "1", "hires/b.csv"),
    ],
    "upload_events": [
        make_finalize_notification(10, datetime(2022, 1, 20), "hires/a.csv"),
        make_finalize_notification(13, datetime(2022, 1, 12), "hires/a.csv"),
        make_finalize_notification(14, datetime(2022, 2, 1), "hires/a.csv", version=2),
    ],
}


@pytest.fixture
def follow(spark, tmp_path, folder):
    def run_both_batches(job):
        archive = tmp_path / "archive"
        checkpoint = str(tmp_path / "checkpoint")
        datasets = Datasets(spark, write_archive(archive, **FIRST_BATCH))
        job(datasets, folder, StreamRun(checkpoint)).awaitTermination()
        first_batch_files = set(archive.glob("*/*"))
        datasets = Datasets(spark, write_archive(archive, **SECOND_BATCH))
        for new_file in set(archive.glob("*/*")) - first_batch_files:
            os.utime(new_file, (10**9, 10**9))
        with pytest.raises(StreamingQueryException, match="lost before the commit"):
            job(datasets, folder, FailingRun(checkpoint)).awaitTermination()
        job(datasets, folder, StreamRun(checkpoint)).awaitTermination()
        return folder

    return run_both_batches


def read_sorted_rows(table, schema, *columns):
    return sorted(row_multiset(table.read(schema), *columns).elements())


def test_late_trips_are_upserted_into_daily_totals(follow):
    assert read_sorted_rows(follow(jobs.daily_totals), totals.DAILY_TOTALS_SCHEMA) == [
        (date(2021, 12, 27), 1, 60, 1),
        (date(2022, 1, 3), 1, 60, 1),
        (date(2022, 1, 10), 3, 300, 2),
    ]


def test_each_hire_is_counted_in_seven_sliding_windows(follow):
    windows = read_sorted_rows(
        follow(jobs.rolling_week_demand), totals.ROLLING_DEMAND_SCHEMA
    )
    assert len(windows) == 4 * 7
    assert sum(hire_count for *_, hire_count, _ in windows) == 5 * 7
    assert ("1", date(2022, 1, 3), date(2022, 1, 10), 1, 60) in windows
    assert ("1", date(2022, 1, 4), date(2022, 1, 11), 2, 120) in windows


def test_out_of_order_ride_updates_bike_totals_but_not_last_dock(follow):
    docks_df = totals.get_current_docks(follow(jobs.bike_last_dock))
    assert row_multiset(docks_df) == {
        ("bike", "2", datetime(2022, 1, 10, 8, 1), 7, 420): 1
    }


def test_deduplication_keeps_corrections_and_null_ids(follow):
    records_df = follow(jobs.distinct_trips).read(distinct.RECORDS_SCHEMA)
    assert row_multiset(records_df, "rental_id") == {
        ("1",): 1,
        ("2",): 2,
        ("3",): 1,
        (None,): 2,
    }


def test_distinct_trips_shuffles_each_record_once(spark, tmp_path, folder):
    hires = [
        make_hire_row(str(i % 1500 * 997), "03/01/2022", "1", "2", "a.csv")
        for i in range(2000)
    ]
    datasets = Datasets(spark, write_archive(tmp_path / "archive", hires=hires))
    with executed_tasks(spark, tmp_path) as task_metrics:
        jobs.distinct_trips(
            datasets, folder, StreamRun(str(tmp_path / "checkpoint"))
        ).awaitTermination()
    assert folder.read(distinct.RECORDS_SCHEMA).count() == 1500
    assert sum(task_metrics["rows_shuffled"]) == len(hires)
    shard_dirs = list(Path(folder.path).glob("*/shard=*"))
    assert len(list(Path(folder.path).rglob("part-*"))) < 2 * len(shard_dirs)


def test_earlier_notification_updates_lag_of_processed_trips(follow):
    lags = read_sorted_rows(follow(jobs.arrival_lag), monitors.LAG_SCHEMA)
    assert lags == [(2, 5, 5 / 7), (9, 1, 6 / 7), (16, 1, 1)]


def test_late_trips_update_running_forecast_score(follow):
    scores = read_sorted_rows(
        follow(jobs.forecast_monitor).child("scores"), monitors.SCORES_SCHEMA
    )
    assert scores == [
        (date(2022, 1, 3), 1, 1, 0, 0),
        (date(2022, 1, 10), 3, 1, 100, 50),
    ]


def test_upload_requests_are_deduplicated_to_earliest_message(follow):
    columns = "input_file", "object_version", "size_bytes"
    requests = read_sorted_rows(
        follow(jobs.upload_requests), uploads.REQUESTS_SCHEMA, *columns
    )
    assert requests == [
        ("lake/hires/a.csv", 1, 13),
        ("lake/hires/a.csv", 2, 14),
        ("lake/hires/b.csv", 1, 11),
    ]


def test_each_notified_upload_is_loaded_once_and_logged(follow):
    output = follow(jobs.upload_load)
    assert read_sorted_rows(output.child("log"), uploads.LOAD_LOG_SCHEMA) == [
        ("hires/a.csv", 1, "loaded", 1, 1, 1, 240),
        ("hires/a.csv", 2, "absent", 0, 0, 0, 0),
        ("hires/b.csv", 1, "rejected", 0, 0, 0, 0),
    ]
    assert (
        output.child("trips").read().count()
        == output.child("daily").read().count()
        == 1
    )


def test_batch_byte_limit_defers_files_without_dropping_them(spark, tmp_path, folder):
    for batch in (FIRST_BATCH, SECOND_BATCH):
        archive = write_archive(tmp_path / "archive", **batch)
    datasets = Datasets(spark, archive, bytes_per_batch=1)
    query = jobs.bike_last_dock(
        datasets, folder, StreamRun(str(tmp_path / "checkpoint"))
    )
    query.awaitTermination()
    assert sorted(progress.numInputRows for progress in query.recentProgress) == [3, 4]
    assert totals.get_current_docks(folder).first().rides == 7


@pytest.mark.parametrize("job", [jobs.distinct_trips, jobs.bike_last_dock])
def test_batch_of_new_keys_does_not_rewrite_existing_rows(spark, tmp_path, folder, job):
    def ingest_batch(*keys: str) -> set[Path]:
        hires = [(key, "60", key, *FIRST_BATCH["hires"][0][3:]) for key in keys]
        datasets = Datasets(spark, write_archive(tmp_path / "archive", hires=hires))
        job(
            datasets, folder, StreamRun(str(tmp_path / "checkpoint"))
        ).awaitTermination()
        return set(Path(folder.path).rglob("part-*"))

    ingest_batch(*"1234")
    existing_files = ingest_batch(*"5678")
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in ingest_batch("9") - existing_files
        )
        == 1
    )
    assert len(row_multiset(folder.read("bike_id string"))) == 9


def test_lag_summary_count_stays_bounded_across_batches(spark, tmp_path, folder):
    for _ in range(6):
        archive = write_archive(tmp_path / "archive", **FIRST_BATCH)
    run = StreamRun(str(tmp_path / "checkpoint"))
    jobs.arrival_lag(
        Datasets(spark, archive, bytes_per_batch=1), folder, run
    ).awaitTermination()
    assert read_sorted_rows(folder, monitors.LAG_SCHEMA, "lag_days", "trip_rows") == [
        (10, 12),
        (24, 6),
    ]
    assert len(list(Path(run.checkpoint, "summaries").iterdir())) == 3
