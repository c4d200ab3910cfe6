"""Consume object store notifications to request or run one load per finalized upload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalflow.operators.merge import SHARD, Sharding
from pedalflow.plans.load import LoadTargets
from pedalflow.runtime import broadcast_if_small
from pedalflow.schemas import UPLOAD_KEYS, UPLOAD_SCHEMA
from pedalflow.sources.archive import Archive
from pedalflow.sources.notifications import (
    select_finalized_uploads,
    with_object_details,
)
from pedalflow.sources.tables import Table, staged_copy
from pedalflow.sources.uploads import (
    WATCHED_PREFIX,
    has_required_headers,
    parse_uploads,
)
from pedalflow.streaming.runner import StreamRun

REQUESTS_SCHEMA = (
    f"{UPLOAD_SCHEMA}, message_id bigint, publish_time timestamp_ntz, "
    "input_file string, size_bytes bigint, content_type string"
)
LOAD_LOG_SCHEMA = (
    f"{UPLOAD_SCHEMA}, status string, "
    "trip_rows bigint, daily_rows bigint, hire_count bigint, total_duration bigint"
)
# When object versions are microsecond timestamps, new uploads land in a few partitions and leave the rest untouched.
VERSION_SHARDING = Sharding(
    "object_version", 64, block_digits=13, spread_by=UPLOAD_KEYS
)


def start_load_requests(
    events: DataFrame,
    requests_table: Table,
    run: StreamRun,
    prefix: str = WATCHED_PREFIX,
    sharding: Sharding = VERSION_SHARDING,
) -> StreamingQuery:
    """Upsert one load request per finalized upload from its earliest message, regardless of arrival order."""
    message = F.struct(
        "publish_time", "message_id", "input_file", "size_bytes", "content_type"
    )
    earliest_messages = (
        with_object_details(select_finalized_uploads(events, prefix))
        .groupBy(*UPLOAD_KEYS)
        .agg(F.min(message).alias("message"))
        .select(*UPLOAD_KEYS, "message.*")
    )
    return run.start_upserts(
        sharding.assign(earliest_messages, requests_table),
        requests_table,
        UPLOAD_KEYS,
        SHARD,
    )


def start_upload_load(
    events: DataFrame,
    archive: Archive,
    targets: LoadTargets,
    load_log: Table,
    run: StreamRun,
    prefix: str = WATCHED_PREFIX,
) -> StreamingQuery:
    """Fetch each newly finalized upload from ``archive``, append it to both target tables and log the outcome.

    The status is 'loaded', 'rejected' (invalid header) or 'absent' (not in the archive); none of these fails the
    query. Duplicate notifications are ignored, but a new version of an object counts as a new upload. Stations
    and weather are reloaded for every batch.

    The load log tracks processed uploads, so the query is stateless. Each batch writes the log last and
    ignores its own entries, so a replay loads the same uploads and overwrites the previous attempt.
    """

    def load_batch(messages: DataFrame, load_id: str) -> None:
        min_version, max_version = messages.agg(
            F.min("object_version"), F.max("object_version")
        ).first()
        # When versions increase over time, this range filter lets both scans skip all older files.
        in_range = F.col("object_version").between(min_version, max_version)
        processed = load_log.read_other_loads(UPLOAD_SCHEMA, load_id).filter(in_range)
        with staged_copy(
            messages.distinct().join(processed, list(UPLOAD_KEYS), "left_anti")
        ) as requested:
            uploads = archive.read("hire_files").filter(in_range)
            requested_keys = broadcast_if_small(requested)
            with staged_copy(
                uploads.join(requested_keys, list(UPLOAD_KEYS), "left_semi")
            ) as fetched:
                stations = archive.read("stations")
                weather = archive.read("weather")
                trips, daily = targets.load(
                    parse_uploads(fetched), stations, weather, load_id, per=UPLOAD_KEYS
                )
                load_log.append_load(
                    _build_upload_outcomes(requested, fetched, trips, daily), load_id
                )

    return run.start(
        select_finalized_uploads(events, prefix).select(*UPLOAD_KEYS), load_batch
    )


def _build_upload_outcomes(
    requested: DataFrame, fetched: DataFrame, trips: DataFrame, daily: DataFrame
) -> DataFrame:
    """Return each requested upload's load status, with totals computed from the rows actually written."""
    combined = requested
    for df in (
        fetched.select(*UPLOAD_KEYS, has_required_headers().alias("is_usable")),
        trips.select(*UPLOAD_KEYS, F.lit(True).alias("is_trip")),
        daily.select(*UPLOAD_KEYS, "hire_count", "total_duration"),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    is_usable = F.bool_or("is_usable")
    outcomes = combined.groupBy(*UPLOAD_KEYS).agg(
        F.when(is_usable, "loaded")
        .when(~is_usable, "rejected")
        .otherwise("absent")
        .alias("status"),
        F.count("is_trip").alias("trip_rows"),
        F.count("hire_count").alias("daily_rows"),
        F.sum("hire_count").alias("hire_count"),
        F.sum("total_duration").alias("total_duration"),
    )
    return outcomes.fillna(0, ["hire_count", "total_duration"])
