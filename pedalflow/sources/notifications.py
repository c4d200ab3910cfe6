"""Object store notifications. These functions accept both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.sources.uploads import WATCHED_PREFIX, is_watched

# Event types for a completed upload and a deleted object.
FINALIZE_EVENT_TYPE = "OBJECT_FINALIZE"
DELETE_EVENT_TYPE = "OBJECT_DELETE"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def select_finalized_uploads(
    events: DataFrame, prefix: str = WATCHED_PREFIX
) -> DataFrame:
    """Return one row per delivery of a finalize notification for an object under ``prefix``."""
    is_finalized = F.col("attributes.event_type") == FINALIZE_EVENT_TYPE
    return events.filter(
        is_finalized & is_watched("attributes.object_id", prefix)
    ).select(
        F.col("attributes.object_id").alias("object_name"),
        "object_version",
        "message_id",
        "publish_time",
        F.concat("attributes.bucket_id", F.lit("/"), "attributes.object_id").alias(
            "input_file"
        ),
        "payload",
    )


def get_latest_object_states(events: DataFrame) -> DataFrame:
    """Return each ``object_name`` in the events with an ``is_deleted`` flag for its highest version."""
    event_type = F.col("attributes.event_type")
    latest = F.max(
        F.struct(
            "object_version", (event_type == DELETE_EVENT_TYPE).alias("is_deleted")
        )
    )
    by_object = events.filter(
        event_type.isin(FINALIZE_EVENT_TYPE, DELETE_EVENT_TYPE)
    ).groupBy("attributes.object_id")
    return by_object.agg(latest["is_deleted"]).toDF("object_name", "is_deleted")


def with_object_details(notifications: DataFrame) -> DataFrame:
    """Replace the JSON payload with ``size_bytes`` and ``content_type``, both null if it is malformed."""
    # Parse as a one-element array, so that trailing text after the object is an error instead of being ignored.
    wrapped = F.concat(F.lit("["), "payload", F.lit("]"))
    parsed = F.from_json(
        wrapped,
        "array<struct<size: string, contentType: string>>",
        _STRICT_JSON_OPTIONS,
    )
    is_object = F.col("payload").rlike(r"(?s)^\s*\{.*\}\s*\z") & (
        F.array_size("parsed") == 1
    )
    size = F.col("details.size")
    return (
        notifications.withColumn("parsed", parsed)
        .withColumn("details", F.when(is_object, F.get("parsed", 0)))
        .withColumn(
            "size_bytes", F.when(size.rlike(r"^\d+\z"), size.try_cast("bigint"))
        )
        .withColumn("content_type", F.col("details.contentType"))
        .drop("payload", "parsed", "details")
    )
