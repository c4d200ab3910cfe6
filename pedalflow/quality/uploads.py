"""Data quality checks on uploaded files and their upload notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.csv_text import fields, parse_header_names, lines
from pedalflow.schemas import UPLOAD_KEYS
from pedalflow.sources.notifications import select_finalized_uploads
from pedalflow.sources.uploads import (
    REQUIRED_HEADERS,
    WATCHED_PREFIX,
    is_watched,
    missing_headers,
)


def audit_files(uploads: DataFrame) -> DataFrame:
    """Report each upload's header ``status``, missing required columns and records with a wrong field count."""
    headers = F.col("names")
    header_field_count = F.get("widths", 0)
    field_counts = F.transform(
        lines("content"), lambda line: F.array_size(fields(line))
    )
    missing_columns = missing_headers(headers)
    status = (
        F.when(headers.isNull(), "empty")
        .when(missing_columns != "", "missing_columns")
        .when(headers != F.lit(REQUIRED_HEADERS), "other_layout")
        .otherwise("ok")
    )
    record_counts = {
        "records": F.greatest(F.array_size("widths") - 1, F.lit(0)),
        "short_records": F.array_size(
            F.filter("widths", lambda count: count < header_field_count)
        ),
        "long_records": F.array_size(
            F.filter("widths", lambda count: count > header_field_count)
        ),
    }
    profiled = uploads.withColumns(
        {"names": parse_header_names("content"), "widths": field_counts}
    )
    return profiled.select(
        *UPLOAD_KEYS,
        status.alias("status"),
        missing_columns.alias("missing_columns"),
        *(count.cast("bigint").alias(name) for name, count in record_counts.items()),
    )


def audit_notifications(
    events: DataFrame, stored_names: DataFrame, prefix: str = WATCHED_PREFIX
) -> DataFrame:
    """Report whether each watched object would be missed, loaded without data, reloaded or loaded once.

    ``stored_names`` has a single column of stored object names and may contain duplicates.
    """
    notification_stats = (
        select_finalized_uploads(events, prefix)
        .groupBy("object_name")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("message_id").alias("messages"),
            F.count_distinct("object_version").alias("uploads"),
            F.max("publish_time").alias("last_published"),
        )
    )
    stored_objects = (
        stored_names.toDF("object_name").filter(is_watched(prefix=prefix)).distinct()
    )
    status = (
        F.when(F.isnull("deliveries"), "unannounced")
        .when(F.isnull("is_stored"), "no_data")
        .when(F.col("deliveries") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        notification_stats.join(
            stored_objects.withColumn("is_stored", F.lit(True)), "object_name", "full"
        )
        .select(
            "object_name",
            status.alias("status"),
            "deliveries",
            "messages",
            "uploads",
            "last_published",
        )
        .fillna(0)
    )
