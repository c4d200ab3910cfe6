"""Uploads: small extracts held whole, as rows of ``object_name``, ``object_version`` and ``content``.

Depots lay their files out differently, so each upload's columns are bound by its own header. Uploads
are parsed independently of each other, in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.csv_text import field_value, fields, parse_header_names, lines
from pedalflow.schemas import RAW_TRIP_COLUMNS, TRIP_HEADERS, UPLOAD_KEYS

# Uploads under this object store prefix trigger loads.
WATCHED_PREFIX = "hires/"
REQUIRED_HEADERS = [header.lower() for header in TRIP_HEADERS]


def is_watched(column: str = "object_name", prefix: str = WATCHED_PREFIX) -> Column:
    """Check whether an object name starts with the prefix that triggers loads. The match is case-sensitive."""
    return F.col(column).startswith(prefix)


def has_required_headers() -> Column:
    """Check whether the header of an upload's ``content`` has all nine required columns."""
    missing = F.array_except(F.lit(REQUIRED_HEADERS), parse_header_names("content"))
    return F.array_size(missing).eqNullSafe(0)


def missing_headers(names: Column) -> Column:
    """Return the required columns missing from a header's lowercase ``names``, separated by commas."""
    missing = (
        F.when(F.array_contains(names, name.lower()), None).otherwise(name)
        for name in TRIP_HEADERS
    )
    return F.concat_ws(",", *missing)


def header_positions(names: Column) -> Column:
    """Return the 1-based position of each required column's first occurrence in a header."""
    return F.array(*(F.array_position(names, name) for name in REQUIRED_HEADERS)).cast(
        "array<int>"
    )


def parse_uploads(uploads: DataFrame, keys: Sequence[str] = UPLOAD_KEYS) -> DataFrame:
    """Parse uploads that have the required headers into one row of ``keys`` and raw trip columns per record.

    A duplicate header name maps to its first occurrence. Fields missing from a short record are null.
    """
    valid_df = uploads.filter(has_required_headers()).withColumn(
        "names", parse_header_names("content")
    )
    positions = header_positions(F.col("names"))
    # Splitting inside the generator prevents downstream filters from splitting each line once per predicate.
    split_lines = F.posexplode(F.transform(lines("content"), fields)).alias(
        "line_no", "fields"
    )
    records_df = valid_df.withColumn("positions", positions).select(
        *keys, "positions", split_lines
    )
    trip_columns = (
        field_value(F.try_element_at("fields", F.get("positions", index))).alias(name)
        for index, name in enumerate(RAW_TRIP_COLUMNS)
    )
    return records_df.filter("line_no > 0").select(*keys, *trip_columns)
