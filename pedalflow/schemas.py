"""Schemas and column names for the inputs and stored tables."""

from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

# Maps trip extract headers, in their usual order, to column names.
TRIP_HEADERS = {
    "Rental Id": "rental_id",
    "Duration": "duration",
    "Bike Id": "bike_id",
    "End Date": "end_date",
    "EndStation Id": "end_station_id",
    "EndStation Name": "end_station_name",
    "Start Date": "start_date",
    "StartStation Id": "start_station_id",
    "StartStation Name": "start_station_name",
}
RAW_TRIP_COLUMNS = tuple(TRIP_HEADERS.values())

TRIP_SCHEMA = (
    "rental_id string, duration int, bike_id string, "
    "start_date timestamp_ntz, start_station_id string, start_station_name string, start_location string, "
    "end_date timestamp_ntz, end_station_id string, end_station_name string, end_location string"
)

# Trip table schema used by the backfill: dates instead of timestamps, and a non-nullable rental id.
BACKFILL_SCHEMA = StructType(
    [
        StructField("rental_id", StringType(), nullable=False),
        StructField("duration", IntegerType()),
        StructField("bike_id", StringType()),
        StructField("start_date", DateType()),
        StructField("start_station_id", StringType()),
        StructField("start_station_name", StringType()),
        StructField("start_location", StringType()),
        StructField("end_date", DateType()),
        StructField("end_station_id", StringType()),
        StructField("end_station_name", StringType()),
        StructField("end_location", StringType()),
    ]
)
TRIP_COLUMNS = tuple(BACKFILL_SCHEMA.names)

STATION_KEYS = ("start_station_id",)
ROUTE_KEYS = ("start_station_id", "end_station_id")
UPLOAD_KEYS = ("object_name", "object_version")
UPLOAD_SCHEMA = "object_name string, object_version bigint"
REGRESSORS = ("prcp", "tavg", "holiday")


def string_schema(*names: str) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


ARCHIVE_SCHEMAS = {
    "hires": string_schema(*RAW_TRIP_COLUMNS, "source_file"),
    "hire_files": f"{UPLOAD_SCHEMA}, content string",
    "upload_events": (
        "message_id bigint, publish_time timestamp_ntz, "
        "attributes struct<bucket_id: string, object_id: string, event_type: string>, "
        "object_version bigint, payload string"
    ),
    "stations": string_schema(
        "id", "name", "latitude", "longitude", "docks_count", "install_date"
    ),
    "weather": string_schema("date", "tavg", "tmin", "tmax", "prcp", "wspd"),
    "bank_holidays": "holiday_date date, holiday_name string",
}
