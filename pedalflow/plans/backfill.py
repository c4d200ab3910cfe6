"""Backfill job: rebuild the trip table from a directory of extracts, enforcing its declared schema."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalflow.functions.geo import normalize_decimal
from pedalflow.operators.conform import conform_to_schema, has_required_fields
from pedalflow.operators.trips import enrich_trips
from pedalflow.schemas import ARCHIVE_SCHEMAS, BACKFILL_SCHEMA, ROUTE_KEYS
from pedalflow.sources.extracts import Extracts, read_stations
from pedalflow.sources.tables import AnyTable, swap_in_flagged

RECORD_SCHEMA = ARCHIVE_SCHEMAS["hires"]
# With the defaults, a record with a very long field (e.g. from an unclosed quote) would be parsed as nulls.
JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "mode": "FAILFAST"}


def run_backfill(
    spark: SparkSession,
    extracts: Extracts,
    station_file: str,
    trip_table: AnyTable,
    reject_table: AnyTable,
) -> None:
    """Overwrite the trip table from the extracts. The job is idempotent.

    The declared schema stores dates rather than timestamps and requires a rental id. Records without one
    overwrite ``reject_table`` as raw strings. Coordinates are normalized as numbers.

    Enriched trips and rejects are staged in a single pass over the extracts, so a corrupt extract fails the
    job before any table is modified.
    """
    coordinates = {name: normalize_decimal(name) for name in ("latitude", "longitude")}
    stations_df = read_stations(spark, station_file).withColumns(coordinates)
    flagged_df = extracts.read(spark).withColumn(
        "complete", has_required_fields(BACKFILL_SCHEMA)
    )
    with swap_in_flagged(
        trip_table, _build_trips_and_rejects(flagged_df, stations_df), "complete"
    ) as rejected_df:
        records_df = rejected_df.select(
            F.from_json("rental_id", RECORD_SCHEMA, JSON_OPTIONS).alias("record")
        )
        reject_table.replace(records_df.select("record.*").hint("rebalance"))


def _build_trips_and_rejects(
    flagged_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Return enriched trips for the ``complete`` records, plus one row per rejected record.

    A single write needs a single schema, so each reject is serialized as JSON into its unused ``rental_id``.
    Rejects are given a placeholder station so that the station join neither drops nor duplicates them.
    """
    placeholder_id = F.lit(uuid.uuid4().hex)
    placeholder_df = stations_df.sparkSession.range(1, numPartitions=1).select(
        placeholder_id.alias("id")
    )
    reject_overrides = {
        "rental_id": F.to_json(F.struct(RECORD_SCHEMA.names)),
        **dict.fromkeys(ROUTE_KEYS, placeholder_id),
    }
    records_df = flagged_df.withColumns(
        {
            name: F.when(F.col("complete"), F.col(name)).otherwise(value)
            for name, value in reject_overrides.items()
        }
    )
    trips_df = enrich_trips(
        records_df, stations_df.unionByName(placeholder_df, allowMissingColumns=True)
    )
    return conform_to_schema(
        trips_df, StructType([*BACKFILL_SCHEMA, flagged_df.schema["complete"]])
    )
