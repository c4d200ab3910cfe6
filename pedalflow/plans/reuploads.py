"""Replace an extract's trips when it is re-uploaded, instead of duplicating them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.merge import SHARD, Sharding, replace_groups
from pedalflow.operators.trips import enrich_trips
from pedalflow.runtime import broadcast_if_small
from pedalflow.schemas import TRIP_SCHEMA, UPLOAD_KEYS, UPLOAD_SCHEMA
from pedalflow.sources.tables import Table
from pedalflow.sources.uploads import has_required_headers, parse_uploads

UPLOADED_TRIP_SCHEMA = f"{TRIP_SCHEMA}, {UPLOAD_SCHEMA}"


def apply_uploads(
    uploads: DataFrame,
    stations: DataFrame,
    trip_table: Table,
    version_log: Table,
    sharding: Sharding,
) -> None:
    """Load the latest valid version of each object, unless that version or a later one is already loaded.

    A version with an invalid header is skipped. One with no records still deletes the previous version's
    trips, which is why versions are tracked in a separate table. The log is written last, so a rerun
    completes any run that failed part-way. ``sharding`` must be keyed on ``object_name``.
    """
    new_versions = Table.scratch(trip_table.spark, "new-versions").store(
        _find_newer_versions(uploads, version_log)
    )
    new_uploads = uploads.join(
        broadcast_if_small(new_versions), list(UPLOAD_KEYS), "left_semi"
    )
    trips = sharding.assign(
        enrich_trips(parse_uploads(new_uploads), stations), trip_table
    )
    replace_groups(
        trip_table,
        trips,
        sharding.assign(new_versions.select("object_name"), trip_table),
        SHARD,
    )
    version_log.append(new_versions)


def _find_newer_versions(uploads: DataFrame, version_log: Table) -> DataFrame:
    valid_versions = uploads.filter(has_required_headers()).select(*UPLOAD_KEYS)
    loaded_versions = version_log.read(UPLOAD_SCHEMA).withColumn(
        "loaded", F.col("object_version")
    )
    return (
        valid_versions.unionByName(loaded_versions, allowMissingColumns=True)
        .groupBy("object_name")
        .agg(
            F.max("object_version").alias("object_version"),
            F.max("loaded").alias("loaded"),
        )
        .filter("object_version IS DISTINCT FROM loaded")
        .drop("loaded")
    )
