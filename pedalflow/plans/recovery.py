"""Recover trips that loads dropped because a station id was malformed or not yet in the station list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.parsing import normalize_id
from pedalflow.operators.merge import prune_to_partitions, replace_groups
from pedalflow.operators.trips import (
    enrich_trips,
    join_stations,
    count_station_listings,
    find_unmatched_trips,
)
from pedalflow.plans.load import LoadTargets
from pedalflow.plans.restatement import (
    LOAD_DAY_KEYS,
    RECOVERED_SUFFIX,
    require_path_tables,
    restate_days,
)
from pedalflow.runtime import checkpoint_reliably
from pedalflow.schemas import ROUTE_KEYS
from pedalflow.sources.tables import LOAD_ID, Table

RAW_ID_COLUMNS = {f"raw_{name}": name for name in ROUTE_KEYS}


def recover_dropped_trips(
    dropped: Table,
    stations: DataFrame,
    weather: DataFrame,
    targets: LoadTargets,
    output: Table,
) -> DataFrame:
    """Add dropped rows with repairable ids to the trip and daily tables, as if originally loaded.

    Ids in the station list are unchanged. Others are stripped of spaces, a trailing ``.0`` and leading zeros.
    Two tables are written under ``output``: ``unrepaired`` (rows still unmatched) and ``recovered`` (every
    trip recovered so far, with its raw ids and its original load id in ``came_with``). The latter is returned.

    ``dropped`` is never modified, and ``recovered`` is written last. Only the diff against ``recovered`` is
    applied, so reruns are idempotent and complete any run that failed part-way.
    """
    require_path_tables(targets)
    repaired = _repair_ids(
        dropped.read_loads().withColumnRenamed(LOAD_ID, "came_with"), stations
    )
    trips = checkpoint_reliably(enrich_trips(repaired, stations))
    recovery_log = output.child("recovered")
    applied = recovery_log.read(trips.schema)
    diff = trips.exceptAll(applied).union(applied.exceptAll(trips))
    affected_days = checkpoint_reliably(
        diff.select("came_with", F.to_date("start_date"))
        .toDF(*LOAD_DAY_KEYS)
        .distinct()
    )

    load_ids = affected_days.select(
        F.concat(LOAD_ID, F.lit(RECOVERED_SUFFIX)).alias(LOAD_ID)
    ).distinct()
    rows = trips.withColumn(
        LOAD_ID, F.concat("came_with", F.lit(RECOVERED_SUFFIX))
    ).drop("came_with", *RAW_ID_COLUMNS)
    replace_groups(
        targets.trips, prune_to_partitions(rows, load_ids, LOAD_ID), load_ids, LOAD_ID
    )
    restate_days(targets, weather, affected_days)

    original_ids = {name: F.col(raw_name) for raw_name, name in RAW_ID_COLUMNS.items()}
    unrepaired = (
        find_unmatched_trips(repaired, stations)
        .withColumns(original_ids)
        .drop(*RAW_ID_COLUMNS)
    )
    output.child("unrepaired").replace(unrepaired)
    return recovery_log.store(trips)


def _repair_ids(rows: DataFrame, stations: DataFrame) -> DataFrame:
    listings = count_station_listings(stations)
    for raw_name, name in RAW_ID_COLUMNS.items():
        rows = join_stations(
            rows.withColumn(raw_name, F.col(name)), name, listings, "left"
        )
        rows = rows.withColumn(
            name,
            F.when(F.isnull("listings"), normalize_id(name)).otherwise(F.col(name)),
        )
        rows = rows.drop("listings")
    return rows
