"""Restate the daily table from the stored trips, without rereading any extract.

These jobs rewrite rows of earlier loads, so both tables must be path-based. Changes are applied per load
and day, since each such pair was built from a single version of the weather data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.merge import prune_to_partitions, replace_groups
from pedalflow.operators.rollup import (
    LABEL_COLUMNS,
    STATION_DAY_KEYS,
    TOTAL_COLUMNS,
    daily_rollup,
    build_daily_table_rows,
)
from pedalflow.operators.weather import parse_weather
from pedalflow.plans.load import LoadTargets
from pedalflow.runtime import broadcast_if_small, checkpoint_reliably
from pedalflow.schemas import TRIP_COLUMNS
from pedalflow.sources.tables import LOAD_ID, Table, staged_copy

# Recovered trips are stored under their original load id plus this suffix.
RECOVERED_SUFFIX = "-recovered"
LOAD_DAY_KEYS = [LOAD_ID, "start_date"]


def apply_weather_updates(targets: LoadTargets, weather: DataFrame) -> DataFrame:
    """Restate the daily table as if every load had used ``weather``, and return each day's ``action``.

    A day is 'added' if it had no weather before, 'removed' if it has none now, 'restated' if its weather rows
    differ in any load, and otherwise 'kept'. Only loads with a changed day are rewritten, so reapplying
    the same weather is a no-op. Change detection reads only one column of the trip table.
    """
    trips = _read_trips_with_load_id(targets)
    parsed_weather = parse_weather(weather)
    daily = targets.daily.read_loads()
    rollup_keys = [*STATION_DAY_KEYS, *_lineage_columns(trips)]
    stored_digests = (
        _weather_digests(daily.drop(*LABEL_COLUMNS, *TOTAL_COLUMNS), rollup_keys)
        .select(*LOAD_DAY_KEYS, "digest")
        .distinct()
    )
    new_digests = _weather_digests(parsed_weather, ["start_date"]).withColumnRenamed(
        "digest", "wanted"
    )
    action = (
        F.when(F.isnull("digest"), "added")
        .when(F.isnull("wanted"), "removed")
        .when(F.col("digest") == F.col("wanted"), "kept")
        .otherwise("restated")
    )
    expected = (
        trips.select(*LOAD_DAY_KEYS)
        .distinct()
        .join(broadcast_if_small(new_digests), "start_date")
    )
    actions = checkpoint_reliably(
        expected.join(stored_digests, LOAD_DAY_KEYS, "full").select(
            *LOAD_DAY_KEYS, action.alias("action")
        )
    )
    restate_days(targets, weather, actions.filter("action != 'kept'"))
    overall_action = F.when(
        F.min("action") == F.max("action"), F.min("action")
    ).otherwise("restated")
    return actions.groupBy("start_date").agg(overall_action.alias("action"))


def restate_days(targets: LoadTargets, weather: DataFrame, days: DataFrame) -> None:
    """Recompute the daily rows of each given ``load_id`` and ``start_date`` from its trips and replace them."""
    trips = _read_trips_with_load_id(targets)
    lineage_columns = _lineage_columns(trips)
    with staged_copy(days.select(*LOAD_DAY_KEYS).distinct()) as affected_days:
        pruned_trips = prune_to_partitions(trips, affected_days, LOAD_ID)
        affected_trips = pruned_trips.join(
            broadcast_if_small(affected_days), LOAD_DAY_KEYS, "left_semi"
        )
        recomputed = build_daily_table_rows(
            daily_rollup(affected_trips, lineage_columns), weather, lineage_columns
        )
        replace_groups(targets.daily, recomputed, affected_days, LOAD_ID)


def require_path_tables(targets: LoadTargets) -> None:
    """Raise unless the trip and daily tables are path-based, and complete any interrupted rewrite."""
    for table in (targets.trips, targets.daily):
        if not isinstance(table, Table):
            raise ValueError(
                "Only tables at a path can be restated; rebuild others instead."
            )
        table.recover()


def _read_trips_with_load_id(targets: LoadTargets) -> DataFrame:
    """Read the stored trips with their original load id and with ``start_date`` cast to a date."""
    require_path_tables(targets)
    original_load_id = F.regexp_replace(LOAD_ID, f"{RECOVERED_SUFFIX}$", "")
    return targets.trips.read_loads().withColumns(
        {LOAD_ID: original_load_id, "start_date": F.to_date("start_date")}
    )


def _lineage_columns(trips: DataFrame) -> list[str]:
    return [name for name in trips.columns if name not in TRIP_COLUMNS]


def _weather_digests(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Hash non-key columns into one ``digest`` per key. Row and column order are ignored; duplicates count."""
    readings = F.to_json(
        F.struct(*(f"`{name}`" for name in sorted(set(rows.columns) - set(keys))))
    )
    return rows.groupBy(*keys).agg(
        F.sum(F.xxhash64(readings).cast("decimal(20)")).alias("digest")
    )
