"""Streaming aggregates over raw trips, updated in place when extracts arrive late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalflow.operators.trips import enrich_trips, parse_trips, drop_unparsed_trips
from pedalflow.schemas import STATION_KEYS
from pedalflow.sources.tables import Table
from pedalflow.streaming.levels import add_batch
from pedalflow.streaming.runner import StreamRun, parse_batch_number

DAILY_TOTALS_SCHEMA = (
    "start_date date, hire_count bigint, total_duration bigint, station_count bigint"
)
ROLLING_DEMAND_SCHEMA = "start_station_id string, window_start date, window_end date, hire_count bigint, total_duration bigint"
LAST_DOCK_SCHEMA = "bike_id string, station_id string, last_docked timestamp_ntz, rides bigint, total_duration bigint"
YEAR_COLUMN = "start_year"


def start_daily_totals(
    raw_trips: DataFrame, stations: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain city-wide daily totals of hires, ride duration and active stations.

    Streaming queries do not support exact distinct counts, so each day's state holds the set of its start
    stations, which is bounded by the size of the station list.
    """
    daily = (
        drop_unparsed_trips(enrich_trips(raw_trips, stations), "start_date")
        .groupBy(F.to_date("start_date").alias("start_date"))
        .agg(
            F.count("rental_id").alias("hire_count"),
            F.sum("duration").alias("total_duration"),
            F.array_size(F.collect_set("start_station_id"))
            .cast("bigint")
            .alias("station_count"),
        )
    )
    return run.start_upserts(
        daily.withColumn(YEAR_COLUMN, F.year("start_date")),
        table,
        ["start_date"],
        YEAR_COLUMN,
    )


def start_rolling_demand(
    raw_trips: DataFrame, table: Table, run: StreamRun, days: int = 7
) -> StreamingQuery:
    """Maintain hire totals per station over windows of ``days`` calendar days, sliding by one day."""
    hires = drop_unparsed_trips(
        parse_trips(raw_trips.dropna(subset=["rental_id", *STATION_KEYS])), "start_date"
    )
    demand = (
        hires.withColumn("start_day", F.to_date("start_date"))
        .withColumn("days_in", F.explode(F.lit(list(range(days)))))
        .groupBy(
            *STATION_KEYS, F.date_sub("start_day", "days_in").alias("window_start")
        )
        .agg(
            F.count("*").alias("hire_count"), F.sum("duration").alias("total_duration")
        )
        .withColumns(
            {
                "window_end": F.date_add("window_start", days),
                YEAR_COLUMN: F.year("window_start"),
            }
        )
    )
    return run.start_upserts(
        demand, table, [*STATION_KEYS, "window_start"], YEAR_COLUMN
    )


def start_last_dock(
    raw_trips: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain each bike's latest dock, dock time and ride totals. An older ride never overrides a newer dock.

    Each batch adds a new row version for every bike it updates, and superseded versions are removed by
    periodic compaction. Use ``get_current_docks`` to read the latest row per bike.
    """
    completed_trips = drop_unparsed_trips(
        parse_trips(raw_trips.dropna(subset=["bike_id", "end_station_id"])), "end_date"
    )
    last_dock = F.max(F.struct("end_date", "end_station_id"))
    bike_state = completed_trips.groupBy("bike_id").agg(
        last_dock["end_station_id"].alias("station_id"),
        last_dock["end_date"].alias("last_docked"),
        F.count("*").alias("rides"),
        F.sum("duration").alias("total_duration"),
    )

    def write_batch(updates: DataFrame, load_id: str) -> None:
        add_batch(table, updates, parse_batch_number(load_id), _latest_per_bike)

    return run.start_stateful(bike_state, write_batch, "update")


def get_current_docks(table: Table) -> DataFrame:
    """Return the latest row per bike from a table written by ``start_last_dock``."""
    return _latest_per_bike(table.read(LAST_DOCK_SCHEMA))


def _latest_per_bike(versions: DataFrame) -> DataFrame:
    """Select the latest row per bike by ride count, which increases with every update."""
    latest = F.max_by(F.struct("*"), "rides").alias("latest")
    return versions.groupBy("bike_id").agg(latest).select("latest.*")
