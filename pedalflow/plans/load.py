"""Incremental load: append CSV extracts to the trip table and their rollups to the daily table."""

import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pedalflow.operators.rollup import FILE_KEYS, daily_rollup, build_daily_table_rows
from pedalflow.operators.trips import enrich_trips, find_unmatched_trips
from pedalflow.sources.extracts import Extracts, read_stations, read_weather
from pedalflow.sources.tables import AnyTable, staged_copy, swap_in_load

REBUILD_ID = "rebuild"

# Writes a DataFrame to a table and returns the rows as written.
WriteFn = Callable[[AnyTable, DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadTargets:
    """The two target tables of every load, whether it is run manually or triggered by a file arrival.

    If ``dropped`` is set, raw rows with a null or unmatched station id are quarantined there.
    """

    trips: AnyTable
    daily: AnyTable
    dropped: AnyTable | None = None

    def load(
        self,
        raw_df: DataFrame,
        stations: DataFrame,
        weather: DataFrame,
        load_id: str,
        per: Sequence[str] = FILE_KEYS,
    ) -> tuple[DataFrame, DataFrame]:
        """Append enriched trips, then their daily rollup with extra keys ``per``, and return both as written.

        The rollup reads back the trips just written, so the raw data is parsed once without caching and the
        tables stay consistent even if the inputs change mid-run. Reusing a ``load_id`` replaces that load's
        rows, so a retry completes a load that failed between its two writes.
        """

        def append(table: AnyTable, df: DataFrame) -> DataFrame:
            return table.append_load(df, load_id)

        with staged_copy(raw_df) if self.dropped else nullcontext(raw_df) as source_df:
            return self._fill(source_df, stations, weather, per, append)

    def rebuild(
        self, raw_df: DataFrame, stations: DataFrame, weather: DataFrame
    ) -> None:
        """Overwrite the tables with a single load of ``raw_df``, which is fully read before any table changes.

        The input is staged as enriched trips, or as raw records if it is also needed for the dropped rows.
        """

        def overwrite(table: AnyTable, df: DataFrame) -> DataFrame:
            if table is self.trips and not self.dropped:
                return swap_in_load(table, df, REBUILD_ID)
            return table.replace_loads(df, REBUILD_ID)

        with staged_copy(raw_df) if self.dropped else nullcontext(raw_df) as source_df:
            self._fill(source_df, stations, weather, FILE_KEYS, overwrite)

    def _fill(
        self,
        raw_df: DataFrame,
        stations: DataFrame,
        weather: DataFrame,
        per: Sequence[str],
        write: WriteFn,
    ) -> tuple[DataFrame, DataFrame]:
        if self.dropped:
            write(
                self.dropped, find_unmatched_trips(raw_df, stations).hint("rebalance")
            )
        trips_df = write(self.trips, enrich_trips(raw_df, stations))
        return trips_df, write(
            self.daily,
            build_daily_table_rows(daily_rollup(trips_df, per), weather, per),
        )


def run_load(
    spark: SparkSession,
    extracts: Extracts,
    station_file: str,
    weather_file: str,
    targets: LoadTargets,
    load_id: str | None = None,
) -> str:
    """Load one or more extracts and return the load id. Missing tables are created and existing rows are kept.

    Each extract is rolled up separately, so loading files together or one by one gives the same tables. Pass
    a ``load_id`` to make retries of a scheduled run idempotent; without one, every call is a new load.
    """
    stations = read_stations(spark, station_file)
    weather = read_weather(spark, weather_file)
    load_id = load_id or uuid.uuid4().hex
    targets.load(extracts.read(spark), stations, weather, load_id)
    return load_id


def run_rebuild(
    spark: SparkSession,
    extracts: Extracts,
    station_file: str,
    weather_file: str,
    targets: LoadTargets,
) -> None:
    """Fully refresh the live tables from a directory of extracts. Incremental loads can still append afterwards.

    All existing data is replaced, so the job is idempotent and safe to rerun after an interruption.
    """
    stations = read_stations(spark, station_file)
    weather = read_weather(spark, weather_file)
    targets.rebuild(extracts.read(spark), stations, weather)
