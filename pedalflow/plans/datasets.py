"""Derived datasets shared by most queries, defined as lazy DataFrames over the raw archive."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from pedalflow.operators.rollup import (
    FILE_KEYS,
    build_daily_table_rows,
    raw_daily_rollup,
    raw_daily_totals,
)
from pedalflow.operators.series import build_demand_series, build_regressor_table
from pedalflow.operators.trips import enrich_trips, drop_unparsed_trips
from pedalflow.operators.weather import weather_by_day
from pedalflow.sources.archive import Archive


class Datasets(Archive):
    """An archive extended with its derived trips, daily rollups and demand series."""

    @cached_property
    def trips(self) -> DataFrame:
        """The rows of the trip table, with their ``source_file``."""
        return enrich_trips(self.hires, self.stations)

    @cached_property
    def dated_trips(self) -> DataFrame:
        """The trips with a parseable ``start_date``."""
        return drop_unparsed_trips(self.trips, "start_date")

    @cached_property
    def daily(self) -> DataFrame:
        """The rows of the daily table: per-file station rollups with weather."""
        return build_daily_table_rows(self.rollup(FILE_KEYS), self.weather, FILE_KEYS)

    @cached_property
    def weather_days(self) -> DataFrame:
        """Weather aggregated to one row per day."""
        return weather_by_day(self.weather)

    @cached_property
    def regressors(self) -> DataFrame:
        """Precipitation, temperature and the holiday flag by date."""
        return build_regressor_table(self.weather_days, self.bank_holidays)

    @cached_property
    def newest_extract(self) -> str | None:
        """The name of the latest extract, i.e. the maximum ``source_file``. Triggers a scan of that column."""
        latest_row = (
            self.hires.select("source_file")
            .distinct()
            .sort("source_file", ascending=False)
            .first()
        )
        return latest_row.source_file if latest_row else None

    def totals(self, keys: Sequence[str] = ()) -> DataFrame:
        """Return the hire count and total duration per valid start date and ``keys``."""
        return raw_daily_totals(self.hires, self.stations, keys)

    def rollup(self, extra_keys: Sequence[str] = ()) -> DataFrame:
        """Return totals per start date, start station and ``extra_keys``, with station name and location."""
        return raw_daily_rollup(self.hires, self.stations, extra_keys)

    def series(self, keys: Sequence[str] = ()) -> DataFrame:
        """Return the daily demand series per ``keys``, or the city-wide series if no keys are given."""
        return self.series_of(self.totals(keys), keys)

    def series_of(self, totals_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Build demand series from the given daily totals, using the archive's weather and holidays."""
        return build_demand_series(
            totals_df, self.weather_days, self.bank_holidays, keys
        )
