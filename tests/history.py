"""Almost four years of synthetic bike hire data with trend, weekday, weather and holiday effects on demand."""

from datetime import date, datetime, timedelta
from typing import NamedTuple

import numpy as np

from tests.archives import make_edge_case_tables

FIRST_DAY = datetime(2019, 1, 1)
TRIP_DAYS = 1372
WEATHER_DAYS = 1461
HOLIDAYS = [
    date(year, *month_day)
    for year in range(2019, 2023)
    for month_day in [(1, 1), (5, 1), (8, 28), (12, 25)]
]


class Station(NamedTuple):
    id: str
    hires_per_day: float
    busiest_hour: int
    open_days: range = range(TRIP_DAYS)


# Stations lie on a line from south to north, about a kilometre apart.
STATIONS = [
    Station("101", 9, 8),
    Station("102", 4, 8),
    Station("103", 3, 13),
    Station("104", 3, 18),
    Station("105", 0.3, 22),
    Station("closed", 2, 13, range(400)),
    Station("recent", 3, 18, range(900, TRIP_DAYS)),
    Station("new", 3, 22, range(1150, TRIP_DAYS)),
    Station("fair", 30, 13, range(200, 201)),
]


def history_tables() -> dict[str, list[tuple]]:
    """Generate the synthetic tables, including malformed trips and stations from the edge-case archive."""
    rng = np.random.default_rng(3)
    edge_case_tables = make_edge_case_tables()
    weather_rows, hire_rows = [], []
    for day_index in range(WEATHER_DAYS):
        day = FIRST_DAY + timedelta(day_index)
        temperature = 11 - 7 * np.cos(2 * np.pi * day_index / 365.25) + rng.normal(0, 3)
        rainfall = rng.exponential(5) * (rng.random() < 0.4)
        raw_temperature = f"{temperature:.1f}" if day_index % 89 else "n/a"
        row_count = {40: 0, 41: 2}.get(day_index % 100, 1)
        weather_rows += [
            (f"{day:%Y-%m-%d}", raw_temperature, None, None, f"{rainfall:.1f}", None)
        ] * row_count
        is_day_off = day.weekday() >= 5 or day.date() in HOLIDAYS
        demand_factor = np.exp(
            day_index / 4000
            + 0.04 * (temperature - 11)
            - 0.06 * rainfall
            - 0.3 * is_day_off
        )
        for station_index, station in enumerate(STATIONS):
            hire_count = (
                rng.poisson(station.hires_per_day * demand_factor)
                if day_index in station.open_days
                else 0
            )
            hire_rows += [
                _generate_hire_row(rng, len(hire_rows) + i, day, station_index)
                for i in range(hire_count)
            ]
    station_rows = [
        (station.id, None, f"51.4{i}", "-0.1", None, None)
        for i, station in enumerate(STATIONS)
    ]
    return {
        "hires": hire_rows + edge_case_tables["hires"][::5],
        "stations": station_rows + edge_case_tables["stations"],
        "weather": weather_rows,
        "bank_holidays": [(day, "Holiday") for day in HOLIDAYS],
    }


def _generate_hire_row(
    rng: np.random.Generator, rental_id: int, day: datetime, origin_index: int
) -> tuple:
    destination_index = rng.integers(len(STATIONS))
    duration_seconds = round(
        (120 + 300 * abs(destination_index - origin_index)) * rng.lognormal(0, 0.2)
    )
    start_time = day + timedelta(
        hours=STATIONS[origin_index].busiest_hour + rng.uniform(-1.5, 1.5)
    )
    end_fields = (
        f"{start_time + timedelta(seconds=duration_seconds):%d/%m/%Y %H:%M}",
        STATIONS[destination_index].id,
        None,
    )
    start_fields = (f"{start_time:%d/%m/%Y %H:%M}", STATIONS[origin_index].id, None)
    bike_id = str(rng.integers(3000))
    return (
        str(rental_id),
        str(duration_seconds),
        bike_id,
        *end_fields,
        *start_fields,
        f"hires/{day:%Y-%m}.csv",
    )
