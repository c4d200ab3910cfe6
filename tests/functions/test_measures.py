"""Test date arithmetic, distances and forecast accuracy metrics."""

import math
from datetime import datetime

import pytest
from dateutil.easter import easter
from pyspark.sql import functions as F

from pedalflow.functions import accuracy, dates, geo
from tests.comparison import values


def test_easter_sunday_matches_dateutil(spark):
    years_df = spark.range(1900, 3900).selectExpr("int(id) AS year")
    assert values(years_df.select(dates.easter_sunday("year"))) == [
        easter(year) for year in range(1900, 3900)
    ]


def test_epoch_minute_uses_wall_clock_time(rows):
    timestamps = [
        datetime(1969, 12, 31, 23, 59),
        datetime(2022, 3, 27, 0, 30),
        datetime(2022, 3, 27, 2, 30),
    ]
    minutes_df = rows("time timestamp_ntz", *zip(timestamps)).select(
        dates.epoch_minute("time").alias("minute")
    )
    before_epoch, before_dst_gap, after_dst_gap = values(minutes_df)
    assert (before_epoch, after_dst_gap - before_dst_gap) == (-1, 120)
    assert values(minutes_df.select(dates.from_epoch_minute("minute"))) == timestamps


def test_coordinates_normalize_to_shortest_plain_decimal(rows):
    cases = {
        "51.500": "51.5",
        "0": "0.0",
        " +07. ": "7.0",
        "-0.000010": "-0.00001",
        "10": "10.0",
        "x": None,
    }
    assert values(
        rows("text string", *zip(cases)).select(geo.normalize_decimal("text"))
    ) == list(cases.values())


@pytest.mark.parametrize(
    "origin, destination, expected",
    [
        ("0, 0", "0, 90", math.pi / 2 * geo.EARTH_RADIUS_KM),
        ("12, 20", "-12, -160", math.pi * geo.EARTH_RADIUS_KM),
        ("51.5, -0.1", "51.50, -0.10", 0),
        ("north, 0", "0, 0", None),
        (None, "0, 0", None),
    ],
)
def test_distance_between_locations(rows, origin, destination, expected):
    def parse_coordinates(column: str):
        return F.struct(
            geo.parse_latitude(column).alias("latitude"),
            geo.parse_longitude(column).alias("longitude"),
        )

    route_df = rows("origin string, destination string", (origin, destination))
    distance = geo.great_circle_km(
        parse_coordinates("origin"), parse_coordinates("destination")
    )
    assert values(route_df.select(distance)) == [pytest.approx(expected)]


@pytest.mark.parametrize(
    "pairs, smape, mae, rmse",
    [
        ([(100, 110), (200, 180), (None, 5)], 10.025063, 15, math.sqrt(250)),
        ([(0, 0), (0, 4)], 100, 2, math.sqrt(8)),
        ([(3, -3)], 200, 6, 6),
        ([], None, None, None),
    ],
)
def test_accuracy_is_symmetric_and_skips_missing_actuals(rows, pairs, smape, mae, rmse):
    metrics = (
        accuracy.smape(),
        accuracy.smape("yhat", "y"),
        accuracy.mae(),
        accuracy.rmse(),
    )
    metrics_row = rows("y bigint, yhat double", *pairs).agg(*metrics).first()
    assert tuple(metrics_row) == pytest.approx((smape, smape, mae, rmse))
