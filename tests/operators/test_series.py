"""Tests for demand time series, train/holdout splits and forecast dates."""

from datetime import date, timedelta

import pytest

from pedalflow.operators import series as ops
from pedalflow.operators.holidays import england_holidays, extend_calendar
from pedalflow.sources.archive import Archive
from tests.comparison import row_multiset

CUTOFF = date(2022, 1, 1)


def day(offset: int) -> date:
    return CUTOFF + timedelta(offset)


@pytest.fixture(scope="module")
def weather(rows):
    """Daily weather with null readings on day 1 and no row for day 2."""
    records = (day(0), 1.5, 9), (day(1), None, None), (day(3), 0, 7), (day(4), 0, 7)
    return rows("ds date, prcp double, tavg double", *records)


@pytest.fixture(scope="module")
def holidays(rows):
    return rows("holiday_date date", [day(0)], [day(0)], [day(2)])


@pytest.fixture(scope="module")
def gappy(rows):
    return rows(
        "id string, ds date", *(("a", day(n)) for n in (9, -1, 0, -4, 5)), ("b", day(3))
    )


def test_station_series_zero_fills_idle_days_and_omits_days_without_weather(
    rows, weather, holidays
):
    totals = rows(
        "id string, start_date date, hire_count bigint",
        ("a", day(0), 4),
        ("a", day(3), 2),
    )
    assert sorted(
        row_multiset(
            ops.build_demand_series(totals, weather, holidays, ["id"])
        ).elements()
    ) == [
        ("a", day(0), 4, 1.5, 9, 1),
        ("a", day(1), 0, 0, 0, 0),
        ("a", day(3), 2, 0, 7, 0),
    ]


def test_city_series_omits_days_without_trips(rows, weather, holidays):
    totals = rows(
        "start_date date, hire_count bigint", (day(0), 4), (day(2), 9), (day(3), 0)
    )
    assert row_multiset(
        ops.build_demand_series(totals, weather, holidays), "ds", "y"
    ) == {(day(0), 4): 1, (day(3), 0): 1}


def test_holdout_starts_at_cutoff_and_is_limited_by_row_count(gappy):
    assert sorted(
        row_multiset(ops.label_train_holdout(gappy, ["id"], CUTOFF, holdout_rows=2))
    ) == [
        ("a", day(-4), "train", 1),
        ("a", day(-1), "train", 2),
        ("a", day(0), "holdout", 3),
        ("a", day(5), "holdout", 4),
        ("b", day(3), "holdout", 1),
    ]


def test_selects_latest_n_rows_per_series(gappy):
    assert set(row_multiset(ops.latest_n_per_series(gappy, ["id"], 2))) == {
        ("a", day(9), 1),
        ("a", day(5), 2),
        ("b", day(3), 1),
    }


def test_forecast_horizon_starts_after_last_date_of_each_series(gappy):
    future = ops.extend_dates(gappy, ["id"], horizon=2).filter("is_future")
    assert set(row_multiset(future, "id", "ds")) == {
        ("a", day(10)),
        ("a", day(11)),
        ("b", day(4)),
        ("b", day(5)),
    }


def test_regressors_join_on_date_and_keep_holidays_without_weather(
    rows, weather, holidays
):
    dates = rows("ds date", [day(9)], [day(2)], [day(0)])
    joined = ops.attach_regressors(dates, ops.build_regressor_table(weather, holidays))
    assert sorted(row_multiset(joined).elements()) == [
        (day(0), 1.5, 9, 1),
        (day(2), 0, 0, 1),
        (day(9), 0, 0, 0),
    ]


def test_generated_holidays_match_published_calendar(spark, small_archive):
    published = Archive(spark, small_archive).bank_holidays
    assert row_multiset(england_holidays(spark, 2019, 2022)) == row_multiset(
        published, "holiday_date"
    )


def test_weekend_holiday_gets_substitute_on_next_available_weekday(holidays):
    calendar = extend_calendar(holidays, years=40).collect()
    regular_holidays = {row.holiday_date for row in calendar if not row.is_substitute}
    expected = set(regular_holidays)
    for holiday in sorted(
        holiday for holiday in regular_holidays if holiday.weekday() >= 5
    ):
        candidates = (holiday + timedelta(days) for days in range(1, 7))
        expected.add(
            next(
                candidate
                for candidate in candidates
                if candidate.weekday() < 5 and candidate not in expected
            )
        )
    assert len(regular_holidays) == 8 * 40
    assert (min(regular_holidays), max(regular_holidays)) == (
        date(2023, 1, 1),
        date(2062, 12, 26),
    )
    assert sorted(row.holiday_date for row in calendar) == sorted(expected)
