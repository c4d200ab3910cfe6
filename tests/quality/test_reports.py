"""Tests for data quality reports, using small synthetic inputs with hand-calculated expected results."""

from datetime import date

from pedalflow.quality import queries
from pedalflow.quality.calendar import audit_holidays
from pedalflow.quality.trips import check_durations
from tests.comparison import row_multiset

HOLIDAYS_2019 = [(1, 1), (4, 19), (4, 22), (5, 6), (5, 27), (8, 26), (12, 25), (12, 26)]


def test_holiday_audit_flags_missing_and_unexpected_holidays_but_ignores_clock_resets(
    rows,
):
    good_friday = date(2019, 4, 19)
    fake_holiday = date(2019, 7, 4)
    holiday_dates = {date(2019, *day) for day in HOLIDAYS_2019} ^ {
        good_friday,
        fake_holiday,
        date(2030, 1, 1),
    }
    audit_df = audit_holidays(
        rows(
            "start_date date, hire_count bigint",
            (good_friday, 40),
            (fake_holiday, 90),
            (date(1970, 1, 1), 3),
        ),
        rows("ds date", [good_friday], [fake_holiday]),
        rows(
            "holiday_date date, holiday_name string",
            *((day, "Holiday") for day in holiday_dates)
        ),
    )
    assert row_multiset(audit_df, "status") == {
        ("ok",): 7,
        ("unlisted",): 1,
        ("unexpected",): 1,
        ("unused",): 9,
    }
    assert set(
        row_multiset(audit_df.filter("status IN ('unlisted', 'unexpected')"))
    ) == {
        (good_friday, None, "unlisted", 40),
        (fake_holiday, "Holiday", "unexpected", 90),
    }


def test_sample_calendar_passes_holiday_audit(spark, small_archive):
    assert set(
        row_multiset(queries.holiday_calendar_audit(spark, small_archive), "status")
    ) <= {("ok",), ("unused",)}


def test_clock_faults_are_counted_but_excluded_from_excess_seconds(rows):
    trips = [
        ("630", "01/03/2021 10:00", "01/03/2021 10:10"),
        ("600", "28/03/2021 00:55", "28/03/2021 02:05"),
        ("900", "01/03/2021 10:00", "01/03/2021 10:10"),
        (None, "01/03/2021 10:00", "01/03/2021 10:10"),
        ("600", "01/03/2021 10:00", None),
        ("600", "01/01/1970 00:00", "01/03/2021 10:10"),
        ("600", "01/03/2021 10:00", "01/01/1970 00:10"),
        (None, "01/01/1970 00:00", "01/03/2021 10:10"),
        ("600", "01/03/2021 10:00", "01/03/2091 10:10"),
    ]
    schema = "source_file string, duration string, start_date string, end_date string"
    findings_df = check_durations(rows(schema, *(("a.csv", *trip) for trip in trips)))
    assert set(row_multiset(findings_df, "finding", "raw_rows", "excess_seconds")) == {
        ("consistent", 1, 30),
        ("clock_change", 1, -3600),
        ("conflicting", 1, 300),
        ("recoverable", 1, None),
        ("unverifiable", 1, None),
        ("clock_fault", 4, None),
    }
