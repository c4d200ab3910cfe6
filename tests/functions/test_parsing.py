"""Test the strict parsers against Python reference implementations. The malformed inputs are synthetic."""

import re
from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalflow.functions import parsing
from pedalflow.runtime import session_settings
from tests.archives import EDGE_CASE_DURATIONS, EDGE_CASE_TIMES
from tests.comparison import values


@pytest.fixture(scope="module")
def read(rows):
    return lambda parser, texts: values(
        rows("text string", *zip(texts)).select(parser("text"))
    )


def expected_time(text: str | None) -> datetime | None:
    if not re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d", text or "", re.ASCII):
        return None
    try:
        return datetime.strptime(text, "%d/%m/%Y %H:%M")
    except ValueError:
        return None


def expected_duration(text: str | None) -> int | None:
    match = re.fullmatch(r" *([+-]?\d+)(\.\d*)? *", text or "", re.ASCII)
    return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None


@pytest.mark.parametrize(
    "zone, ansi", [("Europe/London", "true"), ("America/Sao_Paulo", "false")]
)
def test_timestamp_parsing_is_independent_of_session_settings(spark, read, zone, ansi):
    valid_text = "29/02/2020 23:59"
    typos = [*"0139 -/:T.+\n", ""]
    mutations = [
        valid_text[:index] + typo + valid_text[index + 1 :]
        for index, typo in product(range(17), typos)
    ]
    texts = [*EDGE_CASE_TIMES, *mutations, "04/11/2018 00:30", "01/01/0000 00:00"]
    expected = [expected_time(text) for text in texts]
    with session_settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        assert read(parsing.readable_time, texts) == expected
        assert read(parsing.readable_day, texts) == [
            timestamp and timestamp.date() for timestamp in expected
        ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0129 .+-e\t", max_size=12), max_size=200))
def test_duration_parsing_truncates_fractions_and_never_overflows(read, texts):
    texts = [*EDGE_CASE_DURATIONS, "-2147483648.9", "-0.9", "0" * 30 + "7", *texts]
    assert read(parsing.readable_duration, texts) == [
        expected_duration(text) for text in texts
    ]


def test_number_parsing_accepts_only_plain_decimals(read):
    valid_cases = {" -1.50 ": -1.5, "+2.": 2.0, "007": 7.0}
    invalid_cases = dict.fromkeys(
        [None, "", ".5", "1,5", "1e3", "NaN", "Infinity", "1d", "1\n", "١"]
    )
    cases = valid_cases | invalid_cases
    assert read(parsing.readable_number, cases) == list(cases.values())


def test_date_parsing_accepts_only_valid_iso_dates(read):
    invalid_cases = dict.fromkeys(
        [None, "2021-02-29", "2021-1-1", "2021-01-01 ", "2021-01-01T00:00", "2021"]
    )
    cases = {"2020-02-29": date(2020, 2, 29)} | invalid_cases
    assert read(parsing.readable_date, cases) == list(cases.values())
