"""Test parsing of CSV text stored in a column. The malformed inputs are synthetic."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pedalflow.functions.csv_text import field_value, fields, parse_header_names, lines
from tests.comparison import values

RECORDS = st.lists(
    st.lists(st.text('a ,"\\é🚲', max_size=6), min_size=2, max_size=6), max_size=40
)


def parse_csv_content(rows, content: str) -> list[list[str | None]]:
    records = F.transform(
        lines("content"), lambda line: F.transform(fields(line), field_value)
    )
    return values(rows("content string", [content]).select(records))[0]


@settings(max_examples=20, deadline=None, database=None)
@given(
    RECORDS,
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_output_round_trips(rows, records, line_terminator, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        records
    )
    assert parse_csv_content(rows, buffer.getvalue()) == [
        [field or None for field in record] for record in records
    ]


def test_unclosed_quote_does_not_consume_next_line(rows):
    assert parse_csv_content(rows, 'a,"b\nc,d')[1] == ["c", "d"]


def test_megabyte_field_is_not_truncated(rows):
    large_field = 'say "a", ' * 120_000
    assert parse_csv_content(
        rows, '"{}",end'.format(large_field.replace('"', '""'))
    ) == [[large_field, "end"]]


def test_header_is_first_non_empty_line(rows):
    cases = {
        '\ufeff\r\n\nA,"B,c", É\r\nx': ["a", "b,c", " É"],
        "A": ["a"],
        "\ufeff\r\n": None,
        "": None,
    }
    assert values(
        rows("content string", *zip(cases)).select(parse_header_names("content"))
    ) == list(cases.values())
