"""Tests for reading CSV extracts and object store notifications. Malformed files and payloads are synthetic."""

import pytest

from pedalflow.schemas import ARCHIVE_SCHEMAS, RAW_TRIP_COLUMNS, TRIP_HEADERS
from pedalflow.sources.extracts import Extracts, read_weather
from pedalflow.sources.notifications import with_object_details
from pedalflow.sources.uploads import parse_uploads
from tests.comparison import row_multiset
from tests.sample_files import HEADER

RECORD = (
    "007",
    "60",
    "b1",
    "01/01/2022 00:01",
    "2",
    " Beta ",
    "01/01/2022 00:00",
    "01",
    "Alpha",
)
STANDARD_CSV = f"{HEADER}\n{','.join(RECORD)}\n"
REVERSED_COLUMNS_CSV = (
    f"note,{','.join(reversed(TRIP_HEADERS)).lower()}\nx,{','.join(reversed(RECORD))}\n"
)
SPREADSHEET_EXPORT_CSV = "\ufeff" + STANDARD_CSV.replace("\n", ",,\r\n")


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "text", [STANDARD_CSV, REVERSED_COLUMNS_CSV, SPREADSHEET_EXPORT_CSV]
)
def test_columns_are_resolved_by_name_and_read_as_strings(
    spark, files, text, multiline
):
    raw_df = Extracts(files.add_extract("a.csv", text), multiline=multiline).read(spark)
    assert row_multiset(raw_df, *RAW_TRIP_COLUMNS) == {RECORD: 1}


def test_mixed_layouts_resolve_columns_per_file(spark, files):
    files.add_extract("a.csv", STANDARD_CSV)
    files.add_extract("depot/b [copy] 100%.csv", REVERSED_COLUMNS_CSV)
    files.add_extract("empty.csv", "")
    raw_df = Extracts(files.extracts, mixed_layouts=True).read(spark)
    assert row_multiset(raw_df, *RAW_TRIP_COLUMNS) == {RECORD: 2}
    assert len(row_multiset(raw_df, "source_file")) == 2


def test_mixed_layout_reader_matches_upload_parser(spark, files, rows):
    record_prefix = ",".join(RECORD[:-1])
    quoted_header = ",".join(f'"{name}"' for name in TRIP_HEADERS)
    station_names = [
        '"Alpha, ""South"""',
        '""',
        "",
        " padded ",
        "lone\rreturn",
        "Alpha,extra",
    ]
    lines = [
        "\ufeff",
        quoted_header,
        *(f"{record_prefix},{name}" for name in station_names),
        "",
        "1,2",
    ]
    text = "\r\n".join(lines)
    file_df = Extracts(files.add_extract("a.csv", text), mixed_layouts=True).read(spark)
    upload_df = parse_uploads(rows(ARCHIVE_SCHEMAS["hire_files"], ("a.csv", 1, text)))
    assert row_multiset(file_df, *RAW_TRIP_COLUMNS) == row_multiset(
        upload_df, *RAW_TRIP_COLUMNS
    )
    assert file_df.count() == 7


def test_mismatched_headers_raise_instead_of_swapping_columns(spark, files):
    files.add_extract("a.csv", STANDARD_CSV)
    files.add_extract(
        "b.csv", STANDARD_CSV.replace("Duration,Bike Id", "Bike Id,Duration")
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        Extracts(files.extracts).read(spark).collect()


def test_multiline_option_allows_newlines_in_quoted_fields(spark, files):
    path = files.add_extract(
        "a.csv", STANDARD_CSV.replace("Alpha", '"The ""Old""\nMarket"')
    )
    assert (
        Extracts(path, multiline=True).read(spark).first().start_station_name
        == 'The "Old"\nMarket'
    )


def test_missing_column_error_includes_column_name(spark, files):
    with pytest.raises(ValueError, match="lacks Duration"):
        Extracts(
            files.add_extract("a.csv", STANDARD_CSV.replace("Duration", "Seconds"))
        ).read(spark)
    with pytest.raises(ValueError, match="lacks prcp"):
        read_weather(spark, files.write("dry.csv", "date,tavg\n2022-01-01,4\n"))


def test_read_weather_allows_unnamed_column(spark, files):
    path = files.write("indexed.csv", ",date,tavg,prcp\n0,2022-01-01,4,1\n")
    assert row_multiset(read_weather(spark, path)) == {("0", "2022-01-01", "4", "1"): 1}


def test_read_weather_rejects_mismatched_headers(spark, files):
    files.write("weather/2021.csv", "date,tavg,prcp\n2021-01-01,4,1\n")
    files.write("weather/2022.csv", "date,prcp,tavg\n2022-01-01,1,4\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_weather(spark, str(files.folder / "weather")).collect()


def test_object_details_use_only_top_level_fields_of_valid_json_object(rows):
    cases = {
        '{"size": "12", "contentType": "text/csv"}': (12, "text/csv"),
        '{"size": " 12", "contentType": "text/csv"}': (None, "text/csv"),
        '{"metadata": {"size": "12"}}': (None, None),
        '{"size": "12"} trailing': (None, None),
        '{"size": "12"}, {"size": "13"}': (None, None),
        '[{"size": "12"}]': (None, None),
        "{'size': '12'}": (None, None),
    }
    details_df = with_object_details(rows("payload string", *zip(cases)))
    assert [tuple(row) for row in details_df.collect()] == list(cases.values())
