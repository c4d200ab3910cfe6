"""CLI tests, run in-process against the shared test Spark session."""

from datetime import date

import pytest

from pedalflow.cli import main
from pedalflow.registry import QUERIES
from tests.comparison import row_multiset
from tests.sample_files import (
    EXPECTED_DAILY_ROWS,
    FIRST_EXTRACT,
    EXPECTED_BIKE_COUNTS,
    SECOND_EXTRACT,
    WEATHER_CSV,
)


def run_cli(*words: str, **options: str) -> None:
    main(
        [
            *words,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture
def inputs(files) -> dict[str, str]:
    files.add_extract("a.csv", FIRST_EXTRACT)
    files.add_extract("b.csv", SECOND_EXTRACT)
    return {"input": files.extracts, "stations": files.stations}


def test_load_and_backtest_with_catalog_tables(spark, files, inputs, folder):
    daily_options = {"weather": files.weather, "daily_table": "table:cli_daily"}
    run_cli("load", **inputs, **daily_options, trip_table="table:cli_trips")
    assert row_multiset(spark.table("cli_trips"), "bike_id") == EXPECTED_BIKE_COUNTS
    run_cli("backtest", **daily_options, output=folder.path, horizon="3")
    assert row_multiset(folder.child("series").read(), "y") == {(4,): 1, (1,): 1}
    assert row_multiset(folder.child("forecast").read(), "is_future") == {
        (False,): 2,
        (True,): 3,
    }


def test_watch_then_backfill(files, inputs, folder):
    trips, daily, rejects, checkpoint = map(
        folder.child, ["trips", "daily", "rejects", "checkpoint"]
    )
    inputs["trip_table"] = trips.path
    run_cli(
        "watch",
        **inputs,
        weather=files.weather,
        daily_table=daily.path,
        checkpoint=checkpoint.path,
    )
    assert row_multiset(daily.read().drop("source_file")) == EXPECTED_DAILY_ROWS
    run_cli("backfill", **inputs, rejects=f"connector:parquet?path={rejects.path}")
    assert (trips.read().count(), rejects.read().count()) == (7, 1)


def test_load_train_and_predict(files, inputs, folder):
    trips, daily, models, forecast = map(
        folder.child, ["trips", "daily", "models", "plan"]
    )
    run_cli(
        "load",
        **inputs,
        weather=files.weather,
        trip_table=trips.path,
        daily_table=daily.path,
    )
    inputs["input"] = files.write(
        "next-day.csv", SECOND_EXTRACT.replace("30/12", "31/12")
    )
    run_cli(
        "load",
        **inputs,
        weather=files.weather,
        trip_table=trips.path,
        daily_table=daily.path,
    )
    run_cli("train", daily_table=daily.path, weather=files.weather, models=models.path)
    weather_forecast_path = files.write(
        "outlook.csv", WEATHER_CSV + "2022-01-01,3,,1\n"
    )
    run_cli(
        "predict",
        models=models.path,
        weather=weather_forecast_path,
        horizon="4",
        save=forecast.path,
    )
    assert sorted(
        row_multiset(forecast.read(), "start_station_id", "ds", "tavg", "holiday")
    ) == [
        ("1", date(2022, 1, 1), 3, 1),
        ("1", date(2022, 1, 2), 9.375, 0),
        ("1", date(2022, 1, 3), 9.375, 1),
        ("1", date(2022, 1, 4), 9.375, 0),
    ]


def test_rebuild_and_recover_then_train_and_predict_city(files, inputs, folder):
    trips, daily, dropped, model, forecast = map(
        folder.child, ["trips", "daily", "dropped", "model", "plan"]
    )
    table_options = {
        "weather": files.weather,
        "trip_table": trips.path,
        "daily_table": daily.path,
    }
    run_cli("rebuild", **inputs, **table_options, keep_dropped=dropped.path)
    run_cli(
        "recover",
        dropped_rows=dropped.path,
        stations=files.stations,
        **table_options,
        output=folder.path,
    )
    files.write("weather.csv", WEATHER_CSV + "2022-01-01,3,0,1\n")
    run_cli("catch-up-weather", **table_options)
    assert row_multiset(daily.read().groupBy("start_date").sum("hire_count")) == {
        (date(2021, 12, 30), 5): 1,
        (date(2021, 12, 31), 1): 1,
        (date(2022, 1, 1), 1): 1,
    }
    run_cli(
        "train-city", daily_table=daily.path, weather=files.weather, models=model.path
    )
    run_cli(
        "predict-city",
        models=model.path,
        weather=files.weather,
        horizon="3",
        save=forecast.path,
    )
    assert row_multiset(forecast.read(), "is_future") == {(False,): 2, (True,): 3}


def test_merge_daily_table_after_each_load(files, inputs, folder, capsys):
    trips, daily, merged = map(folder.child, ["trips", "daily", "merged"])
    table_options = {
        "weather": files.weather,
        "trip_table": trips.path,
        "daily_table": daily.path,
    }
    for name in "ab":
        run_cli(
            "load",
            **inputs | {"input": f"{files.extracts}/{name}.csv"},
            **table_options,
            load_id=name,
        )
        run_cli(
            "merge-daily", daily_table=daily.path, output=merged.path, after_load=name
        )
    assert row_multiset(merged.read(), "hire_count", "files") == {(3, 2): 1, (1, 1): 2}
    assert "Load a stored 7 trips and 3 daily rows." in capsys.readouterr().out


def test_merge_extracts_by_month_and_by_rental(inputs, folder):
    run_cli("merge-months", **inputs, output=folder.child("months").path)
    run_cli("merge-rentals", input=inputs["input"], output=folder.path)
    assert (
        row_multiset(folder.child("months").read(), "bike_id") == EXPECTED_BIKE_COUNTS
    )
    assert (
        folder.child("current").read().count(),
        folder.child("rejects").read().count(),
    ) == (9, 1)


def test_merge_uploads_logs_current_versions(odd_archive, folder):
    run_cli("merge-uploads", archive=odd_archive, output=folder.path, shards="2")
    versions = dict(row_multiset(folder.child("versions").read()).keys())
    assert (versions["hires/plain.csv"], versions["hires/emptied.csv"]) == (2, 5)


def test_input_missing_required_column_exits_with_error(files, folder, capsys):
    with pytest.raises(SystemExit, match="1"):
        run_cli("merge-rentals", input=files.stations, output=folder.path)
    assert "lacks Rental Id" in capsys.readouterr().err


def test_batch_and_streaming_daily_totals_match(odd_archive, folder):
    batch_output, stream_output, checkpoint = map(
        folder.child, ["batch", "live", "checkpoint"]
    )
    run_cli(
        "query", "daily_station_rollup", archive=odd_archive, save=batch_output.path
    )
    run_cli(
        "stream",
        "daily_totals",
        archive=odd_archive,
        output=stream_output.path,
        checkpoint=checkpoint.path,
    )
    expected_df = (
        batch_output.read()
        .filter("start_date IS NOT NULL")
        .groupBy("start_date")
        .sum("hire_count")
    )
    assert row_multiset(
        stream_output.read(), "start_date", "hire_count"
    ) == row_multiset(expected_df)


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        run_cli("query", "--help")
    help_text = capsys.readouterr().out
    assert all(f"\n{name}: " in help_text for name in QUERIES)
