"""CLI command handlers."""

from argparse import Namespace
from dataclasses import replace
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from pedalflow.forecasting import city
from pedalflow.forecasting.planning import forecast_next
from pedalflow.forecasting.refresh import refresh_models
from pedalflow.forecasting.study import (
    BacktestConfig,
    build_series_from_daily,
    run_daily_table_study,
)
from pedalflow.operators.holidays import england_holidays
from pedalflow.operators.merge import RENTAL_SHARDING, Sharding
from pedalflow.operators.trips import enrich_trips
from pedalflow.operators.weather import weather_by_day
from pedalflow.plans import (
    corrections,
    monthly,
    partials,
    recovery,
    restatement,
    reuploads,
)
from pedalflow.plans.backfill import run_backfill
from pedalflow.plans.datasets import Datasets
from pedalflow.plans.load import LoadTargets, run_load, run_rebuild
from pedalflow.registry import QUERIES, STREAMS
from pedalflow.schemas import STATION_KEYS
from pedalflow.sources.extracts import Extracts, read_stations, read_weather
from pedalflow.sources.tables import (
    AnyTable,
    CatalogTable,
    ConnectorTable,
    Table,
    staged_copy,
)
from pedalflow.sources.uploads import is_watched
from pedalflow.streaming.arrivals import start_arrival_load
from pedalflow.streaming.runner import StreamRun


def load(spark: SparkSession, args: Namespace) -> None:
    """Append CSV extracts to the trip table and the daily table."""
    targets = _targets(spark, args)
    load_id = run_load(
        spark,
        _extracts_from_args(args),
        args.stations,
        args.weather,
        targets,
        args.load_id,
    )
    trip_count, daily_count = (
        table.read_load(load_id).count() for table in (targets.trips, targets.daily)
    )
    print(f"Load {load_id} stored {trip_count} trips and {daily_count} daily rows.")


def watch(spark: SparkSession, args: Namespace) -> None:
    """Watch a directory and load each new extract using its own header, skipping invalid files."""
    extracts = _extracts_from_args(args)
    run = StreamRun(args.checkpoint, args.interval)
    limits = args.files_per_batch, args.bytes_per_batch
    outcomes = Table(spark, args.outcomes, args.format) if args.outcomes else None
    start_arrival_load(
        spark,
        extracts,
        args.stations,
        args.weather,
        _targets(spark, args),
        run,
        *limits,
        outcomes,
    ).awaitTermination()


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the trip and daily tables from a directory of extracts, ready for incremental loads."""
    run_rebuild(
        spark,
        _extracts_from_args(args),
        args.stations,
        args.weather,
        _targets(spark, args),
    )


def recover(spark: SparkSession, args: Namespace) -> None:
    """Add dropped trips with repairable station IDs to the trip and daily tables."""
    stations = read_stations(spark, args.stations)
    weather = read_weather(spark, args.weather)
    dropped = Table(spark, args.dropped_rows, args.format)
    trips = recovery.recover_dropped_trips(
        dropped,
        stations,
        weather,
        _targets(spark, args),
        _get_output_table(spark, args),
    )
    print(f"{trips.count()} trips have been recovered so far.")


def catch_up_weather(spark: SparkSession, args: Namespace) -> None:
    """Upsert daily table rows for dates whose weather data has changed."""
    actions = restatement.apply_weather_updates(
        _targets(spark, args), read_weather(spark, args.weather)
    )
    actions.groupBy("action").count().show()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a date-partitioned trip table from a full directory of extracts, using an explicit schema."""
    trips, rejects = (
        _table(spark, target, args.format) for target in (args.trip_table, args.rejects)
    )
    run_backfill(spark, _extracts_from_args(args), args.stations, trips, rejects)


def merge_daily(spark: SparkSession, args: Namespace) -> None:
    """Merge the daily table's per-file rows into a table with one row per day and station."""
    daily = _table(spark, args.daily_table, args.format)
    batch = daily.read_load(args.after_load) if args.after_load else daily.read()
    partials.merge_delivery(daily.read(), batch, _get_output_table(spark, args))


def merge_months(spark: SparkSession, args: Namespace) -> None:
    """Add extracts to a trip table partitioned by start month, updating only the affected partitions."""
    trips = enrich_trips(
        _extracts_from_args(args).read(spark), read_stations(spark, args.stations)
    )
    monthly.add_extracts(trips, _get_output_table(spark, args))


def merge_rentals(spark: SparkSession, args: Namespace) -> None:
    """Upsert each rental's latest version into current/ and write rows without an ID to rejects/."""
    output = _get_output_table(spark, args)
    sharding = replace(RENTAL_SHARDING, count=args.shards)
    batch = _extracts_from_args(args).read(spark)
    corrections.merge_rentals(
        batch, output.child("current"), output.child("rejects"), sharding
    )


def merge_uploads(spark: SparkSession, args: Namespace) -> None:
    """Merge each upload's latest valid version into trips/ and log it in versions/."""
    datasets = Datasets(spark, args.archive)
    output = _get_output_table(spark, args)
    uploads = datasets.hire_files.filter(is_watched())
    sharding = Sharding("object_name", args.shards)
    reuploads.apply_uploads(
        uploads,
        datasets.stations,
        output.child("trips"),
        output.child("versions"),
        sharding,
    )


def backtest(spark: SparkSession, args: Namespace) -> None:
    """Fit demand models on the daily table up to a cutoff, then forecast and score the holdout period."""
    daily = _table(spark, args.daily_table, args.format)
    config = BacktestConfig(
        STATION_KEYS if args.per_station else (), args.cutoff, args.horizon
    )
    study = run_daily_table_study(
        daily,
        *_read_weather_and_holidays(spark, args),
        _get_output_table(spark, args),
        config,
    )
    study.scores.show(truncate=False)


def train(spark: SparkSession, args: Namespace) -> None:
    """Maintain one model per station, refitting those whose history in the daily table has changed."""
    daily = _table(spark, args.daily_table, args.format).read()
    series = build_series_from_daily(
        daily, *_read_weather_and_holidays(spark, args), STATION_KEYS
    )
    models = refresh_models(
        series, STATION_KEYS, Table(spark, args.models, args.format)
    )
    models.groupBy("action").count().show()


def predict(spark: SparkSession, args: Namespace) -> None:
    """Forecast the days after the training period, filling missing weather with climate normals."""
    models = Table(spark, args.models, args.format).read()
    _save_or_show(
        forecast_next(
            models, *_read_weather_and_holidays(spark, args), STATION_KEYS, args.horizon
        ),
        args,
    )


def train_city(spark: SparkSession, args: Namespace) -> None:
    """Fit the city-wide model on the daily table up to a cutoff and save it."""
    daily = _table(spark, args.daily_table, args.format).read()
    with staged_copy(
        build_series_from_daily(
            daily, *_read_weather_and_holidays(spark, args), keys=()
        )
    ) as series:
        city.train_city_model(
            series, args.cutoff, Table(spark, args.models, args.format)
        )


def predict_city(spark: SparkSession, args: Namespace) -> None:
    """Predict city-wide demand for the training dates and the forecast horizon."""
    model_table = Table(spark, args.models, args.format)
    _save_or_show(
        city.predict_city(
            model_table, *_read_weather_and_holidays(spark, args), args.horizon
        ),
        args,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named report or study on an archive."""
    _save_or_show(QUERIES[args.name](spark, args.archive), args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a named streaming query on an archive to keep its output table up to date."""
    run = StreamRun(args.checkpoint, args.interval)
    datasets = Datasets(spark, args.archive, bytes_per_batch=args.bytes_per_batch)
    STREAMS[args.name](datasets, _get_output_table(spark, args), run).awaitTermination()


def _extracts_from_args(args: Namespace) -> Extracts:
    return Extracts(args.input, args.in_parts, args.multiline, args.mixed_layouts)


def _read_weather_and_holidays(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    holidays = (
        _table(spark, args.holidays, args.format).read()
        if args.holidays
        else england_holidays(spark)
    )
    return weather_by_day(read_weather(spark, args.weather)), holidays


def _table(spark: SparkSession, target: str, table_format: str) -> AnyTable:
    scheme, _, address = target.partition(":")
    if scheme == "table":
        return CatalogTable(spark, address, table_format)
    if scheme == "connector":
        connector, _, options = address.partition("?")
        return ConnectorTable(spark, connector, dict(parse_qsl(options)))
    return Table(spark, target, table_format)


def _targets(spark: SparkSession, args: Namespace) -> LoadTargets:
    trips, daily = (
        _table(spark, target, args.format)
        for target in (args.trip_table, args.daily_table)
    )
    return LoadTargets(
        trips,
        daily,
        Table(spark, args.keep_dropped, args.format) if args.keep_dropped else None,
    )


def _get_output_table(spark: SparkSession, args: Namespace) -> Table:
    return Table(spark, args.output, args.format)


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        _table(result.sparkSession, args.save, args.format).replace(result)
    else:
        result.show()
