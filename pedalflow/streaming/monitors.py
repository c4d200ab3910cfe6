"""Streaming monitors for trip arrival lag and forecast accuracy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalflow.functions.accuracy import symmetric_percent_error
from pedalflow.functions.parsing import readable_day
from pedalflow.operators.rollup import raw_daily_totals
from pedalflow.sources.notifications import select_finalized_uploads
from pedalflow.sources.tables import AnyTable, Table
from pedalflow.streaming.levels import add_batch, read_through_batch
from pedalflow.streaming.runner import StreamRun, parse_batch_number

LAG_SCHEMA = "lag_days int, trip_rows bigint, cumulative_share double"
SCORES_SCHEMA = "ds date, y bigint, yhat double, error_pct double, running_smape double"


def start_arrival_lag(
    raw_trips: DataFrame, events: DataFrame, lag_table: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain the distribution of days between a trip's start and its file's first upload notification.

    Either stream may be ahead, and notifications can arrive out of order, so a stream-stream join would
    keep every trip in state. Instead, each batch is aggregated to counts by file and day, which are stored
    with the checkpoint and compacted periodically. The distribution is recomputed from those counts.
    """
    summary_table = Table(raw_trips.sparkSession, run.checkpoint).child("summaries")
    trips = raw_trips.select(
        "source_file", readable_day("start_date").alias("start_day")
    )
    notifications = select_finalized_uploads(events, prefix="").selectExpr(
        "object_name AS source_file", "publish_time"
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        is_trip = F.isnotnull("start_day").cast("int")
        publish_date = F.to_date("publish_time")
        summary = _summarise_by_file_and_day(
            batch_df.withColumns({"trip_rows": is_trip, "announced": publish_date})
        )
        add_batch(
            summary_table,
            summary,
            parse_batch_number(load_id),
            _summarise_by_file_and_day,
        )
        lag_table.replace(
            _lag_distribution(
                read_through_batch(
                    summary_table, summary.schema, parse_batch_number(load_id)
                )
            )
        )

    return run.start(
        trips.unionByName(notifications, allowMissingColumns=True), write_batch
    )


def start_forecast_monitor(
    raw_trips: DataFrame,
    stations: DataFrame,
    forecast_table: AnyTable,
    scores_table: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Score a stored city-wide forecast (``ds``, ``yhat``) against the hires received so far.

    A late-arriving trip changes the running score of every later day, so each batch overwrites the whole
    scores table, which has only one row per forecast day.
    """
    daily_totals = raw_daily_totals(raw_trips, stations)

    def write_batch(actuals: DataFrame, _: str) -> None:
        joined = actuals.join(forecast_table.read().select("ds", "yhat"), "ds")
        errors = joined.withColumn("error_pct", symmetric_percent_error())
        scores_table.replace(
            errors.withColumn(
                "running_smape", F.avg("error_pct").over(Window.orderBy("ds"))
            )
        )

    return run.start_stateful(
        daily_totals.selectExpr("start_date AS ds", "hire_count AS y"),
        write_batch,
        "complete",
    )


def _summarise_by_file_and_day(rows: DataFrame) -> DataFrame:
    aggregations = F.sum("trip_rows").alias("trip_rows"), F.min("announced").alias(
        "announced"
    )
    return rows.groupBy("source_file", "start_day").agg(*aggregations)


def _lag_distribution(summaries: DataFrame) -> DataFrame:
    """Return trip counts and cumulative share by lag in days. The global window has one row per distinct lag."""
    notifications = summaries.filter("announced IS NOT NULL")
    arrivals = notifications.groupBy("source_file").agg(
        F.min("announced").alias("arrival_day")
    )
    trip_rows = F.sum("trip_rows")
    cumulative_share = trip_rows.over(Window.orderBy("lag_days")) / trip_rows.over(
        Window.partitionBy()
    )
    return (
        summaries.filter("trip_rows > 0")
        .join(arrivals, "source_file")
        .groupBy(F.datediff("arrival_day", "start_day").alias("lag_days"))
        .agg(trip_rows.alias("trip_rows"))
        .withColumn("cumulative_share", cumulative_share)
    )
