"""Deduplicate rentals that later extracts repeat or correct, and report the effect on daily totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.groups import select_duplicate_key_rows
from pedalflow.operators.merge import RENTAL_SHARDING, SHARD, Sharding, upsert
from pedalflow.operators.trips import parse_trips, drop_unparsed_trips
from pedalflow.runtime import checkpoint_reliably, with_sized_partitions
from pedalflow.sources.tables import Table, staged_copy

RENTAL_SCHEMA = (
    "rental_id string, duration int, bike_id string, start_date timestamp_ntz, start_station_id string, "
    "end_date timestamp_ntz, end_station_id string, source_file string"
)
# The row that sorts highest by these columns is a rental's current version. Nulls sort lowest.
PRECEDENCE_COLUMNS = (
    "source_file",
    "end_date",
    "start_date",
    "duration",
    "bike_id",
    "start_station_id",
    "end_station_id",
)
# Columns used by the daily totals. Within one extract, a rental's highest record by these columns is kept.
REPORT_COLUMNS = ("start_date", "duration", "start_station_id")


def merge_rentals(
    incoming_df: DataFrame,
    rental_table: Table,
    reject_table: Table,
    sharding: Sharding = RENTAL_SHARDING,
) -> None:
    """Upsert complete extracts into a table with one current row per rental. Idempotent and order-independent.

    New rentals are appended, and a shard is rewritten only if one of its rentals has changed. Rows with a
    null rental id are written to ``reject_table``, once per extract.
    """
    _append_rejects(incoming_df.filter("rental_id IS NULL"), reject_table)
    versions_df = parse_trips(incoming_df.filter("rental_id IS NOT NULL")).select(
        "rental_id", *PRECEDENCE_COLUMNS
    )
    deduplicated_df = versions_df.groupBy("rental_id").agg(
        F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("winner")
    )
    latest_df = sharding.assign(
        deduplicated_df.select("rental_id", "winner.*"), rental_table
    )
    rental_table.recover()
    # Both deduplication and the partitioned write sort every row in a task.
    with with_sized_partitions(incoming_df):
        if not rental_table.exists():
            rental_table.append(latest_df, SHARD)
            return
        with staged_copy(latest_df) as staged_df:
            existing_df = sharding.narrow(
                rental_table.read(staged_df.schema), staged_df
            )
            with staged_copy(
                _filter_new_or_updated(existing_df, staged_df)
            ) as changes_df:
                upsert(rental_table, changes_df, ["rental_id"], SHARD)


def compute_restated_totals(hires_df: DataFrame) -> DataFrame:
    """Return the station-days whose hire count or duration differs between rentals' first and latest versions.

    Only duplicated rentals can cause a difference, so versions are selected from that small subset. The
    totals count every row and then adjust for duplicates by subtracting each duplicated row and adding back
    the rental's selected version.
    """
    rentals_df = hires_df.filter("rental_id IS NOT NULL")
    parsed_duplicates_df = parse_trips(
        select_duplicate_key_rows(rentals_df, "rental_id")
    )
    duplicates_df = checkpoint_reliably(
        parsed_duplicates_df.select("rental_id", "source_file", *REPORT_COLUMNS)
    )
    selected_versions_df = (
        duplicates_df.groupBy("rental_id", "source_file")
        .agg(F.max(F.struct(*REPORT_COLUMNS)).alias("report"))
        .groupBy("rental_id")
        .agg(
            F.min_by("report", "source_file").alias("old"),
            F.max_by("report", "source_file").alias("new"),
        )
        .selectExpr(
            "stack(2, old, 1, 0, new, 0, 1) AS (report, old_weight, new_weight)"
        )
        .select("report.*", "old_weight", "new_weight")
    )
    weighted_df = selected_versions_df.union(
        _with_weights(parse_trips(rentals_df), 1)
    ).union(_with_weights(duplicates_df, -1))
    return (
        drop_unparsed_trips(
            weighted_df.filter("start_station_id IS NOT NULL"), "start_date"
        )
        .groupBy(F.to_date("start_date").alias("start_date"), "start_station_id")
        .agg(
            F.sum("old_weight").alias("old_count"),
            F.sum("new_weight").alias("new_count"),
            _weighted_duration_sum("old_weight").alias("old_duration"),
            _weighted_duration_sum("new_weight").alias("new_duration"),
        )
        .filter("old_count != new_count OR old_duration != new_duration")
    )


def _filter_new_or_updated(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming rentals that are new or take precedence over their existing version."""
    current_df = existing_df.select(
        "rental_id", F.struct(*PRECEDENCE_COLUMNS).alias("current")
    )
    joined_df = incoming_df.join(current_df, "rental_id", "left")
    return joined_df.filter(
        F.isnull("current") | (F.struct(*PRECEDENCE_COLUMNS) > F.col("current"))
    ).drop("current")


def _append_rejects(df: DataFrame, reject_table: Table) -> None:
    loaded_files_df = reject_table.read("source_file string").distinct()
    reject_table.append(
        df.join(loaded_files_df, "source_file", "left_anti")
        .select(*df.columns)
        .hint("rebalance")
    )


def _with_weights(trips_df: DataFrame, weight: int) -> DataFrame:
    return trips_df.select(
        *REPORT_COLUMNS,
        F.lit(weight).alias("old_weight"),
        F.lit(weight).alias("new_weight")
    )


def _weighted_duration_sum(weight_col: str) -> Column:
    return F.coalesce(
        F.sum(F.col("duration").cast("bigint") * F.col(weight_col)), F.lit(0)
    )
