"""Tests for code paths specific to large or skewed data, and for query plans that scan all trips."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pedalflow import runtime
from pedalflow.analytics.demand import compute_calendar_totals
from pedalflow.analytics.fleet import infer_relocations
from pedalflow.operators.trips import join_stations
from pedalflow.plans.datasets import Datasets
from pedalflow.registry import QUERIES
from pedalflow.sql_checks import build_check_sql
from tests.comparison import assert_same_table, row_multiset, run_sql, values
from tests.executed_plans import executed_tasks

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_trips_are_not_shuffled_before_aggregation(spark, small_archive, plan_of):
    with runtime.session_settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = plan_of(QUERIES["daily_station_rollup"](spark, small_archive))
    pre_shuffle_plan = plan.rsplit("Exchange hashpartitioning", 1)[1]
    assert pre_shuffle_plan.count("BroadcastHashJoin") == 2
    assert "HashAggregate" in pre_shuffle_plan


def test_demand_series_prunes_unused_trip_columns(spark, small_archive, plan_of):
    read_schemas = re.findall(
        r"ReadSchema: (.*)",
        plan_of(Datasets(spark, small_archive).series(), "formatted"),
    )
    expected_schema = "struct<rental_id:string,end_station_id:string,start_date:string,start_station_id:string>"
    assert [schema for schema in read_schemas if "rental_id" in schema] == [
        expected_schema
    ]


@pytest.mark.parametrize(
    "name", ["daily_station_weather", "train_holdout_split", "hour_of_week_profile"]
)
def test_start_time_is_validated_only_once(spark, small_archive, plan_of, name):
    assert (
        plan_of(QUERIES[name](spark, small_archive), "formatted").count(
            "RLIKE(start_date"
        )
        == 1
    )


@pytest.mark.parametrize(
    "limit_bytes, join", [(10**7, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcast_join_is_used_only_within_size_limit(
    spark, small_archive, plan_of, limit_bytes, join
):
    datasets = Datasets(spark, small_archive)
    stations_df = runtime.broadcast_if_small(datasets.stations, limit_bytes)
    with runtime.session_settings(spark, NO_AUTOMATIC_BROADCAST):
        assert join in plan_of(
            datasets.hires.join(stations_df, F.col("start_station_id") == F.col("id"))
        )


def test_station_join_does_not_match_on_hash_collision(spark, rows):
    ids_df = spark.range(300_000).selectExpr("string(id) AS id")
    by_hash_df = ids_df.groupBy(F.hash("id")).agg(
        F.min("id").alias("used"), F.max("id").alias("listed")
    )
    _, unknown_id, known_id = by_hash_df.filter("used != listed").first()
    trips_df = rows("station string", [unknown_id], [known_id], [None])
    stations_df = rows("id string", [known_id], [None])
    assert values(join_stations(trips_df, "station", stations_df)) == [known_id]


@pytest.mark.parametrize("crowded_rows", [1, 100])
def test_splitting_skewed_bike_id_preserves_relocations(
    spark, odd_archive, crowded_rows
):
    datasets = Datasets(spark, odd_archive)
    expected = run_sql(odd_archive, build_check_sql(QUERIES["bike_relocations"]))
    assert_same_table(
        infer_relocations(datasets.hires, datasets.stations, crowded_rows).toArrow(),
        expected,
    )


def test_calendar_totals_avoid_row_explosion_and_partition_skew(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "TASK_INPUT_BYTES", 8192, raising=False)
    trips_df = folder.store(
        spark.range(48_000).selectExpr(
            "string(id) AS rental_id",
            "60 AS duration",
            "string(id % 400) AS bike_id",
            "string(id DIV 400 % 40) AS start_station_id",
            "make_timestamp_ntz(2020 + id DIV 32000, 1 + id DIV 16000, 1, 8, 0, 0) AS start_date",
        )
    )
    with executed_tasks(spark, tmp_path) as task_metrics:
        totals = row_multiset(compute_calendar_totals(trips_df))
    assert (
        totals["2020", "7", 800, 48_000, 60, 400]
        == totals["all", None, 48_000, 2_880_000, 60, 400]
        == 1
    )
    assert sum(task_metrics["rows_shuffled"]) < 2 * 48_000
    assert max(task_metrics["rows_fetched"]) < 30_000


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path_factory):
    shared_dir = tmp_path_factory.getbasetemp() / "shared"
    assert runtime.new_scratch_path(spark, "test").startswith(f"{shared_dir}/test-")
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = runtime.checkpoint_reliably(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_session_settings_are_restored_after_failure(spark):
    original_partitions = spark.conf.get(runtime.SHUFFLE_PARTITIONS_KEY)
    with pytest.raises(OSError), runtime.session_settings(
        spark, {runtime.SHUFFLE_PARTITIONS_KEY: 3}
    ):
        raise OSError
    assert spark.conf.get(runtime.SHUFFLE_PARTITIONS_KEY) == original_partitions
