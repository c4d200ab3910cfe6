"""Read executed plans and task metrics from Spark's event log, including those of writes and checkpoints."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}


@contextmanager
def executed_operators(
    spark: SparkSession, folder: Path
) -> Iterator[dict[str, Counter]]:
    """Yield operator counts by job description for all plans executed in the block. Populated on exit."""
    operator_counts = defaultdict(Counter)
    with _capture_events(spark, folder, "SQLExecutionStart") as events:
        yield operator_counts
    for event in events:
        operator_counts[event["description"]].update(
            _iter_node_names(event["sparkPlanInfo"])
        )


@contextmanager
def executed_tasks(spark: SparkSession, folder: Path) -> Iterator[dict[str, list[int]]]:
    """Yield per-task values by metric name for all tasks executed in the block. Populated on exit."""
    metrics = defaultdict(list)
    with _capture_events(spark, folder, "SparkListenerTaskEnd") as events:
        yield metrics
    for task in (event["Task Metrics"] for event in events if "Task Metrics" in event):
        metrics["rows_scanned"].append(task["Input Metrics"]["Records Read"])
        metrics["rows_fetched"].append(
            task["Shuffle Read Metrics"]["Total Records Read"]
        )
        metrics["rows_shuffled"].append(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
        )
        metrics["bytes_shuffled"].append(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        )
        metrics["bytes_written"].append(task["Output Metrics"]["Bytes Written"])
        metrics["bytes_returned"].append(task["Result Size"])


@contextmanager
def _capture_events(
    spark: SparkSession, folder: Path, kind: str
) -> Iterator[list[dict]]:
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = spark_context.getConf()
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "plans",
        jvm.scala.Option.empty(),
        log_dir_uri,
        conf,
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.addSparkListener(listener)
    events = []
    try:
        yield events
    finally:
        spark_context.listenerBus().waitUntilEmpty(120_000)
        spark_context.removeSparkListener(listener)
        listener.stop()
    with (folder / "plans").open() as event_log:
        events.extend(json.loads(line) for line in event_log if kind in line[:100])


def _iter_node_names(node: dict) -> Iterator[str]:
    yield node["nodeName"]
    for child in node["children"]:
        yield from _iter_node_names(child)
