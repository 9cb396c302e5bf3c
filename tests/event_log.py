"""Inspect a job's full execution, including writes and checkpoints, via Spark's event log."""

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import SparkSession


def _capture_events(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> list[dict]:
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        context.getConf().set("spark.eventLog.compress", "false"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        job()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()

    log_files = sorted(log_dir.rglob("events_*"))
    return [
        json.loads(line)
        for log_file in log_files
        for line in log_file.read_bytes().splitlines()
    ]


def max_shuffle_rows_per_task(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> int:
    """Run a job and return the maximum number of shuffle records read by any task."""
    return max(
        event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
        for event in _capture_events(spark, log_dir, job)
        if "Task Metrics" in event
    )


def capture_stages(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> list[set[str]]:
    """Return each stage's operators and scanned tables, plus ``shuffle`` for a shuffle write."""
    events = _capture_events(spark, log_dir, job)
    plans = (event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event)
    operators = dict(pair for plan in plans for pair in _operators_by_metric(plan))

    def get_metric_label(metric: dict) -> str | None:
        is_shuffle = metric["Name"] == "shuffle records written"
        return "shuffle" if is_shuffle else operators.get(metric["ID"])

    return [
        set(map(get_metric_label, event["Stage Info"]["Accumulables"]))
        for event in events
        if event["Event"] == "SparkListenerStageCompleted"
    ]


def _operators_by_metric(node: dict) -> Iterator[tuple[int, str]]:
    table_match = re.search(r"(\w+)\.parquet", node["metadata"].get("Location", ""))
    for metric in node["metrics"]:
        yield metric["accumulatorId"], (
            table_match[1] if table_match else node["nodeName"]
        )
    for child in node["children"]:
        yield from _operators_by_metric(child)
