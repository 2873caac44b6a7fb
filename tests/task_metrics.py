"""Collect per-task input, output, shuffle and peak memory metrics from Spark's event log."""

import json
from typing import NamedTuple


class Task(NamedTuple):
    rows_read: int
    rows_written: int
    rows_shuffled: int
    peak_memory: int


def collect_task_metrics(spark, base_dir, action):
    """Run ``action`` with an event log under ``base_dir`` and return the metrics for each task."""
    log_dir = base_dir / "events"
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir.mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "action",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "action").read_bytes().splitlines())
    return [
        Task(
            metrics["Input Metrics"]["Records Read"],
            metrics["Output Metrics"]["Records Written"],
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
            metrics["Peak Execution Memory"],
        )
        for event in events
        if (metrics := event.get("Task Metrics"))
    ]
