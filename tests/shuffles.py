"""Collect shuffle metrics for a block of code from a dedicated Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    rows: int = 0
    size: int = 0
    most_rows_to_a_task: int = 0


@contextmanager
def measured_shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle metrics that are populated when the ``with`` block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ShuffleMetrics()
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield metrics
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        for task_metrics in filter(
            None, (event.get("Task Metrics") for event in events)
        ):
            write_metrics, read_metrics = (
                task_metrics["Shuffle Write Metrics"],
                task_metrics["Shuffle Read Metrics"],
            )
            metrics.rows += write_metrics["Shuffle Records Written"]
            metrics.size += write_metrics["Shuffle Bytes Written"]
            metrics.most_rows_to_a_task = max(
                metrics.most_rows_to_a_task, read_metrics["Total Records Read"]
            )
