"""Collect per-task I/O, shuffle and peak memory metrics from a Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple


class Task(NamedTuple):
    bytes_read: int
    rows_scanned: int
    rows_shuffled: int
    rows_written: int
    memory: int


def _parse_task_metrics(metrics: dict) -> Task:
    input_metrics = metrics["Input Metrics"]
    shuffle_read = metrics["Shuffle Read Metrics"]
    return Task(
        input_metrics["Bytes Read"]
        + shuffle_read["Local Bytes Read"]
        + shuffle_read["Remote Bytes Read"],
        input_metrics["Records Read"],
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
        metrics["Output Metrics"]["Records Written"],
        metrics["Peak Execution Memory"],
    )


@contextmanager
def logged_tasks(spark) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with metrics for the tasks run in the block."""
    jvm, sc, tasks = spark._jvm, spark._jsc.sc(), []
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield tasks
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "tasks").read_bytes().splitlines())
        tasks += [
            _parse_task_metrics(event["Task Metrics"])
            for event in events
            if "Task Metrics" in event
        ]
