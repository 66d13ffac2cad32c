"""Collect per-task input, shuffle and memory metrics from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    bytes_read: int
    rows_shuffled: int
    memory: int


@contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Yield a list populated on exit with task metrics from this thread's jobs and streaming queries."""
    tasks = []
    sc = spark.sparkContext
    job_tag = folder.name
    (log_dir := folder / "events").mkdir()
    scala_sc, jvm = sc._jsc.sc(), sc._jvm
    conf = scala_sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        scala_sc.hadoopConfiguration(),
    )
    listener.start()
    scala_sc.addSparkListener(listener)
    sc.addJobTag(job_tag)
    try:
        yield tasks
    finally:
        sc.removeJobTag(job_tag)
        scala_sc.listenerBus().waitUntilEmpty(120_000)
        scala_sc.removeSparkListener(listener)
        listener.stop()

    stage_ids = set()
    for line in (log_dir / "log").read_text().split("\n"):
        if line.startswith('{"Event":"SparkListenerJobStart"'):
            job_event = json.loads(line)
            if job_tag in job_event["Properties"].get("spark.job.tags", "").split(","):
                stage_ids.update(job_event["Stage IDs"])
        elif line.startswith('{"Event":"SparkListenerTaskEnd"'):
            task_event = json.loads(line)
            if task_event["Stage ID"] in stage_ids and (
                metrics := task_event.get("Task Metrics")
            ):
                tasks.append(
                    Task(
                        metrics["Input Metrics"]["Bytes Read"],
                        metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                        metrics["Peak Execution Memory"],
                    )
                )
