"""Streaming plans for sliding window aggregations over a replayed topic."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.jobs import sliding
from windrow.operators.sliding import WINDOW_BOUNDS
from windrow.plans.workspace import Workspace
from windrow.schemas import MEAN_COLUMNS, PROJECT_KEYS, GLOBAL_KEYS, WINDOW_MEAN_COLUMNS
from windrow.streaming.drill import FailAfterWriteSink


def sliding_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature messages published for the raw topic's closed windows."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.topic("features")
    quarantine = workspace.topic("quarantine")
    settings = workspace.stream("raw_messages")
    for source in workspace.replay("raw_messages"):
        sliding.publish_sliding_features(spark, source, sink, quarantine, settings)
    message = F.col("payload").alias("message")
    return sink.read(spark).select(
        *WINDOW_BOUNDS, *WINDOW_MEAN_COLUMNS, "last_seq", message
    )


def sliding_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed windows of a job that fails between the sink write and checkpoint commit.

    Failures are injected in the first batch and again in the second, when there is state to restore.
    """
    workspace = Workspace(spark, data_dir)
    sink = workspace.topic("windows")
    failing_sink = FailAfterWriteSink(sink, 1, 3)
    settings = replace(workspace.stream("sensor_readings"), retry_seconds=0)
    for source in workspace.replay("sensor_readings"):
        sliding.stream_closed_windows(
            spark, source, failing_sink, settings, GLOBAL_KEYS
        )
    return sink.read(spark).select(*WINDOW_BOUNDS, *WINDOW_MEAN_COLUMNS, "last_seq")


def sliding_by_project_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's closed windows, using one watermark for all projects."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.topic("windows")
    settings = workspace.stream("sensor_readings")
    for source in workspace.replay("sensor_readings"):
        sliding.stream_closed_windows(
            spark, source, sink, settings, carried=["data_id"]
        )
    return sink.read(spark).select(
        *PROJECT_KEYS, *WINDOW_BOUNDS, *WINDOW_MEAN_COLUMNS, "last_seq", "data_id"
    )


def sliding_allowed_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's closed windows, with a 60-second watermark delay for late data."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.topic("windows")
    settings = workspace.stream("sensor_readings")
    for source in workspace.replay("sensor_readings"):
        sliding.stream_closed_windows(spark, source, sink, settings, delay_seconds=60)
    return sink.read(spark).select(*PROJECT_KEYS, *WINDOW_BOUNDS, *WINDOW_MEAN_COLUMNS)


def sliding_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a table of per-project windows updated by every reading, regardless of lateness."""
    workspace = Workspace(spark, data_dir)
    settings = workspace.stream("sensor_readings")
    for source in workspace.replay("sensor_readings"):
        table = sliding.update_windows(
            spark, source, workspace.path("windows"), settings
        )
    return table.read(spark).select(
        *PROJECT_KEYS, *WINDOW_BOUNDS, *WINDOW_MEAN_COLUMNS, "last_seq"
    )


def two_topic_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a table of per-project windows over the union of the JSON and typed topics."""
    workspace = Workspace(spark, data_dir)
    path = workspace.path("windows")
    settings = workspace.stream("raw_messages")
    for sources in workspace.replay_together("raw_messages", "sensor_readings"):
        table = sliding.update_joint_windows(spark, *sources, path, settings)
    return table.read(spark).select(
        *PROJECT_KEYS, *WINDOW_BOUNDS, "json_count", "typed_count", *MEAN_COLUMNS
    )
