"""Streaming plans for per-reading trailing window features over a replayed topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.examples.smoothing import SMOOTHING
from windrow.jobs import trailing
from windrow.jobs.flow import run_feature_flow
from windrow.operators.chunks import split_by_arrival
from windrow.operators.decoding import decode_frames
from windrow.operators.measure_maps import explode_feature_maps
from windrow.plans.workspace import Workspace
from windrow.schemas import (
    MEAN_COLUMNS,
    MEASURES,
    PROJECT_KEYS,
    GLOBAL_KEYS,
    WINDOW_MEAN_COLUMNS,
)


def _published_features(
    spark: SparkSession, data_dir: str, keys: tuple[str, ...]
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    sink = workspace.topic("features")
    quarantine = workspace.topic("quarantine")
    settings = workspace.stream("raw_messages")
    for source in workspace.replay("raw_messages"):
        trailing.publish_trailing_features(
            spark, source, sink, quarantine, settings, keys
        )
    return sink.read(spark).withColumnRenamed("payload", "message")


def trailing_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature messages published from the raw topic, using one queue for all projects."""
    published = _published_features(spark, data_dir, GLOBAL_KEYS)
    return published.select(
        "arrival_seq", "event_time", *WINDOW_MEAN_COLUMNS, "message"
    )


def trailing_by_project_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature messages published from the raw topic, using one queue per project."""
    published = _published_features(spark, data_dir, PROJECT_KEYS)
    return published.select(
        "arrival_seq", "project_guid", *WINDOW_MEAN_COLUMNS, "message"
    )


def end_to_end_feature_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run typed readings through the publisher and feature job, and return the consumer's log."""
    workspace = Workspace(spark, data_dir)
    raw, features, log, quarantine = map(
        workspace.topic, ("raw", "features", "log", "quarantine")
    )
    settings = workspace.stream("sensor_readings")
    for source in workspace.replay("sensor_readings"):
        run_feature_flow(spark, source, raw, features, log, quarantine, settings)
    return log.read(spark).select(
        "arrival_seq", *PROJECT_KEYS, "record_id", "reading_time", *MEAN_COLUMNS
    )


def trailing_features_redeploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute queue means across two deployments, the second resuming halfway through the input."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.topic("features")
    settings = workspace.stream("sensor_readings")
    for run_no, readings in enumerate(
        split_by_arrival(workspace.table("sensor_readings"), 0.5), start=1
    ):
        for source in workspace.replay("sensor_readings", readings):
            trailing.stream_queue_means(
                spark, source, sink, settings, tags={"run_no": run_no}
            )
    return sink.read(spark).select(
        "arrival_seq", "project_guid", "run_no", *WINDOW_MEAN_COLUMNS
    )


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill queue means for the first 75% of rows, then stream the rest."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.topic("features")
    settings = workspace.stream("sensor_readings")
    history_df, live_df = split_by_arrival(workspace.table("sensor_readings"), 0.75)
    for source in workspace.replay("sensor_readings", live_df):
        trailing.backfill_and_go_live(history_df, source, sink, settings)
    return sink.read(spark).select(
        "arrival_seq", "project_guid", "phase", *WINDOW_MEAN_COLUMNS
    )


def trailing_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute queue means in two isolated jobs, seeding the second from the first's state snapshot."""
    name = "sensor_readings"
    old_workspace = Workspace(spark, data_dir)
    new_workspace = Workspace(spark, data_dir)
    old_sink = old_workspace.topic("features")
    new_sink = new_workspace.topic("features")
    snapshot_path = old_workspace.path("snapshot")
    first_half, second_half = split_by_arrival(old_workspace.table(name), 0.5)
    for source in old_workspace.replay(name, first_half):
        trailing.stream_queue_means(
            spark, source, old_sink, old_workspace.stream(name), snapshot=snapshot_path
        )
    for source in new_workspace.replay(name, second_half):
        trailing.start_from_snapshot(
            spark, snapshot_path, source, new_sink, new_workspace.stream(name)
        )
    first_job_means = old_sink.read(spark).withColumns(
        {"job_no": F.lit(1), "inherited_count": F.lit(0)}
    )
    all_means = first_job_means.unionByName(
        new_sink.read(spark).withColumn("job_no", F.lit(2))
    )
    return all_means.select(
        "arrival_seq",
        *PROJECT_KEYS,
        "job_no",
        "window_count",
        "inherited_count",
        *MEAN_COLUMNS
    )


def trailing_idle_expiry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-project queue means, expiring state after ten minutes of inactivity."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.topic("features")
    settings = workspace.stream("sensor_readings")
    for source in workspace.replay("sensor_readings"):
        trailing.stream_queue_means(spark, source, sink, settings, idle_seconds=600)
    return sink.read(spark).select(
        "arrival_seq", "project_guid", "fresh_queue", *WINDOW_MEAN_COLUMNS
    )


def trailing_queue_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in each project's queue after all input has been processed."""
    workspace = Workspace(spark, data_dir)
    settings = workspace.stream("sensor_readings")
    for source in workspace.replay("sensor_readings"):
        snapshot = trailing.snapshot_queues(
            spark, source, workspace.path("snapshot"), settings
        )
    return snapshot.read(spark).select(
        "arrival_seq", "project_guid", "queue_position", "event_time", *MEASURES
    )


def resend_free_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-project queue means after deduplicating messages resent by producers."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.topic("features")
    settings = workspace.stream("raw_messages")
    for source in workspace.replay("raw_messages"):
        trailing.stream_resend_free_means(spark, source, sink, settings)
    return sink.read(spark).select(
        "arrival_seq", "project_guid", "event_time", *WINDOW_MEAN_COLUMNS
    )


def smoothing_state_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each project's temperature with a user-defined stateful function."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.topic("smoothed")
    settings = workspace.stream("sensor_readings")
    for source in workspace.replay("sensor_readings"):
        trailing.stream_state_function(spark, source, sink, settings, SMOOTHING)
    return sink.read(spark).select(
        "arrival_seq", *PROJECT_KEYS, "reading_no", "smoothed_temperature"
    )


def protobuf_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Protobuf feature messages from the raw Protobuf topic and return them decoded."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.topic("features")
    quarantine = workspace.topic("quarantine")
    settings = workspace.stream("proto_frames")
    for source in workspace.replay("proto_frames"):
        trailing.publish_binary_features(spark, source, sink, quarantine, settings)
    decoded = decode_frames(sink.read(spark).drop("project_guid"))
    return explode_feature_maps(
        decoded.withColumn("features", F.col("doubles"))
    ).select(
        "arrival_seq",
        "feature",
        "project_guid",
        "data_id",
        "value_count",
        "feature_value",
    )
