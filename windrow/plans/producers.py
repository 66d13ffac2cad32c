"""Queries that attribute feature-job data loss to producers and recover repairable messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.jobs.validation import salvage_messages
from windrow.operators import producers
from windrow.operators.decoding import (
    with_message_status,
    filter_valid,
    decode_valid_messages,
    with_event_time,
)
from windrow.plans.workspace import Workspace
from windrow.schemas import MEASURES, SENSOR_KEYS
from windrow.storage import stage


def fault_rates_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many raw messages are quarantined per sender, and for which reasons."""
    messages = Workspace(spark, data_dir).table("raw_messages", spread=True)
    return producers.compute_error_rates(with_message_status(messages))


def salvage_time_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined messages republished after their timestamp strings were repaired."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.topic("salvaged")
    salvage_messages(workspace.table("raw_messages", spread=True), sink)
    message = F.col("payload").alias("message")
    return sink.read(spark).select(
        "arrival_seq", "original_time", "event_time", message
    )


def late_drop_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute sliding-window late drops to the projects whose timestamps closed the windows."""
    messages = Workspace(spark, data_dir).table("raw_messages", spread=True)
    readings = decode_valid_messages(messages, also=["project_guid", "received_at"])
    return producers.attribute_late_drops(stage(readings.drop(*MEASURES)))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of over a minute in which a sensor had no readings, and therefore no features."""
    sensor_rows = with_event_time(Workspace(spark, data_dir).table("sql_sensor_rows"))
    return producers.find_outages(
        filter_valid(sensor_rows, [*SENSOR_KEYS, "event_time"]), SENSOR_KEYS
    )
