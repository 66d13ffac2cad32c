"""Queries that measure lateness and the data the sliding-window job drops because of it."""

from pyspark.sql import DataFrame, SparkSession

from windrow.jobs.validation import store_late_messages
from windrow.operators.decoding import filter_valid_readings, decode_valid_messages
from windrow.operators.lateness import CLOCK, count_losses_by_delay, with_watermark
from windrow.operators.sketches import lag_quantiles
from windrow.plans.workspace import Workspace
from windrow.schemas import GLOBAL_KEYS
from windrow.storage import stage

SWEPT_DELAYS = (0, 5, 20, 60, 300, 3600)


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid message's event time, watermark on arrival and out-of-order flag."""
    readings = decode_valid_messages(
        Workspace(spark, data_dir).table("raw_messages", spread=True)
    )
    watermarked_df = with_watermark(stage(readings.select("arrival_seq", "event_time")))
    return watermarked_df.select("arrival_seq", "event_ms", "watermark_ms", "is_late")


def late_window_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late messages the sliding-window job drops and how many windows each missed."""
    workspace = Workspace(spark, data_dir)
    late_messages = store_late_messages(
        workspace.table("raw_messages", spread=True), workspace.path("late")
    )
    return late_messages.select(
        "arrival_seq",
        "project_guid",
        "event_time",
        CLOCK,
        "seconds_behind",
        "windows_lost",
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data the sliding-window job would drop at each candidate watermark delay."""
    readings = filter_valid_readings(
        Workspace(spark, data_dir).table("sensor_readings"), GLOBAL_KEYS
    )
    return count_losses_by_delay(readings, SWEPT_DELAYS)


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate hourly quantiles of the lag from event time to arrival on the topic."""
    readings = Workspace(spark, data_dir).table("sensor_readings")
    return lag_quantiles(
        filter_valid_readings(readings, GLOBAL_KEYS, measures=(), also=["received_at"])
    )
