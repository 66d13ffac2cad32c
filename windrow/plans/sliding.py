"""Batch plans for sliding window aggregations."""

from pyspark.sql import DataFrame, SparkSession

from windrow.examples.median_and_change import MEDIAN_AND_CHANGE
from windrow.functions.event_time import SECONDS_PER_HOUR
from windrow.jobs import backfill, maintenance
from windrow.operators import sketches, sliding
from windrow.operators.decoding import (
    decode_readings,
    filter_valid,
    filter_valid_readings,
    with_event_time,
)
from windrow.operators.measure_maps import explode_feature_maps
from windrow.operators.sliding import WINDOW_BOUNDS, SlidingWindows
from windrow.operators.totals import last_arrival_aggregate, with_last_arrival_columns
from windrow.operators.user_functions import apply_to_windows
from windrow.plans.workspace import Workspace
from windrow.schemas import (
    PROJECT_KEYS,
    SENSOR_KEYS,
    GLOBAL_KEYS,
    TEMPERATURE,
    TRAILING_SECONDS,
    WINDOW_MEAN_COLUMNS,
)

_HOUR_WINDOWS_EVERY_15_MIN = SlidingWindows(SECONDS_PER_HOUR, SECONDS_PER_HOUR // 4)


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).table("sensor_readings")


def sliding_features_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill windows across all projects from the raw history, flagging the closed ones."""
    workspace = Workspace(spark, data_dir)
    features = backfill.backfill_sliding_features(
        workspace.table("raw_messages", spread=True),
        workspace.path("windows"),
        workspace.path("quarantine"),
    )
    return features.select(
        *WINDOW_BOUNDS, *WINDOW_MEAN_COLUMNS, "last_seq", "record_id", "is_closed"
    )


def sliding_by_project_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill per-project windows, each with metadata from its last reading by arrival order."""
    workspace = Workspace(spark, data_dir)
    means = backfill.backfill_window_means(
        workspace.table("sensor_readings"), workspace.path("windows")
    )
    return means.select(
        *PROJECT_KEYS,
        *WINDOW_BOUNDS,
        *WINDOW_MEAN_COLUMNS,
        "last_seq",
        "data_id",
        "reading_time"
    )


def sliding_measure_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of every measure present in each project's windows."""
    workspace = Workspace(spark, data_dir)
    feature_maps = backfill.backfill_sliding_maps(
        workspace.table("sensor_readings"), workspace.path("windows")
    )
    return explode_feature_maps(feature_maps).select(
        "project_guid",
        "window_start",
        "feature",
        "window_end",
        "value_count",
        "feature_value",
    )


def sliding_long_windows(
    spark: SparkSession,
    data_dir: str,
    windows: SlidingWindows = SlidingWindows(SECONDS_PER_HOUR, 60),
) -> DataFrame:
    """Compute per-project means over heavily overlapping windows (default: 1 hour, 1-minute slide)."""
    readings = filter_valid_readings(_load_readings(spark, data_dir))
    return sliding.sliding_means(
        readings, PROJECT_KEYS, windows, also=[last_arrival_aggregate()]
    )


def same_timestamp_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average readings by event time, labelling each group with a window ending at that time."""
    passthrough_columns = ["project_guid", "data_id"]
    readings = filter_valid_readings(
        _load_readings(spark, data_dir), GLOBAL_KEYS, also=passthrough_columns
    )
    means = sliding.same_timestamp_means(
        readings, GLOBAL_KEYS, TRAILING_SECONDS, also=[last_arrival_aggregate()]
    )
    return with_last_arrival_columns(means, readings, passthrough_columns)


def sliding_partial_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-project window means, ignoring missing values and using 0 if all are missing."""
    decoded = decode_readings(_load_readings(spark, data_dir))
    return sliding.partial_sliding_means(
        filter_valid(decoded, [*PROJECT_KEYS, "event_time"]), PROJECT_KEYS
    )


def sliding_custom_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each window's temperature median and net change with a user-defined function."""
    readings = filter_valid_readings(
        _load_readings(spark, data_dir), PROJECT_KEYS, TEMPERATURE
    )
    return apply_to_windows(readings, PROJECT_KEYS, MEDIAN_AND_CHANGE)


def late_window_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections upserted into the streaming job's table for windows missing late data."""
    workspace = Workspace(spark, data_dir)
    readings = workspace.table("sensor_readings")
    table_path = workspace.path("windows")
    maintenance.store_live_windows(readings, table_path)
    corrections = maintenance.repair_windows(readings, table_path)
    return corrections.select(
        *PROJECT_KEYS, *WINDOW_BOUNDS, "live_count", *WINDOW_MEAN_COLUMNS, "action"
    )


def approx_window_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate temperature quantiles per project and one-hour sliding window."""
    readings = filter_valid_readings(
        _load_readings(spark, data_dir), PROJECT_KEYS, TEMPERATURE
    )
    return sketches.window_quantiles(
        readings, PROJECT_KEYS, "temperature", _HOUR_WINDOWS_EVERY_15_MIN
    )


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of sensors and projects per one-hour sliding window."""
    sensor_rows = with_event_time(Workspace(spark, data_dir).table("sql_sensor_rows"))
    keys_by_metric = {"active_sensors": SENSOR_KEYS, "active_projects": PROJECT_KEYS}
    valid_rows = filter_valid(sensor_rows, [*SENSOR_KEYS, "event_time"])
    return sketches.window_distinct_counts(
        valid_rows, _HOUR_WINDOWS_EVERY_15_MIN, keys_by_metric
    )
