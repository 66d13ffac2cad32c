"""Batch plans for per-reading trailing window features."""

from pyspark.sql import DataFrame, SparkSession

from windrow.functions.event_time import SECONDS_PER_DAY
from windrow.jobs import backfill, maintenance, sql_tables
from windrow.operators import comparison, outliers, trailing
from windrow.operators.decoding import filter_valid_readings
from windrow.operators.measure_maps import explode_feature_maps
from windrow.operators.queue import with_point_in_time_means
from windrow.plans.workspace import Workspace
from windrow.schemas import PROJECT_KEYS, GLOBAL_KEYS, TEMPERATURE, WINDOW_MEAN_COLUMNS
from windrow.storage import stage


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).table("sensor_readings")


def trailing_features_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill rounded trailing means from the full raw history, using one queue for all projects."""
    workspace = Workspace(spark, data_dir)
    features = backfill.backfill_trailing_features(
        workspace.table("raw_messages", spread=True),
        workspace.path("features"),
        workspace.path("quarantine"),
    )
    return features.select(
        "arrival_seq", "event_date", "event_time", *WINDOW_MEAN_COLUMNS
    )


def trailing_by_project_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill per-project queue means that exactly match the streaming job's output."""
    workspace = Workspace(spark, data_dir)
    means = backfill.backfill_queue_means(
        workspace.table("sensor_readings"), workspace.path("features")
    )
    return means.select(
        "arrival_seq", "project_guid", "data_id", "event_time", *WINDOW_MEAN_COLUMNS
    )


def trailing_event_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global 30-second trailing means by event time, regardless of arrival order."""
    readings = filter_valid_readings(_load_readings(spark, data_dir), GLOBAL_KEYS)
    means = trailing.with_trailing_means(readings, GLOBAL_KEYS)
    return means.select("arrival_seq", "event_time", *WINDOW_MEAN_COLUMNS)


def trailing_as_known_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time 30-second means per project, excluding later arrivals and event times."""
    means = with_point_in_time_means(
        stage(filter_valid_readings(_load_readings(spark, data_dir))), PROJECT_KEYS
    )
    return means.select(
        "arrival_seq", "project_guid", "event_time", *WINDOW_MEAN_COLUMNS
    )


def trailing_multi_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-project trailing means over 30 seconds, 10 minutes and one hour."""
    readings = filter_valid_readings(_load_readings(spark, data_dir))
    means = trailing.with_horizon_means(readings, PROJECT_KEYS, [30, 600, 3600])
    return means.select(
        "arrival_seq", "project_guid", *means.drop(*readings.columns).columns
    )


def approx_day_trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-project 24-hour means, flooring the window start to a five-minute boundary."""
    readings = filter_valid_readings(_load_readings(spark, data_dir))
    means = trailing.with_coarse_trailing_means(
        readings, PROJECT_KEYS, SECONDS_PER_DAY, resolution=300
    )
    return means.select(
        "arrival_seq",
        "project_guid",
        "event_time",
        "window_start",
        *WINDOW_MEAN_COLUMNS
    )


def trailing_per_sensor_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert per-sensor 30-second means into a declared feature table using SQL."""
    workspace = Workspace(spark, data_dir)
    source = workspace.named_table("sql_sensor_rows")
    sink = workspace.named_table("sensor_means")
    return sql_tables.insert_sensor_means(spark, source, sink)


def trailing_measure_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-project 30-second mean of every measure present in a reading."""
    workspace = Workspace(spark, data_dir)
    feature_maps = backfill.backfill_trailing_maps(
        workspace.table("sensor_readings"), workspace.path("features")
    )
    return explode_feature_maps(feature_maps).select(
        "arrival_seq", "feature", "project_guid", "value_count", "feature_value"
    )


def trailing_spread_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's 30-second temperature min, max, mean and standard deviation."""
    readings = filter_valid_readings(
        _load_readings(spark, data_dir), PROJECT_KEYS, TEMPERATURE
    )
    stats = trailing.with_trailing_stats(readings, PROJECT_KEYS, "temperature")
    return stats.select(
        "arrival_seq", "project_guid", *stats.drop(*readings.columns).columns
    )


def trailing_deviation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature outliers relative to each project's previous ten minutes."""
    readings = filter_valid_readings(
        _load_readings(spark, data_dir), PROJECT_KEYS, TEMPERATURE
    )
    return outliers.detect_outliers(readings, PROJECT_KEYS, "temperature")


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of 30-second means from incremental daily loads, with each row's revision date."""
    workspace = Workspace(spark, data_dir)
    features = maintenance.refresh_features(
        workspace.table("sensor_readings"), workspace.path("features")
    )
    return features.select(
        "arrival_seq",
        "project_guid",
        "event_time",
        *WINDOW_MEAN_COLUMNS,
        "loaded_on",
        "revised_on"
    )


def online_offline_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-project skew between online queue means and offline event-time means."""
    readings = stage(
        filter_valid_readings(
            _load_readings(spark, data_dir), PROJECT_KEYS, TEMPERATURE
        )
    )
    return comparison.compare_queue_to_event_time(readings, PROJECT_KEYS, "temperature")


def shared_queue_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in each project's mean temperature when all projects share one queue."""
    readings = stage(
        filter_valid_readings(
            _load_readings(spark, data_dir), PROJECT_KEYS, TEMPERATURE
        )
    )
    return comparison.compare_keyed_to_shared_queue(
        readings, PROJECT_KEYS, "temperature"
    )
