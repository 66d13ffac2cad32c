"""Baselines, forecasts and fault scores built on the features."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from windrow.functions.event_time import utc_date
from windrow.jobs import models
from windrow.operators.chunks import split_by_arrival
from windrow.operators.decoding import filter_valid_readings
from windrow.operators.outliers import sigma_clipped_means
from windrow.plans.workspace import Workspace
from windrow.schemas import PROJECT_KEYS, SENSOR_KEYS, TEMPERATURE


def clipped_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's daily mean temperature after removing outliers by sigma clipping."""
    source_df = Workspace(spark, data_dir).table("sensor_readings")
    event_date = utc_date("event_time").alias("event_date")
    readings = filter_valid_readings(source_df, PROJECT_KEYS, TEMPERATURE, [event_date])
    return sigma_clipped_means(readings, [*PROJECT_KEYS, "event_date"], "temperature")


def next_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-project linear regression of a sensor's next temperature on its 30-second mean."""
    workspace = Workspace(spark, data_dir)
    return models.fit_sensor_forecasts(
        workspace.table("sql_sensor_rows"), workspace.path("models")
    )


def fault_classifier(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date = datetime.date(2025, 4, 1),
) -> DataFrame:
    """Train a fault classifier on labels before ``first_day`` and score rows from that day on."""
    workspace = Workspace(spark, data_dir)
    sensor_rows = workspace.table("sql_sensor_rows", spread=True)
    scores = models.detect_faults(
        sensor_rows, workspace.path("models"), workspace.path("scores"), first_day
    )
    return scores.select(*SENSOR_KEYS, "event_time", "label", "score")


def live_model_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models on the first half of the readings and run streaming inference on the second."""
    workspace = Workspace(spark, data_dir)
    statics = workspace.table("project_statics")
    model_path = workspace.path("models")
    sink = workspace.topic("predictions")
    settings = workspace.stream("sensor_readings")
    history, live_readings = split_by_arrival(workspace.table("sensor_readings"), 0.5)
    models.fit_project_forecasts(history, statics, model_path)
    for source in workspace.replay("sensor_readings", live_readings):
        models.publish_forecasts(
            statics, model_path, source, sink, settings, history=history
        )
    return sink.read(spark).select(
        "arrival_seq",
        "project_guid",
        "event_time",
        "site_kind",
        "temperature",
        "average_temperature",
        "model_scope",
        "predicted_temperature",
        "expected_error",
    )
