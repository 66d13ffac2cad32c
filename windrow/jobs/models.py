"""Model training and scoring jobs."""

import datetime
import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.event_time import day_start
from windrow.functions.messages import feature_name
from windrow.functions.strict_json import allow_repeated_names
from windrow.operators.decoding import filter_valid_readings, filter_valid_table_rows
from windrow.operators.fault_model import (
    build_fault_examples,
    train_detector,
    with_fault_scores,
)
from windrow.operators.forecast import (
    fit_linear_models,
    build_forecast_examples,
    predict,
    build_queue_examples,
)
from windrow.operators.queue import QueueFold
from windrow.operators.skew import salted_join
from windrow.operators.statics import get_latest_statics
from windrow.schemas import PROJECT_KEYS, SENSOR_KEYS, TRAILING_SECONDS, TYPED_READINGS
from windrow.sources.tables import KeyedTable, write_by_day
from windrow.sources.topics import (
    Sink,
    Source,
    filter_after_position,
    checkpoint_last_position,
)
from windrow.storage import staging
from windrow.streaming.batches import MicroBatch
from windrow.streaming.queues import fold_batch, start_warm
from windrow.streaming.runner import StreamSettings, run_topic


def fit_sensor_forecasts(
    rows: DataFrame,
    table: str,
    measure: str = "temperature",
    seconds: int = TRAILING_SECONDS,
) -> DataFrame:
    """Fit and store per-project regressions of a sensor's next value on its trailing mean."""
    allow_repeated_names(rows.sparkSession)
    examples_df = build_forecast_examples(
        filter_valid_table_rows(rows, [measure]), SENSOR_KEYS, measure, seconds
    )
    models = KeyedTable(table, PROJECT_KEYS)
    with staging(rows.sparkSession) as stage:
        models.replace(fit_linear_models(stage(examples_df), PROJECT_KEYS))
    return models.read(rows.sparkSession)


def fit_project_forecasts(
    readings: DataFrame,
    statics: DataFrame,
    table: str,
    measure: str = "temperature",
    seconds: int = TRAILING_SECONDS,
) -> DataFrame:
    """Fit and store a linear regression of each project's next value on its queue mean.

    A project with too little history falls back to a model fitted on all sites of the same kind.
    ``model_scope`` records which of the two it uses.
    """
    history = filter_valid_readings(readings, PROJECT_KEYS, [measure])
    models = KeyedTable(table, PROJECT_KEYS)
    with staging(readings.sparkSession) as stage:
        examples_df = stage(
            build_queue_examples(stage(history), PROJECT_KEYS, measure, seconds)
        )
        site_kinds_df = stage(
            get_latest_statics(statics).select(*PROJECT_KEYS, "site_kind")
        )
        project_models_df = stage(
            fit_linear_models(examples_df, PROJECT_KEYS).withColumn(
                "model_scope", F.lit("project")
            )
        )
        key_counts_df = examples_df.groupBy(*PROJECT_KEYS).count()
        enriched_df = salted_join(
            examples_df,
            site_kinds_df,
            PROJECT_KEYS,
            "arrival_seq",
            counts=key_counts_df,
        )
        kind_models_df = fit_linear_models(enriched_df, ["site_kind"])
        fallback_df = site_kinds_df.join(
            project_models_df, "project_guid", "left_anti"
        ).join(kind_models_df, "site_kind")
        fallback_df = fallback_df.drop("site_kind").withColumn(
            "model_scope", F.lit("site_kind")
        )
        models.replace(project_models_df.unionByName(fallback_df))
    return models.read(readings.sparkSession)


def publish_forecasts(
    statics: DataFrame,
    models: str,
    source: Source,
    sink: Sink,
    stream: StreamSettings,
    measure: str = "temperature",
    seconds: int = TRAILING_SECONDS,
    history: DataFrame | None = None,
) -> None:
    """Publish every typed reading with its site data, queue mean and predicted next value.

    ``models`` is a table of project forecast models, reloaded for each batch so retraining needs
    no restart. Without a model, the prediction is the mean itself and ``model_scope`` is ``none``.
    If ``history`` is given, the job warm-starts its queues from it and skips its positions.
    """
    spark, queue_fold, last_position = (
        statics.sparkSession,
        QueueFold([measure], seconds),
        None,
    )
    mean = F.col(feature_name(measure))
    model = F.col("model")
    if history is not None:
        last_position = checkpoint_last_position(
            history, f"{stream.checkpoint}/handover"
        )
        start_warm(
            stream.checkpoint,
            filter_valid_readings(history, PROJECT_KEYS, [measure]),
            PROJECT_KEYS,
            queue_fold,
        )

    def process_batch(batch: MicroBatch) -> None:
        models_df = KeyedTable(models, PROJECT_KEYS).read(batch.rows.sparkSession)
        models_df = models_df.select(*PROJECT_KEYS, F.struct("*").alias("model"))
        projects_df = batch.hold(models_df.join(sites_df, "project_guid", "full"))
        rows = filter_after_position(batch.rows, last_position)
        readings = batch.hold(
            filter_valid_readings(rows, PROJECT_KEYS, [measure], ["data_id"])
        )
        features_df = fold_batch(batch, readings, PROJECT_KEYS, queue_fold)
        key_counts_df = readings.groupBy(*PROJECT_KEYS).count()
        enriched_df = salted_join(
            features_df, projects_df, PROJECT_KEYS, "arrival_seq", "left", key_counts_df
        )
        forecast_columns = {
            "model_scope": F.coalesce(model["model_scope"], F.lit("none")),
            f"predicted_{measure}": F.coalesce(predict(model, mean), mean),
            "expected_error": model["rmse"],
        }
        batch.deliver(enriched_df.withColumns(forecast_columns).drop("model"), sink)

    with staging(spark) as stage:
        sites_df = stage(get_latest_statics(statics))
        run_topic(spark, source, TYPED_READINGS, process_batch, stream)


def detect_faults(
    rows: DataFrame, models: str, table: str, first_day: datetime.date
) -> DataFrame:
    """Train a fault detector on labelled examples before ``first_day`` (UTC) and score the rest.

    Each run saves its model to a new folder under ``models`` and reloads it for scoring.
    If either class is missing from the training data, no model is fitted and every score is 0.5.
    """
    allow_repeated_names(rows.sparkSession)
    in_training_period = F.col("event_time") < day_start(first_day)
    with staging(rows.sparkSession) as stage:
        examples_df = stage(build_fault_examples(rows))
        model = train_detector(examples_df.filter(in_training_period))
        if model is not None:
            model_path = f"{models}/{first_day}-{uuid.uuid4().hex}"
            model.save(model_path)
            model = LogisticRegressionModel.load(model_path)
        return write_by_day(
            with_fault_scores(examples_df.filter(~in_training_period), model),
            table,
            "event_time",
        )
