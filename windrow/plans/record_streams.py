"""Queries that run streaming jobs to publish, forward and consume records."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.jobs import consumer, ingestion, sql_tables
from windrow.operators.statics import STATIC_FIELDS
from windrow.plans.workspace import Workspace
from windrow.schemas import (
    MEAN_COLUMNS,
    MEASURES,
    PROJECT_KEYS,
    SENSOR_KEYS,
    WIRE_RECORD,
)
from windrow.sources.archive import read_archive, compute_reconciliation_metrics


def publish_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed readings as raw JSON and return the published messages."""
    workspace = Workspace(spark, data_dir)
    source = workspace.source("sensor_readings")
    sink = workspace.topic("raw")
    ingestion.publish_readings(spark, source, sink, workspace.stream("sensor_readings"))
    message = F.col("payload").alias("message")
    return sink.read(spark).select("arrival_seq", "measure_count", message)


def protobuf_encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed readings as canonical Protobuf frames and return the frames."""
    workspace = Workspace(spark, data_dir)
    source = workspace.source("sensor_readings")
    sink = workspace.topic("frames")
    ingestion.publish_frames(spark, source, sink, workspace.stream("sensor_readings"))
    return sink.read(spark).select(
        "arrival_seq", "frame", F.length("frame").alias("frame_bytes")
    )


def flag_processed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelopes published for raw messages successfully flagged as processed."""
    workspace = Workspace(spark, data_dir)
    source = workspace.source("raw_messages")
    settings = workspace.stream("raw_messages")
    sink = workspace.topic("flagged")
    ingestion.flag_messages(
        spark, source, sink, workspace.topic("quarantine"), settings
    )
    message = F.col("payload").alias("message")
    return sink.read(spark).select(
        "arrival_seq", "project_guid", "member_count", message
    )


def raw_forward_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward records from the raw topic and return the sink's JSON parsed with the wire schema."""
    workspace = Workspace(spark, data_dir)
    source = workspace.source("raw_messages")
    settings = workspace.stream("raw_messages")
    sink = workspace.topic("forwarded")
    ingestion.forward_records(
        spark, source, sink, workspace.topic("quarantine"), settings
    )
    records = sink.read(spark).withColumn("record", F.from_json("payload", WIRE_RECORD))
    doubles = F.col("record.doubles")
    return records.select(
        "arrival_seq",
        "record.project_guid",
        F.col("record.id").alias("record_id"),
        F.col("record.timestamp").alias("reading_time"),
        F.zeroifnull(F.array_size(F.map_keys(doubles))).alias("measure_count"),
        *(doubles[name].alias(name) for name in MEASURES),
    )


def static_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed readings enriched with their project's current static data."""
    workspace = Workspace(spark, data_dir)
    source = workspace.source("sensor_readings")
    sink = workspace.topic("enriched")
    statics = workspace.table("project_statics")
    settings = workspace.stream("sensor_readings")
    ingestion.enrich_readings(
        statics, source, sink, workspace.topic("quarantine"), settings
    )
    header_columns = ["arrival_seq", "project_guid", "data_id", "reading_time"]
    return sink.read(spark).select(*header_columns, *STATIC_FIELDS)


def raw_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topic and return hourly reconciliation metrics from the archived files."""
    workspace = Workspace(spark, data_dir)
    source = workspace.source("raw_messages")
    archive_path = workspace.path("archive")
    ingestion.archive_messages(
        spark, source, archive_path, workspace.stream("raw_messages")
    )
    return compute_reconciliation_metrics(read_archive(spark, archive_path))


def sql_feature_insert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the SQL source table through a feature function and return the sink table."""
    workspace = Workspace(spark, data_dir)
    features = sql_tables.insert_features(
        spark,
        workspace.named_table("sql_sensor_rows"),
        workspace.named_table("feature_rows"),
        workspace.topic("quarantine"),
        workspace.stream("sql_sensor_rows"),
    )
    return features.select(*SENSOR_KEYS, "reading_time", "doubles_json")


def sql_topic_to_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Fahrenheit example SQL job on the raw topic and return the decoded output."""
    workspace = Workspace(spark, data_dir)
    source = workspace.source("raw_messages")
    settings = workspace.stream("raw_messages")
    sink = workspace.topic("fahrenheit")
    quarantine = workspace.topic("quarantine")
    with resources.as_file(resources.files("windrow.examples.fahrenheit")) as code_dir:
        sql_tables.insert_between_topics(
            spark, str(code_dir), source, sink, quarantine, settings
        )
    fields = F.json_tuple("payload", "projectGuid", "sensorId", "timestamp", "doubles")
    records = sink.read(spark).select(
        fields.alias(*SENSOR_KEYS, "reading_time", "doubles")
    )
    fahrenheit = F.from_json("doubles", "fahrenheit double")["fahrenheit"]
    return records.select(*SENSOR_KEYS, "reading_time", fahrenheit.alias("fahrenheit"))


def feature_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of a consumer subscribed to the feature topic before its first message."""
    workspace = Workspace(spark, data_dir)
    log = workspace.topic("log")
    quarantine = workspace.topic("quarantine")
    settings = workspace.stream("feature_messages")
    workspace.topic("feature_messages").from_now_on(spark, settings.checkpoint)
    for source in workspace.replay("feature_messages"):
        consumer.consume_features(spark, source, log, quarantine, settings)
    return log.read(spark).select(
        "arrival_seq", *PROJECT_KEYS, "record_id", "reading_time", *MEAN_COLUMNS
    )


def latest_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the published features and return the latest record for each project."""
    workspace = Workspace(spark, data_dir)
    settings = workspace.stream("feature_messages")
    for source in workspace.replay("feature_messages"):
        table = consumer.upsert_latest_features(
            spark, source, workspace.path("latest"), settings
        )
    return table.read(spark).select(
        *PROJECT_KEYS, "arrival_seq", "event_time", "record_id", *MEAN_COLUMNS
    )


def feature_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature topic's hourly volume, redeliveries, republished messages and latency."""
    workspace = Workspace(spark, data_dir)
    settings = workspace.stream("feature_messages")
    for source in workspace.replay("feature_messages"):
        table = consumer.audit_deliveries(
            spark, source, workspace.path("audit"), settings
        )
    return table.read(spark)
