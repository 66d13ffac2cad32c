"""Streaming jobs that publish, forward, flag, enrich or archive individual records."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.columns import filter_finite_entries
from windrow.functions.messages import build_reading_message, with_flagged_message
from windrow.functions.protobuf import encode_frame
from windrow.functions.strict_json import members, filter_numeric_entries
from windrow.operators.decoding import (
    JSON_OBJECT_COLUMNS,
    parse_messages,
    validate_rows,
)
from windrow.operators.skew import salted_join
from windrow.operators.statics import get_latest_statics
from windrow.schemas import PROJECT_KEYS, RAW_MESSAGES, TYPED_READINGS
from windrow.sources.archive import create_archive_writer
from windrow.sources.topics import Sink, Source
from windrow.storage import staging
from windrow.streaming.batches import MicroBatch
from windrow.streaming.runner import StreamSettings, run_query, run_topic

FORWARD_INTERVAL_SECONDS = 60


def publish_readings(
    spark: SparkSession, source: Source, sink: Sink, stream: StreamSettings
) -> None:
    """Publish typed readings as raw JSON messages, keyed by project."""
    columns = [
        "arrival_seq",
        "received_at",
        F.col("project_guid").alias("msg_key"),
        build_reading_message().alias("payload"),
        F.size(filter_finite_entries(F.col("doubles"))).alias("measure_count"),
    ]

    def process_batch(batch: MicroBatch) -> None:
        batch.deliver(batch.rows.select(columns), sink)

    run_topic(spark, source, TYPED_READINGS, process_batch, stream)


def publish_frames(
    spark: SparkSession, source: Source, sink: Sink, stream: StreamSettings
) -> None:
    """Publish typed readings as binary Protobuf messages."""
    frame = encode_frame(
        *map(F.col, ("project_guid", "data_id", "reading_time", "doubles"))
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.deliver(
            batch.rows.select("arrival_seq", "received_at", frame.alias("frame")), sink
        )

    run_topic(spark, source, TYPED_READINGS, process_batch, stream)


def _deliver_or_quarantine(
    batch: MicroBatch,
    decoded_df: DataFrame,
    required_columns: Sequence[str],
    output_columns: Sequence[str | Column],
    sink: Sink,
    quarantine: Sink,
) -> None:
    """Write the ``output_columns`` of valid messages to the sink and quarantine invalid messages.

    Rows are staged because caching would hold all of a task's strings uncompressed in one block.
    """
    with staging(decoded_df.sparkSession) as stage:
        valid_df, invalid_df = validate_rows(
            decoded_df, required_columns, output_columns, batch.rows.columns, stage
        )
        batch.deliver(invalid_df, quarantine)
        batch.deliver(valid_df, sink)


def flag_messages(
    spark: SparkSession,
    source: Source,
    sink: Sink,
    quarantine: Sink,
    stream: StreamSettings,
) -> None:
    """Flag raw JSON messages as processed and publish each in a single-field envelope."""
    payload = F.col("flagged").alias("payload")
    columns = ["arrival_seq", "received_at", "project_guid", "member_count", payload]

    def process_batch(batch: MicroBatch) -> None:
        decoded_df = with_flagged_message(parse_messages(batch.rows), "flagged")
        _deliver_or_quarantine(
            batch,
            decoded_df,
            [*JSON_OBJECT_COLUMNS, "flagged"],
            columns,
            sink,
            quarantine,
        )

    run_topic(spark, source, RAW_MESSAGES, process_batch, stream)


def forward_records(
    spark: SparkSession,
    source: Source,
    sink: Sink,
    quarantine: Sink,
    stream: StreamSettings,
) -> None:
    """Copy one JSON topic to another, keeping only the declared fields with their declared types.

    When running continuously, the job checkpoints once a minute by default.
    """
    record = F.struct(
        "project_guid",
        F.col("record_id").alias("id"),
        F.col("reading_time").alias("timestamp"),
        filter_numeric_entries(members("document", "doubles")).alias("doubles"),
    )
    payload = F.to_json(record, {"ignoreNullFields": "false"}).alias("payload")
    columns = ["arrival_seq", "received_at", "msg_key", payload]

    def process_batch(batch: MicroBatch) -> None:
        _deliver_or_quarantine(
            batch,
            parse_messages(batch.rows),
            JSON_OBJECT_COLUMNS,
            columns,
            sink,
            quarantine,
        )

    if stream.interval_seconds is None:
        stream = replace(stream, interval_seconds=FORWARD_INTERVAL_SECONDS)
    run_topic(spark, source, RAW_MESSAGES, process_batch, stream)


def enrich_readings(
    statics: DataFrame,
    source: Source,
    sink: Sink,
    quarantine: Sink,
    stream: StreamSettings,
) -> None:
    """Enrich typed readings with their project's latest static data and key them by project.

    The static data is read once per run. Spark broadcasts it only if its staged size allows;
    otherwise salting spreads a skewed project's readings across tasks.
    """

    def process_batch(batch: MicroBatch) -> None:
        columns = batch.rows.columns
        valid_df, invalid_df = validate_rows(
            batch.rows, PROJECT_KEYS, columns, columns, batch.hold
        )
        batch.deliver(invalid_df, quarantine)
        key_counts_df = valid_df.groupBy(*PROJECT_KEYS).count()
        enriched_df = salted_join(
            valid_df, sites_df, PROJECT_KEYS, "arrival_seq", "left", key_counts_df
        )
        batch.deliver(enriched_df.withColumn("msg_key", F.col("project_guid")), sink)

    with staging(statics.sparkSession) as stage:
        sites_df = stage(get_latest_statics(statics))
        run_topic(statics.sparkSession, source, TYPED_READINGS, process_batch, stream)


def archive_messages(
    spark: SparkSession, source: Source, archive: str, stream: StreamSettings
) -> None:
    """Archive every raw message, valid or not, as JSON Lines partitioned by received date."""
    messages_df = source.in_any_order().read_stream(spark, RAW_MESSAGES)
    run_query(spark, create_archive_writer(messages_df, archive), stream)
