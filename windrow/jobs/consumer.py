"""Streaming jobs that consume the feature topic."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.event_time import SECONDS_PER_HOUR, delay_ms, floor_time
from windrow.functions.messages import feature_name
from windrow.operators.decoding import (
    JSON_OBJECT_COLUMNS,
    decode_feature_messages,
    flag_invalid_rows,
    split_flagged_rows,
    filter_valid,
)
from windrow.operators.totals import Aggregate, aggregate_by
from windrow.schemas import (
    FEATURE_MESSAGES,
    MEASURES,
    PARTITION,
    PROJECT_KEYS,
    with_partition,
)
from windrow.sources.tables import KeyedTable
from windrow.sources.topics import Sink, Source
from windrow.streaming.batches import MicroBatch
from windrow.streaming.repeats import (
    fingerprint,
    deduplicate_by_first_arrival,
    deduplicate_by_position,
)
from windrow.streaming.runner import StreamSettings, make_sink_handler, run_topic

_AUDIT_METRICS = (
    "delivery_count",
    "message_count",
    "republished_count",
    "timed_count",
    "slow_count",
)


def consume_features(
    spark: SparkSession,
    source: Source,
    log: Sink,
    quarantine: Sink,
    stream: StreamSettings,
    measures: Sequence[str] = MEASURES,
    from_start: bool = False,
) -> None:
    """Decode and log each feature message once, deduplicating redeliveries.

    A new subscription reads only new messages unless ``from_start`` is set. Redeliveries are
    detected by offset, so the state holds only the last offset of each partition.
    """
    metadata_cols = [
        "arrival_seq",
        "received_at",
        "project_guid",
        "record_id",
        "reading_time",
    ]
    output_cols = [*metadata_cols, *map(feature_name, measures), PARTITION]

    def process_batch(batch: MicroBatch) -> None:
        decoded_df = decode_feature_messages(batch.rows, measures)
        quarantine_cols = batch.rows.drop(PARTITION).columns
        flagged_df = batch.hold(
            flag_invalid_rows(
                decoded_df, JSON_OBJECT_COLUMNS, output_cols, quarantine_cols
            )
        )
        valid_df, invalid_df = split_flagged_rows(
            deduplicate_by_position(batch, flagged_df)
        )
        batch.deliver(invalid_df, quarantine)
        batch.deliver(valid_df, log)

    topic = source if from_start else source.from_now_on(spark, stream.checkpoint)
    run_topic(spark, topic, with_partition(FEATURE_MESSAGES), process_batch, stream)


def upsert_latest_features(
    spark: SparkSession,
    source: Source,
    table: str,
    stream: StreamSettings,
    measures: Sequence[str] = MEASURES,
) -> KeyedTable:
    """Upsert the latest features for each project. Late records never overwrite newer ones."""
    feature_cols = [feature_name(name) for name in measures]

    def get_latest_features(messages_df: DataFrame) -> DataFrame:
        decoded_df = decode_feature_messages(messages_df, measures)
        valid_df = filter_valid(
            decoded_df, [*PROJECT_KEYS, "event_time", *feature_cols]
        )
        latest_record = F.max(
            F.struct("event_time", "arrival_seq", "record_id", *feature_cols)
        )
        return (
            valid_df.groupBy(*PROJECT_KEYS)
            .agg(latest_record.alias("_newest"))
            .select(*PROJECT_KEYS, "_newest.*")
        )

    target = KeyedTable(table, PROJECT_KEYS)
    topic = source.in_any_order()
    run_topic(
        spark,
        topic,
        FEATURE_MESSAGES,
        make_sink_handler(target),
        stream,
        get_latest_features,
        "update",
    )
    return target


def _build_audit_deltas(deliveries: DataFrame, slow_ms: int) -> DataFrame:
    """Return a stream of deltas to apply to the hourly audit metrics.

    Each message with a payload adds 1 to ``republished_count``, and the payload's first occurrence
    subtracts 1. This lets a single stateful operator deduplicate by both offset and payload.
    """
    hourly_df = deliveries.withColumn(
        "hour_start", floor_time("received_at", SECONDS_PER_HOUR)
    )
    delay = delay_ms("received_at", "event_time")
    has_payload = F.col("payload").isNotNull()
    offset_deltas_df = decode_feature_messages(hourly_df, ()).select(
        F.col("arrival_seq").cast("string").cast("binary").alias("_identity"),
        "arrival_seq",
        "hour_start",
        F.lit(1).alias("message_count"),
        has_payload.cast("int").alias("republished_count"),
        delay.isNotNull().cast("int").alias("timed_count"),
        (delay > slow_ms).cast("int").alias("slow_count"),
        delay.alias("max_delay_ms"),
    )
    payload_deltas_df = hourly_df.filter(has_payload).select(
        fingerprint("payload").alias("_identity"),
        "arrival_seq",
        "hour_start",
        F.lit(-1).alias("republished_count"),
    )
    combined_df = offset_deltas_df.unionByName(
        payload_deltas_df, allowMissingColumns=True
    )
    deduplicated_df = deduplicate_by_first_arrival(combined_df, ["_identity"]).drop(
        "_identity", "arrival_seq"
    )
    delivery_deltas_df = hourly_df.select(
        "hour_start", F.lit(1).alias("delivery_count")
    )
    return deduplicated_df.unionByName(delivery_deltas_df, allowMissingColumns=True)


def audit_deliveries(
    spark: SparkSession,
    source: Source,
    table: str,
    stream: StreamSettings,
    slow_ms: int = 30_000,
) -> KeyedTable:
    """Maintain hourly volume, duplicate and end-to-end latency metrics for the feature topic."""
    target = KeyedTable(table, ["hour_start"])
    aggregates = [Aggregate(name, F.zeroifnull(name)) for name in _AUDIT_METRICS]
    aggregates += [
        Aggregate(name, F.col(name), F.max) for name in ("max_delay_ms", "_changed")
    ]

    def process_batch(batch: MicroBatch) -> None:
        deltas_df = batch.rows.withColumn("_changed", F.lit(True))
        state_df = batch.state("hours")
        if state_df is not None:
            deltas_df = deltas_df.unionByName(state_df, allowMissingColumns=True)
        metrics_df = batch.hold(aggregate_by(deltas_df, ["hour_start"], aggregates))
        batch.save_state(metrics_df.drop("_changed"), "hours")
        batch.deliver(metrics_df.filter("_changed").drop("_changed"), target)

    build_deltas = partial(_build_audit_deltas, slow_ms=slow_ms)
    run_topic(
        spark, source, FEATURE_MESSAGES, process_batch, stream, build_deltas, "update"
    )
    return target
