"""Streaming jobs that compute means over sliding windows.

The jobs differ in how they handle late readings: drop them deterministically, accept them within
an allowed lateness, or upsert corrections into a table no matter how late they arrive.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from windrow.functions.messages import build_feature_message
from windrow.functions.strict_json import allow_repeated_names
from windrow.operators.decoding import (
    validate_messages,
    filter_valid_readings,
    decode_valid_messages,
)
from windrow.operators.sliding import SlidingWindows
from windrow.operators.totals import Aggregate, last_arrival_aggregate
from windrow.schemas import (
    MEASURES,
    PARTITION,
    PARTITIONED_MESSAGES,
    PROJECT_KEYS,
    RAW_MESSAGES,
    GLOBAL_KEYS,
    TYPED_READINGS,
    with_partition,
)
from windrow.sources.tables import KeyedTable
from windrow.sources.topics import Sink, Source
from windrow.streaming.batches import MicroBatch
from windrow.streaming.runner import StreamSettings, run_topic
from windrow.streaming.windows import WatermarkedWindows, UpsertedWindows


def publish_sliding_features(
    spark: SparkSession,
    source: Source,
    sink: Sink,
    quarantine: Sink,
    stream: StreamSettings,
    keys: Sequence[str] = GLOBAL_KEYS,
    measures: Sequence[str] = MEASURES,
    windows: SlidingWindows = SlidingWindows(),
    partition_count: int = 1,
) -> None:
    """Publish each window of raw JSON readings once, when it closes.

    The message is the window's last-arrived reading with its measures replaced by the means.
    """
    aggregator = WatermarkedWindows(
        keys, windows, measures, ["payload"], partition_count
    )

    def process_batch(batch: MicroBatch) -> None:
        extra_columns = ["payload", PARTITION]
        valid_df, invalid_df = validate_messages(
            batch.rows, keys, measures, extra_columns, batch.hold
        )
        batch.deliver(invalid_df.drop(PARTITION), quarantine)
        closed_df = aggregator.add(batch, valid_df)
        batch.deliver(
            closed_df.withColumn("payload", build_feature_message(measures)), sink
        )

    run_topic(spark, source, with_partition(RAW_MESSAGES), process_batch, stream)


def stream_partitioned_windows(
    spark: SparkSession,
    source: Source,
    sink: Sink,
    quarantine: Sink,
    stream: StreamSettings,
    partition_count: int,
    keys: Sequence[str] = PROJECT_KEYS,
    measures: Sequence[str] = MEASURES,
    windows: SlidingWindows = SlidingWindows(),
) -> None:
    """Write each window of raw JSON readings once, when all partition watermarks reach its end.

    Messages are identified only by partition and offset. A lagging or idle partition keeps
    windows open, so falling behind does not cause its readings to be dropped.
    """
    aggregator = WatermarkedWindows(
        keys, windows, measures, partition_count=partition_count
    )

    def process_batch(batch: MicroBatch) -> None:
        messages_df = batch.rows.withColumnRenamed("offset", "arrival_seq")
        valid_df, invalid_df = validate_messages(
            messages_df, keys, measures, [PARTITION], batch.hold
        )
        batch.deliver(invalid_df.withColumnRenamed("arrival_seq", "offset"), quarantine)
        batch.deliver(aggregator.add(batch, valid_df).drop("last_seq"), sink)

    run_topic(spark, source, PARTITIONED_MESSAGES, process_batch, stream)


def stream_closed_windows(
    spark: SparkSession,
    source: Source,
    sink: Sink,
    stream: StreamSettings,
    keys: Sequence[str] = PROJECT_KEYS,
    measures: Sequence[str] = MEASURES,
    windows: SlidingWindows = SlidingWindows(),
    carried: Sequence[str] = (),
    partition_count: int = 1,
    delay_seconds: int = 0,
) -> None:
    """Write each window of typed readings once, after allowing ``delay_seconds`` for late data.

    ``carried`` lists the columns to pass through from the window's last-arrived reading.
    """
    aggregator = WatermarkedWindows(
        keys, windows, measures, carried, partition_count, delay_seconds
    )

    def process_batch(batch: MicroBatch) -> None:
        valid_df = batch.hold(
            filter_valid_readings(batch.rows, keys, measures, [*carried, PARTITION])
        )
        batch.deliver(aggregator.add(batch, valid_df), sink)

    run_topic(spark, source, with_partition(TYPED_READINGS), process_batch, stream)


def update_windows(
    spark: SparkSession,
    source: Source,
    table: str,
    stream: StreamSettings,
    keys: Sequence[str] = PROJECT_KEYS,
    measures: Sequence[str] = MEASURES,
    windows: SlidingWindows = SlidingWindows(),
) -> KeyedTable:
    """Maintain a table of all windows of typed readings, upserting changes after every batch."""
    readings_df = source.in_any_order().read_stream(spark, TYPED_READINGS)
    aggregator = UpsertedWindows(
        table, keys, windows, measures, [last_arrival_aggregate()]
    )
    return aggregator.follow(filter_valid_readings(readings_df, keys, measures), stream)


def update_joint_windows(
    spark: SparkSession,
    json_source: Source,
    typed_source: Source,
    table: str,
    stream: StreamSettings,
    keys: Sequence[str] = PROJECT_KEYS,
    measures: Sequence[str] = MEASURES,
    windows: SlidingWindows = SlidingWindows(),
) -> KeyedTable:
    """Maintain one window table over a JSON topic and a typed topic, with row counts per topic."""
    allow_repeated_names(spark)
    messages_df = json_source.in_any_order().read_stream(spark, RAW_MESSAGES)
    readings_df = typed_source.in_any_order().read_stream(spark, TYPED_READINGS)
    json_df = decode_valid_messages(
        messages_df, keys, measures, [F.lit("json").alias("topic")]
    )
    typed_df = filter_valid_readings(
        readings_df, keys, measures, [F.lit("typed").alias("topic")]
    )
    topic_counts = [
        Aggregate(f"{topic}_count", (F.col("topic") == topic).cast("bigint"))
        for topic in ("json", "typed")
    ]
    aggregator = UpsertedWindows(table, keys, windows, measures, topic_counts)
    return aggregator.follow(json_df.unionByName(typed_df), stream)
