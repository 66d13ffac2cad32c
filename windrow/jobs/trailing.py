"""Streaming jobs that compute per-key trailing-window features for every reading."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.messages import build_feature_message, feature_name
from windrow.functions.protobuf import encode_frame
from windrow.operators.chunks import with_arrival_number
from windrow.operators.decoding import (
    decode_frames,
    validate_rows,
    validate_messages,
    filter_valid_readings,
    decode_valid_messages,
    with_event_time,
)
from windrow.operators.measure_maps import VALUE, build_feature_maps, explode_measures
from windrow.operators.queue import ExpiringQueueFold, QueueFold
from windrow.operators.scan import scan_with_state
from windrow.operators.user_functions import StateFold, StateFunction
from windrow.schemas import (
    FRAMES,
    MEASURES,
    PROJECT_KEYS,
    PUBLISHED_DIGITS,
    RAW_MESSAGES,
    GLOBAL_KEYS,
    TRAILING_SECONDS,
    TYPED_READINGS,
)
from windrow.sources.tables import KeyedTable
from windrow.sources.topics import (
    Sink,
    Source,
    filter_after_position,
    checkpoint_last_position,
)
from windrow.storage import staging
from windrow.streaming.batches import BEFORE_FIRST_BATCH, StateStore, MicroBatch
from windrow.streaming.queues import (
    FOLD_STATE,
    fold_batch,
    fold_expiring_batch,
    get_queued_readings,
    start_warm,
)
from windrow.streaming.repeats import fingerprint, deduplicate_by_first_arrival
from windrow.streaming.runner import StreamSettings, run_topic

Tags = Mapping[str, str | int]


def publish_trailing_features(
    spark: SparkSession,
    source: Source,
    sink: Sink,
    quarantine: Sink,
    stream: StreamSettings,
    keys: Sequence[str] = GLOBAL_KEYS,
    measures: Sequence[str] = MEASURES,
    seconds: int = TRAILING_SECONDS,
    digits: int = PUBLISHED_DIGITS,
) -> None:
    """Publish every raw JSON reading with its measures replaced by its queue's rounded means.

    Without ``keys``, all projects share one queue. Invalid messages go to ``quarantine``.
    """
    queue_fold = QueueFold(measures, seconds, digits)

    def process_batch(batch: MicroBatch) -> None:
        extra_columns = ["received_at", "payload"]
        valid_df, invalid_df = validate_messages(
            batch.rows, keys, measures, extra_columns, batch.hold
        )
        batch.deliver(invalid_df, quarantine)
        # The fold never reads payloads, so join them back to bypass the sort and Python workers.
        features_df = fold_batch(
            batch, valid_df.drop("payload"), keys, queue_fold
        ).drop(*measures)
        features_df = features_df.join(
            valid_df.select("arrival_seq", "payload"), "arrival_seq"
        )
        batch.deliver(
            features_df.withColumn("payload", build_feature_message(measures)), sink
        )

    run_topic(spark, source, RAW_MESSAGES, process_batch, stream)


def publish_binary_features(
    spark: SparkSession,
    source: Source,
    sink: Sink,
    quarantine: Sink,
    stream: StreamSettings,
    seconds: int = TRAILING_SECONDS,
) -> None:
    """Decode Protobuf readings and publish each measure's per-project trailing mean as Protobuf."""
    queue_fold = QueueFold(VALUE, seconds, series="feature")
    header_columns = ["project_guid", "data_id", "reading_time"]
    record_columns = ["arrival_seq", *header_columns]

    def process_batch(batch: MicroBatch) -> None:
        # The wire format does not distinguish an empty string from a missing one.
        project_guid = F.nullif("project_guid", F.lit(""))
        decoded_df = with_event_time(
            decode_frames(batch.rows).withColumn("project_guid", project_guid)
        )
        required_columns = ["record", *PROJECT_KEYS, "event_time"]
        output_columns = [*record_columns, "event_time", "doubles"]
        valid_df, invalid_df = validate_rows(
            decoded_df, required_columns, output_columns, batch.rows.columns, batch.hold
        )
        batch.deliver(invalid_df, quarantine)
        exploded_df = explode_measures(valid_df, [*record_columns, "event_time"])
        features_df = build_feature_maps(
            fold_batch(batch, exploded_df, PROJECT_KEYS, queue_fold), record_columns
        )
        frame = encode_frame(*map(F.col, header_columns), F.col("features")).alias(
            "frame"
        )
        batch.deliver(
            features_df.select("arrival_seq", "project_guid", frame, "value_counts"),
            sink,
        )

    run_topic(spark, source, FRAMES, process_batch, stream)


def _tagged(df: DataFrame, tags: Tags | None) -> DataFrame:
    return df.withColumns({name: F.lit(value) for name, value in (tags or {}).items()})


def _get_snapshot_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["arrival_seq"])


def _update_snapshot(
    batch: MicroBatch,
    table: KeyedTable,
    readings_df: DataFrame,
    keys: Sequence[str],
    seconds: int,
) -> None:
    queued_df = get_queued_readings(batch, readings_df, keys, seconds)
    table.replace(with_arrival_number(queued_df, "queue_position", keys))


def stream_queue_means(
    spark: SparkSession,
    source: Source,
    sink: Sink,
    stream: StreamSettings,
    keys: Sequence[str] = PROJECT_KEYS,
    measures: Sequence[str] = MEASURES,
    seconds: int = TRAILING_SECONDS,
    idle_seconds: int | None = None,
    tags: Tags | None = None,
    snapshot: str | None = None,
    after: int | None = None,
) -> None:
    """Write every typed reading with the unrounded means of its key's queue.

    If ``idle_seconds`` is set, the queues of idle keys expire. ``tags`` are constant columns, e.g.
    to distinguish deployments. If ``snapshot`` is set, queued readings are saved to that table so
    another job can start from it. Positions up to ``after`` are skipped.
    """
    queue_fold, apply_fold = QueueFold(measures, seconds), fold_batch
    if idle_seconds is not None:
        if snapshot:
            raise ValueError("a snapshot cannot show queues that expire")
        queue_fold = ExpiringQueueFold(measures, seconds, idle_seconds=idle_seconds)
        apply_fold = fold_expiring_batch
    table = snapshot and _get_snapshot_table(snapshot)

    def process_batch(batch: MicroBatch) -> None:
        new_df = filter_after_position(batch.rows, after)
        valid_df = batch.hold(
            filter_valid_readings(new_df, keys, measures, ["received_at"])
        )
        batch.deliver(
            _tagged(
                apply_fold(batch, valid_df, keys, queue_fold).drop(*measures), tags
            ),
            sink,
        )
        if table:
            _update_snapshot(batch, table, valid_df.drop("received_at"), keys, seconds)

    run_topic(spark, source, TYPED_READINGS, process_batch, stream)


def backfill_and_go_live(
    history: DataFrame,
    source: Source,
    sink: Sink,
    stream: StreamSettings,
    keys: Sequence[str] = PROJECT_KEYS,
    measures: Sequence[str] = MEASURES,
    seconds: int = TRAILING_SECONDS,
) -> None:
    """Backfill queue means for ``history`` in a batch, then stream from the resulting queue state.

    The stream skips positions up to the last one in ``history``. A restart resumes only the stream.
    """
    spark = history.sparkSession
    state_store = StateStore(stream.checkpoint)
    after = checkpoint_last_position(history, f"{stream.checkpoint}/handover")
    tags = {"phase": "live"}
    if state_store.is_new(spark, FOLD_STATE):
        with staging(spark) as stage:
            valid_df = stage(
                filter_valid_readings(history, keys, measures, ["received_at"])
            )
            features_df, state_df = scan_with_state(
                valid_df, keys, QueueFold(measures, seconds), None, stage
            )
            sink.write(
                _tagged(features_df.drop(*measures), {"phase": "backfill"}), "backfill"
            )
            state_store.save(state_df, FOLD_STATE, BEFORE_FIRST_BATCH)
    stream_queue_means(
        spark, source, sink, stream, keys, measures, seconds, tags=tags, after=after
    )


def start_from_snapshot(
    spark: SparkSession,
    snapshot: str,
    source: Source,
    sink: Sink,
    stream: StreamSettings,
    keys: Sequence[str] = PROJECT_KEYS,
    measures: Sequence[str] = MEASURES,
    seconds: int = TRAILING_SECONDS,
    tags: Tags | None = None,
) -> None:
    """Restore queue state from a snapshot table and resume streaming queue means.

    The last valid reading to arrive is always queued, so the snapshot also gives the resume
    position. It is applied only on the first run. ``inherited_count`` is the number of queued
    readings that came from the snapshot.
    """
    snapshot_df = _get_snapshot_table(snapshot).read(spark)
    after = checkpoint_last_position(snapshot_df, f"{stream.checkpoint}/handover")
    # Track "inherited" as an extra 0/1 measure; its mean is the fraction of rows from the snapshot.
    queue_fold = QueueFold([*measures, "inherited"], seconds)
    fraction_column = feature_name("inherited")
    start_warm(
        stream.checkpoint,
        snapshot_df.withColumn("inherited", F.lit(1.0)),
        keys,
        queue_fold,
    )

    def process_batch(batch: MicroBatch) -> None:
        extra_columns = ["received_at", F.lit(0.0).alias("inherited")]
        new_df = filter_after_position(batch.rows, after)
        valid_df = batch.hold(
            filter_valid_readings(new_df, keys, measures, extra_columns)
        )
        inherited_count = F.round(F.col(fraction_column) * F.col("window_count")).cast(
            "bigint"
        )
        features_df = fold_batch(batch, valid_df, keys, queue_fold).withColumn(
            "inherited_count", inherited_count
        )
        batch.deliver(
            _tagged(features_df.drop(fraction_column, *queue_fold.measures), tags), sink
        )

    run_topic(spark, source, TYPED_READINGS, process_batch, stream)


def stream_resend_free_means(
    spark: SparkSession,
    source: Source,
    sink: Sink,
    stream: StreamSettings,
    keys: Sequence[str] = PROJECT_KEYS,
    measures: Sequence[str] = MEASURES,
    seconds: int = TRAILING_SECONDS,
) -> None:
    """Write queue means for raw JSON readings, deduplicated by payload.

    A duplicate can arrive arbitrarily late, so the state keeps an entry for every payload.
    """

    def decode_and_deduplicate(messages_df: DataFrame) -> DataFrame:
        payload_fingerprint = fingerprint("payload").alias("_print")
        valid_df = decode_valid_messages(
            messages_df, keys, measures, [payload_fingerprint]
        )
        return deduplicate_by_first_arrival(
            valid_df, valid_df.drop("arrival_seq").columns
        ).drop("_print")

    def process_batch(batch: MicroBatch) -> None:
        features_df = fold_batch(
            batch, batch.hold(batch.rows), keys, QueueFold(measures, seconds)
        )
        batch.deliver(features_df.drop(*measures), sink)

    run_topic(
        spark,
        source,
        RAW_MESSAGES,
        process_batch,
        stream,
        decode_and_deduplicate,
        "update",
    )


def stream_state_function(
    spark: SparkSession,
    source: Source,
    sink: Sink,
    stream: StreamSettings,
    function: StateFunction,
    keys: Sequence[str] = PROJECT_KEYS,
) -> None:
    """Write every typed reading with the results of a user-defined stateful function.

    The function's inputs are measures; readings missing any of them are dropped.
    """
    state_fold = StateFold(function)

    def process_batch(batch: MicroBatch) -> None:
        valid_df = batch.hold(filter_valid_readings(batch.rows, keys, function.inputs))
        batch.deliver(fold_batch(batch, valid_df, keys, state_fold), sink)

    run_topic(spark, source, TYPED_READINGS, process_batch, stream)


def snapshot_queues(
    spark: SparkSession,
    source: Source,
    table: str,
    stream: StreamSettings,
    keys: Sequence[str] = PROJECT_KEYS,
    measures: Sequence[str] = MEASURES,
    seconds: int = TRAILING_SECONDS,
) -> KeyedTable:
    """Maintain a snapshot table of each key's queued readings, numbered by ``queue_position``."""
    snapshot = _get_snapshot_table(table)

    def process_batch(batch: MicroBatch) -> None:
        valid_df = filter_valid_readings(batch.rows, keys, measures)
        _update_snapshot(batch, snapshot, valid_df, keys, seconds)

    run_topic(spark, source, TYPED_READINGS, process_batch, stream)
    return snapshot
