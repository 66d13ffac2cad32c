"""Tests for restarts, replays, quarantining and state eviction. Corrupt payloads are synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.brute_force import wire
from tests.brute_force.inputs import instant
from tests.compare import assert_rows
from tests.pipes import raw, typed
from windrow.jobs import consumer, ingestion, sliding, trailing
from windrow.schemas import FEATURE_MESSAGES, FRAMES, TYPED_READINGS
from windrow.sources.archive import read_archive
from windrow.sources.topics import ConsoleSink, FolderTopic
from windrow.storage import list_names
from windrow.streaming.batches import StateStore
from windrow.streaming.drill import FailAfterWriteSink
from windrow.streaming.queues import FOLD_STATE
from windrow.streaming.runner import StreamSettings, stop_job


def _build_feature_message(arrival_seq: int, second: int, value: float):
    features = {"average_temperature": value, "average_humidity": value}
    return (
        arrival_seq,
        instant(second),
        raw(arrival_seq, second, value, features=features)[3],
    )


def test_batch_failing_after_write_is_delivered_exactly_once(spark, pipes):
    failing_sink = FailAfterWriteSink(pipes.sink, 2)
    stream = replace(pipes.stream, retries=1)
    truncated = (3, instant(0), "a", '{"timestamp": ')
    for batch in ([raw(1, 0, 10)], [raw(2, 5, 20), truncated], [raw(4, 10, 60)]):
        pipes.publish_raw(batch)
        trailing.publish_trailing_features(
            spark, pipes.source, failing_sink, pipes.quarantine, stream
        )
    means_df = pipes.delivered("arrival_seq", "window_count", "average_humidity")
    assert_rows(means_df, [(1, 1, 10.0), (2, 2, 15.0), (4, 3, 30.0)])
    assert_rows(pipes.quarantined("*"), [(*truncated, "bad_json")])


def test_job_fails_after_three_retries(spark, pipes):
    class FailingSink:
        attempts = 0

        def write(self, df, label):
            self.attempts += 1
            raise OSError("no space left")

    sink = FailingSink()
    defaults = StreamSettings(pipes.stream.checkpoint)
    assert defaults.retry_seconds == 10
    pipes.publish([typed(1, 0, 10)])
    with pytest.raises(StreamingQueryException, match="no space left"):
        ingestion.publish_readings(
            spark, pipes.source, sink, replace(defaults, retry_seconds=0)
        )
    assert sink.attempts == 4


def test_stopped_job_resumes_with_queue_state(spark, pipes):
    def wait_for_batch(batch_id: int) -> None:
        commit = Path(pipes.stream.checkpoint, "commits", str(batch_id))
        deadline = time.time() + 90
        while not commit.exists():
            assert time.time() < deadline and not job.done()
            time.sleep(0.1)

    stream = replace(pipes.stream, follow=True, interval_seconds=0.2)
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            trailing.stream_queue_means, spark, pipes.source, pipes.sink, stream
        )
        try:
            for batch_id in range(3):
                pipes.publish([typed(batch_id, batch_id, 10)])
                wait_for_batch(batch_id)
        finally:
            stop_job(spark, stream)
        job.result()
    assert (
        len(list_names(spark, f"{pipes.stream.checkpoint}/carried/{FOLD_STATE}")) == 2
    )
    pipes.publish([typed(3, 31, 40)])
    trailing.stream_queue_means(spark, pipes.source, pipes.sink, pipes.stream)
    means_df = pipes.delivered("window_count", "average_temperature")
    assert_rows(means_df, [(1, 10.0), (2, 10.0), (3, 10.0), (3, 20.0)])


@pytest.mark.parametrize("job", [ingestion.flag_messages, ingestion.forward_records])
def test_stateless_jobs_route_each_message_once_to_sink_or_quarantine(
    spark, pipes, job
):
    pipes.publish_raw(
        [raw(1, 0, 10), (2, instant(0), None, None), (3, instant(0), None, "[]")]
    )
    job(spark, pipes.source, pipes.sink, pipes.quarantine, pipes.stream)
    pipes.lose_last_commit()
    pipes.publish_raw([raw(4, 0, 10)])
    job(spark, pipes.source, pipes.sink, pipes.quarantine, pipes.stream)
    assert_rows(pipes.delivered("arrival_seq"), [(1,), (4,)])
    assert_rows(
        pipes.quarantined("arrival_seq", "status"), [(2, "no_payload"), (3, "bad_json")]
    )


def test_archive_stores_each_message_once_unmodified(spark, pipes):
    messages = [
        (1, instant(5).replace(microsecond=123456), None, 'line\nbreak "é" \u2028'),
        (2, instant(86_400), "", None),
        (3, instant(86_401), "a", ""),
    ]
    pipes.publish_raw(messages[:2])
    ingestion.archive_messages(spark, pipes.source, pipes.path("archive"), pipes.stream)
    pipes.lose_last_commit()
    pipes.publish_raw(messages[2:])
    ingestion.archive_messages(spark, pipes.source, pipes.path("archive"), pipes.stream)
    assert_rows(
        read_archive(spark, pipes.path("archive")).drop("received_date"), messages
    )
    partitions = ["received_date=1970-01-01", "received_date=1970-01-02"]
    assert list_names(spark, pipes.path("archive")) == partitions


def test_batch_without_valid_readings_leaves_queues_windows_and_watermark_unchanged(
    spark, pipes
):
    queue_stream = pipes.stream.part("queues")
    window_stream = pipes.stream.part("windows")
    window_sink = FolderTopic(pipes.path("closed"))
    for reading in (
        typed(1, 100, 10),
        typed(2, 9999, 0, None),
        typed(3, 99, 20),
        typed(4, 120, 0),
    ):
        pipes.publish([reading])
        trailing.stream_queue_means(
            spark, pipes.source, pipes.sink, queue_stream, idle_seconds=600
        )
        sliding.stream_closed_windows(spark, pipes.source, window_sink, window_stream)
    assert_rows(
        pipes.delivered("fresh_queue", "window_count"),
        [(True, 1), (False, 2), (False, 3)],
    )
    assert_rows(
        window_sink.read(spark).select("average_temperature"), [*[(15.0,)] * 3, (10.0,)]
    )


def test_closed_windows_are_evicted_from_state_for_idle_projects(spark, pipes):
    for reading in (typed(1, 0, 10, "silent"), typed(2, 100, 20, "busy")):
        pipes.publish([reading])
        sliding.stream_closed_windows(spark, pipes.source, pipes.sink, pipes.stream)
    assert_rows(pipes.delivered("project_guid"), [("silent",)] * 4)
    state_df = StateStore(pipes.stream.checkpoint).load(spark, "open_windows", 1)
    assert_rows(state_df.select("project_guid"), [("busy",)] * 4)


def test_windows_are_emitted_and_evicted_after_watermark_delay(spark, pipes):
    pre_epoch_reading = typed(0, -100, 5)
    for batch in (
        [pre_epoch_reading, typed(1, 0, 10), typed(2, 64, 0)],
        [typed(3, 1, 20), typed(4, 81, 0)],
    ):
        pipes.publish(batch)
        sliding.stream_closed_windows(
            spark, pipes.source, pipes.sink, pipes.stream, delay_seconds=60
        )
    assert_rows(
        pipes.delivered("window_count", "average_temperature"),
        [(1, 5.0), (2, 15.0)] * 4,
    )
    state_df = StateStore(pipes.stream.checkpoint).load(spark, "open_windows", 1)
    assert_rows(state_df.selectExpr("min(window_end)"), [(instant(65),)])


@pytest.mark.parametrize("failing_batch", [2, 3])
def test_sliding_windows_and_quarantine_are_independent_of_failure_point(
    spark, pipes, failing_batch
):
    failing_sink = FailAfterWriteSink(pipes.sink, failing_batch)
    stream = replace(pipes.stream, retries=1)
    truncated = (3, instant(0), "a", '{"timestamp": ')
    for batch in (
        [raw(1, 0, 10, id="1")],
        [raw(2, 5, 20, id="2"), truncated],
        [raw(4, 25, 60)],
    ):
        pipes.publish_raw(batch)
        sliding.publish_sliding_features(
            spark, pipes.source, failing_sink, pipes.quarantine, stream
        )
    windows_df = pipes.delivered(
        "average_temperature", F.get_json_object("payload", "$.id")
    )
    assert_rows(windows_df, [(10.0, "1"), *[(15.0, "2")] * 3, (20.0, "2")])
    assert_rows(pipes.quarantined("*"), [(*truncated, "bad_json")])


def test_binary_job_quarantines_invalid_frames_unmodified(spark, pipes):
    timestamp = "1970-01-01T00:00:00Z"
    frames = {
        wire.encode("a", "1", timestamp, {"t": 1.0}): "ok",
        wire.encode("a", "2", timestamp, {"t": 1.0})[:-1]: "bad_frame",
        wire.encode("", "3", timestamp, {}): "no_project",
        wire.encode("a", "4", "noon", {}): "bad_timestamp",
    }
    pipes.publish(
        [(seq, instant(0), frame) for seq, frame in enumerate(frames)], FRAMES
    )
    trailing.publish_binary_features(
        spark, pipes.source, pipes.sink, pipes.quarantine, pipes.stream
    )
    assert_rows(pipes.quarantined("frame", "status"), [*frames.items()][1:])


def test_forwarding_job_defaults_to_one_minute_trigger(spark, pipes, monkeypatch):
    def raise_on_processing_time(writer, **trigger):
        if "processingTime" in trigger:
            raise RuntimeError(trigger)
        return original_trigger(writer, **trigger)

    original_trigger = DataStreamWriter.trigger
    monkeypatch.setattr(DataStreamWriter, "trigger", raise_on_processing_time)
    stream = replace(pipes.stream, follow=True)
    with pytest.raises(RuntimeError, match="'processingTime': '60 seconds'"):
        ingestion.forward_records(
            spark, pipes.source, pipes.sink, pipes.quarantine, stream
        )


def test_console_sink_prints_one_json_line_per_record(spark, capsys, monkeypatch):
    df = spark.createDataFrame(
        [(1, "é\n"), (2, None)], "arrival_seq bigint, note string"
    )
    # Executor output cannot be captured, so run foreach on the driver.
    monkeypatch.setattr(
        type(df), "foreach", lambda self, func: [*map(func, self.collect())]
    )
    ConsoleSink().write(df, "batch")
    lines = capsys.readouterr().out.splitlines()
    assert lines == ['{"arrival_seq":1,"note":"é\\n"}', '{"arrival_seq":2}']


def test_idle_queue_is_evicted_without_new_readings_for_its_key(spark, pipes):
    pipes.publish(
        [typed(1, 0, 1, "idle"), typed(2, 1, 1, "recent"), typed(3, 601, 1, "busy")]
    )
    trailing.stream_queue_means(
        spark, pipes.source, pipes.sink, pipes.stream, idle_seconds=600
    )
    state_df = StateStore(pipes.stream.checkpoint).load(spark, FOLD_STATE, 0)
    assert_rows(state_df.select("project_guid"), [("recent",), ("busy",)])


def test_replayed_batch_is_not_double_counted_in_windows(spark, pipes):
    def run_update():
        table = sliding.update_windows(
            spark, pipes.source, pipes.path("windows"), pipes.stream
        )
        return table.read(spark).select("window_count", "average_temperature")

    pipes.publish([typed(1, 0, 10)])
    assert_rows(run_update(), [(1, 10.0)] * 4)
    pipes.publish([typed(2, 1_000_000, 5), typed(3, 1, 30)])
    run_update()
    pipes.lose_last_commit()
    assert_rows(run_update(), [(2, 20.0), (1, 5.0)] * 4)


def test_new_job_restores_state_from_snapshot(spark, pipes):
    snapshot_path = pipes.path("snapshot")
    old_stream = pipes.stream.part("old")
    new_stream = pipes.stream.part("new")
    pipes.publish([typed(1, 0, 90), typed(2, 40, 10), typed(3, 35, 20)])
    trailing.snapshot_queues(spark, pipes.source, snapshot_path, old_stream)
    for reading in (typed(4, 50, 60), typed(5, 66, 20)):
        pipes.publish([reading])
        trailing.start_from_snapshot(
            spark, snapshot_path, pipes.source, pipes.sink, new_stream
        )
    means_df = pipes.delivered(
        "arrival_seq", "window_count", "inherited_count", "average_temperature"
    )
    assert_rows(means_df, [(4, 3, 2, 30.0), (5, 3, 1, 30.0)])


def test_history_is_backfilled_only_on_first_run(spark, pipes):
    history_df = spark.createDataFrame([typed(1, 0, 10)], TYPED_READINGS)
    for batch in ([typed(1, 0, 10), typed(2, 1, 20)], [typed(3, 2, 30)]):
        pipes.publish(batch)
        trailing.backfill_and_go_live(
            history_df, pipes.source, pipes.sink, pipes.stream
        )
        history_df = history_df.filter("assert_true(false) IS NULL")
    means_df = pipes.delivered("phase", "average_temperature")
    assert_rows(means_df, [("backfill", 10.0), ("live", 15.0), ("live", 20.0)])


def test_consumer_logs_each_new_offset_once_regardless_of_event_time(spark, pipes):
    existing, first, second = (
        _build_feature_message(seq, ts, 20.5)
        for seq, ts in [(1, 1), (2, 10**8), (4, 0)]
    )
    malformed = (3, instant(3), "{'a': 1}")
    for batch in (
        [existing],
        [first, first, malformed],
        [first, malformed, second],
        [second],
    ):
        pipes.publish(batch, FEATURE_MESSAGES)
        consumer.consume_features(
            spark, pipes.source, pipes.sink, pipes.quarantine, pipes.stream
        )
    assert_rows(
        pipes.delivered("arrival_seq", "average_temperature"), [(2, 20.5), (4, 20.5)]
    )
    assert_rows(pipes.quarantined("*"), [(*malformed, "bad_json")])
    assert_rows(
        StateStore(pipes.stream.checkpoint).load(spark, "positions", 3), [(0, 4)]
    )
    assert len(list_names(spark, f"{pipes.stream.checkpoint}/carried/positions")) == 2


def test_late_or_replayed_records_do_not_overwrite_newer_features(spark, pipes):
    def run_upsert():
        table = consumer.upsert_latest_features(spark, pipes.source, path, pipes.stream)
        return table.read(spark).select("arrival_seq", "average_temperature")

    path = pipes.path("latest")
    for message in (
        _build_feature_message(1, 50, 1.0),
        _build_feature_message(2, 49, 2.0),
    ):
        pipes.publish([message], FEATURE_MESSAGES)
        run_upsert()
    pipes.lose_last_commit()
    assert_rows(run_upsert(), [(1, 1.0)])
    pipes.publish([_build_feature_message(3, 50, 3.0)], FEATURE_MESSAGES)
    assert_rows(run_upsert(), [(3, 3.0)])


def test_deduplication_does_not_drop_replayed_batch(spark, pipes):
    failing_sink = FailAfterWriteSink(pipes.sink, 2)
    stream = replace(pipes.stream, retries=1)
    for batch in (
        [raw(1, 0, 10)],
        [raw(2, 0, 10), raw(3, 1, 20), raw(4, 1, 20)],
        [raw(5, 2, 0)],
    ):
        pipes.publish_raw(batch)
        trailing.stream_resend_free_means(spark, pipes.source, failing_sink, stream)
    assert_rows(
        pipes.delivered("arrival_seq", "window_count"), [(1, 1), (3, 2), (5, 3)]
    )
