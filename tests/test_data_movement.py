"""Tests for shuffle volume and per-task input size. All readings are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.pipes import raw, typed
from tests.task_metrics import recorded_tasks
from windrow.jobs import backfill, ingestion, sliding, trailing
from windrow.operators import sifting
from windrow.schemas import PARTITIONED_MESSAGES, TYPED_READINGS
from windrow.sources.replay import replay
from windrow.sources.topics import FolderTopic


def _count_shuffled_rows(tasks) -> int:
    return sum(task.rows_shuffled for task in tasks)


def test_joint_windows_are_built_and_written_without_shuffling_window_rows(
    spark, pipes, tmp_path
):
    pipes.publish([typed(n, 20 * n, 10) for n in range(500)])
    empty_topic = FolderTopic(pipes.path("json"))
    path = pipes.path("windows")
    with recorded_tasks(spark, tmp_path) as tasks:
        table = sliding.update_joint_windows(
            spark, empty_topic, pipes.source, path, pipes.stream
        )
    assert_rows(
        table.read(spark).groupBy("json_count", "typed_count").count(), [(0, 1, 2000)]
    )
    assert 0 < _count_shuffled_rows(tasks) < 1200


def test_undersized_bloom_filter_preserves_rows_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sifting, "_WORD_BITS", 2)
    df = spark.range(1000).select(F.nullif("id", F.lit(0)).alias("key"))
    is_match = F.zeroifnull("key") < 100
    candidates_df, unmatched_df = sifting.split_by_bloom_filter(
        df, df.filter(is_match), ["key"]
    )
    assert candidates_df.filter(is_match).count() == 100 < candidates_df.count() < 1000
    assert_rows(
        candidates_df.union(unmatched_df), [(key or None,) for key in range(1000)]
    )


def test_measures_are_not_shuffled_per_window(spark, tmp_path):
    readings = spark.createDataFrame(
        [typed(n, 20 * n, 10) for n in range(500)], TYPED_READINGS
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        windows_df = backfill.backfill_sliding_maps(readings, str(tmp_path / "windows"))
    features = windows_df.select(F.explode("features")).groupBy("key", "value").count()
    assert_rows(
        features,
        [("average_humidity", 10.0, 2000), ("average_temperature", 10.0, 2000)],
    )
    assert 0 < _count_shuffled_rows(tasks) < 4200


@pytest.mark.parametrize("job", [ingestion.flag_messages, ingestion.forward_records])
def test_stateless_job_tasks_do_not_read_uncompressed_messages(
    spark, pipes, tmp_path, job
):
    payload = F.concat(
        F.lit('{"doubles": {}, "id": "'), "id", F.lit("x" * 10_000 + '"}')
    )
    messages = (
        spark.range(0, 1000, 1, 1).select("id", payload).toDF("arrival_seq", "payload")
    )
    pipes.source.write(messages, "0")
    with recorded_tasks(spark, tmp_path) as tasks:
        job(spark, pipes.source, pipes.sink, pipes.quarantine, pipes.stream)
    assert_rows(pipes.delivered("arrival_seq"), [(n,) for n in range(1000)])
    assert 0 < max(task.bytes_read for task in tasks) < 2_000_000


def test_queue_chunks_are_aggregated_without_shuffling_every_reading(
    spark, pipes, tmp_path
):
    pipes.publish_raw([raw(n, 10 * n, 10) for n in range(2000)])
    job = trailing.publish_trailing_features
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    with recorded_tasks(spark, tmp_path) as tasks:
        job(session, pipes.source, pipes.sink, pipes.quarantine, pipes.stream)
    window_counts = pipes.delivered("arrival_seq", "window_count")
    assert_rows(window_counts, [(n, min(n + 1, 4)) for n in range(2000)])
    # Each reading is shuffled once for the queue and once on each side of the payload join.
    assert 3 * 2000 <= _count_shuffled_rows(tasks) < 3 * 2000 + 800


def test_window_closing_parallelism_scales_with_batch_size(
    spark, pipes, tmp_path, monkeypatch
):
    monkeypatch.setattr("windrow.operators.sliding._SPANS_PER_TASK", 100, raising=False)
    messages = [
        (n % 2, n // 2, raw(n, 20 * (n // 50), 10, str(n % 50))[3]) for n in range(1000)
    ]
    pipes.publish(messages, PARTITIONED_MESSAGES)
    job = sliding.stream_partitioned_windows
    with recorded_tasks(spark, tmp_path) as tasks:
        job(spark, pipes.source, pipes.sink, pipes.quarantine, pipes.stream, 2)
    assert_rows(pipes.delivered("window_count"), [(1,)] * 19 * 50 * 4)
    assert 0 < _count_shuffled_rows(tasks) < 4000
    assert len(pipes.sink.read(spark).inputFiles()) == 10


def test_replay_does_not_sort_rows(spark, pipes, tmp_path):
    df = spark.range(1000).toDF("arrival_seq")
    with recorded_tasks(spark, tmp_path) as tasks:
        assert len(list(replay(df, pipes.source, 3))) == 3
    assert_rows(pipes.source.read(spark), [(n,) for n in range(1000)])
    assert max(task.memory for task in tasks) == 0


def test_late_reading_does_not_shuffle_entire_hour(spark, pipes, tmp_path):
    def run_update():
        return sliding.update_windows(
            spark, pipes.source, pipes.path("windows"), pipes.stream
        )

    pipes.publish([typed(n, 3605, 10, str(n)) for n in range(500)])
    run_update()
    pipes.publish([typed(500, 3601, 30, "7")])
    with recorded_tasks(spark, tmp_path) as tasks:
        counts_df = (
            run_update()
            .read(spark)
            .groupBy("window_count", "average_temperature")
            .count()
        )
        assert_rows(counts_df, [(1, 10.0, 1997), (2, 20.0, 3), (1, 30.0, 1)])
    assert 0 < _count_shuffled_rows(tasks) < 100
