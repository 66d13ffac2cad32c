"""Tests for backlog processing and multi-partition topics. Kafka records are synthetic."""

from dataclasses import dataclass
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.brute_force.inputs import instant
from tests.compare import assert_rows
from tests.pipes import raw, typed
from windrow.jobs import consumer, sliding, trailing
from windrow.operators.chunks import MIN_CHUNK_ROWS_SETTING
from windrow.schemas import PARTITIONED_MESSAGES, PROJECT_KEYS, TYPED_READINGS
from windrow.sources.kafka import from_kafka_records
from windrow.sources.replay import replay
from windrow.sources.segments import OffsetRange, iter_ordered_segment_groups
from windrow.sources.topics import BATCH_BYTES_SETTING, FolderTopic
from windrow.storage import list_names
from windrow.streaming.batches import StateStore
from windrow.streaming.queues import FOLD_STATE

KAFKA_RECORD_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, key binary, value binary"
)


@dataclass(frozen=True)
class FakeKafkaTopic(FolderTopic):
    """A topic that simulates a broker by reading stored rows in the Kafka connector's schema."""

    def read_stream(self, spark, schema):
        return from_kafka_records(
            super().read_stream(spark, KAFKA_RECORD_SCHEMA), schema
        )


def _record(partition: int, offset: int, second: int, project: str):
    return (
        partition,
        offset,
        instant(second),
        None,
        raw(0, second, second, project)[3].encode(),
    )


def test_backlog_is_drained_in_order_across_multiple_batches(spark, pipes):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, 1)
    segments = {
        "z": [0, 1],
        "y {2,4}": [2, 4],
        "x": [3, 5],
        "empty": [],
        "w": [6],
        "v": [7],
    }
    for name, offsets in reversed(segments.items()):
        rows = [typed(offset, offset, offset) for offset in offsets]
        pipes.source.write(spark.createDataFrame(rows, TYPED_READINGS), name)
    for _ in range(2):
        trailing.stream_queue_means(session, pipes.source, pipes.sink, pipes.stream)
    means_df = pipes.delivered("arrival_seq", "window_count", "average_temperature")
    assert_rows(means_df, [(offset, offset + 1, offset / 2) for offset in range(8)])
    assert len(list_names(spark, pipes.sink.path)) == 4
    assert (
        len(list_names(spark, f"{pipes.stream.checkpoint}/carried/{FOLD_STATE}")) == 2
    )


def test_partitioned_backlog_is_drained_in_offset_order_per_partition(spark, pipes):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, 1)
    segments = {
        "d": [(1, 900, 1)],
        "c": [(0, 0, 2), (1, 901, 3)],
        "b": [(1, 902, 20)],
        "a": [(0, 1, 4), (0, 2, 20), (1, 903, 0)],
    }
    for name, records in sorted(segments.items()):
        rows = [
            (*partition_offset, raw(0, ts, ts)[3]) for *partition_offset, ts in records
        ]
        pipes.source.write(spark.createDataFrame(rows, PARTITIONED_MESSAGES), name)
    topics = pipes.source, pipes.sink, pipes.quarantine
    sliding.stream_partitioned_windows(
        session, *topics, pipes.stream, partition_count=2
    )
    assert_rows(pipes.delivered("window_count", "average_temperature"), [(4, 2.5)] * 4)
    assert len(list_names(spark, pipes.sink.path)) == 4


@given(
    st.dictionaries(
        st.tuples(st.integers(0, 2), st.sampled_from("abcde")),
        st.tuples(st.integers(0, 12), st.integers(0, 3)),
    )
)
def test_groups_contain_each_segment_once_and_preserve_offset_order(range_specs):
    ranges = [
        OffsetRange(part, start, start + span, name)
        for (part, name), (start, span) in range_specs.items()
    ]
    groups = list(iter_ordered_segment_groups(ranges))
    assert sorted(sum(groups, [])) == sorted(
        {offset_range.segment for offset_range in ranges}
    )
    group_index = {
        segment: index for index, group in enumerate(groups) for segment in group
    }
    for a, b in permutations(ranges, 2):
        if (
            a.partition == b.partition
            and group_index[a.segment] < group_index[b.segment]
        ):
            assert a.last <= b.first


def test_replay_writes_requested_number_of_ordered_segments(spark, pipes):
    df = spark.range(600, numPartitions=1).selectExpr("id * 7 % 600 AS arrival_seq")
    labels = list(replay(df, pipes.source, 150))
    replayed_df = pipes.source.read(spark).selectExpr(
        "*", "element_at(split(input_file_name(), '/'), -2)"
    )
    row_labels = [label for _, label in sorted(replayed_df.collect())]
    assert (
        len(labels) == 150
        and len(row_labels) == 600
        and row_labels == sorted(row_labels)
    )


@pytest.mark.parametrize(("second_partition", "chunk_rows"), [(0, 20), (1, 20), (1, 1)])
def test_partitions_with_skewed_offsets_produce_same_windows_as_single_partition(
    spark, pipes, second_partition, chunk_rows
):
    session = spark.newSession()
    source = FakeKafkaTopic(pipes.source.path)
    session.conf.set(MIN_CHUNK_ROWS_SETTING, chunk_rows)
    topics = (source, pipes.sink, pipes.quarantine)
    base_offset = second_partition * 1_000_000
    for seconds in (range(30), range(30, 60)):
        records = [_record(0, 2 * ts, ts, "a") for ts in seconds]
        records += [
            _record(second_partition, base_offset + 2 * ts + 1, ts, "b")
            for ts in seconds
        ]
        pipes.publish(records, KAFKA_RECORD_SCHEMA)
        sliding.publish_sliding_features(
            session,
            *topics,
            pipes.stream,
            PROJECT_KEYS,
            partition_count=second_partition + 1,
        )
    expected = [
        (key, instant(end), min(end, 20)) for key in "ab" for end in range(5, 60, 5)
    ]
    assert_rows(pipes.delivered("project_guid", "window_end", "window_count"), expected)


def test_job_fails_on_unexpected_partition(spark, pipes):
    pipes.publish([_record(0, 0, 0, "a"), _record(1, 0, 0, "b")], KAFKA_RECORD_SCHEMA)
    topics = FakeKafkaTopic(pipes.source.path), pipes.sink, pipes.quarantine
    with pytest.raises(Exception, match="set partition_count"):
        sliding.publish_sliding_features(spark, *topics, pipes.stream)


def test_windows_wait_for_lagging_partition_using_per_partition_watermarks(
    spark, pipes
):
    def run_batch(*records):
        rows = [
            (
                *partition_offset,
                value if isinstance(value, str) else raw(0, value, value)[3],
            )
            for *partition_offset, value in records
        ]
        pipes.publish(rows, PARTITIONED_MESSAGES)
        topics = pipes.source, pipes.sink, pipes.quarantine
        sliding.stream_partitioned_windows(
            spark, *topics, pipes.stream, partition_count=2
        )
        return pipes.delivered("window_count", "average_temperature")

    assert_rows(run_batch((0, 0, 1), (0, 1, 500), (0, 2, 2), (1, 70, "{")), [])
    assert_rows(run_batch((0, 3, 3), (1, 71, 4), (1, 72, 20)), [(2, 2.5)] * 4)
    assert_rows(pipes.quarantined("*"), [(1, 70, "{", "bad_json")])
    state_df = StateStore(pipes.stream.checkpoint).load(spark, "open_windows", 1)
    assert_rows(state_df.selectExpr("min(window_end)"), [(instant(25),)])


def test_consumer_tracks_offsets_per_partition(spark, pipes):
    topics = FakeKafkaTopic(pipes.source.path), pipes.sink, pipes.quarantine
    ahead = _record(0, 900, 0, "ahead")
    behind = _record(2, 5, 0, "behind")
    for batch in (
        [ahead, behind],
        [ahead, behind, _record(2, 6, 0, "next"), _record(1, 0, 0, "new")],
    ):
        pipes.publish(batch, KAFKA_RECORD_SCHEMA)
        consumer.consume_features(spark, *topics, pipes.stream, from_start=True)
    assert_rows(
        pipes.delivered("project_guid"), zip(["ahead", "behind", "next", "new"])
    )
