"""Tests for repeated table writes and the shared folder. Corrupt payloads are synthetic."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.brute_force import wire
from tests.brute_force.inputs import instant
from tests.brute_force.records import status
from tests.compare import assert_rows, collect_rows
from tests.pipes import raw, typed
from windrow import storage
from windrow.functions.event_time import SECONDS_PER_DAY, SECONDS_PER_HOUR
from windrow.jobs import backfill, maintenance, sliding, validation
from windrow.plans.workspace import Workspace
from windrow.schemas import FRAMES, PROJECT_KEYS, RAW_MESSAGES, SQL_ROWS, TYPED_READINGS
from windrow.sources.tables import KeyedTable, get_partition_names, write_by_day
from windrow.streaming.windows import open_window_table


def _create_key_value_df(spark, **values):
    return spark.createDataFrame(
        list(values.items()), "key string, value int"
    ).coalesce(1)


def test_keyed_table_upsert_is_idempotent_per_label(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["key"])
    table.write(_create_key_value_df(spark, a=1, b=1), "first")
    table.write(_create_key_value_df(spark, b=2, c=2), "second")
    table.write(_create_key_value_df(spark, a=9, b=9), "first")
    assert_rows(table.read(spark), [("a", 1), ("b", 2), ("c", 2)])


def test_compaction_preserves_rows_and_deletes_only_current_run_folders(
    spark, tmp_path
):
    KeyedTable(str(tmp_path), ["key"]).write(
        _create_key_value_df(spark, old=0), "earlier-run"
    )
    table = KeyedTable(str(tmp_path), ["key"], compact_after=2)
    for value in range(9):
        table.write(_create_key_value_df(spark, a=value), f"batch-{value}")
    assert_rows(table.read(spark), [("old", 0), ("a", 8)])
    names = storage.list_names(spark, str(tmp_path))
    assert names[0].endswith("earlier-run") and len(names) <= 6


def _corrupt_parquet_files(folder: Path) -> None:
    for file in folder.rglob("*.parquet"):
        file.write_text("unreadable")


def test_partition_pruning_handles_extreme_dates(spark, tmp_path):
    days = ["0000-12-31", "0999-01-01", "1582-10-10", "2025-03-30", "+10000-01-01"]
    df = spark.createDataFrame(zip(days), "text string").selectExpr(
        "*", "date(text) AS day"
    )
    table = KeyedTable(str(tmp_path), ["text"], "day", df.schema)
    table.write(df)
    _corrupt_parquet_files(tmp_path / "day=2025-03-30")
    pruned_df = table.read(
        spark, partitions=get_partition_names(df.filter("text != '2025-03-30'"), "day")
    )
    assert_rows(
        pruned_df.select("text"), [(day,) for day in days if day != "2025-03-30"]
    )


def test_upserts_and_compaction_do_not_modify_other_partitions(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["key"], "key", compact_after=2)
    table.write(_create_key_value_df(spark, a=0, b=0))
    for value in range(1, 5):
        table.write(_create_key_value_df(spark, a=value))
    assert_rows(table.read(spark), [(4, "a"), (0, "b")])
    assert "snapshot" in storage.list_names(spark, f"{tmp_path}/key=a")[-1]
    assert len(storage.list_names(spark, f"{tmp_path}/key=b")) == 1


def test_partially_written_upsert_is_not_visible_until_retried(
    spark, tmp_path, monkeypatch
):
    def fail_rename_for_partition_b(spark, source, target):
        if "key=b" in target:
            raise OSError("connection lost")
        original_rename(spark, source, target)

    original_rename = storage.rename
    table = KeyedTable(str(tmp_path), ["key"], "key")
    table.write(_create_key_value_df(spark, a=0, b=0), "first")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "rename", fail_rename_for_partition_b)
        table.write(_create_key_value_df(spark, a=1, b=1), "second")
    assert_rows(table.read(spark), [(0, "a"), (0, "b")])
    KeyedTable(str(tmp_path), ["key"], "key").write(
        _create_key_value_df(spark, a=1, b=1), "second"
    )
    assert_rows(table.read(spark), [(1, "a"), (1, "b")])


def test_window_update_reads_only_affected_hour_partitions(spark, pipes):
    path = pipes.path("windows")
    pipes.publish([typed(1, 100, 10), typed(2, SECONDS_PER_HOUR + 100, 20)])
    sliding.update_windows(spark, pipes.source, path, pipes.stream)
    _corrupt_parquet_files(Path(path, "window_hour=0"))
    pipes.publish([typed(3, SECONDS_PER_HOUR + 101, 40)])
    table = sliding.update_windows(spark, pipes.source, path, pipes.stream)
    updated_df = table.read(spark, partitions=["window_hour=1"])
    assert_rows(updated_df.select("average_temperature"), [(30.0,)] * 4)


def test_writes_one_file_per_day_regardless_of_input_partitioning(spark, tmp_path):
    df = spark.range(800, numPartitions=8).selectExpr(
        f"timestamp_seconds(id % 2 * {SECONDS_PER_DAY}) event_time"
    )
    assert len(write_by_day(df, str(tmp_path), "event_time").inputFiles()) == 2


def test_refresh_scans_source_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize(
        [typed(n, n * SECONDS_PER_DAY, 1) for n in range(3)]
    )
    readings_df = spark.createDataFrame(
        rdd.map(lambda row: rows_read.add(1) or row), TYPED_READINGS
    )
    assert (
        maintenance.refresh_features(readings_df, str(tmp_path)).count()
        == rows_read.value
        == 3
    )


def test_staging_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with storage.staging(spark) as stage:
        (file,) = stage(spark.range(3).coalesce(1)).inputFiles()
        assert spark.conf.get(storage.SHARED_FOLDER_SETTING) in file
    assert not storage.exists(spark, file)


def test_shared_folder_setting_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("job", "rows_per_reading"),
    [(backfill.backfill_trailing_features, 1), (backfill.backfill_sliding_features, 4)],
)
def test_backfill_rerun_overwrites_only_affected_day_partitions(
    spark, pipes, job, rows_per_reading
):
    def run_backfill(messages):
        history_df = spark.createDataFrame(
            [*messages, (9, instant(SECONDS_PER_DAY), "a", "{")], RAW_MESSAGES
        )
        return job(history_df, pipes.path("features"), pipes.path("quarantine"))

    run_backfill([raw(1, 100, 1), raw(2, SECONDS_PER_DAY + 100, 2)])
    features_df = run_backfill([raw(2, SECONDS_PER_DAY + 100, 3)])
    assert_rows(
        features_df.select("average_temperature"), [(1.0,), (3.0,)] * rows_per_reading
    )
    assert_rows(pipes.quarantined("payload", "status"), [("{", "bad_json")])


def test_validation_routes_each_message_to_exactly_one_table(spark, odd, tmp_path):
    for _ in range(2):
        messages_df = Workspace(spark, odd.folder).table("raw_messages")
        validation.validate_messages(messages_df, str(tmp_path))
    status_rows = [(row.arrival_seq, row.payload, status(row)) for row in odd.messages]
    for name, is_valid in (("clean", True), ("quarantine", False)):
        table_df = spark.read.parquet(str(tmp_path / f"table={name}"))
        expected = [row for row in status_rows if (row[2] == "ok") == is_valid]
        assert_rows(table_df.select("arrival_seq", "payload", "status"), expected)


def _select_quarantined(df, *columns):
    return df.filter(df["table"] == validation.QUARANTINE).select(*columns)


def test_decoding_quarantines_invalid_messages_and_frames_unmodified(spark, pipes):
    messages = [
        raw(1, 0, 1),
        (2, instant(0), "a", "{'a': 1}"),
        (3, instant(0), "a", "{}"),
    ]
    decoded_df = validation.store_decoded_messages(
        spark.createDataFrame(messages, RAW_MESSAGES), pipes.path("messages")
    )
    expected = [(2, "{'a': 1}", "bad_json"), (3, "{}", "bad_timestamp")]
    assert_rows(
        _select_quarantined(decoded_df, "arrival_seq", "payload", "status"), expected
    )

    valid_frame = wire.encode("project", "1", "", {})
    frames = [
        (seq, instant(0), frame)
        for seq, frame in enumerate([valid_frame, valid_frame[:4], None])
    ]
    decoded_df = validation.store_decoded_frames(
        spark.createDataFrame(frames, FRAMES), pipes.path("frames")
    )
    expected = [(1, valid_frame[:4], "bad_frame"), (2, None, "bad_frame")]
    assert_rows(
        _select_quarantined(decoded_df, "arrival_seq", "frame", "status"), expected
    )


def test_records_without_valid_timestamp_are_quarantined_intact_for_all_schemas(
    spark, tmp_path
):
    unified_df = validation.unify_records(
        spark.createDataFrame(
            [raw(1, 0, 1), (2, instant(0), "a", "cut {")], RAW_MESSAGES
        ),
        spark.createDataFrame(
            [typed(1, 0, 1), (2, instant(0), "a", "7", "noon", {})], TYPED_READINGS
        ),
        spark.createDataFrame([("a", "s", None, None, "a note", None, None)], SQL_ROWS),
        str(tmp_path),
    )
    originals = {
        source: json.loads(text)
        for source, text in collect_rows(
            _select_quarantined(unified_df, "source", "original")
        )
    }
    assert (
        originals["wire"]["payload"] == "cut {"
        and originals["map"]["reading_time"] == "noon"
    )
    assert originals["sql"] == {
        "project_guid": "a",
        "sensor_id": "s",
        "strings_json": "a note",
    }
    assert validation.select_clean_rows(unified_df).count() == 2


def test_late_messages_are_stored_with_their_payload(spark, tmp_path):
    rows = [raw(1, 100, 1), raw(2, 0, 2, note="late"), raw(3, 101, 3)]
    late_df = validation.store_late_messages(
        spark.createDataFrame(rows, RAW_MESSAGES), str(tmp_path)
    )
    assert_rows(
        late_df.select("arrival_seq", "payload", "windows_lost"), [(2, rows[1][3], 4)]
    )


@pytest.mark.parametrize("payload", [None, "{}"])
def test_strict_validation_stops_at_first_invalid_message(spark, pipes, payload):
    rows = [
        raw(1, 0, 1),
        (2, instant(0), "a", payload),
        raw(3, 0, 1),
        (4, instant(0), "a", None),
    ]
    with pytest.raises(validation.InvalidMessageError, match="message 2"):
        messages_df = spark.createDataFrame(rows[::-1], RAW_MESSAGES)
        validation.check_strictly(messages_df, pipes.sink, pipes.quarantine)
    assert_rows(pipes.delivered("*"), rows[:1])
    assert_rows(
        pipes.quarantined("failed", "first_bad_seq", "blocked_count"), [(True, 2, 2)]
    )


def test_daily_load_updates_rows_across_midnight_idempotently(spark, tmp_path):
    rows = [
        typed(1, SECONDS_PER_DAY - 40, 10),
        typed(2, SECONDS_PER_DAY - 10, 20),
        typed(3, SECONDS_PER_DAY + 5, 40),
        typed(4, SECONDS_PER_DAY - 20, 60, received=SECONDS_PER_DAY + 6),
    ]
    readings_df = spark.createDataFrame(rows, TYPED_READINGS)
    table_path = str(tmp_path)
    day1, day2 = date(1970, 1, 1), date(1970, 1, 2)
    expected = [(1, 10.0, day1), (2, 30.0, day2), (3, 40.0, day2), (4, 35.0, day2)]
    columns = ["arrival_seq", "average_temperature", "revised_on"]
    assert_rows(
        maintenance.refresh_features(readings_df, table_path).select(*columns), expected
    )
    for day in (day1, day2):
        assert_rows(
            maintenance.apply_load(readings_df, table_path, day).select(*columns),
            expected,
        )
    assert spark.read.parquet(table_path).count() == 5


def test_repair_corrects_only_incomplete_windows(spark, tmp_path):
    rows = [typed(1, 0, 10), typed(2, 100, 0), typed(3, 15, 30)]
    readings_df = spark.createDataFrame(rows, TYPED_READINGS)
    table_path = str(tmp_path)
    maintenance.store_live_windows(readings_df, table_path)
    corrections_df = maintenance.repair_windows(readings_df, table_path)
    assert_rows(corrections_df.select("action"), [("update",), *[("insert",)] * 3])
    assert collect_rows(maintenance.repair_windows(readings_df, table_path)) == []
    stored_df = (
        open_window_table(table_path, PROJECT_KEYS)
        .read(spark)
        .select("average_temperature")
    )
    assert_rows(stored_df, [*[(10.0,)] * 3, (20.0,), *[(30.0,)] * 3])


def test_batch_and_streaming_jobs_close_same_windows(spark, odd, pipes):
    readings_df = Workspace(spark, odd.folder).table("sensor_readings")
    maintenance.store_live_windows(readings_df, pipes.path("windows"))
    pipes.source.write(readings_df, "all")
    sliding.stream_closed_windows(spark, pipes.source, pipes.sink, pipes.stream)
    stored_df = (
        open_window_table(pipes.path("windows"), PROJECT_KEYS)
        .read(spark)
        .drop("window_hour")
    )
    assert_rows(stored_df, collect_rows(pipes.delivered(*stored_df.columns)))


def test_failed_write_leaves_no_partial_output(spark, pipes):
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "id", "1 / (id - 7) AS ratio"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        pipes.sink.write(failing_df, "batch")
    assert list(Path(pipes.sink.path).rglob("*.parquet")) == []
