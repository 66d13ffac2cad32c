"""Batch jobs that validate and decode records, and quarantine the invalid ones.

Most write two tables under one folder, ``table=clean`` and ``table=quarantine``. A single write
populates both, so every record is decoded once and lands in exactly one of them. These jobs return
the union of both tables, distinguished by ``status``. A rerun overwrites the partitions it writes.
"""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.columns import evaluate_once
from windrow.functions.event_time import (
    normalize_timestamp_string,
    parse_event_time,
    utc_date,
)
from windrow.functions.json_text import build_json_object, get_members_except
from windrow.functions.messages import DECLARED_FIELDS
from windrow.functions.strict_json import allow_repeated_names, members, drop_map_keys
from windrow.operators.decoding import (
    OK,
    with_message_status,
    decode_frames,
    decode_messages,
    decode_readings,
    decode_table_rows,
    filter_valid,
    decode_valid_messages,
    with_status,
)
from windrow.operators.lateness import find_late_arrivals
from windrow.operators.sliding import SlidingWindows
from windrow.schemas import MEASURES, GLOBAL_KEYS
from windrow.sources.tables import overwrite_partitions, write_by_day
from windrow.sources.topics import FolderTopic, Sink
from windrow.storage import make_folder, staging

CLEAN = "clean"
QUARANTINE = "quarantine"


class InvalidMessageError(ValueError):
    """Raised when strict decoding encounters an invalid message."""


def select_clean_rows(result_df: DataFrame) -> DataFrame:
    """Return the clean table of a job's result, without scanning the quarantine partition."""
    return result_df.filter(F.col("table") == CLEAN)


def _when_invalid(value: Column) -> Column:
    return F.when(F.col("status") != OK, value)


def _write_clean_and_quarantine(
    df: DataFrame, folder: str, partition_col: str
) -> DataFrame:
    table = _when_invalid(F.lit(QUARANTINE)).otherwise(CLEAN)
    return overwrite_partitions(
        df.withColumn("table", table), folder, "table", partition_col
    )


def _write_clean_and_quarantine_by_day(df: DataFrame, folder: str) -> DataFrame:
    dated_df = df.withColumn("received_date", utc_date("received_at"))
    return _write_clean_and_quarantine(dated_df, folder, "received_date")


def validate_messages(
    messages: DataFrame, folder: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Write valid raw messages to the clean table, and quarantine the rest with their status."""
    allow_repeated_names(messages.sparkSession)
    validated_df = with_message_status(messages, measures).select(
        *messages.columns, "status"
    )
    return _write_clean_and_quarantine_by_day(validated_df, folder)


def _find_first_invalid(
    messages: DataFrame, measures: Sequence[str]
) -> tuple[int | None, str | None]:
    """Return the ``arrival_seq`` and status of the first invalid message, if there is one."""
    # Null payloads are found without parsing, so use the first one to bound the search.
    first_null_seq = (
        messages.filter(F.col("payload").isNull()).agg(F.min("arrival_seq")).first()[0]
    )
    if first_null_seq is not None:
        messages = messages.filter(F.col("arrival_seq") <= first_null_seq)
    first_invalid = F.min(_when_invalid(F.struct("arrival_seq", "status")))
    return with_message_status(messages, measures).agg(first_invalid).first()[0] or (
        None,
        None,
    )


def check_strictly(
    messages: DataFrame, sink: Sink, reports: Sink, measures: Sequence[str] = MEASURES
) -> None:
    """Publish raw messages until one is invalid, write a report, and raise if any was invalid."""
    allow_repeated_names(messages.sparkSession)
    bad_seq, bad_status = _find_first_invalid(messages, measures)
    arrival_seq = F.col("arrival_seq")
    cutoff_seq = F.lit(bad_seq).cast("bigint")
    is_before_cutoff = cutoff_seq.isNull() | (arrival_seq < cutoff_seq)
    bad_payload_df = messages.filter(arrival_seq == cutoff_seq).select("payload")
    report_df = messages.select(arrival_seq).unionByName(
        bad_payload_df, allowMissingColumns=True
    )
    report_df = report_df.agg(
        cutoff_seq.isNotNull().alias("failed"),
        cutoff_seq.alias("first_bad_seq"),
        F.lit(bad_status).cast("string").alias("first_bad_status"),
        F.max("payload").alias("first_bad_payload"),
        F.count_if(is_before_cutoff).alias("passed_count"),
        F.count_if(arrival_seq > cutoff_seq).alias("blocked_count"),
    )
    run_id = uuid.uuid4().hex
    sink.write(messages.filter(is_before_cutoff), run_id)
    reports.write(report_df.withColumn("run", F.lit(run_id)), run_id)
    if bad_status:
        raise InvalidMessageError(f"message {bad_seq} is faulty: {bad_status}")


def salvage_messages(
    messages: DataFrame,
    sink: Sink,
    measures: Sequence[str] = MEASURES,
    ledger: str | None = None,
) -> None:
    """Repair and republish the raw messages whose only error is a malformed timestamp string.

    ``messages`` is typically a quarantine table. Missing time zones are not inferred. Messages that
    earlier runs published are skipped by ``arrival_seq``. These are read back from a folder topic;
    for any other sink they are tracked in the folder ``ledger``, if one is given.
    """
    spark = messages.sparkSession
    seq_col = "arrival_seq"
    allow_repeated_names(spark)
    bad_time_df = filter_valid(
        with_message_status(messages, measures), measures
    ).filter(F.col("status") != OK)
    normalized_df = evaluate_once(
        bad_time_df, {"_mended": normalize_timestamp_string(F.col("reading_time"))}
    )
    parsed_df = normalized_df.withColumn(
        "event_time", parse_event_time(F.col("_mended"))
    )
    other_members = get_members_except(F.col("payload"), ["timestamp"])
    payload = build_json_object(
        other_members, timestamp=F.format_string('"%s"', "_mended")
    )
    repaired_df = filter_valid(parsed_df, ["event_time"]).withColumn("payload", payload)
    original_time = F.col("reading_time").alias("original_time")

    ledger_sink = FolderTopic(ledger) if ledger else sink
    run_id = uuid.uuid4().hex
    if isinstance(ledger_sink, FolderTopic):
        make_folder(spark, ledger_sink.path)
        repaired_df = repaired_df.join(
            ledger_sink.read(spark, f"{seq_col} bigint"), seq_col, "left_anti"
        )
    with staging(spark) as stage:
        unpublished_df = stage(
            repaired_df.select(*messages.columns, original_time, "event_time")
        )
        sink.write(unpublished_df, run_id)
        if ledger:
            ledger_sink.write(unpublished_df.select(seq_col), run_id)


def store_decoded_messages(
    messages: DataFrame, folder: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Decode raw JSON once into a typed table; undeclared fields are kept in ``extra_json``."""
    allow_repeated_names(messages.sparkSession)
    extra_json = build_json_object(
        get_members_except(F.col("payload"), DECLARED_FIELDS)
    )
    decoded_df = with_message_status(messages, measures).select(
        "arrival_seq",
        "received_at",
        "project_guid",
        "record_id",
        "event_time",
        F.unix_millis("event_time").alias("event_ms"),
        *measures,
        F.size(drop_map_keys(members("document"), DECLARED_FIELDS)).alias(
            "extra_count"
        ),
        F.when(F.isnotnull("document"), extra_json).alias("extra_json"),
        "status",
        _when_invalid(F.col("payload")).alias("payload"),
    )
    return _write_clean_and_quarantine_by_day(decoded_df, folder)


def store_decoded_frames(frames: DataFrame, folder: str) -> DataFrame:
    """Decode binary messages into typed readings; undecodable ones are quarantined unchanged."""
    validated_df = with_status(decode_frames(frames), ["record"])
    invalid_frame = _when_invalid(F.col("frame"))
    records_df = validated_df.select(*frames.columns, "record.*", "status").withColumn(
        "frame", invalid_frame
    )
    return _write_clean_and_quarantine_by_day(records_df, folder)


def unify_records(
    messages: DataFrame,
    readings: DataFrame,
    rows: DataFrame,
    folder: str,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Union raw messages, typed readings and SQL source rows into one typed table.

    Records without a valid event time are quarantined, serialized in full as JSON in ``original``.
    """
    allow_repeated_names(messages.sparkSession)
    sources = {
        "wire": (messages, decode_messages, "record_id"),
        "map": (readings, decode_readings, "data_id"),
        "sql": (rows, decode_table_rows, "sensor_id"),
    }
    decoded_dfs = [
        with_status(decode(source_df, measures), ["event_time"]).select(
            F.lit(source).alias("source"),
            "project_guid",
            F.col(id_col).alias("record_id"),
            "event_time",
            *measures,
            "status",
            _when_invalid(F.to_json(F.struct(*source_df.columns))).alias("original"),
        )
        for source, (source_df, decode, id_col) in sources.items()
    ]
    return _write_clean_and_quarantine(
        reduce(DataFrame.unionByName, decoded_dfs), folder, "source"
    )


def store_late_messages(
    messages: DataFrame,
    table: str,
    measures: Sequence[str] = MEASURES,
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Write the late raw messages that the sliding job drops from any window, with payloads."""
    allow_repeated_names(messages.sparkSession)
    with staging(messages.sparkSession) as stage:
        event_times_df = stage(
            decode_valid_messages(
                messages, GLOBAL_KEYS, measures, ["project_guid"]
            ).drop(*measures)
        )
        late_df = stage(find_late_arrivals(event_times_df, windows))
        return write_by_day(messages.join(late_df, "arrival_seq"), table, "received_at")
