"""Identify producers that degrade features through invalid messages, clock skew or outages."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.event_time import day_start, delay_ms, floor_time
from windrow.operators.decoding import OK
from windrow.operators.lateness import (
    PANE,
    get_max_timestamp,
    find_window_closing_arrivals,
)
from windrow.operators.skew import salted_join
from windrow.operators.sliding import SlidingWindows
from windrow.storage import stage

# Producers report at least every 20 seconds, so a minute without a reading is an outage.
OUTAGE_SECONDS = 60

# A clock that has not been set since boot counts from the Unix epoch, far before this date.
MIN_VALID_DATE = datetime.date(2000, 1, 1)


def compute_error_rates(validated: DataFrame) -> DataFrame:
    """Count each sender's invalid messages by status, with their share of the sender's total.

    The sender is the payload's project, falling back to the routing key if it is missing.
    """
    sender = F.coalesce("project_guid", "msg_key").alias("sender")
    counts = validated.groupBy(sender, "status").agg(
        F.count("*").alias("message_count"),
        F.min("arrival_seq").alias("first_seq"),
        F.max("arrival_seq").alias("last_seq"),
    )
    share = F.col("message_count") / F.sum("message_count").over(
        Window.partitionBy("sender")
    )
    return counts.withColumn("share", share).filter(F.col("status") != OK)


def attribute_late_drops(
    readings: DataFrame, windows: SlidingWindows = SlidingWindows()
) -> DataFrame:
    """Attribute each missed window to the project that advanced the shared clock past its end.

    A window is closed by the first arrival timestamped at or after its end, so one reading's
    windows may be attributed to several projects. ``foreign_count`` is the number of affected
    readings from other projects. ``max_lead_ms`` is the furthest a closing arrival's event time
    was ahead of its receive time; a value well above zero means the project's clock runs fast.
    ``readings`` should be cached or staged.
    """
    closing_arrival = F.struct(
        "arrival_seq", (-delay_ms("received_at", "event_time")).alias("lead_ms")
    )
    closing_arrivals = (
        readings.join(
            stage(find_window_closing_arrivals(readings, windows)), "arrival_seq"
        )
        .groupBy(PANE, "count", "project_guid")
        .agg(F.collect_list(closing_arrival).alias("closers"))
    )
    pane = floor_time("event_time", windows.pane)
    affected_project = F.col("project_guid")
    pane_readings = readings.select(
        "arrival_seq", pane.alias(PANE), affected_project.alias("victim")
    )
    missed_windows = F.filter(
        "closers", lambda arrival: arrival["arrival_seq"] < F.col("arrival_seq")
    )
    return (
        salted_join(pane_readings, stage(closing_arrivals), [PANE], "arrival_seq")
        .withColumn("lost", missed_windows)
        .filter(F.size("lost") > 0)
        .groupBy("project_guid")
        .agg(
            F.count("*").alias("readings_hit"),
            F.count_if(~F.col("victim").eqNullSafe(F.col("project_guid"))).alias(
                "foreign_count"
            ),
            F.sum(F.size("lost")).alias("windows_lost"),
            F.max(F.array_max("lost.lead_ms")).alias("max_lead_ms"),
        )
    )


def find_outages(
    readings: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: int = OUTAGE_SECONDS,
    min_valid_date: datetime.date = MIN_VALID_DATE,
) -> DataFrame:
    """Return every event-time gap longer than ``max_gap_seconds`` in each key's readings.

    An ongoing outage has a null ``resumed_at`` and is measured up to the latest timestamp across
    all keys. Timestamps from an unset clock neither start nor end a gap; ``unset_clock_count``
    reports how many the key has, since any of those readings may actually fall within the gap.

    An outage cannot fit within a time bucket of ``max_gap_seconds``, so only the first and last
    timestamps of each bucket are compared, regardless of its row count.
    """
    valid_time = F.when(
        F.col("event_time") >= day_start(min_valid_date), F.col("event_time")
    )
    buckets = stage(
        readings.groupBy(
            floor_time(valid_time, max_gap_seconds).alias("_period"), *keys
        ).agg(
            F.min(valid_time).alias("_first"),
            F.max(valid_time).alias("silent_since"),
            F.count_if(valid_time.isNull()).alias("_unset"),
        )
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_period")
    gaps = buckets.select(
        *keys,
        "silent_since",
        F.lead("_first").over(bucket_window).alias("resumed_at"),
        F.sum("_unset").over(bucket_window).alias("unset_clock_count"),
    )
    gap_end = F.coalesce("resumed_at", get_max_timestamp(buckets, "silent_since"))
    duration = (F.unix_seconds(gap_end) - F.unix_seconds("silent_since")).alias(
        "silent_seconds"
    )
    columns = [*keys, "silent_since", "resumed_at", duration, "unset_clock_count"]
    return gaps.select(columns).filter(F.col("silent_seconds") > max_gap_seconds)
