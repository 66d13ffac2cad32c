"""Batch jobs that backfill features from historical data.

Each writes and returns a table partitioned by UTC day. Reruns overwrite the affected partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.strict_json import allow_repeated_names
from windrow.operators.decoding import validate_messages, filter_valid_readings
from windrow.operators.lateness import get_max_timestamp
from windrow.operators.measure_maps import sliding_feature_maps, trailing_feature_maps
from windrow.operators.queue import QueueFold
from windrow.operators.scan import scan
from windrow.operators.sliding import SlidingWindows, sliding_means
from windrow.operators.totals import last_arrival_aggregate, with_last_arrival_columns
from windrow.operators.user_functions import WindowFunction, apply_to_windows
from windrow.schemas import (
    MEASURES,
    PROJECT_KEYS,
    PUBLISHED_DIGITS,
    GLOBAL_KEYS,
    TRAILING_SECONDS,
)
from windrow.sources.tables import write_by_day
from windrow.storage import staging


def backfill_trailing_features(
    messages: DataFrame,
    table: str,
    quarantine: str,
    keys: Sequence[str] = GLOBAL_KEYS,
    measures: Sequence[str] = MEASURES,
    seconds: int = TRAILING_SECONDS,
    digits: int = PUBLISHED_DIGITS,
) -> DataFrame:
    """Recompute the streaming job's rounded queue means from raw messages."""
    allow_repeated_names(messages.sparkSession)
    with staging(messages.sparkSession) as stage:
        valid_df, invalid_df = validate_messages(messages, keys, measures, [], stage)
        write_by_day(invalid_df, quarantine, "received_at")
        features_df = scan(valid_df, keys, QueueFold(measures, seconds, digits))
        return write_by_day(features_df.drop(*measures), table, "event_time")


def backfill_queue_means(
    readings: DataFrame,
    table: str,
    keys: Sequence[str] = PROJECT_KEYS,
    measures: Sequence[str] = MEASURES,
    seconds: int = TRAILING_SECONDS,
) -> DataFrame:
    """Recompute unrounded queue means from typed readings, matching the streaming semantics."""
    with staging(readings.sparkSession) as stage:
        valid_df = stage(filter_valid_readings(readings, keys, measures, ["data_id"]))
        features_df = scan(valid_df, keys, QueueFold(measures, seconds))
        return write_by_day(features_df.drop(*measures), table, "event_time")


def backfill_sliding_features(
    messages: DataFrame,
    table: str,
    quarantine: str,
    keys: Sequence[str] = GLOBAL_KEYS,
    measures: Sequence[str] = MEASURES,
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Compute sliding means from raw messages, including late data, and flag closed windows."""
    allow_repeated_names(messages.sparkSession)
    with staging(messages.sparkSession) as stage:
        valid_df, invalid_df = validate_messages(
            messages, keys, measures, ["record_id"], stage
        )
        write_by_day(invalid_df, quarantine, "received_at")
        means_df = stage(
            sliding_means(valid_df, keys, windows, measures, [last_arrival_aggregate()])
        )
        means_df = with_last_arrival_columns(means_df, valid_df, ["record_id"])
        is_closed = F.col("window_end") <= get_max_timestamp(valid_df, "event_time")
        return write_by_day(
            means_df.withColumn("is_closed", is_closed), table, "window_start"
        )


def backfill_window_means(
    readings: DataFrame,
    table: str,
    keys: Sequence[str] = PROJECT_KEYS,
    measures: Sequence[str] = MEASURES,
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Compute window means from typed readings, each with its last arrival's ID and timestamp."""
    valid_df = filter_valid_readings(readings, keys, measures)
    means_df = sliding_means(
        valid_df, keys, windows, measures, [last_arrival_aggregate()]
    )
    enriched_df = with_last_arrival_columns(
        means_df, readings, ["data_id", "reading_time"]
    )
    return write_by_day(enriched_df, table, "window_start")


def backfill_window_function(
    readings: DataFrame,
    table: str,
    function: WindowFunction,
    keys: Sequence[str] = PROJECT_KEYS,
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Apply a user-defined function to each window of typed readings and write its result row."""
    valid_df = filter_valid_readings(readings, keys, function.inputs)
    return write_by_day(
        apply_to_windows(valid_df, keys, function, windows), table, "window_start"
    )


def backfill_trailing_maps(
    readings: DataFrame,
    table: str,
    keys: Sequence[str] = PROJECT_KEYS,
    seconds: int = TRAILING_SECONDS,
) -> DataFrame:
    """Write each typed reading with a map of trailing means for the measures it contains."""
    valid_df = filter_valid_readings(readings, keys, (), ["data_id", "doubles"])
    features_df = trailing_feature_maps(valid_df, keys, ["data_id"], seconds)
    return write_by_day(features_df, table, "event_time")


def backfill_sliding_maps(
    readings: DataFrame,
    table: str,
    keys: Sequence[str] = PROJECT_KEYS,
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Write each sliding window of typed readings with a map of means for all its measures."""
    valid_df = filter_valid_readings(readings, keys, (), ["doubles"])
    with staging(readings.sparkSession) as stage:
        features_df = sliding_feature_maps(valid_df, keys, windows, stage)
        return write_by_day(features_df, table, "window_start")
