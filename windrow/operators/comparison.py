"""Measure the differences between two methods of computing the same trailing mean."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.messages import feature_name
from windrow.operators.queue import QueueFold
from windrow.operators.scan import scan
from windrow.operators.trailing import with_trailing_means
from windrow.schemas import GLOBAL_KEYS, TRAILING_SECONDS
from windrow.storage import stage

# Means within this absolute tolerance are treated as equal.
TOLERANCE = 1e-6


def _summarize_differences(
    means: DataFrame, keys: Sequence[str], measure: str
) -> DataFrame:
    """Return per-key statistics on the difference between ``measure``'s mean and ``_other``."""
    abs_diff = F.abs(F.col(feature_name(measure)) - F.col("_other"))
    gap = F.when(abs_diff > TOLERANCE, abs_diff)
    return means.groupBy(*keys).agg(
        F.count("*").alias("reading_count"),
        F.count(gap).alias("differing_count"),
        F.zeroifnull(F.max(gap)).alias("max_gap"),
        F.zeroifnull(F.avg(gap)).alias("mean_gap"),
    )


def compare_queue_to_event_time(
    readings: DataFrame,
    keys: Sequence[str],
    measure: str,
    window_seconds: int = TRAILING_SECONDS,
) -> DataFrame:
    """Compare each key's online queue means with those from a batch event-time window."""
    baseline = F.col(feature_name(measure)).alias("_other")
    offline = with_trailing_means(readings, keys, [measure], window_seconds)
    staged = stage(offline.select(*readings.columns, baseline))
    return _summarize_differences(
        scan(staged, keys, QueueFold([measure], window_seconds)), keys, measure
    )


def compare_keyed_to_shared_queue(
    readings: DataFrame,
    keys: Sequence[str],
    measure: str,
    window_seconds: int = TRAILING_SECONDS,
) -> DataFrame:
    """Compare the means from per-key queues with those from a single queue shared by all keys."""
    queue = QueueFold([measure], window_seconds)
    baseline = F.col(feature_name(measure)).alias("_other")
    shared = scan(readings.drop(*keys), GLOBAL_KEYS, queue).select(
        "arrival_seq", baseline
    )
    return _summarize_differences(
        scan(readings, keys, queue).join(shared, "arrival_seq"), keys, measure
    )
