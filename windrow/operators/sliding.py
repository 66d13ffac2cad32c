"""Sliding windows in event time.

Each reading belongs to several windows, so instead of shuffling windows, this module shuffles
*spans*: partial aggregates that apply to a range of consecutive windows. Spans are partitioned
by key and time block, so one task computes all of a key's windows that start in that block.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.columns import floor_to_multiple
from windrow.functions.messages import feature_name
from windrow.operators.blocks import BLOCK, OVERLAPS_PER_BLOCK
from windrow.operators.chunks import get_min_chunk_rows
from windrow.operators.totals import (
    Aggregate,
    mean_aggregates,
    merge_aggregates,
    aggregate_by,
    with_means,
)
from windrow.schemas import MEASURES

WINDOW_BOUNDS = ("window_start", "window_end")

# Start times of a span's first and last windows, in epoch seconds.
_FIRST, _LAST = "_first_start", "_last_start"

# Above this many windows per reading, replicating rows costs more than shuffling the spans.
_FEW_WINDOWS_THRESHOLD = 8

# Number of spans whose windows fit in a single task's memory.
_SPANS_PER_TASK = 250_000


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of ``size`` seconds that start every ``slide`` seconds, aligned to the epoch.

    A window includes its start and excludes its end. Methods accept and return epoch seconds.
    """

    size: int = 20
    slide: int = 5

    def __post_init__(self):
        if not 0 < self.slide <= self.size:
            raise ValueError(
                f"the slide must be from 1 to {self.size} seconds, not {self.slide}"
            )

    def first_start(self, event_seconds: Column) -> Column:
        """Return the start of the earliest window that ends after ``event_seconds``."""
        return floor_to_multiple(event_seconds - self.size, self.slide) + self.slide

    def last_start(self, event_seconds: Column) -> Column:
        return floor_to_multiple(event_seconds, self.slide)

    def count_holding(self, event_seconds: Column) -> Column:
        return (
            (self.last_start(event_seconds) - self.first_start(event_seconds))
            / self.slide
        ).cast("int") + 1

    def count_closed(self, event_seconds: Column, clock: Column) -> Column:
        """Count the event's windows that end at or before ``clock``; 0 if ``clock`` is null."""
        skipped_seconds = self.first_start(
            F.greatest(event_seconds, clock)
        ) - self.first_start(event_seconds)
        return F.least(
            skipped_seconds / self.slide, self.count_holding(event_seconds)
        ).cast("int")

    @property
    def pane(self) -> int:
        """The longest period whose readings all fall in the same windows."""
        return math.gcd(self.size, self.slide)

    @property
    def overlap_heavily(self) -> bool:
        return self.size > _FEW_WINDOWS_THRESHOLD * self.slide

    @property
    def block(self) -> int:
        """The length of the time block whose windows one task computes for a key."""
        return self.size if self.overlap_heavily else OVERLAPS_PER_BLOCK * self.size

    def as_column(self) -> Column:
        return F.window("event_time", f"{self.size} seconds", f"{self.slide} seconds")

    def assign(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every window containing its ``event_time`` and add the bounds."""
        if not self.overlap_heavily:
            windowed_df = df.withColumn("_window", self.as_column())
            bounds = F.col("_window.start"), F.col("_window.end")
        else:
            # Avoid F.window, which would generate code for each of the many overlapping windows.
            event_seconds = F.unix_seconds("event_time")
            start = F.col("_window")
            first = self.first_start(event_seconds)
            last = self.last_start(event_seconds)
            starts = F.sequence(first, last, F.lit(self.slide))
            windowed_df = df.withColumn("_window", F.explode(starts))
            bounds = F.timestamp_seconds(start), F.timestamp_seconds(start + self.size)
        return windowed_df.withColumns(dict(zip(WINDOW_BOUNDS, bounds))).drop("_window")


def aggregate_spans(
    readings_df: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    aggregates: Sequence[Aggregate],
    clock: Column | None = None,
) -> DataFrame:
    """Aggregate each key's readings that belong to the same windows into one span."""
    event_seconds = F.unix_seconds("event_time")
    cutoff = (
        event_seconds
        if clock is None
        else F.greatest(event_seconds, F.unix_seconds(clock))
    )
    first = windows.first_start(cutoff)
    last = windows.last_start(event_seconds)
    spans_df = aggregate_by(
        readings_df, [first.alias(_FIRST), last.alias(_LAST), *keys], aggregates
    )
    return spans_df.filter(F.col(_FIRST) <= F.col(_LAST))


def windows_to_spans(aggregated_df: DataFrame) -> DataFrame:
    """Convert window aggregates to single-window spans."""
    start = F.unix_seconds("window_start")
    return aggregated_df.withColumns({_FIRST: start, _LAST: start}).drop(*WINDOW_BOUNDS)


def split_spans_by_block(
    spans_df: DataFrame, windows: SlidingWindows, block_seconds: int
) -> DataFrame:
    """Split spans so that each span's windows start in one ``_block`` of ``block_seconds``."""
    first = F.col(_FIRST)
    last = F.col(_LAST)
    block = F.col(BLOCK)
    blocks = F.sequence(
        floor_to_multiple(first, block_seconds),
        floor_to_multiple(last, block_seconds),
        F.lit(block_seconds),
    )
    clipped_bounds = {
        _FIRST: F.greatest(first, windows.last_start(block - 1) + windows.slide),
        _LAST: F.least(last, windows.last_start(block + block_seconds - 1)),
    }
    return (
        spans_df.withColumn(BLOCK, F.explode(blocks))
        .withColumns(clipped_bounds)
        .filter(first <= last)
    )


def explode_to_windows(spans_df: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Explode each span into one row per window, with the window bounds."""
    start = F.col("_start")
    starts = F.sequence(_FIRST, _LAST, F.lit(windows.slide))
    bounds = F.timestamp_seconds(start), F.timestamp_seconds(start + windows.size)
    exploded_df = spans_df.withColumn("_start", F.explode(starts)).withColumns(
        dict(zip(WINDOW_BOUNDS, bounds))
    )
    return exploded_df.drop("_start", _FIRST, _LAST)


def merge_spans(
    blocks_df: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    aggregates: Sequence[Aggregate],
) -> DataFrame:
    """Merge spans into window aggregates, without a shuffle if partitioned by block and key."""
    return merge_aggregates(
        explode_to_windows(blocks_df, windows),
        [BLOCK, *keys, *WINDOW_BOUNDS],
        aggregates,
    )


def estimate_merge_tasks(spark: SparkSession, span_count: int) -> int:
    """Estimate the number of merge tasks from the span count, as byte size understates the work."""
    parallelism = min(
        span_count // get_min_chunk_rows(spark) + 1,
        spark.sparkContext.defaultParallelism,
    )
    return max(math.ceil(span_count / _SPANS_PER_TASK), parallelism)


def aggregate_windows(
    readings_df: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    aggregates: Sequence[Aggregate],
    clock: Column | None = None,
    previous_df: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Return one row per key and non-empty window, with its bounds and ``aggregates``.

    If ``clock``, a per-reading timestamp, is given, each reading is excluded from windows that end
    at or before it. ``previous_df`` is an earlier result to merge in. ``row_count``, the combined
    size of both inputs, is used to keep each task small enough to fit in memory.
    """
    spans_df = aggregate_spans(readings_df, keys, windows, aggregates, clock)
    if previous_df is not None:
        spans_df = spans_df.union(
            windows_to_spans(previous_df).select(*spans_df.columns)
        )
    partition_args = (
        []
        if row_count is None
        else [estimate_merge_tasks(spans_df.sparkSession, row_count)]
    )
    blocks_df = split_spans_by_block(spans_df, windows, windows.block).repartition(
        *partition_args, BLOCK, *keys
    )
    return merge_spans(blocks_df, keys, windows, aggregates).drop(BLOCK)


def sliding_means(
    readings_df: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows = SlidingWindows(),
    measures: Sequence[str] = MEASURES,
    also: Sequence[Aggregate] = (),
    clock: Column | None = None,
) -> DataFrame:
    """Return ``window_count``, the means and the aggregates in ``also`` per non-empty window."""
    aggregates = [*mean_aggregates(measures), *also]
    return with_means(
        aggregate_windows(readings_df, keys, windows, aggregates, clock), measures
    )


def partial_sliding_means(
    readings_df: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows = SlidingWindows(),
    measures: Sequence[str] = MEASURES,
    default: float = 0.0,
) -> DataFrame:
    """Like :func:`sliding_means`, for readings in which any measure may be null.

    ``<measure>_count`` counts the non-null values; if there are none, the mean is ``default``.
    """
    counts = [
        Aggregate(f"{name}_count", F.col(name).isNotNull().cast("bigint"))
        for name in measures
    ]
    aggregated_df = aggregate_windows(
        readings_df, keys, windows, [*mean_aggregates(measures), *counts]
    )
    mean_cols = {
        feature_name(name): F.coalesce(
            F.try_divide(f"sum_{name}", f"{name}_count"), F.lit(default)
        )
        for name in measures
    }
    return aggregated_df.withColumns(mean_cols).drop(
        *(f"sum_{name}" for name in measures)
    )


def same_timestamp_means(
    readings_df: DataFrame,
    keys: Sequence[str],
    window_seconds: int,
    measures: Sequence[str] = MEASURES,
    also: Sequence[Aggregate] = (),
) -> DataFrame:
    """Average readings per key and timestamp, labeled as a window ending at that timestamp.

    There is no lookback: ``window_seconds`` only determines the reported ``window_start``.
    """
    end = F.col("event_time").alias("window_end")
    start = F.timestamp_seconds(F.unix_seconds("event_time") - window_seconds).alias(
        "window_start"
    )
    aggregated_df = aggregate_by(
        readings_df, [end, start, *keys], [*mean_aggregates(measures), *also]
    )
    return with_means(aggregated_df, measures)
