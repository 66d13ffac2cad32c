"""Approximate quantiles and distinct counts using mergeable, bounded-size sketches."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.event_time import SECONDS_PER_HOUR, delay_ms, floor_time
from windrow.operators.sliding import WINDOW_BOUNDS, SlidingWindows

# Quantile sketches lose accuracy with each merge, so build them more accurately than requested.
_QUANTILE_MARGIN = 10

# Theta sketches of 2**14 entries are exact up to that count, with a 0.8% standard error beyond.
_THETA_BITS = 14


def _quantile_columns(
    value: Column, name: str, percentiles: Sequence[int], rank_error: float
) -> list[Column]:
    """Return the ``p<percentile>_<name>`` columns, all computed from one sketch."""
    accuracy = math.ceil(_QUANTILE_MARGIN / rank_error)
    estimates = F.percentile_approx(value, [pct / 100 for pct in percentiles], accuracy)
    return [
        estimates[i].alias(f"p{pct:02}_{name}") for i, pct in enumerate(percentiles)
    ]


def lag_quantiles(
    readings_df: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.002,
) -> DataFrame:
    """Summarize the lag from event time to topic ingestion in milliseconds, per hour received."""
    lag = delay_ms("received_at", "event_time")
    return readings_df.groupBy(
        floor_time("received_at", SECONDS_PER_HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("reading_count"),
        *_quantile_columns(lag, "lag_ms", percentiles, rank_error),
        F.max(lag).alias("max_lag_ms"),
    )


def window_quantiles(
    readings_df: DataFrame,
    keys: Sequence[str],
    measure: str,
    windows: SlidingWindows,
    percentiles: Sequence[int] = (5, 50, 95),
    rank_error: float = 0.01,
) -> DataFrame:
    """Estimate quantiles of a measure per key and window, without interpolation."""
    windowed_df = windows.assign(readings_df.select(*keys, "event_time", measure))
    return windowed_df.groupBy(*keys, *WINDOW_BOUNDS).agg(
        F.count("*").alias("window_count"),
        *_quantile_columns(F.col(measure), measure, percentiles, rank_error),
    )


def window_distinct_counts(
    df: DataFrame, windows: SlidingWindows, distinct_cols: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``row_count`` and approximate distinct counts per window.

    ``distinct_cols`` maps each result column to the columns whose combinations it counts. Rows are
    sketched once per pane, and the sketches are merged per window. A theta sketch keeps the
    smallest hashes, so the estimates are unaffected by row order or duplicates.
    """
    pane = floor_time("event_time", windows.pane).alias("event_time")
    sketches = (
        F.theta_sketch_agg(F.xxhash64(*columns), _THETA_BITS).alias(name)
        for name, columns in distinct_cols.items()
    )
    panes_df = df.groupBy(pane).agg(F.count("*").alias("row_count"), *sketches)
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, _THETA_BITS)).alias(name)
        for name in distinct_cols
    )
    by_window = windows.assign(panes_df).groupBy(*WINDOW_BOUNDS)
    return by_window.agg(F.sum("row_count").alias("row_count"), *estimates)
