"""Detect outliers against a trailing baseline and compute sigma-clipped means."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.columns import null_safe_join
from windrow.operators.trailing import with_trailing_stats
from windrow.storage import stage

_CLIPPED_STATS_SCHEMA = (
    "reading_count bigint, kept_count bigint, rounds int, "
    "baseline_mean double, baseline_stddev double"
)


@dataclass(frozen=True)
class OutlierThreshold:
    """A value is an outlier if it is more than ``deviations * stddev + slack`` from the mean.

    ``slack`` is a tolerance that stops floating-point noise from causing outliers in constant data.
    """

    deviations: float = 3.0
    slack: float = 1e-6

    def __post_init__(self):
        if self.deviations < 1:
            raise ValueError("a fence within one deviation could leave no value inside")

    def reach(self, stddev):
        """Return the maximum allowed distance from the mean, for a scalar or column ``stddev``."""
        return self.deviations * stddev + self.slack


def detect_outliers(
    readings: DataFrame,
    keys: Sequence[str],
    measure: str,
    seconds: int = 600,
    min_samples: int = 10,
    fence: OutlierThreshold = OutlierThreshold(),
) -> DataFrame:
    """Return the readings that are outliers relative to their key's preceding ``seconds``."""
    baselines = with_trailing_stats(readings, keys, measure, seconds, include_own=False)
    count = F.col("window_count")
    mean = F.col(f"average_{measure}")
    stddev = F.col(f"stddev_{measure}")
    is_outlier = F.abs(F.col(measure) - mean) > fence.reach(stddev)
    return baselines.where((count >= min_samples) & is_outlier).select(
        *readings.columns,
        count.alias("baseline_count"),
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
    )


def _sigma_clip(
    fence: OutlierThreshold, values: np.ndarray, counts: np.ndarray
) -> tuple:
    """Sigma-clip one group, given its sorted distinct values and their counts."""
    reading_count, iterations = counts.sum(), 0
    while True:
        inlier_count = counts.sum()
        mean = values[0] + (values - values[0]) @ counts / inlier_count
        stddev = np.sqrt((values - mean) ** 2 @ counts / inlier_count)
        is_outlier = (values < mean - fence.reach(stddev)) | (
            values > mean + fence.reach(stddev)
        )
        if not is_outlier.any():
            return reading_count, inlier_count, iterations, mean, stddev
        values = values[~is_outlier]
        counts = counts[~is_outlier]
        iterations = iterations + 1


def _sigma_clip_local(
    histogram: DataFrame, keys: Sequence[str], fence: OutlierThreshold
) -> DataFrame:
    """Sigma-clip low-cardinality groups, running each to convergence within a single task."""

    @F.pandas_udf(_CLIPPED_STATS_SCHEMA)
    def sigma_clip_udf(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(partial(_sigma_clip, fence), values, counts))

    bins = F.sort_array(F.collect_list(F.struct("value", "count"))).alias("_bars")
    groups = histogram.groupBy(*keys).agg(bins)
    results = groups.select(
        *keys, sigma_clip_udf("_bars.value", "_bars.count").alias("_result")
    )
    return results.select(*keys, "_result.*")


def _sigma_clip_distributed(
    histogram: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    fence: OutlierThreshold,
) -> DataFrame:
    """Sigma-clip groups of any size. Each iteration aggregates to narrow their value bounds."""
    value, count = F.col("value"), F.col("count")
    mean = F.col("baseline_mean")
    max_distance = fence.reach(F.col("baseline_stddev"))
    weighted_mean = F.sum(count * value) / F.sum(count)
    variance = F.sum(count * (value - mean) * (value - mean)) / F.sum(count)
    stddev = F.when(F.count(value) > 1, F.sqrt(variance)).otherwise(0.0)
    has_converged = (F.col("_low") >= mean - max_distance) & (
        F.col("_high") <= mean + max_distance
    )
    has_converged |= F.isnan(mean - max_distance) | F.isnan(mean + max_distance)
    initial_state = {"_low": F.lit(-np.inf), "_high": F.lit(np.inf), "rounds": F.lit(0)}
    bounds = groups.withColumns(initial_state)
    converged = None
    while True:
        inliers = null_safe_join(histogram, bounds, keys)
        inliers = inliers.where(value.between(F.col("_low"), F.col("_high")))
        means = inliers.groupBy(*keys).agg(weighted_mean.alias("baseline_mean"))
        stats = (
            null_safe_join(inliers, means, keys)
            .groupBy(*keys, "reading_count", "rounds")
            .agg(
                F.sum(count).alias("kept_count"),
                F.max(mean).alias("baseline_mean"),
                stddev.alias("baseline_stddev"),
                F.min(value).alias("_low"),
                F.max(value).alias("_high"),
            )
        )
        stats = stage(stats if converged is None else stats.unionByName(converged))
        converged = stats.where(has_converged)
        unconverged = stats.where(~has_converged)
        if unconverged.isEmpty():
            return converged.drop("_low", "_high")
        bounds = unconverged.select(
            *keys,
            "reading_count",
            (F.col("rounds") + 1).alias("rounds"),
            F.greatest("_low", mean - max_distance).alias("_low"),
            F.least("_high", mean + max_distance).alias("_high"),
        )


def sigma_clipped_means(
    readings: DataFrame,
    keys: Sequence[str],
    measure: str,
    fence: OutlierThreshold = OutlierThreshold(),
    values_per_task: int = 100_000,
) -> DataFrame:
    """Iteratively remove each group's outliers until none remain, and return inlier statistics.

    Operates on a histogram, since a probe reports few distinct values. Groups with more than
    ``values_per_task`` distinct values are never collected into one task; the result is the same.
    """
    histogram = stage(readings.groupBy(*keys, F.col(measure).alias("value")).count())
    group_sizes = histogram.groupBy(*keys).agg(
        F.count("*").alias("_values"), F.sum("count").alias("reading_count")
    )
    large_groups = group_sizes.where(F.col("_values") > values_per_task).drop("_values")
    if large_groups.isEmpty():
        return _sigma_clip_local(histogram, keys, fence)
    large_groups = stage(large_groups)
    small_group_stats = _sigma_clip_local(
        null_safe_join(histogram, large_groups, keys, "left_anti"), keys, fence
    )
    return small_group_stats.unionByName(
        _sigma_clip_distributed(histogram, large_groups, keys, fence)
    )
