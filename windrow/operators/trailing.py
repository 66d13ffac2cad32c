"""Trailing event-time windows, independent of arrival order.

Readings are first pre-aggregated into *steps*, one row per key and second. Windows are computed
over the steps within each time block and joined back to the readings. A window partition
therefore has at most one row per second of its block, regardless of skew. The step counts also
identify the hot (key, second) pairs that the join must salt across tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from windrow.functions.columns import add_present
from windrow.functions.event_time import floor_time
from windrow.operators.blocks import (
    BLOCK,
    IS_OWN,
    time_block_window,
    with_time_blocks,
    with_window_columns,
)
from windrow.operators.skew import salted_join
from windrow.operators.totals import (
    Aggregate,
    mean_aggregates,
    merge_aggregates,
    aggregate_by,
    with_means,
)
from windrow.schemas import MEASURES, TRAILING_SECONDS
from windrow.storage import stage

# Spark re-aggregates a sliding frame for every row. For windows longer than these thresholds,
# two running aggregates are cheaper.
_MAX_AGGREGATE_FRAME_SECONDS = 600
_MAX_MOMENTS_FRAME_SECONDS = 60

# Maps each aggregate merge function to its equivalent for combining two columns.
_PAIRWISE_COMBINERS = {F.sum: add_present, F.min: F.least, F.max: F.greatest}


def step_key(keys: Sequence[str]) -> list[str]:
    """Return a step's key columns.

    Event time comes first because Spark sorts fastest on a high-cardinality leading column.
    """
    return ["event_time", *keys]


def _join_step_features(
    readings: DataFrame,
    features: DataFrame,
    keys: Sequence[str],
    steps: DataFrame,
    count_col: str,
) -> DataFrame:
    """Join step features to the readings, salting by the ``count_col`` column of ``steps``."""
    counts = steps.withColumn("count", F.col(count_col))
    return salted_join(readings, features, step_key(keys), "arrival_seq", counts=counts)


@dataclass(frozen=True)
class _WindowPart:
    """All or part of each step's window: the rows in ``frame`` that match ``members``."""

    frame: WindowSpec
    members: Column

    def aggregate(self, function: Callable[..., Column], *columns: str) -> Column:
        return function(*(F.when(self.members, F.col(name)) for name in columns)).over(
            self.frame
        )


def _with_split_window_columns(
    steps: DataFrame,
    keys: Sequence[str],
    seconds: int,
    build_columns: Callable[[_WindowPart, _WindowPart], Mapping[str, Column]],
    include_own: bool = True,
) -> DataFrame:
    """Add columns computed from each window's two parts, at a cost independent of window length.

    With blocks as long as the window, every window is a suffix of the previous block plus a
    prefix of the current one. Nothing is subtracted, so an outlier cannot corrupt later windows.
    """
    offset = F.pmod(F.unix_seconds("event_time"), seconds)
    block = Window.partitionBy(BLOCK, *keys)
    start = Window.unboundedPreceding
    end = 0 if include_own else -1
    previous = _WindowPart(
        block.orderBy(offset.desc(), IS_OWN).rowsBetween(start, 0), ~F.col(IS_OWN)
    )
    current = _WindowPart(block.orderBy(offset).rowsBetween(start, end), F.col(IS_OWN))
    blocks = with_time_blocks(steps, seconds, before=seconds)
    return (
        blocks.withColumns(dict(build_columns(previous, current)))
        .filter(IS_OWN)
        .drop(BLOCK, IS_OWN)
    )


def _with_long_window_aggregates(
    steps: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Aggregate],
    seconds: int,
    suffix: str,
) -> DataFrame:
    def merge_parts(*parts: _WindowPart) -> dict[str, Column]:
        return {
            agg.name
            + suffix: _PAIRWISE_COMBINERS[agg.merge](
                *(p.aggregate(agg.merge, agg.name) for p in parts)
            )
            for agg in aggregates
        }

    return _with_split_window_columns(steps, keys, seconds, merge_parts)


def with_trailing_aggregates(
    steps: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Aggregate],
    horizons: Mapping[str, int],
) -> DataFrame:
    """Merge ``aggregates`` over each step's trailing windows, with both bounds inclusive.

    ``horizons`` maps each output column suffix to a window length in seconds.
    """
    short_horizons = {
        suffix: s for suffix, s in horizons.items() if s <= _MAX_AGGREGATE_FRAME_SECONDS
    }
    for suffix, seconds in horizons.items():
        if suffix not in short_horizons:
            steps = _with_long_window_aggregates(
                steps, keys, aggregates, seconds, suffix
            )
    if not short_horizons:
        return steps
    frames = {
        suffix: time_block_window(keys).rangeBetween(-s, 0)
        for suffix, s in short_horizons.items()
    }
    window_columns = {
        agg.name + suffix: agg.merge(F.col(agg.name)).over(frame)
        for suffix, frame in frames.items()
        for agg in aggregates
    }
    return with_window_columns(
        steps, window_columns, before=max(short_horizons.values())
    )


def with_trailing_means(
    readings: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    seconds: int = TRAILING_SECONDS,
    extra_aggregates: Sequence[Aggregate] = (),
) -> DataFrame:
    """Add the trailing ``window_count``, means and ``extra_aggregates`` to every reading."""
    aggregates = [*mean_aggregates(measures), *extra_aggregates]
    steps = stage(aggregate_by(readings, step_key(keys), aggregates))
    means = with_means(
        with_trailing_aggregates(steps, keys, aggregates, {"": seconds}), measures
    )
    return _join_step_features(readings, means, keys, steps, "window_count")


def with_horizon_means(
    readings: DataFrame,
    keys: Sequence[str],
    horizons: Sequence[int],
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Add ``count_<h>s`` and ``<measure>_<h>s`` for trailing windows of several lengths."""
    step_keys = step_key(keys)
    aggregates = mean_aggregates(measures)
    horizons_by_suffix = {f"_{seconds}s": seconds for seconds in horizons}
    steps = stage(aggregate_by(readings, step_keys, aggregates))
    windows = with_trailing_aggregates(steps, keys, aggregates, horizons_by_suffix)
    features = []
    for suffix in horizons_by_suffix:
        count = F.col(f"window_count{suffix}")
        features.append(count.alias(f"count{suffix}"))
        features += [
            (F.col(f"sum_{m}{suffix}") / count).alias(m + suffix) for m in measures
        ]
    return _join_step_features(
        readings, windows.select(*step_keys, *features), keys, steps, "window_count"
    )


def with_coarse_trailing_means(
    readings: DataFrame,
    keys: Sequence[str],
    seconds: int,
    resolution: int,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Add means over a long window whose start is rounded down to ``resolution`` seconds.

    The rounded start is added as ``window_start``, and the means are exact for that window.
    Outside a reading's own period, only one row of history is needed per key and period.
    """
    if seconds % resolution:
        raise ValueError(
            f"{seconds} seconds are no multiple of the resolution {resolution}"
        )
    step_keys = step_key(keys)
    period_keys = ["_period", *keys]
    aggregates = mean_aggregates(measures)
    steps = stage(aggregate_by(readings, step_keys, aggregates))
    steps = steps.withColumn("_period", floor_time("event_time", resolution))

    periods = merge_aggregates(steps, period_keys, aggregates).withColumn(
        "event_time", F.col("_period")
    )
    history_frame = time_block_window(keys).rangeBetween(-seconds, -1)
    history_sums = {
        f"{agg.name}_earlier": F.sum(agg.name).over(history_frame) for agg in aggregates
    }
    history = with_window_columns(periods, history_sums, before=seconds).select(
        *period_keys, *history_sums
    )

    running_frame = Window.partitionBy(*period_keys).orderBy("event_time")
    windows = steps.join(history, period_keys).select(
        *step_keys,
        F.timestamp_seconds(F.unix_seconds("_period") - seconds).alias("window_start"),
        *(
            add_present(
                F.sum(agg.name).over(running_frame), F.col(f"{agg.name}_earlier")
            ).alias(agg.name)
            for agg in aggregates
        ),
    )
    return _join_step_features(
        readings, with_means(windows, measures), keys, steps, "window_count"
    )


def _compute_moments(part: _WindowPart) -> Column:
    """Return a window part's count, mean, sum of squared deviations, min and max as a struct."""
    count = part.aggregate(F.sum, "_count")
    mean = part.aggregate(F.sum, "_sum") / count
    # Compute sum(count * (step mean - part mean)^2) from covariances. Unlike a naive sum of
    # squares, this is numerically stable for large values with a small variance.
    sum_covar, count_covar = (
        part.aggregate(F.covar_pop, name, "_mean") for name in ("_sum", "_count")
    )
    between_squares = part.aggregate(F.count, "_count") * (
        sum_covar - mean * count_covar
    )
    return F.struct(
        count.alias("count"),
        mean.alias("mean"),
        (part.aggregate(F.sum, "_squares") + between_squares).alias("squares"),
        part.aggregate(F.min, "_min").alias("min"),
        part.aggregate(F.max, "_max").alias("max"),
    )


def _merge_moments(left: Column, right: Column) -> Column:
    """Merge the moments of two window parts, either of which may be empty."""
    count = add_present(left["count"], right["count"])
    delta = right["mean"] - left["mean"]
    right_weight = right["count"] / count
    within_squares = add_present(left["squares"], right["squares"])
    return F.struct(
        count.alias("count"),
        F.coalesce(
            left["mean"] + delta * right_weight, left["mean"], right["mean"]
        ).alias("mean"),
        add_present(within_squares, delta * delta * left["count"] * right_weight).alias(
            "squares"
        ),
        F.least(left["min"], right["min"]).alias("min"),
        F.greatest(left["max"], right["max"]).alias("max"),
    )


def _with_moments(
    steps: DataFrame, keys: Sequence[str], seconds: int, include_own: bool
) -> DataFrame:
    if seconds <= _MAX_MOMENTS_FRAME_SECONDS:
        frame = time_block_window(keys).rangeBetween(-seconds, 0 if include_own else -1)
        return with_window_columns(
            steps, {"_all": _compute_moments(_WindowPart(frame, F.lit(True)))}, seconds
        )

    def compute_part_moments(
        previous: _WindowPart, current: _WindowPart
    ) -> dict[str, Column]:
        return {
            "_early": _compute_moments(previous),
            "_late": _compute_moments(current),
        }

    part_moments = _with_split_window_columns(
        steps, keys, seconds, compute_part_moments, include_own
    )
    return part_moments.withColumn(
        "_all", _merge_moments(F.col("_early"), F.col("_late"))
    )


def with_trailing_stats(
    readings: DataFrame,
    keys: Sequence[str],
    measure: str,
    seconds: int = TRAILING_SECONDS,
    include_own: bool = True,
) -> DataFrame:
    """Add ``window_count`` and the ``min_``, ``max_``, ``average_`` and ``stddev_`` of a measure.

    Uses the population standard deviation, which is exactly 0 if all values are equal. If
    ``include_own`` is false, the window excludes the reading's own second. All statistics are
    null for an empty window.
    """
    step_keys = step_key(keys)
    moments = readings.groupBy(*step_keys).agg(
        F.count(measure).alias("_count"),
        F.sum(measure).alias("_sum"),
        F.avg(measure).alias("_mean"),
        (F.var_pop(measure) * F.count(measure)).alias("_squares"),
        F.min(measure).alias("_min"),
        F.max(measure).alias("_max"),
    )
    steps = stage(moments)
    count = F.col("_all.count")
    minimum = F.col("_all.min")
    maximum = F.col("_all.max")
    stddev = F.when(minimum == maximum, 0.0).otherwise(
        F.sqrt(F.abs("_all.squares") / count)
    )
    windows = _with_moments(steps, keys, seconds, include_own).select(
        *step_keys,
        count.alias("window_count"),
        minimum.alias(f"min_{measure}"),
        maximum.alias(f"max_{measure}"),
        F.least(F.greatest("_all.mean", minimum), maximum).alias(f"average_{measure}"),
        stddev.alias(f"stddev_{measure}"),
    )
    return _join_step_features(readings, windows, keys, steps, "_count")
