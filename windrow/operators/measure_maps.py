"""Compute features for every measure in a reading's map, without knowing the names in advance.

The map is exploded into one row per measure, the measure name becomes an extra grouping key, and
the results are collected back into a ``features`` map.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.columns import filter_finite_entries
from windrow.functions.messages import FEATURE_PREFIX, feature_name
from windrow.operators.blocks import BLOCK
from windrow.operators.sliding import (
    WINDOW_BOUNDS,
    SlidingWindows,
    split_spans_by_block,
    merge_spans,
    aggregate_spans,
    estimate_merge_tasks,
)
from windrow.operators.totals import mean_aggregates, with_means
from windrow.operators.trailing import with_trailing_means
from windrow.schemas import TRAILING_SECONDS
from windrow.storage import Stage, stage

VALUE = ("value",)

# Sentinel for readings with no measures. It cannot collide, as all real features are prefixed.
_NO_FEATURE = ""


def explode_measures(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns``, ``feature`` and ``value`` for each finite value in ``doubles``.

    A reading with no finite values gets a placeholder row, which :func:`build_feature_maps`
    excludes from the map.
    """
    entries = F.explode_outer(filter_finite_entries(F.col("doubles"))).alias(
        "feature", "value"
    )
    feature = F.coalesce(F.concat(F.lit(FEATURE_PREFIX), "feature"), F.lit(_NO_FEATURE))
    return readings.select(*columns, entries).withColumns(
        {"feature": feature, "value": F.zeroifnull("value")}
    )


def _collect_features(means: DataFrame, record_keys: Sequence[str]) -> DataFrame:
    mean = F.col(feature_name("value")).alias("mean")
    entry = F.when(
        F.col("feature") != _NO_FEATURE, F.struct("feature", mean, "window_count")
    )
    entries = F.col("_entries")
    return (
        means.groupBy(*record_keys)
        .agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
        .select(
            *record_keys,
            F.map_from_arrays(entries["feature"], entries["mean"]).alias("features"),
            F.map_from_arrays(entries["feature"], entries["window_count"]).alias(
                "value_counts"
            ),
        )
    )


def build_feature_maps(means: DataFrame, record_keys: Sequence[str]) -> DataFrame:
    """Collect the means of exploded measures into the ``features`` and ``value_counts`` maps.

    Both maps are sorted by name. ``record_keys`` identifies one output record, which bounds the
    group size. A group's rows are spread across partitions, so map-side aggregation is skipped.
    """
    return _collect_features(means.repartition(*record_keys), record_keys)


def explode_feature_maps(records: DataFrame) -> DataFrame:
    """Explode both maps into rows of ``feature``, ``value_count`` and ``feature_value``."""
    entries = F.arrays_zip(
        F.map_keys("features"), F.map_values("value_counts"), F.map_values("features")
    )
    exploded = F.inline(entries).alias("feature", "value_count", "feature_value")
    return records.select("*", exploded).drop("features", "value_counts")


def trailing_feature_maps(
    readings: DataFrame,
    keys: Sequence[str],
    passthrough_columns: Sequence[str] = (),
    seconds: int = TRAILING_SECONDS,
) -> DataFrame:
    """Return each reading with the trailing means of its own measures in place of ``doubles``."""
    record_keys = ["arrival_seq", *keys, "event_time", *passthrough_columns]
    exploded = explode_measures(readings, record_keys)
    return build_feature_maps(
        with_trailing_means(exploded, [*keys, "feature"], VALUE, seconds), record_keys
    )


def sliding_feature_maps(
    readings: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows = SlidingWindows(),
    materialize: Stage = stage,
) -> DataFrame:
    """Return each non-empty window with the mean of every measure that occurs in it.

    Measures are partitioned by key and time block, so one task builds both windows and maps.
    """
    series_keys = [*keys, "feature"]
    aggregates = mean_aggregates(VALUE)
    exploded = explode_measures(readings, [*keys, "event_time"])
    spans = materialize(aggregate_spans(exploded, series_keys, windows, aggregates))
    num_partitions = estimate_merge_tasks(spans.sparkSession, spans.count())
    blocks = split_spans_by_block(spans, windows, windows.block).repartition(
        num_partitions, BLOCK, *keys
    )
    means = with_means(merge_spans(blocks, series_keys, windows, aggregates), VALUE)
    return _collect_features(means, [*WINDOW_BOUNDS, *keys, BLOCK]).drop(BLOCK)
