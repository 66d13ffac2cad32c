"""Aggregates that can be computed in parts and merged: counts, sums, extremes.

Windows overlap, so the window operators total the readings of each second or slide once and
build the windows from those totals. That also takes the weight off busy keys before a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.messages import feature_name


@dataclass(frozen=True)
class Aggregate:
    """An aggregate: its value for a single reading, and how such values are merged."""

    name: str
    of_reading: Column
    merge: Callable[[Column], Column] = F.sum


def mean_aggregates(measures: Sequence[str]) -> list[Aggregate]:
    """Return ``window_count`` and the sums from which :func:`with_means` takes the means."""
    sums = (Aggregate(f"sum_{name}", F.col(name)) for name in measures)
    return [Aggregate("window_count", F.lit(1).cast("bigint")), *sums]


def last_arrival_aggregate() -> Aggregate:
    """Return ``last_seq``, the position of the member that arrived last."""
    return Aggregate("last_seq", F.col("arrival_seq"), F.max)


def with_last_arrival_columns(
    windows: DataFrame, readings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add to each window the ``columns`` of the reading at its ``last_seq``.

    Fetching them afterwards keeps texts out of the aggregation, which can then hash and not sort.
    """
    last = readings.select(F.col("arrival_seq").alias("last_seq"), *columns)
    return windows.join(last, "last_seq").select(*windows.columns, *columns)


def aggregate_by(
    readings: DataFrame, group: Sequence[str | Column], totals: Sequence[Aggregate]
) -> DataFrame:
    """Aggregate readings."""
    return readings.groupBy(*group).agg(
        *(t.merge(t.of_reading).alias(t.name) for t in totals)
    )


def merge_aggregates(
    parts: DataFrame, group: Sequence[str | Column], totals: Sequence[Aggregate]
) -> DataFrame:
    """Aggregate rows that already hold totals."""
    return parts.groupBy(*group).agg(
        *(t.merge(F.col(t.name)).alias(t.name) for t in totals)
    )


def with_means(totals: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Finish totals: each sum becomes ``average_<measure>``."""
    finished = {
        f"sum_{name}": (F.col(f"sum_{name}") / F.col("window_count")).alias(
            feature_name(name)
        )
        for name in measures
    }
    return totals.select(*(finished.get(name, name) for name in totals.columns))
