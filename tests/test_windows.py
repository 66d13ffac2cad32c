"""Tests for event-time windows with settings and values not covered by the built-in queries."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.brute_force.inputs import by_project, group_rows, instant, mean
from tests.brute_force.models import clip
from tests.brute_force.sliding import windows
from tests.brute_force.trailing import iter_trailing_windows
from tests.compare import assert_rows, collect_rows
from tests.pipes import create_decoded_readings
from windrow.operators.decoding import filter_valid_readings
from windrow.operators.lateness import (
    CLOCK,
    find_late_arrivals,
    with_clock,
    with_coarse_clock,
)
from windrow.operators.outliers import sigma_clipped_means
from windrow.operators.sliding import WINDOW_BOUNDS, SlidingWindows, sliding_means
from windrow.operators.trailing import with_trailing_means, with_trailing_stats
from windrow.operators.user_functions import WindowFunction, apply_to_windows
from windrow.plans.workspace import Workspace
from windrow.schemas import PROJECT_KEYS, GLOBAL_KEYS, TEMPERATURE


@pytest.fixture
def temperatures(spark, odd):
    readings_df = Workspace(spark, odd.folder).table("sensor_readings")
    return filter_valid_readings(readings_df, PROJECT_KEYS, TEMPERATURE)


def test_window_closes_when_event_time_reaches_window_end(spark):
    readings_df = create_decoded_readings(
        spark, [("a", second, 1) for second in (40, 39, 40, 35, 34, 21, 20)]
    )
    late_df = find_late_arrivals(readings_df).select(
        "arrival_seq", "seconds_behind", "windows_lost"
    )
    assert_rows(late_df, [(1, 1, 1), (3, 5, 1), (4, 6, 2), (5, 19, 4), (6, 20, 4)])
    windows_df = sliding_means(
        with_clock(readings_df), GLOBAL_KEYS, measures=(), clock=F.col(CLOCK)
    )
    counts = {25: 5, 30: 5, 35: 4, 40: 2}
    assert_rows(
        windows_df,
        [(instant(start), instant(start + 20), n) for start, n in counts.items()],
    )


@pytest.mark.parametrize(("size", "slide"), [(7, 7), (10, 4), (100, 6), (120, 1)])
def test_sliding_windows_of_any_size_and_slide(odd, temperatures, size, slide):
    expected = [
        (*window, len(readings), mean(r.temperature for r in readings))
        for window, readings in windows(
            odd.temperatures, by_project, size, slide
        ).items()
    ]
    result_df = sliding_means(
        temperatures, PROJECT_KEYS, SlidingWindows(size, slide), TEMPERATURE
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize(("size", "slide"), [(7, 7), (10, 4), (100, 6), (120, 1)])
def test_late_readings_are_excluded_from_closed_windows(odd, temperatures, size, slide):
    window_spec = SlidingWindows(size, slide)
    expected = windows(odd.temperatures, by_project, size, slide, 0)
    watermarked_df = with_coarse_clock(temperatures, window_spec)
    result_df = sliding_means(
        watermarked_df, PROJECT_KEYS, window_spec, measures=(), clock=F.col(CLOCK)
    )
    assert_rows(
        result_df, [(*window, len(readings)) for window, readings in expected.items()]
    )


@pytest.mark.parametrize(("size", "slide"), [(20, 0), (5, 20)])
def test_sliding_windows_reject_invalid_slide(size, slide):
    with pytest.raises(ValueError):
        SlidingWindows(size, slide)


@pytest.mark.parametrize("seconds", [1, 45, 601, 100_000])
def test_trailing_windows_of_any_length(odd, temperatures, seconds):
    expected = [
        (row.arrival_seq, len(readings), mean(r.temperature for r in readings))
        for row, readings in iter_trailing_windows(
            odd.temperatures, by_project, seconds
        )
    ]
    result_df = with_trailing_means(temperatures, PROJECT_KEYS, TEMPERATURE, seconds)
    assert_rows(
        result_df.select("arrival_seq", "window_count", "average_temperature"), expected
    )


@pytest.mark.parametrize("seconds", [30, 3600])
def test_extreme_outlier_does_not_affect_later_windows(spark, seconds):
    readings_df = create_decoded_readings(
        spark, [("a", 1, 1e300), ("a", 2, 0.25), ("a", seconds + 2, 0.75)]
    )
    means_df = with_trailing_means(readings_df, PROJECT_KEYS, TEMPERATURE, seconds)
    stats_df = with_trailing_stats(readings_df, PROJECT_KEYS, "temperature", seconds)
    assert means_df.filter("arrival_seq = 2").first().average_temperature == 0.5
    assert stats_df.filter("arrival_seq = 2").first().stddev_temperature == 0.25


@pytest.mark.parametrize("seconds", [30, 90])
def test_stddev_is_numerically_stable_for_large_values(spark, seconds):
    rng = random.Random(0)
    rows = [
        ("a", rng.randrange(200), 1e8 + rng.randrange(100) / 64) for _ in range(400)
    ]
    stats_df = with_trailing_stats(
        create_decoded_readings(spark, rows), PROJECT_KEYS, "temperature", seconds
    )
    for seq, stddev in collect_rows(
        stats_df.select("arrival_seq", "stddev_temperature")
    ):
        values = [value for _, ts, value in rows if 0 <= rows[seq][1] - ts <= seconds]
        assert stddev == pytest.approx(statistics.pstdev(values), abs=1e-6)


def test_window_function_receives_all_rows_of_large_window_in_order(spark):
    session, row_count = spark.newSession(), 120_000
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    readings_df = session.range(row_count, numPartitions=4).selectExpr(
        "-id arrival_seq",
        "timestamp_seconds(id % 5) event_time",
        "double(-id) temperature",
    )
    function = WindowFunction(
        TEMPERATURE,
        "n bigint, rising boolean",
        lambda t: (len(t), bool((t[1:] > t[:-1]).all())),
    )
    assert_rows(
        apply_to_windows(readings_df, GLOBAL_KEYS, function).drop(*WINDOW_BOUNDS),
        [(row_count, True)] * 4,
    )


@pytest.mark.parametrize(
    "add_features",
    [
        lambda df: with_trailing_means(df, GLOBAL_KEYS, TEMPERATURE),
        lambda df: with_trailing_stats(df, GLOBAL_KEYS, "temperature"),
    ],
)
def test_hot_timestamp_does_not_skew_partitions_with_aqe_disabled(spark, add_features):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    readings_df = session.range(9000).selectExpr(
        "id arrival_seq",
        "timestamp_seconds(if(id % 3 = 0, 0, id)) event_time",
        "1D temperature",
    )
    partition_sizes = dict(
        collect_rows(add_features(readings_df).groupBy(F.spark_partition_id()).count())
    ).values()
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 1500


@pytest.mark.parametrize("values_per_task", [10, 1000])
def test_sigma_clipping_is_consistent_within_and_across_tasks(spark, values_per_task):
    rows = [("many", 0, 20 + n / 50) for n in range(60)] + [
        ("many", 0, 30**n) for n in (1, 2, 3)
    ]
    rows += [("flat", 0, 0.1)] * 30 + [("flat", 0, 85), ("one", 0, 5)]
    groups = group_rows(rows, lambda row: row[0])
    expected = [
        (key, *clip([row[2] for row in group])) for key, group in groups.items()
    ]
    assert expected[0][3] == 3
    readings_df = create_decoded_readings(spark, rows)
    result_df = sigma_clipped_means(
        readings_df, PROJECT_KEYS, "temperature", values_per_task=values_per_task
    )
    assert_rows(result_df, expected)
