"""Tests for queries with no single exact result, using error bounds or holdout accuracy."""

import math
from bisect import bisect_left, bisect_right
from collections import namedtuple
from datetime import UTC, datetime
from itertools import pairwise

import pytest

from tests.brute_force.inputs import (
    by_project,
    complete,
    group_rows,
    filter_not_null,
    truncate_to_hour,
    instant,
    parse_json_object,
    dict_or_empty,
    mean,
    to_epoch_millis,
    number,
    shared,
    compute_window_means,
)
from tests.brute_force.records import get_latest_sites
from tests.brute_force.sliding import get_max_event_time, windows
from tests.brute_force.trailing import queues
from tests.compare import assert_rows, assert_same_rows, matches, collect_rows
from tests.odd_tables import write_tables
from tests.pipes import create_decoded_readings
from tests.runs import parametrize_queries
from windrow.operators.fault_model import build_fault_examples
from windrow.operators.forecast import build_queue_examples
from windrow.operators.sketches import window_distinct_counts, window_quantiles
from windrow.operators.sliding import SlidingWindows
from windrow.plans import lateness, models, sliding, sliding_streams
from windrow.schemas import PROJECT_KEYS, SQL_ROWS

SCORING_START = datetime(2025, 4, 1, tzinfo=UTC)


def _assert_quantiles(estimates, values, probabilities, rank_error):
    values = sorted(values)
    assert list(estimates) == sorted(estimates)
    for estimate, p in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(values, estimate)
        max_rank = bisect_right(values, estimate)
        assert min_rank < max_rank, f"{estimate} is none of the values"
        assert min_rank <= (p + rank_error) * len(values) and max_rank >= (
            p - rank_error
        ) * len(values)


@parametrize_queries(lateness.approx_lateness_quantiles)
def test_lag_quantiles_are_within_rank_error(tables, result):
    readings_by_hour = group_rows(
        filter_not_null(tables.readings, "second"),
        lambda row: truncate_to_hour(row.received_at),
    )
    assert sorted(row[0] for row in result.rows) == sorted(readings_by_hour)
    for hour, count, *estimates, max_lag in result.rows:
        lags = [
            to_epoch_millis(row.received_at) - row.second * 1000
            for row in readings_by_hour[hour]
        ]
        assert (count, max_lag) == (len(lags), max(lags))
        _assert_quantiles(estimates, lags, (0.5, 0.95, 0.99), 0.002)


@parametrize_queries(sliding.approx_window_quantiles)
def test_window_quantiles_are_within_rank_error(tables, result):
    expected = windows(tables.temperatures, by_project, 3600, 900)
    assert sorted(row[:3] for row in result.rows) == sorted(expected)
    for row in result.rows:
        values = [reading.temperature for reading in expected[row[:3]]]
        assert row[3] == len(values)
        _assert_quantiles(row[4:], values, (0.05, 0.5, 0.95), 0.01)


@parametrize_queries(sliding.approx_active_sensors)
def test_active_sensor_counts_are_within_tolerance(tables, result):
    valid_rows = filter_not_null(tables.sql_rows, "project_guid", "sensor_id", "second")
    expected = windows(valid_rows, shared, 3600, 900)
    assert len(result.rows) == len(expected)
    for start, end, count, sensor_count, project_count in result.rows:
        window_rows = expected[None, start, end]
        assert count == len(window_rows)
        sensor_keys = {(row.project_guid, row.sensor_id) for row in window_rows}
        assert sensor_count == pytest.approx(len(sensor_keys), rel=0.05, abs=2)
        assert project_count == pytest.approx(len(dict(sensor_keys)), rel=0.05, abs=2)


def test_sketch_error_bounds_hold_for_large_windows(spark):
    row_count = 300_000
    hourly_windows = SlidingWindows(3600, 3600)
    df = spark.range(row_count, numPartitions=16).selectExpr(
        "id", "timestamp_seconds(id % 3600) AS event_time"
    )
    ((*_, count, p05, p50, p95),) = collect_rows(
        window_quantiles(df, [], "id", hourly_windows)
    )
    _assert_quantiles((p05, p50, p95), range(count), (0.05, 0.5, 0.95), 0.01)
    estimate, estimate_with_duplicates = (
        window_distinct_counts(input_df, hourly_windows, {"ids": ["id"]}).first().ids
        for input_df in (df, df.union(df).repartition(5))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(row_count, rel=0.05)


@parametrize_queries(sliding_streams.sliding_allowed_delay_stream)
def test_drops_only_readings_later_than_allowed_delay(tables, result):
    readings = tables.project_readings
    on_time_windows = windows(readings, by_project, delay=60)
    all_windows = windows(readings, by_project)
    max_event_time = get_max_event_time(readings)
    published = {row[:3]: row[3:] for row in result.rows}
    assert len(published) == len(result.rows)
    assert {
        w for w in on_time_windows if (max_event_time - w[2]).total_seconds() > 60
    } <= published.keys()
    for window, aggregates in published.items():
        assert (max_event_time - window[2]).total_seconds() >= 60
        assert len(on_time_windows[window]) <= aggregates[0] <= len(all_windows[window])
        for rows in (on_time_windows[window], all_windows[window]):
            assert len(rows) != aggregates[0] or matches(
                aggregates, compute_window_means(rows)
            )


def _get_scored_examples(tables) -> list[tuple]:
    valid_rows = complete(tables.sql_rows, "project_guid", "sensor_id")
    examples = group_rows(
        valid_rows, lambda row: (row.project_guid, row.sensor_id, instant(row.second))
    )

    def get_label(rows):
        labels = (
            number(dict_or_empty(parse_json_object(row.labels_json)).get("fault"))
            for row in rows
        )
        return max((int(label) for label in labels if label in (0, 1)), default=None)

    return [
        (*key, get_label(rows))
        for key, rows in examples.items()
        if key[2] >= SCORING_START
    ]


@parametrize_queries(models.fault_classifier)
def test_every_holdout_example_has_fault_score(tables, result):
    assert_same_rows([row[:4] for row in result.rows], _get_scored_examples(tables))
    assert all(0 <= row[4] <= 1 for row in result.rows)


@parametrize_queries(models.fault_classifier, on=["larger_sample"])
def test_fault_classifier_meets_holdout_auc_without_label_leakage(
    spark, tables, result, tmp_path
):
    negative_scores, positive_scores = (
        sorted(row[4] for row in result.rows if row[3] == label) for label in (0, 1)
    )
    assert min(len(negative_scores), len(positive_scores)) >= 50
    ranks = (
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for score in positive_scores
    )
    assert mean(ranks) / 2 / len(negative_scores) >= 0.8

    records = tables.rows("sql_sensor_rows")
    for record, row in zip(records, tables.sql_rows):
        if row.second is not None and instant(row.second) >= SCORING_START:
            record["labels_json"] = None
    write_tables(
        tmp_path, {"sql_sensor_rows": [tuple(record.values()) for record in records]}
    )
    scores_without_labels = {
        row[:3]: row[4]
        for row in collect_rows(models.fault_classifier(spark, str(tmp_path)))
    }
    assert scores_without_labels == pytest.approx(
        {row[:3]: row[4] for row in result.rows}, abs=1e-9
    )


@parametrize_queries(models.live_model_inference)
def test_live_predictions_include_site_kind_and_queue_mean(tables, result):
    live_seqs = {
        row.arrival_seq for row in tables.readings[len(tables.readings) // 2 :]
    }
    site_kinds = {
        project: site["site_kind"] for project, site in get_latest_sites(tables).items()
    }
    expected = [
        (
            row.arrival_seq,
            site_kinds.get(row.project_guid),
            mean(r.temperature for r in queue),
        )
        for row, queue in queues(tables.temperatures, by_project)
        if row.arrival_seq in live_seqs
    ]
    assert_same_rows(
        result.select("arrival_seq", "site_kind", "average_temperature"), expected
    )
    assert all(
        math.isfinite(value) for (value,) in result.select("predicted_temperature")
    )


@parametrize_queries(models.live_model_inference, on=["largest_sample"])
def test_live_predictions_beat_mean_baseline_on_holdout_readings(result):
    predictions = map(
        namedtuple("Prediction", result.schema.names)._make, sorted(result.rows)
    )
    errors = {"model": [], "mean": []}
    for rows in group_rows(predictions, by_project).values():
        for row, next_row in pairwise(rows):
            gap_seconds = (next_row.event_time - row.event_time).total_seconds()
            if row.model_scope != "none" and 0 < gap_seconds <= 30:
                errors["model"].append(
                    (row.predicted_temperature - next_row.temperature) ** 2
                )
                errors["mean"].append(
                    (row.average_temperature - next_row.temperature) ** 2
                )
    assert len(errors["model"]) > 10_000
    assert mean(errors["model"]) < mean(errors["mean"])


def test_forecast_features_use_queue_mean_without_later_arrivals(spark):
    readings = create_decoded_readings(spark, [("a", 10, 1), ("a", 20, 3), ("a", 5, 8)])
    examples = build_queue_examples(readings, PROJECT_KEYS, "temperature")
    assert_rows(
        examples.select("arrival_seq", "x", "y"), [(0, 1.0, 3.0), (2, 4.0, 1.0)]
    )


def test_extreme_measures_produce_finite_monotonic_features(spark):
    measures = '{"temperature": -1e308, "humidity": 40, "vibration": 1e%d}'
    rows = [
        ("p", str(n), "2025-04-01T00:00:00Z", measures % n, *[None] * 3)
        for n in (7, 8, 308)
    ]
    examples = build_fault_examples(spark.createDataFrame(rows, SQL_ROWS))
    features = dict(collect_rows(examples.select("sensor_id", "features")))
    assert all(math.isfinite(value) for values in features.values() for value in values)
    assert features["7"][0] < features["8"][0] < features["308"][0]
