"""Brute-force reference implementations of the queue and trailing-window queries."""

import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from functools import cache
from types import SimpleNamespace

from tests.brute_force import wire
from tests.brute_force.inputs import (
    MEANS_SCHEMA,
    WINDOW_MEANS_SCHEMA,
    by_project,
    complete,
    expects,
    group_rows,
    filter_not_null,
    instant,
    mean,
    reading,
    shared,
    compute_window_means,
)
from tests.compare import JsonMatcher
from windrow.plans import trailing, trailing_streams

KEY_SCHEMA = "arrival_seq bigint, project_guid string"
KEY_TIME_SCHEMA = f"{KEY_SCHEMA}, event_time timestamp"
GAP_STATS_SCHEMA = (
    "project_guid string, reading_count bigint, differing_count bigint, "
    "max_gap double, mean_gap double"
)


def queues(rows, key, seconds=30):
    """Yield each row with its key's queue after appending the row and evicting expired entries."""
    queue_by_key = defaultdict(list)
    for row in rows:
        queue_by_key[key(row)] = [
            r
            for r in [*queue_by_key[key(row)], row]
            if r.second >= row.second - seconds
        ]
        yield row, queue_by_key[key(row)]


def iter_trailing_windows(rows, key, seconds=30):
    """Yield each row with the same-key rows in ``[t - seconds, t]``, where ``t`` is its event time."""
    for key_rows in group_rows(sorted(rows, key=lambda row: row.second), key).values():
        timestamps = [row.second for row in key_rows]
        for row in key_rows:
            start = bisect_left(timestamps, row.second - seconds)
            yield row, key_rows[start : bisect_right(timestamps, row.second)]


@cache
def _shortest_decimal(value: float) -> Fraction:
    return Fraction(repr(value))


def decimal_mean(values) -> Fraction:
    exact_values = [_shortest_decimal(value) for value in values]
    return sum(exact_values) / len(exact_values)


def rounded_mean(values) -> Decimal:
    return Decimal(repr(float(round(decimal_mean(values), 2))))


def _rounded_means(queue) -> tuple[Decimal, Decimal]:
    return rounded_mean(r.temperature for r in queue), rounded_mean(
        r.humidity for r in queue
    )


def build_feature_message(row, temperature, humidity) -> JsonMatcher:
    passthrough_fields = {
        name: value for name, value in row.document.items() if name != "doubles"
    }
    features = {"average_temperature": temperature, "average_humidity": humidity}
    return JsonMatcher(passthrough_fields | {"features": features})


@expects(
    trailing_streams.trailing_features_job,
    f"arrival_seq bigint, event_time timestamp, {WINDOW_MEANS_SCHEMA}, message string",
)
def shared_queue_messages(tables):
    for row, queue in queues(complete(tables.messages), shared):
        means = _rounded_means(queue)
        yield row.arrival_seq, instant(row.second), len(
            queue
        ), *means, build_feature_message(row, *means)


@expects(
    trailing_streams.trailing_by_project_stream,
    f"{KEY_SCHEMA}, {WINDOW_MEANS_SCHEMA}, message string",
)
def project_queue_messages(tables):
    for row, queue in queues(complete(tables.messages, "project_guid"), by_project):
        means = _rounded_means(queue)
        yield row.arrival_seq, row.project_guid, len(
            queue
        ), *means, build_feature_message(row, *means)


@expects(
    trailing_streams.end_to_end_feature_flow,
    f"{KEY_SCHEMA}, record_id string, reading_time string, {MEANS_SCHEMA}",
)
def consumed_features(tables):
    for row, queue in queues(complete(tables.readings), shared):
        header = row.arrival_seq, row.project_guid, row.data_id, row.reading_time
        yield *header, *_rounded_means(queue)


def _iter_handover_rows(tables, first_phase_count, labels):
    first_phase_seqs = {row.arrival_seq for row in tables.readings[:first_phase_count]}
    for row, queue in queues(tables.project_readings, by_project):
        label = labels[row.arrival_seq not in first_phase_seqs]
        yield row.arrival_seq, row.project_guid, label, *compute_window_means(queue)


@expects(
    trailing_streams.trailing_features_redeploy,
    f"{KEY_SCHEMA}, run_no int, {WINDOW_MEANS_SCHEMA}",
)
def two_deployments(tables):
    return _iter_handover_rows(tables, len(tables.readings) // 2, (1, 2))


@expects(
    trailing_streams.backfill_then_stream,
    f"{KEY_SCHEMA}, phase string, {WINDOW_MEANS_SCHEMA}",
)
def history_and_live(tables):
    return _iter_handover_rows(
        tables, len(tables.readings) * 3 // 4, ("backfill", "live")
    )


@expects(
    trailing_streams.trailing_warm_start,
    f"{KEY_SCHEMA}, job_no int, window_count bigint, inherited_count bigint, {MEANS_SCHEMA}",
)
def warm_start(tables):
    first_job_seqs = {
        row.arrival_seq for row in tables.readings[: len(tables.readings) // 2]
    }
    for row, queue in queues(tables.project_readings, by_project):
        is_second_job, (count, *means) = (
            row.arrival_seq not in first_job_seqs,
            compute_window_means(queue),
        )
        inherited_count = sum(
            is_second_job and r.arrival_seq in first_job_seqs for r in queue
        )
        yield row.arrival_seq, row.project_guid, 1 + is_second_job, count, inherited_count, *means


@expects(
    trailing_streams.trailing_idle_expiry_stream,
    f"{KEY_SCHEMA}, fresh_queue boolean, {WINDOW_MEANS_SCHEMA}",
)
def expiring_queues(tables):
    max_received_at = None
    last_seen = {}
    queue_by_project = {}
    for row in tables.project_readings:
        project = row.project_guid
        max_received_at = max(max_received_at or row.received_at, row.received_at)
        is_new_queue = (
            project not in queue_by_project
            or (max_received_at - last_seen[project]).total_seconds() > 600
        )
        previous_queue = [] if is_new_queue else queue_by_project[project]
        queue_by_project[project] = [
            r for r in [*previous_queue, row] if r.second >= row.second - 30
        ]
        last_seen[project] = max_received_at
        yield row.arrival_seq, project, is_new_queue, *compute_window_means(
            queue_by_project[project]
        )


@expects(
    trailing_streams.trailing_queue_snapshot,
    f"{KEY_SCHEMA}, queue_position bigint, event_time timestamp, temperature double, humidity double",
)
def final_queues(tables):
    queue_by_project = {
        row.project_guid: queue
        for row, queue in queues(tables.project_readings, by_project)
    }
    for project, queue in queue_by_project.items():
        for position, r in enumerate(queue, 1):
            yield r.arrival_seq, project, position, instant(
                r.second
            ), r.temperature, r.humidity


@expects(
    trailing_streams.resend_free_features_stream,
    f"{KEY_TIME_SCHEMA}, {WINDOW_MEANS_SCHEMA}",
)
def without_resends(tables):
    rows_by_payload = group_rows(
        complete(tables.messages, "project_guid"), lambda row: row.payload
    )
    for row, queue in queues(
        [rows[0] for rows in rows_by_payload.values()], by_project
    ):
        yield row.arrival_seq, row.project_guid, instant(
            row.second
        ), *compute_window_means(queue)


@expects(
    trailing_streams.smoothing_state_function,
    f"{KEY_SCHEMA}, reading_no bigint, smoothed_temperature double",
)
def smoothed(tables):
    for project, rows in group_rows(tables.temperatures, by_project).items():
        ewma = None
        for count, row in enumerate(rows, 1):
            ewma = (
                row.temperature if ewma is None else 0.2 * row.temperature + 0.8 * ewma
            )
            yield row.arrival_seq, project, count, ewma


@expects(
    trailing_streams.protobuf_feature_job,
    "arrival_seq bigint, feature string, project_guid string, data_id string, "
    "value_count bigint, feature_value double",
)
def binary_features(tables):
    records = []
    for frame in tables.rows("proto_frames"):
        project, data_id, reading_time, measures = wire.decode(frame["frame"]) or (
            "",
            "",
            "",
            {},
        )
        header = {
            "project_guid": project or None,
            "data_id": data_id,
            "reading_time": reading_time,
        }
        records.append(reading(frame | header, measures))
    for row, queue in queues(
        filter_not_null(records, "project_guid", "second"), by_project
    ):
        for name in row.measures:
            values = [r.measures[name] for r in queue if name in r.measures]
            header = row.arrival_seq, f"average_{name}", row.project_guid, row.data_id
            yield *header, len(values), mean(values)


@expects(
    trailing.trailing_features_backfill,
    f"arrival_seq bigint, event_date date, event_time timestamp, {WINDOW_MEANS_SCHEMA}",
)
def shared_queue_history(tables):
    for row, queue in queues(complete(tables.messages), shared):
        event_time = instant(row.second)
        yield row.arrival_seq, event_time.date(), event_time, len(
            queue
        ), *_rounded_means(queue)


@expects(
    trailing.trailing_by_project_backfill,
    f"{KEY_SCHEMA}, data_id string, event_time timestamp, {WINDOW_MEANS_SCHEMA}",
)
def project_queue_history(tables):
    for row, queue in queues(tables.project_readings, by_project):
        header = row.arrival_seq, row.project_guid, row.data_id, instant(row.second)
        yield *header, *compute_window_means(queue)


@expects(
    trailing.trailing_event_time_window,
    f"arrival_seq bigint, event_time timestamp, {WINDOW_MEANS_SCHEMA}",
)
def shared_time_windows(tables):
    for row, window in iter_trailing_windows(complete(tables.readings), shared):
        yield row.arrival_seq, instant(row.second), *compute_window_means(window)


@expects(
    trailing.trailing_as_known_on_arrival, f"{KEY_TIME_SCHEMA}, {WINDOW_MEANS_SCHEMA}"
)
def known_on_arrival(tables):
    for row, window in iter_trailing_windows(tables.project_readings, by_project):
        arrived_rows = [r for r in window if r.arrival_seq <= row.arrival_seq]
        yield row.arrival_seq, row.project_guid, instant(
            row.second
        ), *compute_window_means(arrived_rows)


@expects(
    trailing.trailing_multi_horizon,
    f"{KEY_SCHEMA}, count_30s bigint, temperature_30s double, humidity_30s double, "
    "count_600s bigint, temperature_600s double, humidity_600s double, "
    "count_3600s bigint, temperature_3600s double, humidity_3600s double",
)
def three_horizons(tables):
    for row, hour_window in iter_trailing_windows(
        tables.project_readings, by_project, 3600
    ):
        windows = (
            [r for r in hour_window if r.second >= row.second - h]
            for h in (30, 600, 3600)
        )
        yield row.arrival_seq, row.project_guid, *(
            x for w in windows for x in compute_window_means(w)
        )


@expects(
    trailing.approx_day_trailing_mean,
    f"{KEY_TIME_SCHEMA}, window_start timestamp, {WINDOW_MEANS_SCHEMA}",
)
def day_windows(tables):
    for row, candidates in iter_trailing_windows(
        tables.project_readings, by_project, 86_400 + 300
    ):
        start = (row.second - 86_400) // 300 * 300
        means = compute_window_means([r for r in candidates if r.second >= start])
        yield row.arrival_seq, row.project_guid, instant(row.second), instant(
            start
        ), *means


@expects(
    trailing.trailing_per_sensor_sql,
    f"project_guid string, sensor_id string, event_time timestamp, {WINDOW_MEANS_SCHEMA}",
)
def sensor_windows(tables):
    rows = complete(tables.sql_rows, "project_guid", "sensor_id")
    return {
        (
            row.project_guid,
            row.sensor_id,
            instant(row.second),
            *compute_window_means(window),
        )
        for row, window in iter_trailing_windows(
            rows, lambda row: (row.project_guid, row.sensor_id)
        )
    }


def explode_measures(tables) -> list:
    return [
        SimpleNamespace(**vars(row), feature=f"average_{name}", value=value)
        for row in filter_not_null(tables.readings, "project_guid", "second")
        for name, value in row.measures.items()
    ]


@expects(
    trailing.trailing_measure_map,
    "arrival_seq bigint, feature string, project_guid string, "
    "value_count bigint, feature_value double",
)
def measure_windows(tables):
    for row, window in iter_trailing_windows(
        explode_measures(tables), lambda r: (r.project_guid, r.feature)
    ):
        values = [r.value for r in window]
        yield row.arrival_seq, row.feature, row.project_guid, len(values), mean(values)


@expects(
    trailing.trailing_spread_features,
    f"{KEY_SCHEMA}, window_count bigint, min_temperature double, max_temperature double, "
    "average_temperature double, stddev_temperature double",
)
def spreads(tables):
    for row, window in iter_trailing_windows(tables.temperatures, by_project):
        values = [r.temperature for r in window]
        stats = (
            agg_func(values) for agg_func in (len, min, max, mean, statistics.pstdev)
        )
        yield row.arrival_seq, row.project_guid, *stats


@expects(
    trailing.trailing_deviation_alerts,
    f"{KEY_TIME_SCHEMA}, temperature double, "
    "baseline_count bigint, baseline_mean double, baseline_stddev double",
)
def alerts(tables):
    for row, window in iter_trailing_windows(tables.temperatures, by_project, 600):
        values = [r.temperature for r in window if r.second < row.second]
        if len(values) >= 10:
            baseline_mean = mean(values)
            baseline_stddev = statistics.pstdev(values)
            if abs(row.temperature - baseline_mean) > 3 * baseline_stddev + 1e-6:
                header = (
                    row.arrival_seq,
                    row.project_guid,
                    instant(row.second),
                    row.temperature,
                )
                yield *header, len(values), baseline_mean, baseline_stddev


@expects(
    trailing.incremental_feature_refresh,
    f"{KEY_TIME_SCHEMA}, {WINDOW_MEANS_SCHEMA}, loaded_on date, revised_on date",
)
def refreshed(tables):
    for row, window in iter_trailing_windows(tables.project_readings, by_project):
        audit_dates = row.received_at.date(), max(r.received_at for r in window).date()
        yield row.arrival_seq, row.project_guid, instant(
            row.second
        ), *compute_window_means(window), *audit_dates


def _compute_gap_stats(tables, comparison_windows):
    comparison_means = {
        row.arrival_seq: mean(r.temperature for r in window)
        for row, window in comparison_windows
    }
    diffs_by_project = defaultdict(list)
    for row, queue in queues(tables.temperatures, by_project):
        queue_mean = mean(r.temperature for r in queue)
        diffs_by_project[row.project_guid].append(
            abs(queue_mean - comparison_means[row.arrival_seq])
        )
    for project, diffs in diffs_by_project.items():
        gaps = [diff for diff in diffs if diff > 1e-6]
        yield project, len(diffs), len(gaps), max(gaps or [0.0]), mean(gaps or [0.0])


@expects(trailing.online_offline_feature_skew, GAP_STATS_SCHEMA)
def live_against_offline(tables):
    return _compute_gap_stats(
        tables, iter_trailing_windows(tables.temperatures, by_project)
    )


@expects(trailing.shared_queue_bias, GAP_STATS_SCHEMA)
def own_against_shared(tables):
    return _compute_gap_stats(tables, queues(tables.temperatures, shared))
