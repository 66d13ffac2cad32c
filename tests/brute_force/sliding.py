"""Reference implementations of the sliding window queries."""

import math
import statistics
from collections import defaultdict

from tests.brute_force.inputs import (
    WINDOW_BOUNDS_SCHEMA,
    MEANS_SCHEMA,
    WINDOW_MEANS_SCHEMA,
    by_project,
    complete,
    expects,
    group_rows,
    filter_not_null,
    instant,
    mean,
    shared,
    compute_window_means,
)
from tests.brute_force.trailing import build_feature_message, explode_measures
from windrow.plans import sliding, sliding_streams

KEYED_WINDOW_SCHEMA = f"project_guid string, {WINDOW_BOUNDS_SCHEMA}"
TOTALS_SCHEMA = f"{WINDOW_MEANS_SCHEMA}, last_seq bigint"


def get_window_ends(epoch_seconds: int, size=20, slide=5) -> list[int]:
    return [
        start + size
        for start in range(epoch_seconds // slide * slide, epoch_seconds - size, -slide)
    ]


def windows(rows, key, size=20, slide=5, delay=math.inf) -> dict[tuple, list]:
    """Group rows by (key, start, end), closing windows with a watermark of ``delay`` seconds."""
    rows_by_window = defaultdict(list)
    max_event_time = -1e18
    for row in rows:
        for end in get_window_ends(row.second, size, slide):
            if end + delay > max_event_time:
                rows_by_window[key(row), instant(end - size), instant(end)].append(row)
        max_event_time = max(max_event_time, row.second)
    return rows_by_window


def get_max_event_time(rows):
    return instant(max((row.second for row in rows), default=0))


def get_closed_windows(rows, key) -> dict[tuple, list]:
    max_event_time = get_max_event_time(rows)
    live_windows = windows(rows, key, delay=0)
    return {
        window: window_rows
        for window, window_rows in live_windows.items()
        if window[2] <= max_event_time
    }


def _totals(rows) -> tuple:
    return *compute_window_means(rows), rows[-1].arrival_seq


@expects(
    sliding_streams.sliding_features_job,
    f"{WINDOW_BOUNDS_SCHEMA}, {TOTALS_SCHEMA}, message string",
)
def window_messages(tables):
    for window, rows in get_closed_windows(complete(tables.messages), shared).items():
        totals = _totals(rows)
        yield *window[1:], *totals, build_feature_message(rows[-1], *totals[1:3])


@expects(
    sliding_streams.sliding_crash_recovery, f"{WINDOW_BOUNDS_SCHEMA}, {TOTALS_SCHEMA}"
)
def shared_closed_windows(tables):
    for window, rows in get_closed_windows(complete(tables.readings), shared).items():
        yield *window[1:], *_totals(rows)


@expects(
    sliding_streams.sliding_by_project_stream,
    f"{KEYED_WINDOW_SCHEMA}, {TOTALS_SCHEMA}, data_id string",
)
def project_closed_windows(tables):
    for window, rows in get_closed_windows(tables.project_readings, by_project).items():
        yield *window, *_totals(rows), rows[-1].data_id


@expects(
    sliding_streams.sliding_allowed_delay_stream,
    f"{KEYED_WINDOW_SCHEMA}, {WINDOW_MEANS_SCHEMA}",
)
def delayed_windows(tables):
    max_event_time = get_max_event_time(tables.project_readings)
    for window, rows in windows(tables.project_readings, by_project, delay=60).items():
        if (max_event_time - window[2]).total_seconds() >= 60:
            yield *window, *compute_window_means(rows)


@expects(
    sliding_streams.sliding_update_stream, f"{KEYED_WINDOW_SCHEMA}, {TOTALS_SCHEMA}"
)
def corrected_windows(tables):
    for window, rows in windows(tables.project_readings, by_project).items():
        yield *window, *_totals(rows)


@expects(
    sliding_streams.two_topic_windows_stream,
    f"{KEYED_WINDOW_SCHEMA}, json_count bigint, typed_count bigint, {MEANS_SCHEMA}",
)
def joint_windows(tables):
    combined_rows = complete(tables.messages, "project_guid") + tables.project_readings
    for window, rows in windows(combined_rows, by_project).items():
        count, *means = compute_window_means(rows)
        json_count = sum(hasattr(row, "payload") for row in rows)
        yield *window, json_count, count - json_count, *means


@expects(
    sliding.sliding_features_backfill,
    f"{WINDOW_BOUNDS_SCHEMA}, {TOTALS_SCHEMA}, record_id string, is_closed boolean",
)
def shared_history(tables):
    valid_rows = complete(tables.messages)
    max_event_time = get_max_event_time(valid_rows)
    for (_, start, end), rows in windows(valid_rows, shared).items():
        yield start, end, *_totals(rows), rows[-1].record_id, end <= max_event_time


@expects(
    sliding.sliding_by_project_backfill,
    f"{KEYED_WINDOW_SCHEMA}, {TOTALS_SCHEMA}, data_id string, reading_time string",
)
def project_history(tables):
    for window, rows in windows(tables.project_readings, by_project).items():
        yield *window, *_totals(rows), rows[-1].data_id, rows[-1].reading_time


@expects(
    sliding.sliding_measure_map,
    "project_guid string, window_start timestamp, feature string, window_end timestamp, "
    "value_count bigint, feature_value double",
)
def measure_windows(tables):
    windows_by_measure = windows(
        explode_measures(tables), lambda row: (row.project_guid, row.feature)
    )
    for ((project, feature), start, end), rows in windows_by_measure.items():
        yield project, start, feature, end, len(rows), mean(row.value for row in rows)


@expects(sliding.sliding_long_windows, f"{KEYED_WINDOW_SCHEMA}, {TOTALS_SCHEMA}")
def long_windows(tables):
    for window, rows in windows(tables.project_readings, by_project, 3600, 60).items():
        yield *window, *_totals(rows)


@expects(
    sliding.same_timestamp_windows,
    f"window_end timestamp, window_start timestamp, {TOTALS_SCHEMA}, project_guid string, data_id string",
)
def stamped_alike(tables):
    for event_time, rows in group_rows(
        complete(tables.readings), lambda row: row.second
    ).items():
        last_row_ids = rows[-1].project_guid, rows[-1].data_id
        yield instant(event_time), instant(event_time - 30), *_totals(
            rows
        ), *last_row_ids


@expects(
    sliding.sliding_partial_readings,
    f"{KEYED_WINDOW_SCHEMA}, window_count bigint, temperature_count bigint, humidity_count bigint, {MEANS_SCHEMA}",
)
def partial_windows(tables):
    valid_rows = filter_not_null(tables.readings, "project_guid", "second")
    for window, rows in windows(valid_rows, by_project).items():
        measure_values = [
            [row.measures[name] for row in rows if name in row.measures]
            for name in ("temperature", "humidity")
        ]
        yield *window, len(rows), *map(len, measure_values), *(
            mean(v or [0.0]) for v in measure_values
        )


@expects(
    sliding.sliding_custom_function,
    f"{KEYED_WINDOW_SCHEMA}, window_count bigint, median_temperature double, temperature_change double",
)
def medians(tables):
    for window, rows in windows(tables.temperatures, by_project).items():
        values = [row.temperature for row in rows]
        yield *window, len(values), statistics.median(values), values[-1] - values[0]


@expects(
    sliding.late_window_repair,
    f"{KEYED_WINDOW_SCHEMA}, live_count bigint, {WINDOW_MEANS_SCHEMA}, action string",
)
def repairs(tables):
    live_windows = windows(tables.project_readings, by_project, delay=0)
    for window, rows in windows(tables.project_readings, by_project).items():
        if (live_count := len(live_windows[window])) < len(rows):
            yield *window, live_count, *compute_window_means(rows), (
                "update" if live_count else "insert"
            )
