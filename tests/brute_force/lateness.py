"""Reference implementations of the watermark and late-data queries."""

from tests.brute_force.inputs import complete, expects, instant
from tests.brute_force.sliding import get_window_ends
from windrow.plans import lateness


def _with_max_event_time(rows):
    max_event_time = None
    for row in rows:
        yield row, max_event_time
        max_event_time = (
            row.second if max_event_time is None else max(max_event_time, row.second)
        )


def _count_missed_windows(row, max_event_time, delay=0) -> int:
    return (
        0
        if max_event_time is None
        else sum(end + delay <= max_event_time for end in get_window_ends(row.second))
    )


@expects(
    lateness.assign_event_time,
    "arrival_seq bigint, event_ms bigint, watermark_ms bigint, is_late boolean",
)
def watermarks(tables):
    for row, max_event_time in _with_max_event_time(complete(tables.messages)):
        watermark_ms = None if max_event_time is None else max_event_time * 1000 - 1
        is_late = watermark_ms is not None and row.second * 1000 <= watermark_ms
        yield row.arrival_seq, row.second * 1000, watermark_ms, is_late


@expects(
    lateness.late_window_drops,
    "arrival_seq bigint, project_guid string, event_time timestamp, newest_before timestamp, "
    "seconds_behind bigint, windows_lost int",
)
def drops(tables):
    for row, max_event_time in _with_max_event_time(complete(tables.messages)):
        if missed_count := _count_missed_windows(row, max_event_time):
            time_fields = (
                instant(row.second),
                instant(max_event_time),
                max_event_time - row.second,
            )
            yield row.arrival_seq, row.project_guid, *time_fields, missed_count


@expects(
    lateness.watermark_delay_sweep,
    "delay_seconds int, reading_count bigint, assignments_lost bigint, "
    "readings_hit bigint, readings_lost bigint",
)
def losses(tables):
    for delay in (0, 5, 20, 60, 300, 3600):
        missed_counts = [
            _count_missed_windows(row, max_event_time, delay)
            for row, max_event_time in _with_max_event_time(complete(tables.readings))
        ]
        yield delay, len(missed_counts), sum(missed_counts), len(
            missed_counts
        ) - missed_counts.count(0), missed_counts.count(4)
