"""Reference implementations of the producer data quality queries."""

from bisect import bisect_left
from contextlib import suppress
from datetime import UTC, datetime
from itertools import pairwise

from tests.brute_force.inputs import (
    complete,
    expects,
    group_rows,
    filter_not_null,
    instant,
    to_epoch_millis,
)
from tests.brute_force.records import status
from tests.brute_force.sliding import get_window_ends
from tests.compare import JsonMatcher
from windrow.plans import producers


@expects(
    producers.fault_rates_by_sender,
    "sender string, status string, message_count bigint, first_seq bigint, last_seq bigint, "
    "share double",
)
def fault_rates(tables):
    def get_sender(row):
        return row.msg_key if row.project_guid is None else row.project_guid

    for sender, sender_rows in group_rows(tables.messages, get_sender).items():
        for validation_status, rows in group_rows(sender_rows, status).items():
            if validation_status != "ok":
                seq_range = rows[0].arrival_seq, rows[-1].arrival_seq
                yield sender, validation_status, len(rows), *seq_range, len(rows) / len(
                    sender_rows
                )


def _parse_lenient_timestamp(text: str) -> datetime | None:
    for fmt in ("%Y-%m-%dT%H:%M:%S%z", "%Y-%m-%dT%H:%M:%S.%f%z"):
        with suppress(ValueError):
            timestamp = datetime.strptime(text.strip().upper().replace(" ", "T"), fmt)
            return (
                timestamp.astimezone(UTC).replace(microsecond=0)
                if text.isascii()
                else None
            )
    return None


@expects(
    producers.salvage_time_texts,
    "arrival_seq bigint, original_time string, event_time timestamp, message string",
)
def salvaged(tables):
    for row in filter_not_null(
        tables.messages, "reading_time", "temperature", "humidity"
    ):
        if row.second is None and (
            event_time := _parse_lenient_timestamp(row.reading_time)
        ):
            repaired_payload = row.document | {
                "timestamp": event_time.isoformat().replace("+00:00", "Z")
            }
            yield row.arrival_seq, row.reading_time, event_time, JsonMatcher(
                repaired_payload
            )


@expects(
    producers.late_drop_causes,
    "project_guid string, readings_hit bigint, foreign_count bigint, windows_lost bigint, "
    "max_lead_ms bigint",
)
def causes(tables):
    drops, watermark_rows = [], []
    for row in complete(tables.messages):
        for end in get_window_ends(row.second):
            cause_index = bisect_left(watermark_rows, end, key=lambda r: r.second)
            drops += [
                (cause, row) for cause in watermark_rows[cause_index : cause_index + 1]
            ]
        if not watermark_rows or row.second > watermark_rows[-1].second:
            watermark_rows.append(row)
    for project, attributed_drops in group_rows(
        drops, lambda drop: drop[0].project_guid
    ).items():
        is_foreign_by_seq = {
            row.arrival_seq: row.project_guid != project for _, row in attributed_drops
        }
        max_lead_ms = max(
            cause.second * 1000 - to_epoch_millis(cause.received_at)
            for cause, _ in attributed_drops
        )
        yield project, len(is_foreign_by_seq), sum(is_foreign_by_seq.values()), len(
            attributed_drops
        ), max_lead_ms


@expects(
    producers.sensor_outages,
    "project_guid string, sensor_id string, silent_since timestamp, resumed_at timestamp, "
    "silent_seconds bigint, unset_clock_count bigint",
)
def outages(tables):
    valid_rows = filter_not_null(tables.sql_rows, "project_guid", "sensor_id", "second")
    max_event_time = max((row.second for row in valid_rows), default=0)
    for sensor_key, rows in group_rows(
        valid_rows, lambda row: (row.project_guid, row.sensor_id)
    ).items():
        event_times = sorted(
            row.second for row in rows if instant(row.second).year >= 2000
        )
        for start, end in pairwise([*event_times, None]):
            if (gap_seconds := (end or max_event_time) - start) > 60:
                outage = instant(start), end and instant(end), gap_seconds
                yield *sensor_key, *outage, len(rows) - len(event_times)
