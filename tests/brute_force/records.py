"""Reference implementations of the queries that validate, decode, publish and consume records."""

import json
from datetime import UTC, datetime
from decimal import Decimal

from tests.brute_force import wire
from tests.brute_force.inputs import (
    MEANS_SCHEMA,
    complete,
    expects,
    group_rows,
    filter_not_null,
    truncate_to_hour,
    instant,
    parse_json_object,
    dict_or_empty,
    message,
    to_epoch_millis,
    number,
    text,
)
from tests.brute_force.models import dew_point
from tests.compare import JsonMatcher
from windrow.plans import record_streams, records

HEADER_SCHEMA = "project_guid string, record_id string, reading_time string"
MEASURES_SCHEMA = "temperature double, humidity double"
SENSOR_TIME_SCHEMA = "project_guid string, sensor_id string, reading_time string"
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    Decimal: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def _get_header(row) -> tuple:
    return row.project_guid, row.record_id, row.reading_time


def _get_averages(row) -> tuple:
    return row.measures.get("average_temperature"), row.measures.get("average_humidity")


def status(row) -> str:
    checks = {
        "no_payload": row.payload,
        "bad_json": row.document,
        "bad_timestamp": row.second,
        "bad_temperature": row.temperature,
        "bad_humidity": row.humidity,
    }
    return next(
        (error_code for error_code, value in checks.items() if value is None), "ok"
    )


@expects(records.validate_raw_messages, "arrival_seq bigint, status string")
def verdicts(tables):
    return [(row.arrival_seq, status(row)) for row in tables.messages]


@expects(
    records.fail_fast_check,
    "failed boolean, first_bad_seq bigint, first_bad_payload string, "
    "passed_count bigint, blocked_count bigint",
)
def strict_report(tables):
    for passed_count, row in enumerate(tables.messages):
        if status(row) != "ok":
            return [
                (
                    True,
                    row.arrival_seq,
                    row.payload,
                    passed_count,
                    len(tables.messages) - passed_count - 1,
                )
            ]
    return [(False, None, None, len(tables.messages), 0)]


@expects(
    records.decode_raw_messages,
    "arrival_seq bigint, project_guid string, record_id string, event_time timestamp, "
    f"event_ms bigint, {MEASURES_SCHEMA}, extra_count int, extra_json string",
)
def decoded_messages(tables):
    schema_fields = ("project_guid", "id", "timestamp", "doubles")
    for row in complete(tables.messages):
        extras = {
            name: value
            for name, value in row.document.items()
            if name not in schema_fields
        }
        header = row.arrival_seq, row.project_guid, row.record_id, instant(row.second)
        yield *header, row.second * 1000, row.temperature, row.humidity, len(
            extras
        ), JsonMatcher(extras)


@expects(
    records.unwrap_flagged_records,
    f"arrival_seq bigint, readable boolean, {HEADER_SCHEMA}, {MEASURES_SCHEMA}, processed boolean",
)
def unwrapped_records(tables):
    for row in tables.feature_messages:
        if (inner_payload := text(dict_or_empty(row.document).get("f0"))) is not None:
            inner = message({"payload": inner_payload})
            processed = dict_or_empty(dict_or_empty(inner.document).get("doubles")).get(
                "processed"
            )
            values = (
                inner.temperature,
                inner.humidity,
                processed if isinstance(processed, bool) else None,
            )
            yield row.arrival_seq, inner.document is not None, *_get_header(
                inner
            ), *values


@expects(
    records.protobuf_decode_readings,
    "arrival_seq bigint, readable boolean, project_guid string, data_id string, "
    f"reading_time string, measure_count int, {MEASURES_SCHEMA}",
)
def decoded_frames(tables):
    for row in tables.rows("proto_frames"):
        if (record := wire.decode(row["frame"])) is None:
            yield row["arrival_seq"], False, *[None] * 6
        else:
            *header, measures = record
            values = (
                number(measures.get(name)) for name in ("temperature", "humidity")
            )
            yield row["arrival_seq"], True, *header, len(measures), *values


@expects(
    record_streams.protobuf_encode_readings,
    "arrival_seq bigint, frame binary, frame_bytes int",
)
def encoded_frames(tables):
    for row in tables.readings:
        frame = wire.encode(
            row.project_guid, row.data_id, row.reading_time, row.measures
        )
        yield row.arrival_seq, frame, len(frame)


@expects(
    records.unify_record_schemas,
    f"source string, project_guid string, record_id string, event_time timestamp, {MEASURES_SCHEMA}",
)
def unified_records(tables):
    sources = [
        ("wire", tables.messages, "record_id"),
        ("map", tables.readings, "data_id"),
        ("sql", tables.sql_rows, "sensor_id"),
    ]
    for source, rows, id_column in sources:
        for row in filter_not_null(rows, "second"):
            header = source, row.project_guid, getattr(row, id_column)
            yield *header, instant(row.second), row.temperature, row.humidity


@expects(
    records.decode_sql_rows,
    f"{SENSOR_TIME_SCHEMA}, kind string, field_name string, "
    "text_value string, integer_value bigint, number_value double",
)
def typed_members(tables):
    for row in tables.sql_rows:
        header = row.project_guid, row.sensor_id, row.reading_time
        for kind in ("doubles", "strings", "integers", "labels"):
            for name, value in dict_or_empty(
                parse_json_object(getattr(row, f"{kind}_json"))
            ).items():
                in_bigint_range = (
                    number(value) is not None and -(2**63) <= value < 2**63
                )
                integer_value = (
                    int(value) if in_bigint_range and value == int(value) else None
                )
                numeric_values = (
                    (integer_value, None)
                    if kind == "integers"
                    else (None, number(value))
                )
                yield *header, kind, name, text(value), *numeric_values


@expects(
    records.payload_field_profile,
    "scope string, field_name string, json_type string, "
    "message_count bigint, first_seq bigint, last_seq bigint",
)
def field_profile(tables):
    occurrences = [
        (scope, name, JSON_TYPES[type(value)], row.arrival_seq)
        for row in filter_not_null(tables.messages, "document")
        for scope, fields in (
            ("top", row.document),
            ("doubles", row.document.get("doubles")),
        )
        for name, value in dict_or_empty(fields).items()
    ]
    for field_key, group in group_rows(
        occurrences, lambda occurrence: occurrence[:3]
    ).items():
        yield *field_key, len(group), group[0][3], group[-1][3]


@expects(
    records.table_copy_job,
    f"{SENSOR_TIME_SCHEMA}, doubles_json string, strings_json string, "
    "integers_json string, labels_json string",
)
def copied_rows(tables):
    return [tuple(row.values()) for row in tables.rows("sql_sensor_rows")]


@expects(
    records.row_feature_function,
    "arrival_seq bigint, project_guid string, dew_point double",
)
def dew_points(tables):
    return [
        (row.arrival_seq, row.project_guid, dew_point(row)) for row in tables.readings
    ]


@expects(
    record_streams.sql_feature_insert_job, f"{SENSOR_TIME_SCHEMA}, doubles_json string"
)
def inserted_features(tables):
    for row in tables.sql_rows:
        if parse_json_object(row.doubles_json) is not None:
            features = {} if dew_point(row) is None else {"dew_point": dew_point(row)}
            yield row.project_guid, row.sensor_id, row.reading_time, JsonMatcher(
                row.measures | features
            )


@expects(
    record_streams.sql_topic_to_topic_job, f"{SENSOR_TIME_SCHEMA}, fahrenheit double"
)
def fahrenheit_messages(tables):
    def cast_to_string(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    for row in filter_not_null(tables.messages, "document"):
        doubles = row.document.get("doubles")
        measures = parse_json_object(doubles) if isinstance(doubles, str) else doubles
        celsius = number(dict_or_empty(measures).get("temperature"))
        header = (
            cast_to_string(row.document.get(name))
            for name in ("project_guid", "id", "timestamp")
        )
        yield *header, None if celsius is None else number(1.8 * celsius + 32)


@expects(
    record_streams.publish_readings_job,
    "arrival_seq bigint, measure_count int, message string",
)
def published_readings(tables):
    for row in tables.readings:
        fields = {"project_guid": row.project_guid, "id": row.data_id}
        fields |= {"timestamp": row.reading_time, "doubles": row.measures}
        yield row.arrival_seq, len(row.measures), JsonMatcher(fields)


@expects(
    record_streams.flag_processed_job,
    "arrival_seq bigint, project_guid string, member_count int, message string",
)
def flagged_messages(tables):
    for row in filter_not_null(tables.messages, "document"):
        if isinstance(row.document.get("doubles"), dict):
            doubles = row.document["doubles"] | {"processed": True}
            envelope = JsonMatcher(
                {"f0": JsonMatcher(row.document | {"doubles": doubles})}
            )
            yield row.arrival_seq, row.project_guid, len(doubles), envelope


@expects(
    record_streams.raw_forward_job,
    f"arrival_seq bigint, {HEADER_SCHEMA}, measure_count int, {MEASURES_SCHEMA}",
)
def forwarded_records(tables):
    for row in filter_not_null(tables.messages, "document"):
        yield row.arrival_seq, *_get_header(row), len(
            row.measures
        ), row.temperature, row.humidity


def get_latest_sites(tables) -> dict[str, dict]:
    def get_sort_key(site):
        return site["updated_at"] or datetime.min.replace(tzinfo=UTC), site["static_id"]

    return {
        site["project_guid"]: site
        for site in sorted(tables.rows("project_statics"), key=get_sort_key)
    }


@expects(
    record_streams.static_enrich_job,
    "arrival_seq bigint, project_guid string, data_id string, reading_time string, "
    "static_id bigint, site_name string, site_kind string, elevation_m double",
)
def enriched_readings(tables):
    sites = get_latest_sites(tables)
    for row in filter_not_null(tables.readings, "project_guid"):
        site = sites.get(row.project_guid, {})
        fields = map(site.get, ("static_id", "site_name", "site_kind", "elevation_m"))
        yield row.arrival_seq, row.project_guid, row.data_id, row.reading_time, *fields


@expects(
    record_streams.raw_archive_job,
    "hour_start timestamp, message_count bigint, null_count bigint, payload_bytes bigint, "
    "first_seq bigint, last_seq bigint",
)
def reconciliation(tables):
    for hour, rows in group_rows(
        tables.messages, lambda row: truncate_to_hour(row.received_at)
    ).items():
        payload_sizes = [
            len(row.payload.encode()) for row in filter_not_null(rows, "payload")
        ]
        counts = len(rows), len(rows) - len(payload_sizes), sum(payload_sizes)
        yield hour, *counts, rows[0].arrival_seq, rows[-1].arrival_seq


@expects(
    record_streams.feature_consumer_job,
    f"arrival_seq bigint, {HEADER_SCHEMA}, {MEANS_SCHEMA}",
)
def consumer_log(tables):
    for row in filter_not_null(tables.feature_messages, "document"):
        yield row.arrival_seq, *_get_header(row), *_get_averages(row)


@expects(
    record_streams.latest_features_upsert,
    f"project_guid string, arrival_seq bigint, event_time timestamp, record_id string, {MEANS_SCHEMA}",
)
def latest_features(tables):
    valid_rows = filter_not_null(tables.feature_messages, "project_guid", "second")
    sorted_rows = sorted(valid_rows, key=lambda row: (row.second, row.arrival_seq))
    for row in {
        row.project_guid: row for row in sorted_rows if None not in _get_averages(row)
    }.values():
        yield row.project_guid, row.arrival_seq, instant(
            row.second
        ), row.record_id, *_get_averages(row)


@expects(
    record_streams.feature_delivery_audit,
    "hour_start timestamp, delivery_count bigint, message_count bigint, republished_count bigint, "
    "timed_count bigint, slow_count bigint, max_delay_ms bigint",
)
def delivery_audit(tables):
    first_seq_by_payload = {
        row.payload: row.arrival_seq for row in reversed(tables.feature_messages)
    }
    for hour, rows in group_rows(
        tables.deliveries, lambda row: truncate_to_hour(row.received_at)
    ).items():
        deduped_rows = {row.arrival_seq: row for row in rows}.values()
        republished_count = sum(
            first_seq_by_payload[row.payload] < row.arrival_seq
            for row in filter_not_null(deduped_rows, "payload")
        )
        delays = [
            to_epoch_millis(row.received_at) - row.second * 1000
            for row in filter_not_null(deduped_rows, "second")
        ]
        slow_count = sum(delay > 30_000 for delay in delays)
        yield hour, len(rows), len(deduped_rows), republished_count, len(
            delays
        ), slow_count, max(delays, default=None)
