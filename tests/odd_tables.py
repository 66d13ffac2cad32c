"""Small input tables of edge-case rows. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import wire

START_TIME = datetime(2025, 3, 31, 23, 40, tzinfo=UTC)
HOT_KEY = "busy"
PROJECTS = [*[HOT_KEY] * 9, "calm", "calm", "calm", "CALM", "calm ", "", "çalm", None]
DELAYS = [*[0] * 14, 1, 2, 5, 19, 20, 29, 30, 31, 59, 61, 90, 700, 100_000, -2]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-03-31T23:45:00.5Z",
    "2025-3-31T23:45:0Z",
    "2025-03-31t23:45:00z",
    " 2025-03-31T23:45:00Z",
    "2025-03-31T23:45:00Z\n",
    "2025-03-31T23:45:00+00:00",
    "2025-03-31T23:45:00",
    "2025-03-31 23:45:00Z",
    "2025-02-29T00:00:00Z",
    "2025-03-31T24:00:00Z",
    "2025-03-31T23:59:60Z",
    "0000-01-01T00:00:00Z",
    "２０２５-03-31T23:45:00Z",
]
EARLY_TIMESTAMPS = [
    "1970-01-01T00:00:03Z",
    "1969-12-31T23:59:58Z",
    "1601-01-01T00:00:07Z",
]
NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_MEASURES = [
    None,
    {},
    {"temperature": 20.0},
    {"humidity": 50.0, "Temperature": 3.0, "température": 4.0, "": 0.0},
    {"temperature": None, "humidity": 40.0},
    {"temperature": NAN, "humidity": INFINITY, "voltage": 3.3},
    {"temperature": 21.0, "humidity": -INFINITY},
    {"temperature": -127.0, "humidity": 0.0},
    {"temperature": 255.0, "humidity": 100.0},
    {"temperature": 0.1 + 0.2, "humidity": 1e-7},
    {
        "temperature": 20.0,
        "humidity": 30.0,
        **{f"channel.{n}": n / 8 for n in range(140)},
    },
]

# "@" is a placeholder for a valid timestamp field and "#" for valid measures.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "  ",
    "null",
    "7",
    '"text"',
    "[{@, #}]",
    "{}",
    "{@, #",
    "{@, #,}",
    "{@, #} trailing",
    "{@, #}{}",
    "{@, #},1",
    "{@, #}]",
    "{@, #},0]",
    "{'id': '1', @, #}",
    "{id: 1, @, #}",
    '{"id": 01, @, #}',
    '{"id": "a\tb", @, #}',
    '{"id": "\\x", @, #}',
    '{"gain": NaN, @, #}',
    "﻿{@, #}",
    '\r\n\t {\n"project_guid" :\t"busy",\n#,\n@\n} \n',
    '{"project_guid": 5, "id": 7, @, #}',
    '{"project_guid": null, "id": {"a": "b"}, @, #}',
    '{"project_guid": "5", "id": "true", @, #}',
    '{"project_guid": "calm", "project_guid": "busy", "timestamp": 1, @, "doubles": 2, #}',
    '{"project\\u005fguid": "b\\u0075sy", "id": "\\"\\\\\\n\\ud83c\\udf21", @, #}',
    '{"project_guid": "busy", "Id": "1", "a.b": [1, {"c": null}], "": null, "größe": "é", @, #}',
    '{"project_guid": "busy", "ticks": 9223372036854775807, "more": 12345678901234567890123, @, #}',
    '{"project_guid": "busy", "serial": 1234567890123456789012345678901234567890, @, #}',
    '{"project_guid": "busy", "far": [1e999], "half": "\\ud83d x", "d\\u006Fubles": 1, @, #}',
    '{"project_guid": "busy", "note": "}],\\"doubles\\":{[\\\\", @, #}',
    '{"project_guid": "busy", "features": {"old": 1}, "nested": {"doubles": true}, @, #}',
    '{@, "doubles": {}}',
    '{@, "doubles": null}',
    '{@, "doubles": [1, 2]}',
    '{@, "doubles": "{\\"temperature\\": 1, \\"humidity\\": 2}"}',
    '{@, "doubles": {"temperature": "21", "humidity": 40}}',
    '{@, "doubles": {"temperature": true, "humidity": 40}}',
    '{@, "doubles": {"temperature": [21], "humidity": {"value": 40}}}',
    '{@, "doubles": {"temperature": 21, "humidity": null}}',
    '{@, "doubles": {"temperature": 2.675e0, "humidity": 4E+1, "processed": false}}',
    '{@, "doubles": {"temperature": "x", "temperature": -0.0, "humidity": 40, "processed": 1}}',
    '{"timestamp": 1743464700, #}',
]
EDGE_CASE_OBJECTS = [
    None,
    "",
    "[]",
    "{}",
    '{"temperature": 2',
    '{"temperature": "20", "humidity": 40, "fault": "1"}',
    '{"temperature": 20, "fault": 2, "mode": "a\\u00e9\\n", "on": true, "none": null}',
    '{"temperature": 1e999, "humidity": 1, "fault": 1.0, "list": [1], "tiny": 1e-30}',
    '{"a": 9223372036854775807, "b": 9223372036854775808, "c": -9223372036854775808}',
    '{"a": 1.5, "a": 2.0, "b": 1e3, "c": 2.5, "d": "7", "e": -0}',
]

_ARRIVAL_FIELDS = [
    ("arrival_seq", pa.int64()),
    ("received_at", pa.timestamp("us", "UTC")),
]


def _texts(*names: str) -> list:
    return [(name, pa.string()) for name in names]


TABLE_SCHEMAS = {
    "raw_messages": [*_ARRIVAL_FIELDS, *_texts("msg_key", "payload")],
    "feature_messages": [*_ARRIVAL_FIELDS, *_texts("payload")],
    "proto_frames": [*_ARRIVAL_FIELDS, ("frame", pa.binary())],
    "sensor_readings": [
        *_ARRIVAL_FIELDS,
        *_texts("project_guid", "data_id", "reading_time"),
        ("doubles", pa.map_(pa.string(), pa.float64())),
    ],
    "sql_sensor_rows": [
        *_texts("project_guid", "sensor_id", "reading_time"),
        *_texts("doubles_json", "strings_json", "integers_json", "labels_json"),
    ],
    "project_statics": [
        ("static_id", pa.int64()),
        *_texts("project_guid"),
        ("updated_at", pa.timestamp("us", "UTC")),
        *_texts("site_name", "site_kind"),
        ("elevation_m", pa.float64()),
    ],
}


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")


def _generate_readings(rng: random.Random, num_rows: int = 600) -> list[tuple]:
    """Return typed readings spanning midnight, with gaps, late arrivals, ties and duplicates."""
    rows, now, arrival_seq = [], START_TIME, -40
    for index in range(num_rows):
        arrival_seq += rng.randint(1, 9)
        gap_seconds = {150: 599, 300: 601, 450: 4000}.get(
            index, rng.choice([0, 0, 1, 2, 5])
        )
        now += timedelta(seconds=gap_seconds)
        received_at = now + timedelta(microseconds=rng.randrange(2_000_000))
        reading_time = format_timestamp(
            now - timedelta(seconds=-75 if index == 200 else rng.choice(DELAYS))
        )
        temperature = rng.choice([20.0, 20.0, 20.125, 20.675, 21.005, 19.3])
        measures = {
            "temperature": temperature,
            "humidity": rng.choice([40.0, 41.5, 2.675]),
        }
        if index % 13 == 0:
            reading_time = (INVALID_TIMESTAMPS + EARLY_TIMESTAMPS)[
                index // 13 % len(INVALID_TIMESTAMPS + EARLY_TIMESTAMPS)
            ]
        if index % 17 == 5:
            measures = EDGE_CASE_MEASURES[index // 17 % len(EDGE_CASE_MEASURES)]
        record = (
            rng.choice(PROJECTS),
            rng.choice([None, "", *"0123456"]),
            reading_time,
            measures,
        )
        if index % 19 == 18:
            record = rng.choice(rows)[2:]
        rows.append((arrival_seq, received_at, *record))
    rows[1], rows[-1] = (-(2**63), *rows[1][1:]), (2**63 - 1, *rows[-1][1:])
    return rows


def _generate_payloads(
    readings: list[tuple], measures_key: str, prefix: str = ""
) -> list[tuple]:
    """Return (arrival_seq, received_at, payload) rows; every fifth payload is an edge case."""
    rows = []
    for index, (
        arrival_seq,
        received_at,
        project,
        data_id,
        reading_time,
        measures,
    ) in enumerate(readings):
        prefixed_measures = measures and {
            prefix + name: value for name, value in measures.items()
        }
        fields = {
            "project_guid": project,
            "id": data_id,
            "timestamp": reading_time,
            measures_key: prefixed_measures,
        }
        payload = json.dumps(fields, ensure_ascii=False)
        if index % 5 == 4:
            measures_json = f'"{measures_key}": {{"{prefix}temperature": 20.5, "{prefix}humidity": 41}}'
            timestamp_json = f'"timestamp": "{format_timestamp(received_at)}"'
            payload = EDGE_CASE_PAYLOADS[index // 5 % len(EDGE_CASE_PAYLOADS)]
            payload = payload and payload.replace("@", timestamp_json).replace(
                "#", measures_json
            )
        rows.append((arrival_seq, received_at, payload))
    return rows


def _generate_feature_messages(rng: random.Random) -> list[tuple]:
    readings = _generate_readings(rng)
    rows = _generate_payloads(readings, "features", "average_")
    raw_rows = _generate_payloads(readings, "doubles")
    for index in range(0, len(rows), 3):
        arrival_seq, received_at, inner_payload = raw_rows[index]
        envelope_key = "f\\u0030" if index % 7 == 0 else "f0"
        rows[index] = (
            arrival_seq,
            received_at,
            f'{{"{envelope_key}": {json.dumps(inner_payload)}}}',
        )
    return rows + rng.sample(rows, 40) + rows[7:8] * 200


def _generate_frames(rng: random.Random) -> list[tuple]:
    mutators = [
        lambda frame: None,
        lambda frame: b"",
        lambda frame: frame[:-3],
        lambda frame: b"\x00\x00\x00\x00\x07" + frame,
        lambda frame: frame + wire.encode_length_delimited(2, b"\xff\xfe"),
        lambda frame: frame
        + wire.encode_length_delimited(4, wire.encode_length_delimited(1, b"\xc0")),
        lambda frame: wire.encode_length_delimited(99, b"\xff")
        + frame
        + b"\x28\x96\x01",
        lambda frame: wire.entry("temperature", 1.0)
        + wire.encode_length_delimited(1, b"first")
        + frame,
        lambda frame: frame + wire.entry("temperature", NAN),
        lambda frame: frame
        + wire.encode_length_delimited(4, wire.encode_length_delimited(1, b"humidity"))
        + wire.encode_length_delimited(4, b""),
    ]
    rows = []
    for index, (arrival_seq, received_at, *string_fields, measures) in enumerate(
        _generate_readings(rng)
    ):
        non_null_measures = {
            name: value for name, value in (measures or {}).items() if value is not None
        }
        frame = wire.encode(*string_fields, non_null_measures)
        if index % 11 == 3:
            frame = mutators[index // 11 % len(mutators)](frame)
        rows.append((arrival_seq, received_at, frame))
    return rows


def _generate_sql_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for index, (_, _, project, _, reading_time, measures) in enumerate(
        _generate_readings(rng)
    ):
        doubles_json = (
            rng.choice(EDGE_CASE_OBJECTS) if index % 9 == 0 else json.dumps(measures)
        )
        sensor_id = rng.choice(["s1", "s1", "s1", "s2", "S1", "", None])
        labels_json = rng.choice(
            ['{"fault": 0}', '{"fault": 1}', rng.choice(EDGE_CASE_OBJECTS)]
        )
        rows.append(
            (
                project,
                sensor_id,
                reading_time,
                doubles_json,
                *rng.sample(EDGE_CASE_OBJECTS, 2),
                labels_json,
            )
        )
    return rows + rng.sample(rows, 30)


def _generate_project_statics() -> list[tuple]:
    return [
        (1, HOT_KEY, START_TIME, "Old hall", "kiln", 1.0),
        (2, HOT_KEY, START_TIME, None, "kiln", None),
        (3, HOT_KEY, None, "Undated", "barn", 3.0),
        (4, "calm", None, "Ærø", "kiln", -4.0),
        (5, "CALM", START_TIME - timedelta(days=1), "Upper", None, 5.0),
        (6, None, START_TIME, "Nowhere", "barn", 6.0),
        (7, "", START_TIME, "Blank", "kiln", 7.0),
        (8, "unheard of", START_TIME, "Silent", "barn", 8.0),
    ]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write all input tables to Parquet in random row order. Omitted tables are written empty."""
    for name, fields in TABLE_SCHEMAS.items():
        schema, rows = pa.schema(fields), list(tables.get(name, ()))
        random.Random(name).shuffle(rows)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    raw_rows = _generate_payloads(_generate_readings(rng)[1:], "doubles")
    return {
        "raw_messages": [(*row[:2], rng.choice(PROJECTS), row[2]) for row in raw_rows],
        "sensor_readings": _generate_readings(rng),
        "feature_messages": _generate_feature_messages(rng),
        "proto_frames": _generate_frames(rng),
        "sql_sensor_rows": _generate_sql_rows(rng),
        "project_statics": _generate_project_statics(),
    }
