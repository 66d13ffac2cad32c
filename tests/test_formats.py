"""Tests for JSON, binary frames and Kafka records. All malformed inputs are synthetic."""

import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import wire
from tests.brute_force.inputs import instant, parse_json_object
from tests.compare import JsonMatcher, assert_rows, collect_rows
from tests.pipes import raw, typed
from windrow.functions.event_time import normalize_timestamp_string
from windrow.functions.json_text import (
    build_json_object,
    get_member_text,
    get_members_except,
)
from windrow.functions.messages import build_reading_message, with_flagged_message
from windrow.functions.protobuf import as_reading, decode_frame, encode_frame
from windrow.functions.strict_json import get_member, with_json_object
from windrow.jobs.sql_tables import apply_row_function
from windrow.operators.decoding import with_message_status
from windrow.schemas import RAW_MESSAGES, TYPED_READINGS
from windrow.sources.addresses import open_topic
from windrow.sources.kafka import from_kafka_records, to_kafka_records

finite_floats = st.floats(allow_nan=False, allow_infinity=False)
json_scalars = (
    st.none()
    | st.booleans()
    | st.integers(-(10**30), 10**30)
    | finite_floats
    | st.text(max_size=6)
)
names = st.text(max_size=4)
json_values = st.recursive(
    json_scalars,
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(names, inner, max_size=2),
    max_leaves=4,
)
json_texts = st.dictionaries(names, json_values, max_size=3).map(json.dumps)


@st.composite
def damaged_texts(draw):
    text = draw(json_texts)
    index = draw(st.integers(0, len(text)))
    return (
        text[:index] + draw(st.sampled_from(["", *"{}[],:'\" 0"])) + text[index + 1 :]
    )


def _texts(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "arrival_seq bigint, payload string"
    )


@settings(max_examples=10)
@given(texts=st.lists(damaged_texts(), min_size=10, max_size=20))
def test_only_strict_json_objects_are_accepted(spark, texts):
    parsed = with_json_object(_texts(spark, texts), "payload", "document")
    expected = [(text, parse_json_object(text) is not None) for text in texts]
    assert_rows(parsed.select("payload", F.col("document").isNotNull()), expected)


@settings(max_examples=10)
@given(texts=st.lists(json_texts, min_size=10, max_size=20))
def test_json_parsing_preserves_all_fields(spark, texts):
    parsed = with_json_object(_texts(spark, texts), "payload", "document")
    expected = [(text, JsonMatcher(parse_json_object(text))) for text in texts]
    assert_rows(parsed.select("payload", F.to_json(get_member("document"))), expected)


def test_rejects_infinite_numbers_and_invalid_utf8(spark):
    valid_payload = raw(0, 0, 10)[3].encode()
    payloads = [
        valid_payload.replace(b"10.0", b"1e999"),
        valid_payload.replace(b'"a"', b'"\xff"'),
    ]
    messages = spark.createDataFrame(
        enumerate(payloads), "arrival_seq bigint, payload binary"
    )
    result = with_message_status(
        messages.withColumn("payload", F.col("payload").cast("string"))
    )
    assert_rows(
        result.select("arrival_seq", "status"),
        [(0, "bad_temperature"), (1, "bad_json")],
    )


def test_flagging_is_idempotent(spark):
    def flag_payload(text):
        parsed = with_json_object(_texts(spark, [text]), "payload", "document")
        envelope = with_flagged_message(parsed, "envelope").first().envelope
        return json.loads(envelope)["f0"]

    flagged = flag_payload('{"doubles": {"processed": 0, "t": 1}, "more": [null]}')
    assert json.loads(flagged) == {
        "doubles": {"processed": True, "t": 1},
        "more": [None],
    }
    assert flag_payload(flagged) == flagged


def test_passthrough_members_are_preserved_verbatim(spark):
    edge_cases = (
        f'"a": {"1234567890" * 4},"b":1e999,"c" : "\\ud83d x","d": [0.10, -0, 1E+2]'
    )
    payload = f'{{{edge_cases}, "doubles": {{{edge_cases}}}}}'
    flagged = with_flagged_message(
        with_json_object(_texts(spark, [payload]), "payload", "document"), "f"
    )
    assert (
        json.loads(flagged.first().f)["f0"]
        == f'{{"doubles":{{"processed":true,{edge_cases}}},{edge_cases}}}'
    )


sampled_names = st.sampled_from(["a", "é", "ab", '"', "a\\"])


@settings(max_examples=10)
@given(
    objects=st.lists(
        st.dictionaries(sampled_names, json_values), min_size=10, max_size=20
    ),
    style=st.fixed_dictionaries(
        {"indent": st.none() | st.just(1), "ensure_ascii": st.booleans()}
    ),
)
def test_member_extraction_handles_deep_nesting_escapes_and_whitespace(
    spark, objects, style
):
    objects += [
        {"a": [], "é": json.loads("[" * n + "]" * n), "z": [[]] * 70}
        for n in (64, 65, 200)
    ]
    texts = [json.dumps(obj, **style) for obj in objects]
    payload = F.col("payload")
    result = _texts(spark, texts).select(
        "arrival_seq",
        build_json_object(get_members_except(payload, ["a", '"'])),
        get_member_text(payload, "é"),
    )
    for index, filtered_json, member_json in collect_rows(result):
        obj = objects[index]
        assert json.loads(filtered_json) == {
            name: obj[name] for name in obj.keys() - {"a", '"'}
        }
        assert (
            json.loads(member_json) == obj["é"] if "é" in obj else member_json is None
        )


def test_jvm_decoder_entries_convert_to_map_with_last_value_per_key(spark):
    fields = "project_guid: string, data_id: string, timestamp: string"
    schema = (
        f"record struct<{fields}, entries: array<struct<name: string, value: double>>>"
    )
    records = [
        (("p", "1", "t", [("a", 1.0), ("b", 2.0), ("a", 3.0)]),),
        (("", "", "", []),),
        (None,),
    ]
    readings = spark.createDataFrame(records, schema).select(
        as_reading(F.col("record")).alias("r")
    )
    expected = [("p", "1", "t", {"a": 3.0, "b": 2.0}), ("", "", "", {}), (None,) * 4]
    assert_rows(readings.select("r.*"), expected)


def test_published_numbers_round_trip_exactly(spark):
    doubles = (
        np.random.default_rng(0).integers(0, 2**64, 300, np.uint64).view(np.float64)
    )
    measures = {
        str(n): value for n, value in enumerate(doubles[np.isfinite(doubles)].tolist())
    }
    readings = spark.createDataFrame([(*typed(1, 0, 0)[:5], measures)], TYPED_READINGS)
    assert (
        json.loads(readings.select(build_reading_message()).first()[0])["doubles"]
        == measures
    )


def test_normalizes_timestamp_strings_unless_time_zone_is_missing(spark):
    cases = {
        "2024-1-1T0:0:5Z": "2024-01-01T00:00:05Z",
        " 2025-03-09t06:30:00.999z\n": "2025-03-09T06:30:00Z",
        "2025-01-01 01:00:00+02:00": "2024-12-31T23:00:00Z",
        "1969-12-31T23:59:59.5Z": "1969-12-31T23:59:59Z",
        "2025-01-01T01:00:00": None,
        "2025-2-30T0:0:0Z": None,
    }
    result = _texts(spark, cases).select(
        "payload", normalize_timestamp_string(F.col("payload"))
    )
    assert_rows(result, cases.items())


def test_frames_of_any_length_are_canonical_and_round_trip(spark):
    records = [
        ("", "", "", {}),
        (
            "p" * 127,
            "d" * 128,
            "é" * 9000,
            {"": 0.0, "z": -1e-300, "é": 1.5, "n" * 200: 2.0},
        ),
        ("\U0001f321", "1", "", {"\uff5e": 1.0, "\U0001f321": 2.0}),
    ]
    df = spark.createDataFrame(
        records, "a string, b string, c string, d map<string, double>"
    )
    frame = encode_frame(*map(F.col, df.columns))
    result = df.select(frame, decode_frame(frame)).collect()
    assert [(row[0], tuple(row[1])) for row in result] == [
        (wire.encode(*r), r) for r in records
    ]


def test_udf_error_is_isolated_to_failing_row(spark):
    def add_or_raise(temperature, humidity):
        if (temperature == 13).any():
            raise ValueError("unlucky")
        return temperature + humidity

    readings = spark.createDataFrame(
        [typed(n, 0, n) for n in range(20)], TYPED_READINGS
    )
    result = apply_row_function(readings, add_or_raise, "total").select(
        "arrival_seq", "total"
    )
    assert_rows(result, [(n, None if n == 13 else 2.0 * n) for n in range(20)])


def _with_broker_metadata(records):
    """Add partition, offset and timestamp columns to simulate a Kafka broker."""
    metadata = {"partition": F.lit(3), "offset": F.lit(2).cast("bigint")}
    return records.withColumns({**metadata, "timestamp": F.timestamp_seconds(F.lit(7))})


@pytest.mark.parametrize(
    ("row", "schema"),
    [(raw(1, 0, 10), RAW_MESSAGES), (typed(1, 0, 10), TYPED_READINGS)],
)
def test_records_round_trip_through_kafka_format(spark, row, schema):
    produced = to_kafka_records(spark.createDataFrame([row], schema))
    ((key, value, _),) = collect_rows(produced)
    assert key == b"a" and json.loads(value)["timestamp"] == "1970-01-01T00:00:00Z"
    consumed = from_kafka_records(_with_broker_metadata(produced), schema)
    assert_rows(consumed, [(2 * 2**16 + 3, instant(7), *row[2:])])


def test_parses_kafka_uri_into_connector_options():
    topic = open_topic("kafka://one:9092,two:9092/sensors.raw?startingOffsets=latest")
    assert topic.connector_options(
        subscribe=topic.name, startingOffsets="earliest"
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "sensors.raw",
        "startingOffsets": "latest",
    }
