"""Decode each record format into typed readings and validate them.

Decoders keep every row and add ``event_time`` and one double column per measure, which is null
if the record has no valid value. :func:`filter_valid` and :func:`validate_rows` then validate
the rows against the columns that a job requires.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.columns import evaluate_once, finite_or_null
from windrow.functions.event_time import parse_event_time
from windrow.functions.messages import ENVELOPE_FIELD, PROCESSED_FLAG, feature_name
from windrow.functions.protobuf import decode_frame
from windrow.functions.strict_json import (
    as_boolean,
    as_number,
    get_member,
    get_string_member,
    with_json_object,
)
from windrow.schemas import MEASURES, PROJECT_KEYS, SENSOR_KEYS, GLOBAL_KEYS

OK = "ok"
JSON_OBJECT_COLUMNS = ("payload", "document")
ERROR_COLUMN = "_fault"

# Status reported when a required column is null. Unlisted columns default to "bad_<column>".
_ERROR_CODES = {
    "payload": "no_payload",
    "document": "bad_json",
    "record": "bad_frame",
    "flagged": "no_doubles",
    "event_time": "bad_timestamp",
    "project_guid": "no_project",
}


def with_status(decoded: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Add ``status``: ``ok``, or the error code of the first required column that is null."""
    error_codes = (
        F.when(F.col(name).isNull(), _ERROR_CODES.get(name, f"bad_{name}"))
        for name in required_columns
    )
    return decoded.withColumn("status", F.coalesce(*error_codes, F.lit(OK)))


def filter_valid(decoded: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Keep the rows in which all ``required_columns`` are non-null."""
    return decoded.filter(
        reduce(and_, (F.col(name).isNotNull() for name in required_columns))
    )


def flag_invalid_rows(
    decoded: DataFrame,
    required_columns: Sequence[str],
    output_columns: Sequence[str | Column],
    quarantine_columns: Sequence[str],
) -> DataFrame:
    """Select ``output_columns`` and ``_fault``, an invalid row's quarantine columns and status."""
    error_details = F.when(
        F.col("status") != OK, F.struct(*quarantine_columns, "status")
    )
    return with_status(decoded, required_columns).select(
        *output_columns, error_details.alias(ERROR_COLUMN)
    )


def split_flagged_rows(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the result of :func:`flag_invalid_rows` into valid rows and rows to quarantine."""
    is_valid = F.col(ERROR_COLUMN).isNull()
    return flagged.filter(is_valid).drop(ERROR_COLUMN), flagged.filter(
        ~is_valid
    ).select(f"{ERROR_COLUMN}.*")


def validate_rows(
    decoded: DataFrame,
    required_columns: Sequence[str],
    output_columns: Sequence[str | Column],
    quarantine_columns: Sequence[str],
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the output columns of valid rows, and the quarantine columns and status of the rest.

    ``materialize`` caches or stages their shared input so that each record is decoded once.
    """
    return split_flagged_rows(
        materialize(
            flag_invalid_rows(
                decoded, required_columns, output_columns, quarantine_columns
            )
        )
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse the payload into ``document`` and extract its metadata fields if they are strings."""
    fields = {
        "project_guid": "project_guid",
        "record_id": "id",
        "reading_time": "timestamp",
    }
    string_columns = {
        column: get_string_member("document", field) for column, field in fields.items()
    }
    return with_json_object(messages, "payload", "document").withColumns(string_columns)


def _with_event_time_and_measures(
    rows: DataFrame, measure_columns: Mapping[str, Column]
) -> DataFrame:
    return evaluate_once(
        rows, {"event_time": parse_event_time(F.col("reading_time")), **measure_columns}
    )


def with_event_time(rows: DataFrame) -> DataFrame:
    """Parse the ``reading_time`` string into ``event_time`` without decoding any measures."""
    return _with_event_time_and_measures(rows, {})


def _decode_json(
    messages: DataFrame, parent_field: str, field_names: Sequence[str]
) -> DataFrame:
    measure_columns = {
        name: as_number(get_member("document", parent_field, name))
        for name in field_names
    }
    return _with_event_time_and_measures(parse_messages(messages), measure_columns)


def decode_messages(
    messages: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Decode raw JSON messages. The parsed payload stays available as ``document``."""
    return _decode_json(messages, "doubles", measures)


def decode_feature_messages(
    messages: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Decode feature messages into their ``average_<measure>`` columns."""
    return _decode_json(messages, "features", [feature_name(name) for name in measures])


def decode_envelopes(
    messages: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Decode the flagged readings wrapped in envelopes, dropping all other messages.

    ``readable`` indicates whether the inner payload is a strict JSON object.
    """
    # Most messages are not envelopes, so only parse those that contain the field name or a
    # Unicode escape that could encode it.
    payload = F.col("payload")
    candidates = messages.filter(
        payload.contains(f'"{ENVELOPE_FIELD}"') | payload.contains("\\u")
    )
    envelopes = with_json_object(candidates, "payload", "_envelope")
    unwrapped = evaluate_once(
        envelopes, {"payload": get_string_member("_envelope", ENVELOPE_FIELD)}
    )
    return decode_messages(
        filter_valid(unwrapped.drop("_envelope"), ["payload"]), measures
    ).withColumns(
        {
            "readable": F.col("document").isNotNull(),
            "processed": as_boolean(get_member("document", "doubles", PROCESSED_FLAG)),
        }
    )


def decode_readings(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Decode typed readings, extracting their measures from the ``doubles`` map."""
    return _with_event_time_and_measures(
        readings, {name: finite_or_null(F.col("doubles")[name]) for name in measures}
    )


def decode_table_rows(rows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Decode SQL source rows, parsing their measures from the ``doubles_json`` string."""
    measure_columns = {
        name: as_number(get_member("document", name)) for name in measures
    }
    return _with_event_time_and_measures(
        with_json_object(rows, "doubles_json", "document"), measure_columns
    )


def decode_frames(frames: DataFrame) -> DataFrame:
    """Decode binary frames into a typed ``record`` struct and also add its fields as columns.

    The added columns are null if the frame cannot be decoded.
    """
    return evaluate_once(frames, {"record": decode_frame(F.col("frame"))}).select(
        "*", "record.*"
    )


def _complete(
    decoded: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    also: Sequence[str | Column],
) -> DataFrame:
    required_columns = [*keys, "event_time", *measures]
    return filter_valid(decoded, required_columns).select(
        "arrival_seq", *required_columns, *also
    )


def filter_valid_readings(
    readings: DataFrame,
    keys: Sequence[str] = PROJECT_KEYS,
    measures: Sequence[str] = MEASURES,
    also: Sequence[str | Column] = (),
) -> DataFrame:
    """Return the typed readings that have all ``keys``, a valid event time and all ``measures``.

    The result contains those columns, ``arrival_seq`` and the extra columns in ``also``.
    """
    return _complete(decode_readings(readings, measures), keys, measures, also)


def decode_valid_messages(
    messages: DataFrame,
    keys: Sequence[str] = GLOBAL_KEYS,
    measures: Sequence[str] = MEASURES,
    also: Sequence[str | Column] = (),
) -> DataFrame:
    """Like :func:`filter_valid_readings`, for raw JSON messages."""
    return _complete(decode_messages(messages, measures), keys, measures, also)


def filter_valid_table_rows(
    rows: DataFrame, measures: Sequence[str] = MEASURES, optional: Sequence[str] = ()
) -> DataFrame:
    """Return the SQL source rows that have sensor keys, a valid event time and all ``measures``."""
    decoded = decode_table_rows(rows, [*measures, *optional])
    return filter_valid(decoded, [*SENSOR_KEYS, "event_time", *measures])


def _required_message_columns(
    keys: Sequence[str], measures: Sequence[str]
) -> list[str]:
    """List the required columns of a raw message in order of error precedence."""
    return [*JSON_OBJECT_COLUMNS, "event_time", *measures, *keys]


def with_message_status(
    messages: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Decode raw messages and add their validation ``status``."""
    return with_status(
        decode_messages(messages, measures),
        _required_message_columns(GLOBAL_KEYS, measures),
    )


def validate_messages(
    messages: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    also: Sequence[str | Column],
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Split raw messages into valid readings, with the columns in ``also``, and invalid rows."""
    output_columns = ["arrival_seq", *keys, "event_time", *measures, *also]
    decoded = decode_messages(messages, measures)
    return validate_rows(
        decoded,
        _required_message_columns(keys, measures),
        output_columns,
        messages.columns,
        materialize,
    )
