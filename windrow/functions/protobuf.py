"""Protobuf encoding and decoding of sensor messages.

Raw and feature messages share one proto3 schema::

    string project_guid = 1;
    string data_id = 2;
    string timestamp = 3;
    map<string, double> doubles = 4;    // named "features" in feature messages

Frames are decoded in the JVM if ``spark-protobuf`` is on the classpath, and otherwise row by
row in the Python workers. Both paths require the optional ``protobuf`` package.
Encoding is vectorized with Arrow's string kernels, which keeps the entry order deterministic.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.protobuf.functions import from_protobuf
from pyspark.sql.types import StructType

from windrow.functions.columns import filter_finite_entries

_DECODED_SCHEMA = "project_guid string, data_id string, reading_time string, doubles map<string, double>"

# The map is declared as a repeated entry message, matching its wire representation.
_DESCRIPTOR = """
name: "sensor_record.proto" syntax: "proto3"
message_type {
  name: "Entry"
  field { name: "name" number: 1 type: TYPE_STRING }
  field { name: "value" number: 2 type: TYPE_DOUBLE }
}
message_type {
  name: "Record"
  field { name: "project_guid" number: 1 type: TYPE_STRING }
  field { name: "data_id" number: 2 type: TYPE_STRING }
  field { name: "timestamp" number: 3 type: TYPE_STRING }
  field { name: "entries" number: 4 type: TYPE_MESSAGE type_name: ".Entry" label: LABEL_REPEATED }
}
"""

_JVM_DECODER = "org.apache.spark.sql.protobuf.ProtobufDataToCatalyst"
_JVM_OPTIONS = {"mode": "PERMISSIVE", "emit.default.values": "true"}

# Each tag byte encodes a field number and a wire type.
_TEXT_TAGS = (b"\x0a", b"\x12", b"\x1a")
_ENTRY_TAG = b"\x22"
_NAME_TAG = b"\x0a"
_VALUE_TAG = b"\x11"


def _load_protobuf_runtime():
    """Return the ``Record`` message class and the ``DecodeError`` exception type."""
    try:
        from google.protobuf import (
            descriptor_pb2,
            message,
            message_factory,
            text_format,
        )
    except ImportError as error:
        raise ImportError(
            "reading binary messages needs the 'protobuf' package"
        ) from error
    descriptor = text_format.Parse(_DESCRIPTOR, descriptor_pb2.FileDescriptorProto())
    return message_factory.GetMessages([descriptor])["Record"], message.DecodeError


def _decode(frames: pa.Array) -> pa.Array:
    record_class, decode_error = _load_protobuf_runtime()

    def parse_frame(frame: bytes | None) -> tuple | None:
        if frame is None:
            return None
        try:
            record = record_class.FromString(frame)
        except decode_error:
            return None
        measures = {entry.name: entry.value for entry in record.entries}
        return (
            record.project_guid,
            record.data_id,
            record.timestamp,
            list(measures.items()),
        )

    string_fields = [
        (name, pa.string()) for name in ("project_guid", "data_id", "reading_time")
    ]
    struct_type = pa.struct(
        [*string_fields, ("doubles", pa.map_(pa.string(), pa.float64()))]
    )
    return pa.array(
        [parse_frame(frame) for frame in frames.to_numpy(zero_copy_only=False)],
        struct_type,
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _concat(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"", null_handling="replace")


def _encode_length_delimited(tag: bytes, bodies: pa.Array) -> pa.Array:
    """Prefix each body with the tag and its varint length. Null bodies encode as empty bytes."""
    lengths = pc.binary_length(bodies).dictionary_encode()
    prefixes = pa.array(
        [tag + _encode_varint(n) for n in lengths.dictionary.to_pylist()], pa.binary()
    )
    return _concat(prefixes.take(lengths.indices), bodies.cast(pa.binary()))


def _encode(entries: pa.Array, *texts: pa.Array) -> pa.Array:
    names, values = entries.values.flatten()
    value_bytes = values.view(pa.binary(8)).cast(pa.binary())
    entry_bytes = _encode_length_delimited(
        _ENTRY_TAG,
        _concat(_encode_length_delimited(_NAME_TAG, names), _VALUE_TAG, value_bytes),
    )
    map_bytes = pc.binary_join(
        pa.ListArray.from_arrays(entries.offsets, entry_bytes), b""
    )
    return _concat(*map(_encode_length_delimited, _TEXT_TAGS, texts), map_bytes)


def as_reading(record: Column) -> Column:
    """Convert a decoded record to a reading, keeping the last value for each duplicate map key."""
    entries = record["entries"]
    reversed_entries = F.reverse(entries)
    names = F.array_distinct(entries["name"])
    positions = F.transform(
        names, lambda name: F.array_position(reversed_entries["name"], name).cast("int")
    )
    values = F.transform(
        positions, lambda position: F.element_at(reversed_entries["value"], position)
    )
    fields = [record[name] for name in ("project_guid", "data_id", "timestamp")]
    reading = F.struct(*fields, F.map_from_arrays(names, values)).cast(
        StructType.fromDDL(_DECODED_SCHEMA)
    )
    return F.when(record.isNotNull(), reading)


def _decode_in_jvm(frame: Column) -> Column:
    record_class, _ = _load_protobuf_runtime()
    # A FileDescriptorSet is a message that stores its file descriptors in field 1.
    file_descriptor = pa.array([record_class.DESCRIPTOR.file.serialized_pb])
    descriptor_set = _encode_length_delimited(_NAME_TAG, file_descriptor)[0].as_py()
    record = from_protobuf(
        frame, "Record", binaryDescriptorSet=descriptor_set, options=_JVM_OPTIONS
    )
    return F.transform(F.array(record), as_reading)[0]


def decode_frame(frame: Column) -> Column:
    """Decode a frame into a struct of project_guid, data_id, reading_time and doubles.

    The struct is null if the frame is null, is malformed or contains invalid UTF-8.
    """
    jvm_utils = getattr(SparkSession.active()._jvm, "org.apache.spark.util.Utils")
    if jvm_utils.classIsLoadable(_JVM_DECODER):
        return _decode_in_jvm(frame)
    return F.arrow_udf(_decode, _DECODED_SCHEMA)(frame)


def encode_frame(
    project_guid: Column, data_id: Column, timestamp: Column, measures: Column
) -> Column:
    """Encode a record as a canonical frame, so that equal records produce identical bytes.

    Entries are sorted by name. Nulls, empty string fields and non-finite values are omitted.
    """
    string_fields = (
        F.nullif(col, F.lit("")) for col in (project_guid, data_id, timestamp)
    )
    entries = F.sort_array(F.map_entries(filter_finite_entries(measures)))
    return F.arrow_udf(_encode, "binary")(entries, *string_fields)
