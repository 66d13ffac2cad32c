"""Reference encoder and decoder for the proto3 wire format of sensor messages."""

import io
import struct

VARINT, FIXED_64, SIZED, FIXED_32 = 0, 1, 2, 5


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_length_delimited(field_number: int, payload: bytes) -> bytes:
    return (
        encode_varint(field_number << 3 | SIZED) + encode_varint(len(payload)) + payload
    )


def entry(name: str, value: float) -> bytes:
    return encode_length_delimited(
        4,
        encode_length_delimited(1, name.encode())
        + encode_varint(2 << 3 | FIXED_64)
        + struct.pack("<d", value),
    )


def encode(
    project: str | None, data_id: str | None, reading_time: str | None, measures: dict
) -> bytes:
    string_fields = [
        encode_length_delimited(n, text.encode())
        for n, text in enumerate((project, data_id, reading_time), 1)
        if text
    ]
    map_entries = [
        entry(name, measures[name]) for name in sorted(measures, key=str.encode)
    ]
    return b"".join(string_fields + map_entries)


def _iter_fields(data: bytes):
    stream = io.BytesIO(data)

    def read_bytes(size: int) -> bytes:
        if size > len(data) - stream.tell():
            raise ValueError("cut off")
        return stream.read(size)

    def read_varint() -> int:
        (byte,) = read_bytes(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    readers = {
        VARINT: read_varint,
        FIXED_64: lambda: read_bytes(8),
        SIZED: lambda: read_bytes(read_varint()),
        FIXED_32: lambda: read_bytes(4),
    }
    while stream.tell() < len(data):
        field_number, wire_type = divmod(read_varint(), 8)
        if field_number == 0 or wire_type not in readers:
            raise ValueError("bad tag")
        yield field_number, wire_type, readers[wire_type]()


def _decode_entry(data: bytes) -> tuple[str, float]:
    name, value = "", 0.0
    for field_number, wire_type, payload in _iter_fields(data):
        if (field_number, wire_type) == (1, SIZED):
            name = payload.decode()
        elif (field_number, wire_type) == (2, FIXED_64):
            (value,) = struct.unpack("<d", payload)
    return name, value


def decode(frame: bytes | None) -> tuple[str, str, str, dict] | None:
    if frame is None:
        return None
    string_fields = {1: "", 2: "", 3: ""}
    measures = {}
    try:
        for field_number, wire_type, payload in _iter_fields(frame):
            if wire_type == SIZED and field_number in string_fields:
                string_fields[field_number] = payload.decode()
            elif (field_number, wire_type) == (4, SIZED):
                measures.update([_decode_entry(payload)])
    except ValueError:
        return None
    return *string_fields.values(), measures
