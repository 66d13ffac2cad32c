"""Load the input tables as Python objects, sorted by arrival order."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import cached_property
from types import SimpleNamespace
from typing import NamedTuple

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MEANS_SCHEMA = "average_temperature double, average_humidity double"
WINDOW_MEANS_SCHEMA = f"window_count bigint, {MEANS_SCHEMA}"
WINDOW_BOUNDS_SCHEMA = "window_start timestamp, window_end timestamp"


class Expectation(NamedTuple):
    schema: str
    rows: Callable[["Tables"], Iterable[tuple]]


EXPECTED: dict[Callable, Expectation] = {}


def expects(query: Callable, schema: str):
    """Register a function that yields the expected rows for ``query``."""

    def register(rows_fn):
        EXPECTED[query] = Expectation(schema, rows_fn)
        return rows_fn

    return register


def instant(epoch_seconds: int) -> datetime:
    return EPOCH + timedelta(seconds=epoch_seconds)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def parse_epoch_seconds(value) -> int | None:
    pattern = r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)Z"
    match = isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII)
    try:
        return (
            to_epoch_millis(datetime(*map(int, match.groups()), tzinfo=UTC)) // 1000
            if match
            else None
        )
    except ValueError:
        return None


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def parse_json_object(raw_json: str | None) -> dict | None:
    try:
        value = json.loads(
            raw_json or "", parse_float=Decimal, parse_constant=_reject_json_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def text(value) -> str | None:
    return value if isinstance(value, str) else None


def number(value) -> float | None:
    if type(value) not in (int, float, Decimal):
        return None
    as_float = float(Decimal(value))
    return as_float if math.isfinite(as_float) else None


def dict_or_empty(value) -> dict:
    return value if isinstance(value, dict) else {}


def extract_numeric_fields(value) -> dict[str, float]:
    converted = {name: number(item) for name, item in dict_or_empty(value).items()}
    return {name: item for name, item in converted.items() if item is not None}


def group_rows(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def by_project(row) -> str:
    return row.project_guid


def shared(_) -> None:
    return None


def mean(values: Iterable[float]) -> float:
    values = list(values)
    return math.fsum(values) / len(values)


def compute_window_means(rows: list) -> tuple[int, float, float]:
    return (
        len(rows),
        mean(row.temperature for row in rows),
        mean(row.humidity for row in rows),
    )


def reading(row: dict, measures) -> SimpleNamespace:
    finite_measures = extract_numeric_fields(measures)
    return SimpleNamespace(
        **row,
        second=parse_epoch_seconds(row["reading_time"]),
        measures=finite_measures,
        temperature=finite_measures.get("temperature"),
        humidity=finite_measures.get("humidity"),
    )


def message(row: dict, measures_key: str = "doubles") -> SimpleNamespace:
    document = parse_json_object(row["payload"])
    fields = dict_or_empty(document)
    header = {
        "document": document,
        "project_guid": text(fields.get("project_guid")),
        "record_id": text(fields.get("id")),
        "reading_time": text(fields.get("timestamp")),
    }
    return reading(row | header, fields.get(measures_key))


def filter_not_null(rows: Iterable, *columns: str) -> list:
    return [
        row
        for row in rows
        if all(getattr(row, column) is not None for column in columns)
    ]


def complete(rows: Iterable, *keys: str) -> list:
    return filter_not_null(rows, *keys, "second", "temperature", "humidity")


class Tables:
    def __init__(self, folder: str):
        self.folder = str(folder)

    def rows(self, table_name: str) -> list[dict]:
        rows = pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()
        return sorted(rows, key=lambda row: row.get("arrival_seq", 0))

    @cached_property
    def messages(self) -> list:
        return [message(row) for row in self.rows("raw_messages")]

    @cached_property
    def readings(self) -> list:
        return [
            reading(row, dict(row["doubles"] or ()))
            for row in self.rows("sensor_readings")
        ]

    @cached_property
    def project_readings(self) -> list:
        return complete(self.readings, "project_guid")

    @cached_property
    def temperatures(self) -> list:
        return filter_not_null(self.readings, "project_guid", "second", "temperature")

    @cached_property
    def sql_rows(self) -> list:
        rows = self.rows("sql_sensor_rows")
        return [reading(row, parse_json_object(row["doubles_json"])) for row in rows]

    @cached_property
    def deliveries(self) -> list:
        return [message(row, "features") for row in self.rows("feature_messages")]

    @cached_property
    def feature_messages(self) -> list:
        return list({row.arrival_seq: row for row in self.deliveries}.values())
