"""Helpers for comparing a DataFrame with expected rows, ignoring row order.

An expected ``float`` is compared with a tolerance; an expected ``Decimal`` must match exactly.
"""

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame


@dataclass
class JsonMatcher:
    """Match any JSON string that parses to this value, ignoring whitespace and field order."""

    value: object


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, regardless of the system time zone."""
    columns = df.toArrow().columns
    return list(
        zip(*(column.to_pylist(maps_as_pydicts="strict") for column in columns))
    )


def in_utc(value):
    """Interpret a naive datetime as UTC; return non-datetime values unchanged."""
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value


def matches(actual, expected) -> bool:
    if isinstance(expected, JsonMatcher):
        return isinstance(actual, str) and matches(json.loads(actual), expected.value)
    if isinstance(expected, dict):
        same_keys = isinstance(actual, dict) and actual.keys() == expected.keys()
        return same_keys and all(
            matches(actual[key], expected[key]) for key in expected
        )
    if isinstance(expected, list | tuple):
        same_length = isinstance(actual, list | tuple) and len(actual) == len(expected)
        return same_length and all(map(matches, actual, expected))
    if isinstance(expected, float | Decimal):
        tolerance = 1e-9 if isinstance(expected, float) else 0
        is_number = type(actual) in (int, float)
        return is_number and math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected and isinstance(actual, bool) == isinstance(expected, bool)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = list(actual), list(expected)
    non_key_types = (JsonMatcher, float, Decimal, dict, list)
    non_key_indices = {
        i
        for row in expected
        for i, value in enumerate(row)
        if isinstance(value, non_key_types)
    }

    def get_match_key(row: tuple) -> tuple:
        return tuple(
            value for index, value in enumerate(row) if index not in non_key_indices
        )

    unmatched = {}
    for row in actual:
        unmatched.setdefault(get_match_key(row), []).append(row)
    for row in expected:
        candidates = unmatched.get(get_match_key(row), [])
        match_index = next(
            (
                index
                for index, candidate in enumerate(candidates)
                if matches(candidate, row)
            ),
            None,
        )
        assert match_index is not None, f"missing {row}; similar rows: {candidates[:3]}"
        del candidates[match_index]
    extra_rows = [row for rows in unmatched.values() for row in rows]
    assert not extra_rows, f"{len(extra_rows)} rows too many, such as {extra_rows[:3]}"


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert_same_rows(collect_rows(df), expected)
