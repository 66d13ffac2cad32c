"""Event-time helpers for parsing producer timestamps and truncating to UTC hours and days.

All functions operate on instants and are independent of the system and session time zones.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from windrow.functions.columns import floor_to_multiple

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Matches exactly yyyy-MM-ddTHH:mm:ssZ. Year 0000 is rejected because the calendar has no year 0.
_STRICT_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"

# Also allows unpadded fields, a space separator, fractional seconds, offsets and outer whitespace.
_LENIENT_TIMESTAMP_PATTERN = (
    r"\A\s*(\d{4}-\d\d?-\d\d?[T ]\d\d?:\d\d?:\d\d?(?:\.\d+)?(?:Z|[+-]\d\d:\d\d))\s*\z"
)


def parse_event_time(timestamp_str: Column) -> Column:
    """Parse a strict UTC timestamp string. Return null if the format or date is invalid."""
    return F.when(
        timestamp_str.rlike(_STRICT_TIMESTAMP_PATTERN),
        timestamp_str.try_cast("timestamp"),
    )


def normalize_timestamp_string(timestamp_str: Column) -> Column:
    """Normalize a timestamp string to the strict format; null if it lacks a date, time or zone."""
    epoch_seconds = F.unix_seconds(
        F.regexp_extract(
            F.upper(timestamp_str), _LENIENT_TIMESTAMP_PATTERN, 1
        ).try_cast("timestamp")
    )
    utc_timestamp = F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.concat(F.translate(utc_timestamp.cast("string"), " ", "T"), F.lit("Z"))


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned interval of length ``seconds``."""
    return F.timestamp_seconds(floor_to_multiple(F.unix_seconds(timestamp), seconds))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def day_start(day: datetime.date) -> Column:
    return F.lit(datetime.datetime.combine(day, datetime.time(), datetime.UTC))


def delay_ms(received_at: Column | str, event_time: Column | str) -> Column:
    """Return the event-to-receipt latency in ms; negative if the producer's clock is ahead."""
    return F.unix_millis(received_at) - F.unix_millis(event_time)
