"""Overlapping event-time blocks that avoid putting a key's full history in one window partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from windrow.functions.columns import floor_to_multiple

BLOCK = "_block"
IS_OWN = "_is_own"
_SECOND = "_second"

# Ratio of block length to overlap length, which bounds the fraction of replicated rows.
OVERLAPS_PER_BLOCK = 20


def with_time_blocks(
    df: DataFrame, block_seconds: int, before: int = 0, after: int = 0
) -> DataFrame:
    """Assign each row to a block of ``block_seconds`` and replicate it to overlapping blocks.

    A block includes rows from ``before`` seconds before it to ``after`` seconds after it.
    ``_block`` is the block's start in epoch seconds, and ``_is_own`` is false for replicated rows.
    """
    if block_seconds <= 0:
        raise ValueError("a window must last at least one second")
    event_ts = F.unix_seconds("event_time")
    first = floor_to_multiple(event_ts - after, block_seconds)
    last = floor_to_multiple(event_ts + before, block_seconds)
    exploded = df.withColumn(
        BLOCK, F.explode(F.sequence(first, last, F.lit(block_seconds)))
    )
    return exploded.withColumn(
        IS_OWN, F.col(BLOCK) == floor_to_multiple(event_ts, block_seconds)
    )


def time_block_window(keys: Sequence[str]) -> WindowSpec:
    """Return the window spec for :func:`with_window_columns`. Range frames are in seconds."""
    return Window.partitionBy(BLOCK, *keys).orderBy(_SECOND)


def with_window_columns(
    df: DataFrame, columns: Mapping[str, Column], before: int, after: int = 0
) -> DataFrame:
    """Add columns computed over :func:`time_block_window`.

    Their frames may extend at most ``before`` seconds back and ``after`` seconds ahead.
    """
    blocks = with_time_blocks(df, OVERLAPS_PER_BLOCK * (before + after), before, after)
    with_seconds = blocks.withColumn(_SECOND, F.unix_seconds("event_time"))
    return (
        with_seconds.withColumns(dict(columns))
        .filter(IS_OWN)
        .drop(BLOCK, IS_OWN, _SECOND)
    )
