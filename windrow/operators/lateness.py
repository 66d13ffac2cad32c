"""Late data: the event-time clock at each reading's arrival, and the windows the reading missed.

The clock is the maximum ``event_time`` among all earlier arrivals. It advances per reading
rather than per micro-batch, so results do not depend on batching. These operators scan their
input several times, so it should be cheap to compute, cached or staged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.event_time import SECONDS_PER_DAY, floor_time
from windrow.operators.blocks import BLOCK, IS_OWN, with_time_blocks
from windrow.operators.chunks import with_preceding_max
from windrow.operators.sliding import SlidingWindows
from windrow.storage import stage

CLOCK = "newest_before"
PANE = "_pane"

# The coarse clock needs one column per time offset. Above this limit, the exact clock is cheaper.
_MAX_COARSE_TIMESTAMPS = 60


def get_max_timestamp(rows: DataFrame | None, column: str) -> Column:
    """Compute the maximum of a timestamp column and return it as a literal."""
    micros = None if rows is None else rows.agg(F.unix_micros(F.max(column))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def with_clock(
    readings: DataFrame, keys: Sequence[str] = (), row_count: int | None = None
) -> DataFrame:
    """Add ``newest_before``, the per-key event-time clock. It is null for a key's first arrival."""
    return with_preceding_max(readings, CLOCK, "event_time", keys, row_count)


def _first_arrivals_ahead(
    readings: DataFrame, keys: Sequence[str], pane_seconds: int, offsets: Sequence[int]
) -> DataFrame:
    """Return each pane's ``count`` and the first ``arrival_seq`` to reach each event-time offset.

    Offsets are relative to the pane start. The search is partitioned by day, and everything
    beyond a day's lookahead is pre-aggregated to one value per day.
    """
    pane_start = F.col("_second")
    lookahead = max(offsets)
    day_keys = [BLOCK, *keys]
    first_arrivals = readings.groupBy(
        floor_time("event_time", pane_seconds).alias("event_time"), *keys
    ).agg(F.min("arrival_seq").alias("_first"), F.count("*").alias("count"))
    day_blocks = with_time_blocks(first_arrivals, SECONDS_PER_DAY, after=lookahead)
    day_blocks = day_blocks.withColumn("_second", F.unix_seconds("event_time"))
    first_past_overlap = F.min(
        F.when(pane_start >= F.col(BLOCK) + lookahead, F.col("_first"))
    )
    days_desc = Window.partitionBy(*keys).orderBy(F.desc(BLOCK))
    later_days = days_desc.rowsBetween(Window.unboundedPreceding, -1)
    beyond_lookahead = day_blocks.groupBy(*day_keys).agg(
        F.min(first_past_overlap).over(later_days).alias("_beyond")
    )

    def get_first_arrival(offset: int) -> Column:
        panes_desc = Window.partitionBy(*day_keys).orderBy(pane_start.desc())
        first_in_block = F.min("_first").over(
            panes_desc.rangeBetween(Window.unboundedPreceding, -offset)
        )
        return F.least(first_in_block, "_beyond").alias(f"_ahead_{offset}")

    pane_arrivals = day_blocks.join(beyond_lookahead, day_keys).select(
        F.col("event_time").alias(PANE),
        *keys,
        "count",
        IS_OWN,
        *map(get_first_arrival, offsets),
    )
    return pane_arrivals.filter(IS_OWN).drop(IS_OWN)


def find_window_closing_arrivals(
    readings: DataFrame, windows: SlidingWindows
) -> DataFrame:
    """Return the arrival that closed each window, with one row per ``_pane`` and closed window.

    ``arrival_seq`` identifies the first reading timestamped at or after the window's end.
    ``count`` is the number of readings in the pane.
    """
    offsets = range(windows.pane, windows.size + 1, windows.pane)
    window_starts = (F.unix_seconds(PANE) + offset - windows.size for offset in offsets)
    closing_seqs = (
        F.when(F.pmod(start, windows.slide) == 0, F.col(f"_ahead_{offset}"))
        for offset, start in zip(offsets, window_starts)
    )
    closing_seq = F.explode(F.array_compact(F.array(*closing_seqs))).alias(
        "arrival_seq"
    )
    return _first_arrivals_ahead(readings, (), windows.pane, offsets).select(
        PANE, "count", closing_seq
    )


def with_coarse_clock(
    readings: DataFrame,
    windows: SlidingWindows,
    delays: Sequence[int] = (0,),
    materialize: Callable[[DataFrame], DataFrame] = stage,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`with_clock`, but only precise enough to determine which windows had closed.

    For each reading, what matters is whether the clock had reached each window end plus each of
    the ``delays``. The arrivals at which it did are the same for a whole pane, so they form a
    lookup table that grows with the time range rather than the row count. Once Spark knows its
    size, it can broadcast the table, which avoids shuffling or sorting the readings.
    """
    end_offsets = range(windows.pane, windows.size + 1, windows.pane)
    offsets = sorted(
        {end + delay for end in end_offsets for delay in delays}, reverse=True
    )
    if len(offsets) > _MAX_COARSE_TIMESTAMPS:
        return with_clock(readings, keys)
    pane_arrivals = materialize(
        _first_arrivals_ahead(readings, keys, windows.pane, offsets)
    )
    reached_offsets = (
        F.when(F.col(f"_ahead_{offset}") < F.col("arrival_seq"), offset)
        for offset in offsets
    )
    clock = F.timestamp_seconds(F.unix_seconds(PANE) + F.coalesce(*reached_offsets))
    pane_readings = readings.withColumn(PANE, floor_time("event_time", windows.pane))
    return pane_readings.join(pane_arrivals, [PANE, *keys]).select(
        *readings.columns, clock.alias(CLOCK)
    )


def with_watermark(readings: DataFrame) -> DataFrame:
    """Add ``event_ms``, the zero-delay ``watermark_ms`` at arrival, and ``is_late``."""
    event_ms = F.unix_millis("event_time")
    watermark_ms = F.unix_millis(CLOCK) - 1
    is_late = F.coalesce(event_ms <= watermark_ms, F.lit(False))
    watermark_columns = {
        "event_ms": event_ms,
        "watermark_ms": watermark_ms,
        "is_late": is_late,
    }
    return with_clock(readings).withColumns(watermark_columns).drop(CLOCK)


def find_late_arrivals(
    readings: DataFrame, windows: SlidingWindows = SlidingWindows()
) -> DataFrame:
    """Return the readings that missed a window, with ``seconds_behind`` and ``windows_lost``."""
    event_seconds = F.unix_seconds("event_time")
    clock = F.unix_seconds(CLOCK)
    lateness_columns = {
        "seconds_behind": clock - event_seconds,
        "windows_lost": windows.count_closed(event_seconds, clock),
    }
    return (
        with_clock(readings)
        .withColumns(lateness_columns)
        .filter(F.col("windows_lost") > 0)
    )


def count_losses_by_delay(
    readings: DataFrame,
    delays: Sequence[int],
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Count the late data that would be dropped for each allowed lateness in ``delays`` (seconds).

    All delays are evaluated in one pass, and each has a row even if nothing is dropped.
    """
    event_seconds = F.unix_seconds("event_time")
    clock = F.unix_seconds(CLOCK)

    def build_loss_metrics(delay: int) -> Column:
        missed_windows = windows.count_closed(event_seconds, clock - delay)
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.count("*").alias("reading_count"),
            F.zeroifnull(F.sum(missed_windows)).alias("assignments_lost"),
            F.count_if(missed_windows > 0).alias("readings_hit"),
            F.count_if(missed_windows == windows.count_holding(event_seconds)).alias(
                "readings_lost"
            ),
        )

    readings_with_clock = with_coarse_clock(readings, windows, delays)
    return readings_with_clock.agg(
        F.array(*map(build_loss_metrics, delays)).alias("_losses")
    ).select(F.inline("_losses"))
