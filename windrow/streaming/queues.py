"""Per-key queues and other folds whose state persists across micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.operators.chunks import with_preceding_max, with_following_max
from windrow.operators.lateness import get_max_timestamp
from windrow.operators.queue import ExpiringQueueFold
from windrow.operators.scan import Fold, scan_with_state
from windrow.storage import staging
from windrow.streaming.batches import BEFORE_FIRST_BATCH, StateStore, MicroBatch

FOLD_STATE = "fold"
_MEMBERS_STATE = "members"


def start_warm(
    checkpoint: str, history_df: DataFrame, keys: Sequence[str], fold: Fold
) -> None:
    """Bootstrap a job's state from historical readings, unless it already has saved state."""
    state_store = StateStore(checkpoint)
    if state_store.is_new(history_df.sparkSession, FOLD_STATE):
        with staging(history_df.sparkSession) as stage:
            _, state_df = scan_with_state(
                stage(history_df), keys, fold, state=None, hold=lambda df: df
            )
            state_store.save(state_df, FOLD_STATE, BEFORE_FIRST_BATCH)


def fold_batch(
    batch: MicroBatch, readings: DataFrame, keys: Sequence[str], fold: Fold
) -> DataFrame:
    """Add a fold's results to ``readings``, which should be cached, and save its state."""
    result_df, state_df = scan_with_state(
        readings, keys, fold, batch.state(FOLD_STATE), batch.hold
    )
    batch.save_state(state_df, FOLD_STATE)
    return result_df


def fold_expiring_batch(
    batch: MicroBatch,
    readings: DataFrame,
    keys: Sequence[str],
    queue: ExpiringQueueFold,
) -> DataFrame:
    """Like :func:`fold_batch`, but evict the queues of keys that exceed the idle timeout.

    The clock is the maximum ``received_at`` seen across all keys, so an idle key's queue expires
    without waiting for its next reading. Wall-clock time is not used.
    """
    prev_state_df = batch.state(FOLD_STATE)
    clock = F.greatest(
        "received_at", "clock", get_max_timestamp(prev_state_df, "clock")
    )
    clock_df = with_preceding_max(readings, "clock", "received_at").withColumn(
        "clock", clock
    )
    result_df, state_df = scan_with_state(
        batch.hold(clock_df), keys, queue, prev_state_df, batch.hold
    )
    idle_micros = F.unix_micros(get_max_timestamp(state_df, "clock")) - F.unix_micros(
        "clock"
    )
    batch.save_state(
        state_df.filter(idle_micros <= queue.idle_seconds * 1_000_000), FOLD_STATE
    )
    return result_df.drop("clock")


def get_queued_readings(
    batch: MicroBatch, readings: DataFrame, keys: Sequence[str], window_seconds: int
) -> DataFrame:
    """Return the readings from this or earlier batches that are still in their key's queue.

    A reading is evicted once a later arrival's event time is more than ``window_seconds`` after it.
    """
    state_df = batch.state(_MEMBERS_STATE)
    candidates_df = batch.hold(
        readings if state_df is None else readings.unionByName(state_df)
    )
    age = F.unix_seconds("_newest_after") - F.unix_seconds("event_time")
    with_max_df = with_following_max(candidates_df, "_newest_after", "event_time", keys)
    queued_df = batch.hold(
        with_max_df.filter(F.zeroifnull(age) <= window_seconds).select(
            *readings.columns
        )
    )
    batch.save_state(queued_df, _MEMBERS_STATE)
    return queued_df
