"""Arrival-order-dependent trailing means, implemented as folds for :func:`scan`.

Whether one reading is in another's window depends on both their timestamps and on every row
that arrived in between, which no SQL window frame can express. The folds process whole Arrow
batches with prefix sums, so the cost per reading is independent of the window size. Their
state is one row per timestamp: a count and an exact sum per measure.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.columns import null_safe_join
from windrow.functions.exact import Decimals
from windrow.functions.messages import feature_name
from windrow.functions.sorted_runs import mark_run_starts, factorize
from windrow.operators.blocks import BLOCK, IS_OWN, OVERLAPS_PER_BLOCK, with_time_blocks
from windrow.operators.scan import IS_ROW, FoldResult, scan
from windrow.schemas import MEASURES, TRAILING_SECONDS

_MICROS_PER_SECOND = 1_000_000


def _to_micros(timestamps: pa.ChunkedArray) -> np.ndarray:
    return timestamps.cast(pa.int64()).to_numpy()


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])


def _find_next_above_limit(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each position, return the index of the next value above its limit, or ``len(values)``.

    Requires ``values <= limits`` elementwise. Uses vectorized binary lifting over range maxima.
    """
    maxima = [np.append(values, np.iinfo(np.int64).max)]
    for level in range(len(values).bit_length() - 1):
        next_maxima = maxima[-1].copy()
        np.maximum(
            next_maxima[: -(2**level)],
            maxima[-1][2**level :],
            out=next_maxima[: -(2**level)],
        )
        maxima.append(next_maxima)
    indices = np.arange(len(values))
    for level in reversed(range(len(maxima))):
        indices += (maxima[level][indices] <= limits) * 2**level
    return indices


@dataclass(frozen=True)
class _ArrivalMeansFold:
    """Base class that defines the folds' schemas and computes their means and state."""

    measures: Sequence[str] = MEASURES
    seconds: int = TRAILING_SECONDS

    digits: int | None = None
    """Decimal places for the exact means, using half-even rounding."""

    can_split = True

    @property
    def inputs(self) -> list[str]:
        return ["event_time", *self.measures]

    @property
    def state_schema(self) -> str:
        sum_fields = (f"{name} double, exact_{name} string" for name in self.measures)
        return ", ".join(["event_time timestamp, member_count bigint", *sum_fields])

    @property
    def result_schema(self) -> str:
        mean_fields = (f"{feature_name(name)} double" for name in self.measures)
        return ", ".join(["window_count bigint", *mean_fields])

    def lasting(self, df: DataFrame, chunk_keys: Sequence[str]) -> DataFrame:
        return df

    def _timeline(self, rows: pa.Table, group_ids: np.ndarray) -> np.ndarray:
        """Return timestamps in seconds, offset so that groups are more than a window apart."""
        timestamps = _to_micros(rows["event_time"]) // _MICROS_PER_SECOND
        return (
            timestamps
            - timestamps.min()
            + group_ids * (np.ptp(timestamps) + self.seconds + 1)
        )

    def _step(
        self,
        rows: pa.Table,
        compute_window_sums: Callable[[np.ndarray], np.ndarray],
        retained_idx: np.ndarray,
        sort_keys: Sequence[np.ndarray],
    ) -> FoldResult:
        """Compute the means and aggregate the retained rows by ``sort_keys`` into state rows."""
        retained_idx = retained_idx[
            np.lexsort([key[retained_idx] for key in reversed(sort_keys)])
        ]
        starts = np.flatnonzero(
            mark_run_starts(*(key[retained_idx] for key in sort_keys))
        )
        counts = rows["member_count"].fill_null(1).to_numpy()
        results = {"window_count": compute_window_sums(counts)}
        state = {
            "event_time": rows["event_time"].take(retained_idx[starts]),
            "member_count": np.add.reduceat(counts[retained_idx], starts),
        }
        for name in self.measures:
            values = Decimals.read(
                rows[name].to_numpy(), rows[f"exact_{name}"], int(counts.sum())
            )
            window_sums = values.summed(compute_window_sums)
            results[feature_name(name)] = window_sums.divide(
                results["window_count"], self.digits
            )
            state_sums = values.summed(
                lambda units: np.add.reduceat(units[retained_idx], starts)
            )
            state[name], state[f"exact_{name}"] = state_sums.write()
        return FoldResult(results, state, retained_idx[starts])


@dataclass(frozen=True)
class QueueFold(_ArrivalMeansFold):
    """Compute the means over a per-key queue as each reading arrives.

    The reading is enqueued, then entries more than ``seconds`` older than it are permanently
    evicted. All other entries are retained, even those with later timestamps.
    """

    series: str | None = None
    """Optional string column. Its values share the queue but have separate counts and means."""

    @property
    def state_schema(self) -> str:
        return super().state_schema + (f", {self.series} string" if self.series else "")

    def lasting(self, df: DataFrame, chunk_keys: Sequence[str]) -> DataFrame:
        """Filter out readings evicted by their chunk's latest event, usually nearly all of them."""
        event_seconds = F.unix_seconds("event_time")
        is_reading = F.col(IS_ROW)
        latest_seconds = F.max(event_seconds)
        latest_seq = F.max_by("arrival_seq", event_seconds)
        by_chunk = df.filter(is_reading).groupBy(*chunk_keys)
        latest_df = by_chunk.agg(
            latest_seconds.alias("_newest"), latest_seq.alias("_newest_seq")
        )
        arrived_earlier = is_reading & (F.col("arrival_seq") < F.col("_newest_seq"))
        is_evicted = arrived_earlier & (event_seconds < F.col("_newest") - self.seconds)
        joined_df = null_safe_join(df, F.broadcast(latest_df), chunk_keys, "left")
        return joined_df.filter(~is_evicted.eqNullSafe(True)).select(*df.columns)

    def advance(self, rows: pa.Table, group_ids: np.ndarray) -> FoldResult:
        size = rows.num_rows
        timeline = self._timeline(rows, group_ids)
        evict_idx = _find_next_above_limit(timeline, timeline + self.seconds)
        series_ids = (
            factorize(rows[self.series]) if self.series else np.zeros(size, np.int64)
        )
        enqueue_pos = series_ids * (size + 1) + np.arange(size)
        evict_pos = series_ids * (size + 1) + evict_idx
        enqueue_order = np.argsort(enqueue_pos)
        evict_order = np.argsort(evict_pos)
        num_enqueued = np.searchsorted(enqueue_pos[enqueue_order], enqueue_pos, "right")
        num_evicted = np.searchsorted(evict_pos[evict_order], enqueue_pos, "right")

        def compute_window_sums(values: np.ndarray) -> np.ndarray:
            return (
                _prefix_sums(values[enqueue_order])[num_enqueued]
                - _prefix_sums(values[evict_order])[num_evicted]
            )

        retained_idx = np.flatnonzero(
            evict_idx == np.searchsorted(group_ids, group_ids, "right")
        )
        # Sort by descending timestamp so that state rows do not evict each other on replay.
        result = self._step(
            rows, compute_window_sums, retained_idx, [group_ids, -timeline, series_ids]
        )
        labels = (
            {self.series: rows[self.series].take(result.state_sources)}
            if self.series
            else {}
        )
        return FoldResult(
            result.results, {**result.state, **labels}, result.state_sources
        )


@dataclass(frozen=True)
class ExpiringQueueFold(QueueFold):
    """A queue that is cleared after a per-key idle timeout, measured on the ``clock`` column.

    ``clock`` must be non-decreasing in arrival order. The ``fresh_queue`` result column flags
    readings that arrived when the queue was empty.
    """

    idle_seconds: int = 600

    @property
    def state_schema(self) -> str:
        return f"{super().state_schema}, active_since timestamp, clock timestamp"

    @property
    def result_schema(self) -> str:
        return f"fresh_queue boolean, {super().result_schema}"

    def lasting(self, df: DataFrame, chunk_keys: Sequence[str]) -> DataFrame:
        """Keep all readings, since even an evicted reading resets its key's idle timeout."""
        return df

    def advance(self, rows: pa.Table, group_ids: np.ndarray) -> FoldResult:
        active_since = pc.coalesce(rows["active_since"], rows["clock"])
        is_new_session = mark_run_starts(group_ids)
        is_new_session[1:] |= (
            _to_micros(active_since)[1:] - _to_micros(rows["clock"])[:-1]
            > self.idle_seconds * _MICROS_PER_SECOND
        )
        session_ids = np.cumsum(is_new_session) - 1
        result = super().advance(rows, session_ids)

        last_idx = (
            np.searchsorted(group_ids, group_ids[result.state_sources], "right") - 1
        )
        active_idx = np.flatnonzero(
            session_ids[result.state_sources] == session_ids[last_idx]
        )
        state = {name: column.take(active_idx) for name, column in result.state.items()}
        state["active_since"] = active_since.take(
            np.searchsorted(session_ids, session_ids[last_idx[active_idx]])
        )
        state["clock"] = rows["clock"].take(last_idx[active_idx])
        return FoldResult(
            {**result.results, "fresh_queue": is_new_session},
            state,
            result.state_sources[active_idx],
        )


@dataclass(frozen=True)
class _PointInTimeMeansFold(_ArrivalMeansFold):
    """Average the rows received so far with timestamps up to ``seconds`` before each reading."""

    def advance(self, rows: pa.Table, group_ids: np.ndarray) -> FoldResult:
        size = rows.num_rows
        row_idx = np.arange(size)
        timeline = self._timeline(rows, group_ids)
        timestamps, node_ids = np.unique(timeline, return_inverse=True)
        low = np.searchsorted(timestamps, timeline - self.seconds)
        high = node_ids + 1

        # Decompose each range into segment tree nodes of 1, 2, 4, ... timestamps, at most two per
        # level. Within a node, the rows received so far form a prefix.
        segments = []
        while (low < high).any():
            order = np.argsort(node_ids, kind="stable")
            sorted_keys = node_ids[order] * size + order
            for boundary_nodes, is_needed in (
                (low, low % 2 == 1),
                (high - 1, high % 2 == 1),
            ):
                query_idx = np.flatnonzero(is_needed & (low < high))
                start = np.searchsorted(sorted_keys, boundary_nodes[query_idx] * size)
                end = np.searchsorted(
                    sorted_keys, boundary_nodes[query_idx] * size + query_idx, "right"
                )
                segments.append((order, query_idx, start, end))
            node_ids = node_ids // 2
            low = (low + 1) // 2
            high = high // 2

        def compute_window_sums(values: np.ndarray) -> np.ndarray:
            sums = np.zeros(size, values.dtype)
            for order, query_idx, start, end in segments:
                prefix = _prefix_sums(values[order])
                sums[query_idx] += prefix[end] - prefix[start]
            return sums

        return self._step(rows, compute_window_sums, row_idx, [timeline])


def with_point_in_time_means(
    readings_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    window_seconds: int = TRAILING_SECONDS,
) -> DataFrame:
    """Add trailing means using only the data available when each reading arrived.

    Unlike a queue, the window excludes later timestamps, and no rows are evicted.
    Use these features for training: they neither leak future data nor lose history.
    """
    blocks_df = with_time_blocks(
        readings_df, OVERLAPS_PER_BLOCK * window_seconds, before=window_seconds
    )
    means_df = scan(
        blocks_df, [BLOCK, *keys], _PointInTimeMeansFold(measures, window_seconds)
    )
    return means_df.filter(IS_OWN).drop(BLOCK, IS_OWN)
