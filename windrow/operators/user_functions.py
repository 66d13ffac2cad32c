"""User-defined window functions and stateful per-key functions over readings."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.functions.sorted_runs import (
    build_table,
    table_to_columns,
    get_group_bounds,
    assign_group_ids,
    rebatch_by_group,
)
from windrow.operators.scan import IS_ROW, FoldResult
from windrow.operators.sliding import WINDOW_BOUNDS, SlidingWindows


@dataclass(frozen=True)
class WindowFunction:
    """A user-defined function that aggregates a window's readings into one row."""

    inputs: Sequence[str]
    result_schema: str

    apply: Callable[..., tuple]
    """Takes one NumPy array per input column, in arrival order, and returns the row's values."""


def _apply_to_partition(
    batches: Iterator[pa.RecordBatch],
    function: WindowFunction,
    window: Sequence[str],
    output: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_group(batches, window):
        bounds = get_group_bounds(assign_group_ids(table, window))
        inputs = [table[name].to_numpy() for name in function.inputs]
        results = [
            function.apply(*(values[slice(*span)] for values in inputs))
            for span in bounds
        ]
        columns = table_to_columns(
            table.select(window).take([start for start, _ in bounds])
        )
        columns.update(zip(output.names[len(window) :], zip(*results), strict=True))
        yield from build_table(output, columns, len(bounds)).to_batches()


def apply_to_windows(
    readings: DataFrame,
    keys: Sequence[str],
    function: WindowFunction,
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Apply ``function`` to each non-empty window and return one row per key and window.

    The function always receives a complete window, regardless of size. Windows are partitioned by
    key and time, and a task holds one Arrow batch and one window's inputs in memory at a time.
    """
    window_keys = [*keys, *WINDOW_BOUNDS]
    columns = dict.fromkeys([*window_keys, "arrival_seq", *function.inputs])
    windowed_df = windows.assign(readings).select(*columns)
    result_fields = StructType.fromDDL(function.result_schema).fields
    schema = StructType([*windowed_df.select(*window_keys).schema, *result_fields])
    process_partition = partial(
        _apply_to_partition, function=function, window=window_keys
    )
    sorted_df = windowed_df.repartition(*window_keys).sortWithinPartitions(
        *WINDOW_BOUNDS, *keys, "arrival_seq"
    )
    return sorted_df.mapInArrow(
        partial(process_partition, output=to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class StateFunction:
    """A stateful user-defined function that emits one row per reading.

    Each key's readings are processed in arrival order. The state is a tuple matching
    ``state_schema``.
    """

    inputs: Sequence[str]
    state_schema: str
    result_schema: str

    process: Callable[..., tuple[tuple, Sequence[Sequence]]]
    """Takes the state (initially None) and the next readings as one NumPy array per input column.

    Returns the new state and one sequence per result column.
    """

    merge: Callable[[tuple, tuple], tuple] | None = None
    """Takes the independently computed states of two consecutive chunks of readings, in order.

    Returns the combined state. Providing this allows a hot key to be split across tasks.
    """


class StateFold:
    """Adapts a :class:`StateFunction` for :func:`scan`, with one state row per key."""

    def __init__(self, function: StateFunction):
        self._function = function
        self._state_names = StructType.fromDDL(function.state_schema).names
        self._results = to_arrow_schema(StructType.fromDDL(function.result_schema))
        self.inputs = function.inputs
        self.state_schema = function.state_schema
        self.result_schema = function.result_schema
        self.can_split = function.merge is not None

    def lasting(self, df: DataFrame, chunk_keys: Sequence[str]) -> DataFrame:
        return df

    def advance(self, table: pa.Table, group_ids: np.ndarray) -> FoldResult:
        inputs = [table[name].to_numpy() for name in self.inputs]
        is_state = ~table[IS_ROW].to_numpy()
        saved_states = zip(
            *(table[name].filter(is_state).to_pylist() for name in self._state_names)
        )
        result_chunks = {field: [] for field in self._results}
        bounds, states = get_group_bounds(group_ids), []
        for start, end in bounds:
            prior_states = [
                next(saved_states) for _ in range(np.count_nonzero(is_state[start:end]))
            ]
            state = reduce(self._function.merge, prior_states) if prior_states else None
            input_slice = slice(start + len(prior_states), end)
            if input_slice.start < end:
                state, values = self._function.process(
                    state, *(column[input_slice] for column in inputs)
                )
                for (field, chunks), column in zip(
                    result_chunks.items(), values, strict=True
                ):
                    chunks.append(pa.array(column, field.type))
            states.append(state)
        indices = pa.array(np.cumsum(~is_state) - 1, mask=is_state)
        results = {
            f.name: pa.chunked_array(chunks, f.type).take(indices)
            for f, chunks in result_chunks.items()
        }
        state_columns = dict(zip(self._state_names, zip(*states), strict=True))
        return FoldResult(
            results, state_columns, np.array([start for start, _ in bounds])
        )
