"""A stateful scan over each key's rows in arrival order, parallelized even within a key.

A :class:`Fold` defines the computation. Its state is a few *state rows* that summarize the
rows processed so far: prepending them to later rows is equivalent to prepending the original
rows. This property lets the same fold resume across Arrow batches, chunks of a hot key,
micro-batches and restarts:

1. each chunk of a hot key is reduced to its state rows;
2. per key, these are accumulated into the initial state of each subsequent chunk;
3. all chunks and all other keys are scanned, each starting from its initial state.

Spark shuffles and sorts; a task holds one Arrow batch and one group's state at a time.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from windrow.functions.sorted_runs import (
    Columns,
    build_table,
    table_to_columns,
    get_group_bounds,
    assign_group_ids,
    rebatch_by_group,
)
from windrow.operators.chunks import CHUNK, LAST_CHUNK, Chunks

IS_ROW = "_is_row"


@dataclass(frozen=True)
class FoldResult:
    """The per-row results and updated state from applying a fold to a table."""

    results: Columns
    """One value per input row; those for state rows are ignored."""

    state: Columns
    """The state rows of all groups, sorted by group and then in replay order."""

    state_sources: np.ndarray
    """For each state row, the index of an input row of its group."""


class Fold(Protocol):
    """A computation over rows in arrival order whose state can be represented as rows."""

    inputs: Sequence[str]
    state_schema: str
    result_schema: str
    can_split: bool
    """Whether the state rows of consecutive chunks can be replayed in sequence."""

    def advance(self, rows: pa.Table, group_ids: np.ndarray) -> FoldResult:
        """Process sorted rows. ``group_ids`` are consecutive and start at 0."""

    def lasting(self, df: DataFrame, chunk_keys: Sequence[str]) -> DataFrame:
        """Return at least the rows needed to compute each chunk's final state."""


def _build_state_rows(
    rows: pa.Table, result: FoldResult, group: Sequence[str]
) -> pa.Table:
    """Return the fold's state with the schema of ``rows``; ``arrival_seq`` preserves its order."""
    size = len(result.state_sources)
    metadata_cols = {IS_ROW: np.zeros(size, bool), "arrival_seq": np.arange(size)}
    key_cols = table_to_columns(rows.select(list(group)).take(result.state_sources))
    return build_table(rows.schema, {**result.state, **key_cols, **metadata_cols}, size)


def _scan_partition(
    batches: Iterator[pa.RecordBatch],
    fold: Fold,
    group: Sequence[str],
    output: pa.Schema,
    with_rows: bool,
    with_state: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield each row with its results, each group's final state rows, or both."""

    def build_output(table: pa.Table, results: Columns) -> pa.Table:
        return build_table(
            output, {**table_to_columns(table), **results}, table.num_rows
        )

    pending_state = []
    for batch in batches:
        rows = pa.concat_tables([*pending_state, pa.Table.from_batches([batch])])
        group_ids = assign_group_ids(rows, group)
        result = fold.advance(rows, group_ids)
        state = _build_state_rows(rows, result, group)
        last_group_start = np.searchsorted(
            group_ids[result.state_sources], group_ids[-1]
        )
        pending_state = [state.slice(last_group_start)]
        if with_rows:
            yield from build_output(rows, result.results).filter(
                rows[IS_ROW]
            ).to_batches()
        if with_state:
            yield from build_output(state.slice(0, last_group_start), {}).to_batches()
    if with_state and pending_state:
        yield from build_output(pending_state[0], {}).to_batches()


def _compute_initial_chunk_states(
    batches: Iterator[pa.RecordBatch], fold: Fold, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Accumulate per-chunk state rows into the initial state of each subsequent chunk."""
    group = [*keys, CHUNK]
    state, state_key = None, None
    for summaries in rebatch_by_group(batches, group):
        for start, end in get_group_bounds(assign_group_ids(summaries, group)):
            summary = summaries.slice(start, end - start)
            key = [summary[name][0] for name in keys]
            rows = pa.concat_tables([state, summary]) if key == state_key else summary
            result = fold.advance(rows, np.zeros(rows.num_rows, np.int64))
            state = _build_state_rows(rows, result, keys)
            state_key = key
            next_chunk_ids = np.full(
                state.num_rows, summary[CHUNK][0].as_py() + 1, np.int32
            )
            initial_state = {**table_to_columns(state), CHUNK: next_chunk_ids}
            yield from build_table(
                state.schema, initial_state, state.num_rows
            ).to_batches()


def _build_nullable_schema(*fields: StructField) -> StructType:
    """Build a schema of nullable fields, keeping the first of each name."""
    data_types = {}
    for field in fields:
        data_types.setdefault(field.name, field.dataType)
    return StructType(
        [StructField(name, data_type) for name, data_type in data_types.items()]
    )


def _state_columns(keys: Sequence[str], fold: Fold) -> list[str]:
    return [*keys, "arrival_seq", *StructType.fromDDL(fold.state_schema).names]


def _row_columns(df: DataFrame, fold: Fold) -> list[str]:
    return [*df.columns, *StructType.fromDDL(fold.result_schema).names]


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    fold: Fold,
    state: DataFrame | None,
    with_state: bool,
) -> DataFrame:
    """Return the rows with their results, plus the final state rows if ``with_state`` is set."""
    chunks = Chunks.plan(df, keys, fold.can_split)
    group = [*keys, CHUNK]
    sort_cols = [*group, IS_ROW, "arrival_seq"]

    def run_scan(
        combined_df: DataFrame, schema: StructType, **output_flags: bool
    ) -> DataFrame:
        scan_fn = partial(
            _scan_partition, fold=fold, group=group, output=to_arrow_schema(schema)
        )
        sorted_df = chunks.shuffle(combined_df).sortWithinPartitions(*sort_cols)
        return sorted_df.mapInArrow(partial(scan_fn, **output_flags), schema)

    null_state_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in StructType.fromDDL(fold.state_schema)
        if field.name not in df.columns
    }
    combined_df = df.withColumns({**null_state_cols, IS_ROW: F.lit(True)})
    if state is not None:
        prior_state_df = state.select(
            *_state_columns(keys, fold), F.lit(False).alias(IS_ROW)
        )
        combined_df = combined_df.unionByName(prior_state_df, allowMissingColumns=True)
    combined_df = chunks.assign(
        combined_df, F.when(F.col(IS_ROW), F.col("arrival_seq"))
    )

    if chunks.any_split:
        required_cols = dict.fromkeys(
            [*_state_columns(keys, fold), *fold.inputs, CHUNK, IS_ROW]
        )
        pruned_df = combined_df.select(*required_cols).where(F.col(CHUNK) < LAST_CHUNK)
        schema = _build_nullable_schema(*pruned_df.schema)
        summaries_df = run_scan(
            fold.lasting(pruned_df, group), schema, with_rows=False, with_state=True
        )
        # This shuffles only the few state rows of each chunk, never the input rows.
        partitioned_df = (
            summaries_df.repartition(*keys) if keys else summaries_df.repartition(1)
        )
        initial_states_df = partitioned_df.sortWithinPartitions(*sort_cols).mapInArrow(
            partial(_compute_initial_chunk_states, fold=fold, keys=keys), schema
        )
        combined_df = combined_df.unionByName(
            initial_states_df, allowMissingColumns=True
        )

    schema = _build_nullable_schema(
        *combined_df.schema, *StructType.fromDDL(fold.result_schema)
    )
    return run_scan(combined_df, schema, with_rows=True, with_state=with_state)


def scan(df: DataFrame, keys: Sequence[str], fold: Fold) -> DataFrame:
    """Apply ``fold`` to each key's rows in ``arrival_seq`` order and add its result columns.

    ``df`` is read several times, so it should be cheap to compute, cached or staged.
    """
    return _scan(df, keys, fold, state=None, with_state=False).select(
        *_row_columns(df, fold)
    )


def scan_with_state(
    df: DataFrame,
    keys: Sequence[str],
    fold: Fold,
    state: DataFrame | None,
    hold: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`scan`, but resume from ``state`` and also return the final state.

    A single pass produces both; ``hold`` caches or stages its output.
    """
    scanned_df = hold(_scan(df, keys, fold, state, with_state=True))
    is_final_state = ~F.col(IS_ROW) & (F.col(CHUNK) == LAST_CHUNK)
    return (
        scanned_df.where(F.col(IS_ROW)).select(*_row_columns(df, fold)),
        scanned_df.where(is_final_state).select(*_state_columns(keys, fold)),
    )
