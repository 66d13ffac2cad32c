"""Group boundary detection for Arrow batches that Spark has sorted by their grouping columns."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | Sequence]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def factorize(column: pa.ChunkedArray) -> np.ndarray:
    """Encode each distinct value, including null, as an integer code."""
    encoded = pc.dictionary_encode(column.combine_chunks(), null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64)


def assign_group_ids(table: pa.Table, group_cols: Sequence[str]) -> np.ndarray:
    """Assign a zero-based ID to each run of consecutive rows with equal ``group_cols``."""
    codes = [factorize(table[name]) for name in group_cols] or [
        np.zeros(table.num_rows)
    ]
    return np.cumsum(mark_run_starts(*codes)) - 1


def get_group_bounds(group_ids: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal group IDs."""
    return list(
        pairwise([*np.flatnonzero(mark_run_starts(group_ids)).tolist(), len(group_ids)])
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no group is split across batches."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        group_ids = assign_group_ids(table, group_cols)
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        if last_group_start:
            yield pa.concat_tables([*pending, table.slice(0, last_group_start)])
            pending = []
        pending.append(table.slice(last_group_start))
    if pending:
        yield pa.concat_tables(pending)


def table_to_columns(table: pa.Table) -> dict[str, pa.ChunkedArray]:
    return dict(zip(table.column_names, table.columns))


def build_table(schema: pa.Schema, columns: Columns, num_rows: int) -> pa.Table:
    """Build a table with the given schema, filling missing columns with nulls."""
    arrays = [
        columns[field.name] if field.name in columns else pa.nulls(num_rows, field.type)
        for field in schema
    ]
    return pa.table(arrays, schema=schema)
