"""High-water marks for each topic partition, by position or event time."""

from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.schemas import PARTITION
from windrow.streaming.batches import MicroBatch

_HIGH_WATER_MARK_SCHEMA = pa.schema({PARTITION: pa.int32(), "mark": pa.int64()})


class HighWaterMarks(NamedTuple):
    """The maximum value seen in each non-empty partition, before and after a batch."""

    before: dict[int, int]
    after: dict[int, int]
    row_count: int


def update_high_water_marks(
    batch: MicroBatch, state_name: str, df: DataFrame, value: Column
) -> HighWaterMarks:
    """Advance the high-water marks stored under ``state_name`` using ``df``, and save them."""
    state_df = batch.state(state_name)
    previous = {} if state_df is None else dict(state_df.collect())
    stats = (
        df.groupBy(F.zeroifnull(PARTITION)).agg(F.max(value), F.count("*")).collect()
    )
    updated = previous | {p: max(mark, previous.get(p, mark)) for p, mark, _ in stats}
    arrow_table = pa.table(
        [list(updated), list(updated.values())], schema=_HIGH_WATER_MARK_SCHEMA
    )
    batch.save_state(
        df.sparkSession.createDataFrame(arrow_table).coalesce(1), state_name
    )
    return HighWaterMarks(previous, updated, sum(count for *_, count in stats))


def get_partition_high_water_mark(marks: Mapping[int, int]) -> Column:
    """Return the high-water mark of each row's partition, or null if it has none."""
    literals = [
        F.lit(marks.get(p)).cast("bigint") for p in range(max(marks, default=0) + 1)
    ]
    return F.get(F.array(*literals), F.zeroifnull(PARTITION))
