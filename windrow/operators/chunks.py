"""Split hot keys into chunks by arrival order and compute running aggregates over them.

Processing in arrival order normally puts all rows of a key in one task, or the whole input if
there are no keys. To avoid this skew, any key with more than one task's share of the rows is split
into chunks by position. Each chunk is processed independently, starting from a small summary of
the preceding chunks. Split points are sampled and affect only load balancing, never the results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from windrow.functions.columns import add_present, evaluate_once, null_safe_join

CHUNK = "_chunk"
LAST_CHUNK = 0

MIN_CHUNK_ROWS_SETTING = "spark.windrow.minChunkRows"
_DEFAULT_MIN_CHUNK_ROWS = 10_000
_CHUNKS_PER_PARTITION = 4
_MAX_CHUNKS = 100_000
_SAMPLES_PER_CHUNK = 20


def get_min_chunk_rows(spark: SparkSession) -> int:
    """Return the number of rows below which splitting costs more than it saves."""
    return int(spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(_DEFAULT_MIN_CHUNK_ROWS)))


@dataclass(frozen=True)
class Chunks:
    """The split points that divide hot keys into chunks.

    ``cuts`` has one row per hot key. There are a few split points per shuffle partition, up to
    about ``_MAX_CHUNKS`` in total, so they and all per-chunk totals are safe to broadcast.
    """

    keys: tuple[str, ...]
    tasks: int
    cuts: pa.Table | None = None

    @classmethod
    def at(cls, split_points: Sequence[int]) -> "Chunks":
        """Treat all rows as one key and split before each of the given ascending positions."""
        return cls(
            (),
            len(split_points) + 1,
            pa.table({"_cuts": [split_points]}) if split_points else None,
        )

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        split: bool = True,
        row_count: int | None = None,
    ) -> "Chunks":
        """Choose split points by sampling ``df``, counting it first if ``row_count`` is omitted."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        max_chunks = min(_CHUNKS_PER_PARTITION * num_partitions, _MAX_CHUNKS)
        min_rows = get_min_chunk_rows(df.sparkSession)
        row_count = df.count() if row_count is None else row_count
        chunk_rows = max(math.ceil(row_count / max_chunks), min_rows)
        num_tasks = min(row_count // min_rows + 1, num_partitions)
        if row_count <= chunk_rows or not split:
            return cls(tuple(keys), num_tasks)
        stride = min(_SAMPLES_PER_CHUNK, chunk_rows)
        positions = F.sort_array(F.collect_list("arrival_seq"))
        starts = F.filter(
            positions, lambda _, index: (index > 0) & (index % stride == 0)
        )
        split_points = (
            df.select(*keys, "arrival_seq")
            .sample(stride / chunk_rows, seed=0)
            .groupBy(*keys)
            .agg(F.array_distinct(starts).alias("_cuts"))
            .filter(F.size("_cuts") > 0)
            .toArrow()
        )
        return cls(
            tuple(keys), num_tasks, split_points if split_points.num_rows else None
        )

    @property
    def any_split(self) -> bool:
        return self.cuts is not None

    def assign(self, df: DataFrame, position: Column | None = None) -> DataFrame:
        """Add ``_chunk``, an index that increases with position and is 0 for each key's last chunk.

        Rows with a null position are assigned to their key's first chunk.
        """
        if not self.any_split:
            return df.withColumn(CHUNK, F.lit(LAST_CHUNK))
        if position is None:
            position = F.col("arrival_seq")
        if self.keys:
            split_points = F.broadcast(df.sparkSession.createDataFrame(self.cuts))
            df = null_safe_join(df, split_points, self.keys, "left")
        else:
            split_points_json = F.lit(str(self.cuts["_cuts"][0].as_py()))
            df = df.withColumn("_cuts", F.from_json(split_points_json, "array<bigint>"))
        # Binary search for the number of split points at or before the position, one bit per step.
        chunk_index = F.col(CHUNK)
        df = df.withColumn(CHUNK, F.lit(0))
        max_splits = pc.max(pc.list_value_length(self.cuts["_cuts"])).as_py()
        for bit in reversed(range(max_splits.bit_length())):
            reached = F.get("_cuts", chunk_index + (2**bit - 1)) <= position
            df = df.withColumn(
                CHUNK, F.when(reached, chunk_index + 2**bit).otherwise(chunk_index)
            )
        num_splits = F.coalesce(F.array_size("_cuts"), F.lit(0))
        return evaluate_once(df, {CHUNK: chunk_index - num_splits}).drop("_cuts")

    def shuffle(self, chunked: DataFrame) -> DataFrame:
        """Repartition by key and chunk. The rows compress too well to size partitions by bytes."""
        return chunked.repartition(self.tasks, *self.keys, CHUNK)

    def of_split_keys(self, chunked: DataFrame) -> DataFrame:
        """Filter to rows whose key has more than one chunk."""
        if not self.keys:
            return chunked
        split_keys = chunked.sparkSession.createDataFrame(
            self.cuts.select(list(self.keys))
        )
        return null_safe_join(chunked, F.broadcast(split_keys), self.keys, "left_semi")


def _with_running_aggregate(
    df: DataFrame,
    output_col: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    keys: Sequence[str],
    backwards: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Add a per-key aggregate of ``value`` over preceding rows (following if ``backwards``)."""
    direction = F.desc if backwards else F.asc

    def preceding_window(partition_cols: Sequence[str], order_col: str) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(direction(order_col))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    chunks = Chunks.plan(df, keys, row_count=row_count)
    chunked = chunks.assign(df)
    chunk_keys = [*keys, CHUNK]
    chunk_aggregate = aggregate(value).over(preceding_window(chunk_keys, "arrival_seq"))
    running = chunks.shuffle(chunked).withColumn(output_col, chunk_aggregate)
    if not chunks.any_split:
        return running.drop(CHUNK)
    preceding_totals = (
        chunks.of_split_keys(chunked)
        .groupBy(*chunk_keys)
        .agg(aggregate(value).alias("_total"))
        .withColumn(
            "_total", aggregate(F.col("_total")).over(preceding_window(keys, CHUNK))
        )
    )
    joined = null_safe_join(running, F.broadcast(preceding_totals), chunk_keys, "left")
    return joined.withColumn(
        output_col, combine(F.col(output_col), F.col("_total"))
    ).drop(CHUNK, "_total")


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    input_col: str,
    keys: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add the maximum of ``input_col`` over the key's earlier arrivals, or null if none."""
    return _with_running_aggregate(
        df, output_col, F.col(input_col), F.max, F.greatest, keys, row_count=row_count
    )


def with_following_max(
    df: DataFrame, output_col: str, input_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the maximum of ``input_col`` over the key's later arrivals, or null if none."""
    return _with_running_aggregate(
        df, output_col, F.col(input_col), F.max, F.greatest, keys, backwards=True
    )


def with_arrival_number(
    df: DataFrame, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per key, in arrival order."""
    counted = _with_running_aggregate(
        df, output_col, F.lit(1), F.sum, add_present, keys
    )
    return counted.withColumn(output_col, F.zeroifnull(output_col) + 1)


def split_by_arrival(df: DataFrame, fraction: float) -> tuple[DataFrame, DataFrame]:
    """Return the first ``fraction`` of the rows in arrival order, rounded down, and the rest."""
    positions = df.select("arrival_seq")
    count = math.floor(positions.count() * fraction)
    cutoff_row = with_arrival_number(positions, "_number").filter(
        F.col("_number") == count
    )
    cutoff = cutoff_row.agg(F.max("arrival_seq")).first()[0]
    is_early = F.lit(False) if cutoff is None else F.col("arrival_seq") <= cutoff
    return df.filter(is_early), df.filter(~is_early)
