"""Sliding window aggregations over streams."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windrow.functions.event_time import SECONDS_PER_HOUR
from windrow.functions.messages import feature_name
from windrow.operators.blocks import BLOCK
from windrow.operators.chunks import get_min_chunk_rows
from windrow.operators.lateness import CLOCK, with_clock, with_coarse_clock
from windrow.operators.sifting import split_by_bloom_filter
from windrow.operators.sliding import (
    SlidingWindows,
    windows_to_spans,
    explode_to_windows,
    split_spans_by_block,
    merge_spans,
    aggregate_spans,
    estimate_merge_tasks,
    aggregate_windows,
)
from windrow.operators.totals import (
    Aggregate,
    last_arrival_aggregate,
    mean_aggregates,
    with_last_arrival_columns,
    with_means,
)
from windrow.schemas import PARTITION
from windrow.sources.tables import KeyedTable, get_partition_names
from windrow.storage import Stage, staging
from windrow.streaming.batches import MicroBatch
from windrow.streaming.partitions import (
    update_high_water_marks,
    get_partition_high_water_mark,
)
from windrow.streaming.runner import StreamSettings, run_batches

# Window start time, in whole hours since the Unix epoch.
WINDOW_HOUR = "window_hour"

_OPEN_WINDOWS = "open_windows"
_WATERMARKS = "clocks"

# Up to this many minimum-size chunks, sorting a batch is faster than building a coarse clock.
_MAX_CHUNKS_TO_SORT = 50


@dataclass(frozen=True)
class WatermarkedWindows:
    """Windows that are emitted once, when every topic partition's watermark reaches their end.

    A partition's watermark is its maximum event time so far, across all keys, minus
    ``delay_seconds``. A reading is excluded from windows that its own partition's watermark has
    passed. Unlike Spark's watermark, these are updated per reading, so results do not depend on
    batch boundaries. The state consists of the watermarks and the aggregates of the open windows.
    """

    keys: Sequence[str]
    windows: SlidingWindows
    measures: Sequence[str]

    carried: Sequence[str] = ()
    """The columns that a window takes from its last-arrived reading."""

    partition_count: int = 1
    delay_seconds: int = 0

    def _with_batch_clock(
        self, batch: MicroBatch, readings: DataFrame, row_count: int
    ) -> DataFrame:
        partition_cols = [PARTITION] if self.partition_count > 1 else []
        projected = readings.drop(*self.carried).withColumn(
            PARTITION, F.zeroifnull(PARTITION)
        )
        if row_count <= _MAX_CHUNKS_TO_SORT * get_min_chunk_rows(readings.sparkSession):
            return with_clock(projected, partition_cols, row_count)
        return with_coarse_clock(
            projected,
            self.windows,
            [self.delay_seconds],
            batch.materialize,
            partition_cols,
        )

    def _with_carried(
        self, aggregated: DataFrame, readings: DataFrame, open_windows: DataFrame | None
    ) -> DataFrame:
        carried_values = readings.select("arrival_seq", *self.carried)
        if open_windows is not None:
            carried_values = carried_values.union(
                open_windows.select("last_seq", *self.carried).distinct()
            )
        return with_last_arrival_columns(aggregated, carried_values, self.carried)

    def add(self, batch: MicroBatch, readings: DataFrame) -> DataFrame:
        """Merge the batch's readings into the state and return the newly closed windows.

        The caller should persist ``readings`` with ``batch.hold`` first.
        """
        high_water_marks = update_high_water_marks(
            batch, _WATERMARKS, readings, F.unix_seconds("event_time")
        )
        if unexpected_partitions := sorted(
            high_water_marks.after.keys() - range(self.partition_count)
        ):
            raise ValueError(
                f"there are also partitions {unexpected_partitions}: set partition_count to match"
            )

        max_event_seconds = F.greatest(
            F.unix_seconds(CLOCK),
            get_partition_high_water_mark(high_water_marks.before),
        )
        watermark = F.timestamp_seconds(max_event_seconds - self.delay_seconds)
        open_windows = batch.state(_OPEN_WINDOWS)
        readings_with_clock = self._with_batch_clock(
            batch, readings, high_water_marks.row_count
        )
        aggregates = [*mean_aggregates(self.measures), last_arrival_aggregate()]
        row_count = high_water_marks.row_count + (
            0 if open_windows is None else open_windows.count()
        )
        updated = aggregate_windows(
            readings_with_clock,
            self.keys,
            self.windows,
            aggregates,
            watermark,
            open_windows,
            row_count,
        )
        if self.carried:
            updated = self._with_carried(
                batch.materialize(updated), readings, open_windows
            )

        is_closed = F.lit(False)
        if len(high_water_marks.after) == self.partition_count:
            min_watermark = min(high_water_marks.after.values()) - self.delay_seconds
            is_closed = F.unix_seconds("window_end") <= min_watermark
        batch.save_state(batch.hold(updated).filter(~is_closed), _OPEN_WINDOWS)
        return with_means(updated.filter(is_closed), self.measures)


def with_window_hour(windows: DataFrame) -> DataFrame:
    return windows.withColumn(
        WINDOW_HOUR, F.floor(F.unix_seconds("window_start") / SECONDS_PER_HOUR)
    )


def open_window_table(
    path: str,
    keys: Sequence[str],
    schema: StructType | None = None,
    rebalance: bool = True,
) -> KeyedTable:
    """Open a table with one row per key and window, partitioned by ``window_hour``."""
    return KeyedTable(
        path, ["window_start", *keys], WINDOW_HOUR, schema, rebalance=rebalance
    )


@dataclass(frozen=True)
class UpsertedWindows:
    """Windows that never close. The output table stores the aggregates, so the job is stateless."""

    path: str
    keys: Sequence[str]
    windows: SlidingWindows
    measures: Sequence[str]
    also: Sequence[Aggregate] = ()

    @property
    def _totals(self) -> list[Aggregate]:
        return [*mean_aggregates(self.measures), *self.also]

    def _as_stored(self, aggregated: DataFrame) -> DataFrame:
        means = {
            feature_name(m): F.col(f"sum_{m}") / F.col("window_count")
            for m in self.measures
        }
        return with_window_hour(aggregated.withColumns(means))

    def _stored(self, table: KeyedTable, spans: DataFrame) -> DataFrame | None:
        """Return the stored windows affected by a batch's spans, reading only their partitions.

        A few late readings can affect many hourly partitions, so stored rows are pre-filtered with
        a Bloom filter before the shuffle.
        """
        spark = spans.sparkSession
        hourly_spans = split_spans_by_block(spans, self.windows, SECONDS_PER_HOUR)
        hourly_spans = hourly_spans.withColumn(
            WINDOW_HOUR, F.floor(F.col(BLOCK) / SECONDS_PER_HOUR)
        )
        partitions = sorted(
            set(get_partition_names(hourly_spans, WINDOW_HOUR))
            & set(table.partitions(spark))
        )
        if not partitions:
            return None
        partition_exists = F.col(WINDOW_HOUR).isin(
            [int(name.partition("=")[2]) for name in partitions]
        )
        affected_keys = explode_to_windows(
            hourly_spans.filter(partition_exists), self.windows
        ).select(*table.keys)

        def filter_affected_windows(df: DataFrame) -> DataFrame:
            # Spark would push a semi join below the Bloom filter and misjudge what to broadcast.
            candidates, _ = split_by_bloom_filter(df, affected_keys, table.keys)
            return candidates.join(affected_keys.distinct().hint("merge"), table.keys)

        return table.read(spark, filter_affected_windows, partitions)

    def _updated(
        self, table: KeyedTable, readings: DataFrame, stage: Stage
    ) -> DataFrame:
        """Return the windows that a batch changes, range-partitioned by hour and key."""
        spans = stage(aggregate_spans(readings, self.keys, self.windows, self._totals))
        if (stored := self._stored(table, spans)) is not None:
            spans = spans.union(stage(windows_to_spans(stored).select(*spans.columns)))
        num_tasks = estimate_merge_tasks(spans.sparkSession, spans.count())
        hourly_spans = split_spans_by_block(spans, self.windows, SECONDS_PER_HOUR)
        repartitioned = hourly_spans.repartitionByRange(num_tasks, BLOCK, *self.keys)
        aggregated = merge_spans(repartitioned, self.keys, self.windows, self._totals)
        return self._as_stored(aggregated.drop(BLOCK))

    def follow(self, readings: DataFrame, settings: StreamSettings) -> KeyedTable:
        """Upsert the windows affected by each micro-batch of a stream."""
        output_template = self._as_stored(
            aggregate_windows(readings, self.keys, self.windows, self._totals)
        )
        table = open_window_table(
            self.path, self.keys, output_template.schema, rebalance=False
        )

        def upsert_batch(batch: MicroBatch) -> None:
            with staging(readings.sparkSession) as stage:
                batch.deliver(self._updated(table, batch.rows, stage), table)

        run_batches(readings, upsert_batch, settings)
        return table
