"""Stream deduplication across batches and restarts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.schemas import PARTITION
from windrow.streaming.batches import MicroBatch
from windrow.streaming.partitions import (
    update_high_water_marks,
    get_partition_high_water_mark,
)


def fingerprint(text: Column | str) -> Column:
    """Return the SHA-256 digest of ``text``, which represents the full string in 32 state bytes."""
    return F.unhex(F.sha2(text, 256))


def deduplicate_by_first_arrival(
    stream_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the row that arrived first.

    The query must run in update mode. ``dropDuplicates`` would keep an arbitrary row from the first
    batch and send all duplicates to one task; an aggregation combines them before the shuffle. It
    emits a key in every batch that contains it, so a key is new only if its minimum and maximum
    batch timestamps are equal.

    String columns belong in ``keys``; otherwise Spark uses sort instead of hash aggregation.
    """
    value_cols = [name for name in stream_df.columns if name not in keys]
    batch_time = F.col("_batch_time")
    first_arrivals_df = (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            *(F.min_by(name, "arrival_seq").alias(name) for name in value_cols),
            (F.min(batch_time) == F.max(batch_time)).alias("_is_new"),
        )
    )
    return first_arrivals_df.filter("_is_new").select(*stream_df.columns)


def deduplicate_by_position(batch: MicroBatch, df: DataFrame) -> DataFrame:
    """Drop duplicate rows and already delivered positions from ``df``, which should be cached.

    Positions increase within a partition, so the state is one high-water mark per partition,
    regardless of message volume.
    """
    prev_marks = update_high_water_marks(
        batch, "positions", df, F.col("arrival_seq")
    ).before
    is_new = F.coalesce(
        F.col("arrival_seq") > get_partition_high_water_mark(prev_marks), F.lit(True)
    )
    return df.filter(is_new).distinct().drop(PARTITION)
