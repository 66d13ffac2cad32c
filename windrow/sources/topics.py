"""Streaming source and sink interfaces, and a topic backed by a folder of Parquet files."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from windrow.schemas import PARTITION
from windrow.sources.segments import OffsetRange, iter_ordered_segment_groups
from windrow.storage import (
    qualify_path,
    exists,
    list_names,
    make_folder,
    get_total_bytes,
    write_once,
)

BATCH_BYTES_SETTING = "spark.windrow.batchBytes"
_BATCH_BYTES_PER_CORE = 64 * 2**20


class Source(Protocol):
    """A streaming source. Batches are in arrival order; rows within a batch may not be."""

    def read_stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read from the earliest record."""

    def backlog(self, spark: SparkSession, checkpoint: str) -> Iterator["Source"]:
        """Yield backlog chunks to process in order first, so the initial batch is not too large."""

    def in_any_order(self) -> "Source":
        """Return a source of the same records for jobs that do not depend on batch order."""

    def from_now_on(self, spark: SparkSession, checkpoint: str) -> "Source":
        """Return a source of the records arriving after the first call with this ``checkpoint``."""


class Sink(Protocol):
    def write(self, df: DataFrame, label: str) -> None:
        """Write a batch. A batch that is replayed after a failure has the same ``label``."""


class Topic(Source, Sink, Protocol):
    """A sink for one job that is also the source for a downstream job."""


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the target micro-batch size in stored bytes. The default scales with parallelism."""
    default_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))


def create_file_stream_reader(spark: SparkSession, ordered: bool) -> DataStreamReader:
    """Return a stream reader that discovers files recursively.

    Files within a written batch are unordered, so an ``ordered`` stream must read all new files
    in a single trigger. Unordered streams process a backlog in size-limited batches.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader
        if ordered
        else reader.option("maxBytesPerTrigger", get_batch_bytes(spark))
    )


def checkpoint_last_position(df: DataFrame, path: str) -> int | None:
    """Return the maximum position in ``df``, saved once to ``path`` and reused across restarts."""
    spark = df.sparkSession
    if not exists(spark, path):
        write_once(spark, df.agg(F.max("arrival_seq").alias("position")).write, path)
    return spark.read.schema("position bigint").parquet(path).first().position


def filter_after_position(df: DataFrame, position: int | None) -> DataFrame:
    return df if position is None else df.filter(F.col("arrival_seq") > position)


@dataclass(frozen=True)
class FolderTopic:
    """A topic on the shared file system, with one subfolder (*segment*) per written batch.

    Batch writes are atomic and idempotent, which gives exactly-once delivery. Any other
    Parquet file or folder can also be read as a topic.
    """

    path: str

    tasks: int | None = None
    """Repartition each batch across this many tasks, for topics with fewer files than cores."""

    ordered: bool = True
    """Whether the consuming job depends on arrival order."""

    after: int | None = None
    """Stream only the records after this position."""

    segments: tuple[str, ...] = ()
    """Read only these segments."""

    @property
    def _files(self) -> str:
        escaped = ",".join(
            re.sub(r"[\\{}\[\],*?]", r"\\\g<0>", name) for name in self.segments
        )
        return f"{self.path}/{{{escaped}}}" if escaped else self.path

    def read_stream(self, spark: SparkSession, schema: str) -> DataFrame:
        make_folder(spark, self.path)
        df = (
            create_file_stream_reader(spark, self.ordered)
            .schema(schema)
            .parquet(self._files)
        )
        df = filter_after_position(df, self.after)
        return df.repartition(self.tasks) if self.tasks else df

    def _extents(self, spark: SparkSession) -> list[OffsetRange]:
        """Return each segment's offset ranges, by ``arrival_seq`` or else partition and offset."""
        depth = qualify_path(spark, self.path).count("/") + 1
        file_path = F.regexp_replace("_metadata.file_path", "^file:///", "file:/")
        segment = F.split(file_path, "/")[depth].alias("segment")
        df = self.read(spark, f"arrival_seq bigint, {PARTITION} int, offset bigint")
        partition = F.zeroifnull(F.when(F.isnull("arrival_seq"), F.col(PARTITION)))
        position = F.coalesce("arrival_seq", "offset")
        ranges_df = df.groupBy(segment, partition).agg(F.min(position), F.max(position))
        return [
            OffsetRange(*fields, unquote(name))
            for name, *fields in ranges_df.dropna().collect()
        ]

    def backlog(self, spark: SparkSession, checkpoint: str) -> Iterator["FolderTopic"]:
        """Yield the pending segments in batch-sized chunks, excluding the final chunk.

        Chunks are split only where every partition's offsets are non-decreasing across the split.
        A batch can therefore be as large as one segment or a whole group of overlapping segments.
        """
        max_bytes = get_batch_bytes(spark)
        drained_path = f"{checkpoint}/drained"
        pending = set(list_names(spark, self.path)) - set(
            list_names(spark, drained_path)
        )
        if (
            not self.ordered
            or len(pending) < 2
            or get_total_bytes(spark, self.path) <= max_bytes
        ):
            return
        segment_bytes = {
            name: get_total_bytes(spark, f"{self.path}/{name}") for name in pending
        }
        if sum(segment_bytes.values()) <= max_bytes:
            return
        chunk, chunk_bytes = [], 0
        for group in iter_ordered_segment_groups(
            replace(self, segments=tuple(pending))._extents(spark)
        ):
            group_bytes = sum(segment_bytes[name] for name in group)
            if chunk and chunk_bytes + group_bytes > max_bytes:
                yield replace(self, segments=tuple(chunk))
                for segment in chunk:
                    make_folder(spark, f"{drained_path}/{segment}")
                chunk, chunk_bytes = [], 0
            chunk = chunk + group
            chunk_bytes = chunk_bytes + group_bytes

    def in_any_order(self) -> "FolderTopic":
        return replace(self, ordered=False)

    def from_now_on(self, spark: SparkSession, checkpoint: str) -> "FolderTopic":
        make_folder(spark, self.path)
        df = self.read(spark, "arrival_seq bigint")
        return replace(
            self, after=checkpoint_last_position(df, f"{checkpoint}/subscription")
        )

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Return all records written so far."""
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(self._files, recursiveFileLookup=True)

    def write(self, df: DataFrame, label: str) -> None:
        write_once(df.sparkSession, df.write, f"{self.path}/{label}")


@dataclass(frozen=True)
class ConsoleSink:
    """A sink that prints each record as a JSON line to its executor's stdout."""

    def write(self, df: DataFrame, label: str) -> None:
        df.select(F.to_json(F.struct("*"))).foreach(
            lambda row: print(row[0], flush=True)
        )
