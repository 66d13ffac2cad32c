"""Input datasets and temporary output locations for a single query run."""

import math
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from windrow import schemas
from windrow.functions.strict_json import allow_repeated_names
from windrow.sources.catalog import NamedTable
from windrow.sources.replay import replay
from windrow.sources.topics import FolderTopic, get_batch_bytes
from windrow.storage import NewFolder, create_temp_folder, get_total_bytes
from windrow.streaming.runner import StreamSettings

# Each input is stored as a file or directory named "<name>.parquet".
INPUT_SCHEMAS = {
    "raw_messages": schemas.RAW_MESSAGES,
    "sensor_readings": schemas.TYPED_READINGS,
    "sql_sensor_rows": schemas.SQL_ROWS,
    "proto_frames": schemas.FRAMES,
    "feature_messages": schemas.FEATURE_MESSAGES,
    "project_statics": schemas.PROJECT_STATICS,
}

# Spark's minimum input split size. Decoding even this much JSON takes seconds.
_MIN_SPLIT_BYTES = 4 * 2**20


class Workspace:
    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        allow_repeated_names(spark)

    @cached_property
    def _scratch(self) -> NewFolder:
        return create_temp_folder(self._spark, "run")

    def _input_path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def _size(self, name: str) -> int:
        return get_total_bytes(self._spark, self._input_path(name))

    def _splits(self, name: str) -> int:
        return math.ceil(self._size(name) / _MIN_SPLIT_BYTES)

    def _spread_over(self, name: str) -> int | None:
        """Return the number of cores if scanning an input would leave most of them idle."""
        cores = self._spark.sparkContext.defaultParallelism
        return cores if 2 * self._splits(name) < cores else None

    def table(self, name: str, spread: bool = False) -> DataFrame:
        """Read an input. ``spread`` repartitions small inputs across all cores for costly decoding."""
        df = self._spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            self._input_path(name)
        )
        num_partitions = spread and self._spread_over(name)
        return df.repartition(num_partitions) if num_partitions else df

    def source(self, name: str) -> FolderTopic:
        """Return an input as a topic that is read in place, with no ordering guarantee."""
        return FolderTopic(
            self._input_path(name), self._spread_over(name), ordered=False
        )

    def replay(
        self, name: str, subset_df: DataFrame | None = None, columns: Sequence[str] = ()
    ) -> Iterator[FolderTopic]:
        """Replay an input, or a subset of it, yielding the topic after each ``arrival_seq`` range.

        Ranges are capped at roughly the target micro-batch size. A full input is split into at
        least two ranges, so that the job has to resume from checkpointed state.
        """
        topic = self.topic(name)
        df, min_ranges = (self.table(name), 2) if subset_df is None else (subset_df, 1)
        num_batches = math.ceil(self._size(name) / get_batch_bytes(self._spark))
        for _ in replay(df, topic, max(min_ranges, num_batches), columns):
            yield topic

    def replay_together(self, *names: str) -> Iterator[list[FolderTopic]]:
        """Like :meth:`replay`, for multiple inputs consumed in the same micro-batches."""
        topics = [self.topic(name) for name in names]
        num_ranges = max(
            2, math.ceil(sum(map(self._size, names)) / get_batch_bytes(self._spark))
        )
        replays = (
            replay(self.table(name), self.topic(name), num_ranges) for name in names
        )
        for _ in zip_longest(*replays):
            yield topics

    def path(self, name: str) -> str:
        return f"{self._scratch.path}/{name}"

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.path(name))

    def named_table(self, name: str) -> NamedTable:
        """Return an input or scratch table with a catalog name unique to this run."""
        location = self._input_path(name) if name in INPUT_SCHEMAS else self.path(name)
        return NamedTable(f"{name}_{self._scratch.unique_id}", location)

    def stream(self, name: str) -> StreamSettings:
        """Return stream settings, capping shuffle partitions based on input size and core count."""
        max_partitions = max(
            self._splits(name), self._spark.sparkContext.defaultParallelism
        )
        num_partitions = min(
            int(self._spark.conf.get("spark.sql.shuffle.partitions")), max_partitions
        )
        return StreamSettings(self.path("checkpoint"), partitions=num_partitions)
