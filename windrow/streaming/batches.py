"""Micro-batches and the small state tables persisted between them.

Spark's keyed state assigns each key to one task, which would limit a shared queue, or a
high-volume project's queue, to a single core. Steps that depend on arrival order instead run the
parallel batch operators on each micro-batch and save their state as a table in the checkpoint
folder. Batch ``n`` reads the state saved by batch ``n - 1``, so replays start from the same state.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from windrow.sources.topics import Sink
from windrow.storage import NewFolder, exists, list_names, write_once

# Batch ID of the initial state, which the job's first batch reads.
BEFORE_FIRST_BATCH = -1

# State tables written by this process and not yet deleted, by checkpoint and batch ID.
# A process may start the same job many times, e.g. to drain a backlog or alternate between jobs.
_WRITTEN_FOLDERS: dict[str, dict[int, list[NewFolder]]] = {}


class StateStore:
    """The state tables of one streaming job, keyed by name and batch ID."""

    def __init__(self, checkpoint: str):
        self._root = f"{checkpoint}/carried"
        self._written = _WRITTEN_FOLDERS.setdefault(checkpoint, defaultdict(list))

    def _path(self, name: str, batch_id: int) -> str:
        return f"{self._root}/{name}/before-{batch_id + 1:010}"

    def is_new(self, spark: SparkSession, name: str) -> bool:
        """Return ``True`` if no state has ever been saved under ``name``."""
        return not list_names(spark, f"{self._root}/{name}")

    def load(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame | None:
        """Return the state saved by a batch. Only the initial state may be missing (``None``)."""
        path = self._path(name, batch_id)
        if batch_id == BEFORE_FIRST_BATCH and not exists(spark, path):
            return None
        return spark.read.parquet(path)

    def save(self, rows: DataFrame, name: str, batch_id: int) -> None:
        if folder := write_once(
            rows.sparkSession, rows.write, self._path(name, batch_id)
        ):
            self._written[batch_id].append(folder)

    def release_before(self, batch_id: int) -> None:
        """Delete the state tables this process wrote for batches before ``batch_id``."""
        for expired_id in [
            saved_id for saved_id in self._written if saved_id < batch_id
        ]:
            for folder in self._written.pop(expired_id):
                folder.discard()


class MicroBatch:
    """Context manager for one micro-batch that unpersists its cached DataFrames on exit."""

    def __init__(self, rows: DataFrame, batch_id: int, carried: StateStore):
        self.rows = rows
        self._number = batch_id
        self._carried = carried
        self._cached: list[DataFrame] = []
        # The query ID is stable for the lifetime of its checkpoint, so two jobs can share a sink.
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self._label = f"{query_id}-{batch_id:010}"

    def __enter__(self) -> "MicroBatch":
        self._carried.release_before(self._number - 1)
        return self

    def __exit__(self, *_) -> None:
        for cached_df in reversed(self._cached):
            cached_df.unpersist()

    def hold(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows`` until the batch ends. Spark recomputes them if an executor is lost."""
        self._cached.append(rows.persist())
        return rows

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`hold`, but cache eagerly so that join planning can use the actual size."""
        self.hold(rows).write.format("noop").mode("append").save()
        return rows

    def state(self, name: str) -> DataFrame | None:
        """Return the state that the previous batch saved under ``name``."""
        return self._carried.load(self.rows.sparkSession, name, self._number - 1)

    def save_state(self, rows: DataFrame, name: str) -> None:
        self._carried.save(rows, name, self._number)

    def deliver(self, rows: DataFrame, sink: Sink) -> None:
        sink.write(rows, self._label)
