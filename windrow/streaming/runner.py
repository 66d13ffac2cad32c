"""Start streaming queries, await their termination, and restart them on failure."""

import logging
import threading
import time
from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from windrow.functions.strict_json import allow_repeated_names
from windrow.session import session_settings
from windrow.sources.topics import Sink, Source
from windrow.streaming.batches import StateStore, MicroBatch

_log = logging.getLogger(__name__)

# Defaults that the session can override: keep state on disk in RocksDB, upload only changelogs,
# and disable row count tracking, which costs an extra lookup per write.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_STARTING = threading.Lock()
_STOPPED_RUNS: set[str] = set()


@dataclass(frozen=True)
class StreamSettings:
    """Runtime configuration for a streaming job."""

    checkpoint: str
    """Shared checkpoint folder for the job's offsets and state. A restarted job resumes from it."""

    follow: bool = False
    """Keep running. Otherwise the job stops after processing the data available at startup."""

    interval_seconds: float | None = None
    """Trigger interval when ``follow`` is set. Progress is checkpointed after every batch."""

    retries: int = 3
    retry_seconds: float = 10

    partitions: int | None = None
    """Shuffle and state partition count; defaults to the session's. Fixed after the first run."""

    def part(self, name: str) -> "StreamSettings":
        """Return the settings for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: StreamSettings,
    table: str | None = None,
) -> bool:
    """Run a streaming query with retries, writing to the catalog ``table`` if one is given.

    Returns ``True`` if the query completed and ``False`` if :func:`stop_job` stopped it.
    The last failure is re-raised once retries are exhausted.
    """
    if settings.follow:
        writer = writer.trigger(
            processingTime=f"{settings.interval_seconds or 0} seconds"
        )
    else:
        writer = writer.trigger(availableNow=True)
    writer = writer.queryName(settings.checkpoint).option(
        "checkpointLocation", settings.checkpoint
    )
    query_conf = {
        key: spark.conf.get(key, value) for key, value in _STATE_STORE.items()
    }
    if settings.partitions:
        query_conf["spark.sql.shuffle.partitions"] = str(settings.partitions)
    retries_left = settings.retries
    while True:
        try:
            # A query copies the session configuration when it starts.
            with _STARTING, session_settings(spark, query_conf):
                query = writer.toTable(table) if table else writer.start()
            query.awaitTermination()
            return query.runId not in _STOPPED_RUNS
        except StreamingQueryException as error:
            if retries_left <= 0:
                raise
            _log.warning(
                "restarting in %s seconds after: %s", settings.retry_seconds, error
            )
            time.sleep(settings.retry_seconds)
            retries_left -= 1


def stop_job(spark: SparkSession, settings: StreamSettings) -> None:
    """Stop a job in follow mode from another thread. Its next run replays any unfinished batch."""
    for query in spark.streams.active:
        if f"{query.name}/".startswith(f"{settings.checkpoint}/"):
            _STOPPED_RUNS.add(query.runId)
            query.stop()


def run_concurrently(
    spark: SparkSession,
    settings: StreamSettings,
    **runners: Callable[[StreamSettings], object],
) -> None:
    """Run a job's queries concurrently, stopping all of them if one fails permanently."""
    with ThreadPoolExecutor(len(runners)) as pool:
        futures = [
            pool.submit(runner, settings.part(name)) for name, runner in runners.items()
        ]
        try:
            wait(futures, return_when=FIRST_EXCEPTION)
        finally:
            while not all(future.done() for future in futures):
                stop_job(spark, settings)
                wait(futures, timeout=1)
    for future in futures:
        future.result()


def run_batches(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    settings: StreamSettings,
    output_mode: str = "append",
) -> bool:
    """Call ``handler`` for every micro-batch, replaying the unfinished batch after a failure."""
    state_store = StateStore(settings.checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with MicroBatch(batch_df, batch_id, state_store) as batch:
            handler(batch)
        _log.info(
            "batch %d done in %.1f seconds", batch_id, time.monotonic() - start_time
        )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return run_query(stream_df.sparkSession, writer, settings)


def run_topic(
    spark: SparkSession,
    source: Source,
    schema: str,
    handler: Callable[[MicroBatch], None],
    settings: StreamSettings,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` for every micro-batch of a topic, first draining its backlog in chunks.

    ``transform`` is applied to the stream before it is split into micro-batches.
    """

    def run_chunk(chunk: Source, run_settings: StreamSettings) -> bool:
        return run_batches(
            transform(chunk.read_stream(spark, schema)),
            handler,
            run_settings,
            output_mode,
        )

    allow_repeated_names(spark)
    drain_settings = replace(settings, follow=False)
    if all(
        run_chunk(chunk, drain_settings)
        for chunk in source.backlog(spark, settings.checkpoint)
    ):
        run_chunk(source, settings)


def make_sink_handler(sink: Sink) -> Callable[[MicroBatch], None]:
    """Return a handler that writes each batch to ``sink`` unchanged."""
    return lambda batch: batch.deliver(batch.rows, sink)
