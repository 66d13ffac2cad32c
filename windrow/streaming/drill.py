"""Fault injection for recovery drills: fail a job between a sink write and its batch commit."""

from pyspark.sql import DataFrame

from windrow.sources.topics import Sink


class InjectedFailure(RuntimeError):
    """Raised deliberately during a recovery drill."""


class FailAfterWriteSink:
    """A sink wrapper that fails the job after the given writes, before progress is checkpointed.

    Writes are numbered from 1, including those of replayed batches.
    """

    def __init__(self, sink: Sink, *write_numbers: int):
        self._sink = sink
        self._failing = write_numbers
        self._writes = 0

    def write(self, df: DataFrame, label: str) -> None:
        self._sink.write(df, label)
        self._writes += 1
        if self._writes in self._failing:
            raise InjectedFailure(
                f"recovery drill: failing on purpose after writing {label}"
            )
