"""Builders for test readings, and a streaming harness with source, sink and quarantine topics."""

import json
from collections.abc import Iterable
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.brute_force.inputs import instant
from tests.odd_tables import format_timestamp
from windrow.schemas import RAW_MESSAGES, TYPED_READINGS
from windrow.sources.topics import FolderTopic
from windrow.streaming.runner import StreamSettings


def typed(
    arrival_seq: int,
    second: int,
    value: float,
    project="a",
    received: int | None = None,
):
    """Return a typed reading whose temperature and humidity are both ``value``."""
    measures = {"temperature": float(value), "humidity": float(value)}
    received_at = instant(second if received is None else received)
    return (
        arrival_seq,
        received_at,
        project,
        str(arrival_seq),
        format_timestamp(instant(second)),
        measures,
    )


def raw(arrival_seq: int, second: int, value: float, project="a", **extra_fields):
    """Return a raw JSON message whose temperature and humidity are both ``value``."""
    _, received_at, _, _, reading_time, measures = typed(arrival_seq, second, value)
    fields = {
        "project_guid": project,
        "timestamp": reading_time,
        "doubles": measures,
        **extra_fields,
    }
    return arrival_seq, received_at, project, json.dumps(fields)


def create_decoded_readings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build decoded readings from (project, second, temperature) rows, numbered in input order."""
    records = [
        (n, project, instant(second), float(value))
        for n, (project, second, value) in enumerate(rows)
    ]
    schema = "arrival_seq bigint, project_guid string, event_time timestamp, temperature double"
    return spark.createDataFrame(records[::-1], schema)


class StreamHarness:
    def __init__(self, spark: SparkSession, folder: Path):
        self._spark = spark
        self._folder = folder
        self._batches = count()
        self.source, self.sink, self.quarantine = (
            FolderTopic(self.path(name)) for name in ("source", "sink", "quarantine")
        )
        self.stream = StreamSettings(
            self.path("checkpoint"), retries=0, retry_seconds=0
        )

    def path(self, name: str) -> str:
        return str(self._folder / name)

    def publish(self, rows: list[tuple], schema: str = TYPED_READINGS) -> None:
        """Write one batch to the source topic, with its rows in reverse order."""
        self.source.write(
            self._spark.createDataFrame(rows[::-1], schema), str(next(self._batches))
        )

    def publish_raw(self, rows: list[tuple]) -> None:
        self.publish(rows, RAW_MESSAGES)

    def delivered(self, *columns: str) -> DataFrame:
        return self.sink.read(self._spark).select(*columns)

    def quarantined(self, *columns: str) -> DataFrame:
        return self.quarantine.read(self._spark).select(*columns)

    def lose_last_commit(self, subdir: str = "") -> None:
        """Delete the latest checkpoint commit to simulate a crash just before the batch committed."""
        commits_dir = self._folder / "checkpoint" / subdir / "commits"
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        (commits_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)
