"""Kafka source and sink. Requires the ``spark-sql-kafka-0-10`` connector on the classpath.

A record's value is the ``payload`` or ``frame`` column if the schema has one, and otherwise the
row serialized as JSON. Writes are at-least-once: after a failure, a batch may be resent with the
same headers, including each record's ``arrival_seq`` from the job's source.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VALUE_COLUMNS = ("payload", "frame")
_KEY_COLUMNS = ("msg_key", "project_guid")

# Maps column names to JSON field names where they differ.
_WIRE_NAMES = {"reading_time": "timestamp"}

# arrival_seq packs the offset into the high bits and the partition into this many low bits.
_PARTITION_BITS = 16

_BATCH_RECORDS_PER_CORE = 1_000_000


def from_kafka_records(records: DataFrame, schema: str) -> DataFrame:
    """Deserialize Kafka connector rows into the given schema.

    ``arrival_seq`` follows offset order within each partition. Kafka does not order records across
    partitions, so jobs that track a watermark or offset also include ``partition`` in the schema.
    """
    target_schema = StructType.fromDDL(schema)
    column_exprs = {
        "arrival_seq": F.shiftleft("offset", _PARTITION_BITS) + F.col("partition"),
        "partition": F.col("partition"),
        "offset": F.col("offset"),
        "received_at": F.col("timestamp"),
        "msg_key": F.col("key").cast("string"),
        "payload": F.col("value").cast("string"),
        "frame": F.col("value"),
    }
    value_schema = StructType()
    for column in target_schema:
        if column.name not in column_exprs:
            wire_name = _WIRE_NAMES.get(column.name, column.name)
            value_schema.add(wire_name, column.dataType)
            column_exprs[column.name] = F.col("_record")[wire_name]
    parsed = records.withColumn(
        "_record", F.from_json(F.col("value").cast("string"), value_schema)
    )
    return parsed.select(
        *(column_exprs[name].alias(name) for name in target_schema.names)
    )


def to_kafka_records(df: DataFrame) -> DataFrame:
    """Serialize rows into ``key``, ``value`` and ``headers``, keyed by project when available."""
    key = next(
        (F.col(name) for name in _KEY_COLUMNS if name in df.columns), F.lit(None)
    )
    value_column = next((name for name in _VALUE_COLUMNS if name in df.columns), None)
    record = F.struct(
        *(F.col(name).alias(_WIRE_NAMES.get(name, name)) for name in df.columns)
    )
    value = F.col(value_column) if value_column else F.to_json(record)
    headers = (
        F.struct(F.lit(name), F.col(name).cast("string").cast("binary"))
        for name in df.columns
        if value_column not in (None, name)
    )
    return df.select(
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.array(*headers)
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    servers: str
    name: str

    options: Mapping[str, str] = field(default_factory=dict)
    """Additional connector options, such as ``maxOffsetsPerTrigger`` or ``kafka.group.id``."""

    def connector_options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def read_stream(self, spark: SparkSession, schema: str) -> DataFrame:
        max_offsets = _BATCH_RECORDS_PER_CORE * spark.sparkContext.defaultParallelism
        options = self.connector_options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=str(max_offsets),
        )
        return from_kafka_records(
            spark.readStream.load(format="kafka", **options), schema
        )

    def backlog(self, spark: SparkSession, checkpoint: str) -> Iterator["KafkaTopic"]:
        """Return an empty iterator, since the connector already limits the micro-batch size."""
        return iter(())

    def in_any_order(self) -> "KafkaTopic":
        return self

    def from_now_on(self, spark: SparkSession, checkpoint: str) -> "KafkaTopic":
        return replace(self, options={"startingOffsets": "latest", **self.options})

    def write(self, df: DataFrame, label: str) -> None:
        to_kafka_records(df).write.save(
            format="kafka", **self.connector_options(topic=self.name)
        )
