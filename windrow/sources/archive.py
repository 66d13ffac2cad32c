"""Raw topic archive, stored as JSON Lines files partitioned by UTC received date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from windrow.functions.event_time import SECONDS_PER_HOUR, floor_time, utc_date
from windrow.schemas import RAW_MESSAGES

# Spark's default format would truncate timestamps to milliseconds.
_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def create_archive_writer(messages: DataFrame, path: str) -> DataStreamWriter:
    """Create the archive's stream writer. The file sink's commit log gives exactly-once output."""
    dated_messages = messages.withColumn("received_date", utc_date("received_at"))
    writer = dated_messages.writeStream.format("json").partitionBy("received_date")
    return writer.options(path=path, **_FORMAT_OPTIONS)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived messages. Filtering on ``received_date`` enables partition pruning."""
    reader = spark.read.schema(f"{RAW_MESSAGES}, received_date date")
    return reader.options(mode="FAILFAST", **_FORMAT_OPTIONS).json(path)


def compute_reconciliation_metrics(messages: DataFrame) -> DataFrame:
    """Compute hourly metrics for reconciling a topic with its archive."""
    return messages.groupBy(
        floor_time("received_at", SECONDS_PER_HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("message_count"),
        F.count_if(F.col("payload").isNull()).alias("null_count"),
        F.zeroifnull(F.sum(F.octet_length("payload"))).alias("payload_bytes"),
        F.min("arrival_seq").alias("first_seq"),
        F.max("arrival_seq").alias("last_seq"),
    )
