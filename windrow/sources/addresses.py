"""Resolve address strings to topics, sinks and stored datasets."""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from windrow.sources.archive import read_archive
from windrow.sources.kafka import KafkaTopic
from windrow.sources.topics import ConsoleSink, FolderTopic, Sink, Topic

_ARCHIVE_PREFIX = "archive:"


def open_topic(address: str) -> Topic:
    """Open a topic from a ``kafka://host:port,.../topic?option=value`` URL or a directory path."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address)
    topic_name = url.path.strip("/")
    if not url.netloc or not topic_name:
        raise ValueError(f"{address} does not name both brokers and a topic")
    return KafkaTopic(url.netloc, topic_name, dict(parse_qsl(url.query)))


def open_sink(address: str) -> Sink:
    """Open a topic as a sink, or the console sink if the address is ``console``."""
    return ConsoleSink() if address == "console" else open_topic(address)


def read_dataset(spark: SparkSession, address: str, schema: str) -> DataFrame:
    """Read Parquet files, such as a folder topic, or the raw archive at ``archive:path``."""
    if address.startswith(_ARCHIVE_PREFIX):
        return read_archive(spark, address.removeprefix(_ARCHIVE_PREFIX)).drop(
            "received_date"
        )
    return FolderTopic(address).read(spark, schema)
