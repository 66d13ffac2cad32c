"""End-to-end pipeline: publisher, feature job and consumer, connected by two topics."""

import time
from dataclasses import replace

from pyspark.sql import SparkSession

from windrow.jobs.consumer import consume_features
from windrow.jobs.ingestion import publish_readings
from windrow.jobs.trailing import publish_trailing_features
from windrow.sources.topics import Sink, Source, Topic
from windrow.streaming.runner import StreamSettings


def run_feature_flow(
    spark: SparkSession,
    source: Source,
    raw_topic: Topic,
    feature_topic: Topic,
    log: Sink,
    quarantine: Sink,
    stream: StreamSettings,
) -> None:
    """Publish typed readings as JSON, add the trailing features, and log the decoded result.

    The stages run sequentially, each processing all available input from its own checkpoint.
    """
    drain_settings = replace(stream, follow=False)
    publisher_settings, feature_settings, consumer_settings = map(
        drain_settings.part, ("publisher", "features", "consumer")
    )
    while True:
        publish_readings(spark, source, raw_topic, publisher_settings)
        publish_trailing_features(
            spark, raw_topic, feature_topic, quarantine, feature_settings
        )
        consume_features(
            spark, feature_topic, log, quarantine, consumer_settings, from_start=True
        )
        if not stream.follow:
            return
        time.sleep(stream.interval_seconds or 1)
