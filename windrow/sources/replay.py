"""Replay a stored table to a streaming job in arrival order."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.operators.chunks import CHUNK, Chunks
from windrow.session import session_settings
from windrow.sources.topics import FolderTopic
from windrow.storage import NewFolder, list_names, rename

REPLAY_RANGES_SETTING = "spark.windrow.replayStretches"

# This percentile_approx accuracy keeps each range within 10% of its target size.
_ACCURACY_PER_RANGE = 20

# Parquet files split only at row group boundaries, so small row groups balance a batch across tasks.
_ROW_GROUP_BYTES = 8 * 2**20

# A task only falls back to sorting rows by range, which may spill, once it has this many files open.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def replay(
    df: DataFrame, topic: FolderTopic, num_ranges: int = 1, columns: Sequence[str] = ()
) -> Iterator[str]:
    """Publish ``df``, optionally limited to ``columns``, in consecutive ``arrival_seq`` ranges.

    Yields after each range, and once for empty input, so the caller can run its job. If set in the
    session, ``REPLAY_RANGES_SETTING`` overrides ``num_ranges``. Rows are written once, without a
    shuffle, to a hidden staging directory, and each range is then moved into the topic in order.
    Each range has roughly one or more files per core.
    """
    spark = df.sparkSession
    columns = columns or df.columns
    num_ranges = int(spark.conf.get(REPLAY_RANGES_SETTING, str(num_ranges)))
    percentiles = [(i + 1) / num_ranges for i in range(num_ranges)]
    upper_bounds_expr = F.percentile_approx(
        "arrival_seq", percentiles, max(_ACCURACY_PER_RANGE * num_ranges, 1000)
    )
    row_count, upper_bounds = df.agg(F.count("*"), upper_bounds_expr).first()
    staging_dir = NewFolder(spark, topic.path, "_replay")
    if not row_count:
        topic.write(df.select(*columns), staging_dir.unique_id)
        yield staging_dir.unique_id
        return

    cores = spark.sparkContext.defaultParallelism
    split_points = [bound + 1 for bound in upper_bounds[:-1]]
    chunked_df = Chunks.at(split_points).assign(df)
    range_id = F.lpad((F.col(CHUNK) + len(split_points)).cast("string"), 10, "0").alias(
        "stretch"
    )
    writer = chunked_df.select(*columns, range_id).write.partitionBy("stretch")
    max_records_per_file = math.ceil(1.1 * row_count / num_ranges / cores)
    writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
    with session_settings(spark, _CONCURRENT_WRITER_SETTINGS):
        writer.option("maxRecordsPerFile", max_records_per_file).parquet(
            staging_dir.path
        )
    for partition_dir in list_names(spark, staging_dir.path):
        label = f"{staging_dir.unique_id}-{partition_dir.partition('=')[2]}"
        rename(spark, f"{staging_dir.path}/{partition_dir}", f"{topic.path}/{label}")
        yield label
    staging_dir.discard()
