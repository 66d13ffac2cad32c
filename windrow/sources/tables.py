"""Parquet output tables: date-partitioned tables for backfills and keyed tables for upserts."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windrow.functions.event_time import utc_date
from windrow.operators.sifting import split_by_bloom_filter
from windrow.storage import (
    NewFolder,
    discarding,
    exists,
    list_names,
    make_folder,
    get_total_bytes,
)

# Maps each timestamp column to the date partition column derived from it.
_DATE_PARTITION_COLUMNS = {
    "event_time": "event_date",
    "window_start": "window_date",
    "received_at": "received_date",
}

_VERSION = "table_version"
_SNAPSHOT_PREFIX = "snapshot."


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_day(df: DataFrame, path: str, timestamp_col: str) -> DataFrame:
    """Overwrite the partitions for the UTC dates in ``timestamp_col`` and return the full table.

    Rows are rebalanced by date so that not every task writes a file to every partition.
    Spark still splits a large partition across tasks.
    """
    date_col = _DATE_PARTITION_COLUMNS[timestamp_col]
    rebalanced_df = df.withColumn(date_col, utc_date(timestamp_col)).hint(
        "rebalance", date_col
    )
    return overwrite_partitions(rebalanced_df, path, date_col)


def get_partition_names(df: DataFrame, partition_col: str) -> list[str]:
    """Return the folder names of the date or hour partitions present in ``df``."""
    values_df = (
        df.select(partition_col).distinct().select(F.col(partition_col).cast("string"))
    )
    return [f"{partition_col}={value}" for (value,) in values_df.collect()]


class _Version(NamedTuple):
    number: int
    label: str
    path: str


class KeyedTable:
    """A merge-on-read table that supports upserts and exposes one row per key.

    Parquet has no in-place updates, and a full rewrite would make the cost of each upsert scale
    with table size. Instead, an upsert appends a numbered delta folder of changed rows to each
    affected partition, and reads take the latest row per key. Every ``compact_after`` upserts, a
    partition is compacted into a snapshot if its deltas total at least the size of the previous
    one. Unaffected partitions are never listed, read or written. Only one job may write at a time.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        partition_by: str | None = None,
        schema: StructType | None = None,
        compact_after: int = 20,
        rebalance: bool = True,
    ):
        """Keys must not move between partitions. ``schema`` is required if the table may be empty.

        ``rebalance`` can be disabled if each upsert task already covers only a few partitions.
        """
        self.path = path
        self.keys = list(keys)
        self._rebalance = rebalance
        self._partition_by = partition_by
        self._schema = schema
        self._compact_after = compact_after
        self._complete: set[str] = set()
        self._current: dict[str, list[NewFolder]] = defaultdict(list)
        self._superseded: dict[str, list[NewFolder]] = {}

    def _marker(self, label: str) -> str:
        return f"{self.path}/_complete/{label}"

    def _is_complete(self, spark: SparkSession, label: str) -> bool:
        """Return whether a write is committed to all its partitions. If not, readers ignore it."""
        if label not in self._complete and exists(spark, self._marker(label)):
            self._complete.add(label)
        return label in self._complete

    def _partitions(self, spark: SparkSession, folder: str) -> list[str]:
        return list_names(spark, folder) if self._partition_by else [""]

    def _versions(self, spark: SparkSession, partition: str) -> list[_Version]:
        folder = f"{self.path}/{partition}".rstrip("/")
        versions = []
        for name in list_names(spark, folder):
            number, _, label = name.removeprefix(f"{_VERSION}=").partition("-")
            versions.append(_Version(int(number), label, f"{folder}/{name}"))
        return versions

    def _needed(self, spark: SparkSession, partition: str) -> list[str]:
        """Return the paths of a partition's committed versions, from its latest snapshot onward."""
        versions = self._versions(spark, partition)
        if self._partition_by:
            versions = [
                version
                for version in versions
                if self._is_complete(spark, version.label)
            ]
        start = max(
            (v.number for v in versions if v.label.startswith(_SNAPSHOT_PREFIX)),
            default=0,
        )
        return [version.path for version in versions if version.number >= start]

    def _add(
        self, df: DataFrame, label: str, rebalance: bool = True
    ) -> dict[str, NewFolder]:
        """Append a version to each partition in ``df``, unless a previous attempt wrote it."""
        spark = df.sparkSession
        new_folders = {}
        partition_col = self._partition_by
        if partition_col and rebalance:
            df = df.hint("rebalance", partition_col)
        writer = df.write.partitionBy(partition_col) if partition_col else df.write
        with discarding(NewFolder(spark, self.path, "_pending")) as temp_folder:
            writer.parquet(temp_folder.path)
            if self._is_complete(spark, label):
                return new_folders
            for partition in self._partitions(spark, temp_folder.path):
                versions = self._versions(spark, partition)
                if all(version.label != label for version in versions):
                    next_version = versions[-1].number + 1 if versions else 0
                    make_folder(spark, f"{self.path}/{partition}")
                    new_folders[partition] = folder = temp_folder.child(partition)
                    folder.move_to(
                        f"{self.path}/{partition}/{_VERSION}={next_version:010}-{label}"
                    )
        if partition_col:
            make_folder(spark, self._marker(label))
        return new_folders

    def _needs_compaction(self, spark: SparkSession, partition: str) -> bool:
        base, *deltas = self._needed(spark, partition)
        if not deltas or len(deltas) % self._compact_after:
            return False
        return sum(
            get_total_bytes(spark, delta) for delta in deltas
        ) >= get_total_bytes(spark, base)

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION))
        )
        return df.withColumn("_age", row_number).filter(F.col("_age") == 1).drop("_age")

    def _in_largest_version(
        self, spark: SparkSession, version_paths: list[list[str]]
    ) -> Column:
        """Return a predicate matching rows from each partition's largest version by byte size."""

        def get_largest(paths: list[str]) -> str:
            if len(paths) == 1:
                return paths[0]
            return max(paths, key=lambda path: get_total_bytes(spark, path))

        cols = [name for name in (self._partition_by, _VERSION) if name]
        folder_names = (
            F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in cols
        )
        suffixes = (
            get_largest(paths).split("/")[-len(cols) :]
            for paths in version_paths
            if paths
        )
        return F.concat_ws("/", *folder_names).isin(
            ["/".join(suffix) for suffix in suffixes]
        )

    def partitions(self, spark: SparkSession) -> list[str]:
        """Return the folder names of the existing partitions."""
        return self._partitions(spark, self.path)

    def read(
        self,
        spark: SparkSession,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Return the latest row per key from the given partitions (all by default).

        ``key_filter`` selects keys before deduplication. Without it, rows in a partition's largest
        version are only deduplicated, and thus shuffled, if their key may exist in another version.
        """
        if partitions is None:
            partitions = self.partitions(spark)
        version_paths = [self._needed(spark, partition) for partition in partitions]
        if not any(version_paths) and self._schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        if not any(version_paths):
            return spark.createDataFrame([], self._schema).limit(0)
        reader = spark.read if self._schema is None else spark.read.schema(self._schema)
        paths = (path for partition_paths in version_paths for path in partition_paths)
        df = reader.option("basePath", self.path).parquet(*paths)
        if max(map(len, version_paths)) == 1:
            return (key_filter(df) if key_filter else df).drop(_VERSION)
        if key_filter:
            return self._newest(key_filter(df)).drop(_VERSION)
        in_largest = self._in_largest_version(spark, version_paths)
        other_df = df.filter(~in_largest)
        candidates_df, unique_df = split_by_bloom_filter(
            df.filter(in_largest), other_df, self.keys
        )
        return unique_df.union(self._newest(candidates_df.union(other_df))).drop(
            _VERSION
        )

    def write(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df``, which must have unique keys. An already written ``label`` is skipped."""
        spark = df.sparkSession
        new_folders = self._add(df, label or uuid.uuid4().hex, self._rebalance)
        for partition, folder in new_folders.items():
            self._current[partition].append(folder)
        if to_compact := [
            name for name in new_folders if self._needs_compaction(spark, name)
        ]:
            snapshot_df = self.read(spark, partitions=to_compact)
            # Without a rebalance, compaction would write as many files as it read.
            self.replace(
                snapshot_df if self._partition_by else snapshot_df.hint("rebalance")
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        Superseded folders written by this instance are deleted one snapshot later, so that
        in-flight reads can finish.
        """
        for partition, snapshot in self._add(
            df, _SNAPSHOT_PREFIX + uuid.uuid4().hex
        ).items():
            for folder in self._superseded.get(partition, ()):
                folder.discard()
            self._superseded[partition] = self._current[partition]
            self._current[partition] = [snapshot]
