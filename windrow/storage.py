"""Utilities for the cluster's shared file system: temporary folders and atomic writes."""

import copy
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A function that materializes a DataFrame, such as :func:`stage`.
Stage = Callable[[DataFrame], DataFrame]


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless the path already exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_filesystem(spark, source)
    if not fs.rename(source_path, _resolve_filesystem(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


class NewFolder:
    """A uniquely named folder that holds no pre-existing data and is therefore safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.unique_id = uuid.uuid4().hex
        self.path = f"{parent.rstrip('/')}/{label}-{self.unique_id}"

    def child(self, name: str) -> "NewFolder":
        """Return a subfolder, which is also safe to delete."""
        subfolder = copy.copy(self)
        subfolder.path = f"{self.path}/{name}".rstrip("/")
        return subfolder

    def move_to(self, target: str) -> None:
        rename(self._spark, self.path, target)
        self.path = target

    def discard(self) -> None:
        fs, hadoop_path = _resolve_filesystem(self._spark, self.path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def discard_at_exit(self) -> None:
        fs, hadoop_path = _resolve_filesystem(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which is shared by all executors."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="windrow-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, label: str) -> NewFolder:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    folder = NewFolder(spark, f"{get_shared_folder(spark).rstrip('/')}/windrow", label)
    make_folder(spark, folder.path)
    folder.discard_at_exit()
    return folder


def _stage_to_parquet(folder: NewFolder, rows: DataFrame) -> DataFrame:
    path = f"{folder.path}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a temporary folder and return a DataFrame that reads from it.

    This avoids recomputation downstream, survives executor loss, and gives Spark accurate
    size statistics for choosing a join strategy.
    """
    return _stage_to_parquet(create_temp_folder(rows.sparkSession, "stage"), rows)


@contextmanager
def discarding(folder: NewFolder) -> Iterator[NewFolder]:
    """Delete the folder and any remaining contents when the ``with`` block exits."""
    try:
        yield folder
    finally:
        folder.discard()


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`stage` whose files are deleted when the ``with`` block exits."""
    with discarding(create_temp_folder(spark, "stage")) as folder:
        yield partial(_stage_to_parquet, folder)


def write_once(
    spark: SparkSession, writer: DataFrameWriter, path: str
) -> NewFolder | None:
    """Write to ``path`` atomically, unless a previous attempt already did.

    Files are written to a hidden sibling folder that is then renamed. The rows are computed
    even when ``path`` exists, because a replayed micro-batch must pass through its stateful
    operators again. Returns the folder if this call created it, otherwise ``None``.
    """
    temp_folder = NewFolder(spark, path.rpartition("/")[0], "_pending")
    try:
        writer.parquet(temp_folder.path)
        if not exists(spark, path):
            temp_folder.move_to(path)
            return temp_folder
    except Exception:
        temp_folder.discard()
        raise
    temp_folder.discard()
    return None
