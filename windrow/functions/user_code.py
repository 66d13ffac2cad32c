"""Load user-defined feature functions from a file or directory and register them as SQL UDFs."""

import importlib.util
import io
import logging
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path
from typing import Any

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from windrow.storage import create_temp_folder, write_file


def load_from_file(path: str, attr_name: str) -> Any:
    """Load a Python file as a module and return its ``attr_name`` attribute.

    The module is not made importable, so Spark pickles its functions by value for the executors.
    """
    spec = importlib.util.spec_from_file_location(f"user_code_{uuid.uuid4().hex}", path)
    if spec is None:
        raise ValueError(f"{path} is not a Python file")
    module = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(module)
    return getattr(module, attr_name)


def load_from_folder(
    spark: SparkSession, source_dir: str, module_name: str, attr_name: str
) -> Any:
    """Ship ``source_dir`` to the executors and return ``attr_name`` from one of its modules.

    The archive includes each file both at its root and inside a package, so that the modules can
    import each other with either absolute or relative imports.
    """
    package = f"user_code_{uuid.uuid4().hex}"
    zip_buffer = io.BytesIO()
    paths = (
        path
        for path in Path(source_dir).rglob("*")
        if path.is_file() and path.suffix != ".pyc"
    )
    files = {
        path.relative_to(source_dir).as_posix(): path.read_bytes() for path in paths
    }
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for relative_path, data in ({"__init__.py": b""} | files).items():
            archive.writestr(relative_path, data)
            archive.writestr(f"{package}/{relative_path}", data)
    archive_path = f"{create_temp_folder(spark, 'code').path}/{package}.zip"
    write_file(spark, archive_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
    return getattr(importlib.import_module(f"{package}.{module_name}"), attr_name)


def register_row_function(
    spark: SparkSession,
    name: str,
    function: Callable[..., pd.Series],
    return_type: str,
    null_on_error: bool = False,
) -> None:
    """Register ``function`` as a pandas UDF for use in SQL. It receives one Series per argument.

    An exception fails the job unless ``null_on_error`` is set. In that case the batch is
    recursively bisected to isolate the failing rows, and only those rows return null.
    """

    def apply_batch(*columns: pd.Series) -> pd.Series:
        try:
            return pd.Series(function(*columns))
        except Exception as error:
            if not null_on_error:
                raise
            num_rows = len(columns[0])
            if num_rows <= 1:
                logging.getLogger(__name__).warning(
                    "%s gives null for a row: %r", name, error
                )
                return pd.Series([None] * num_rows, dtype=object)
        halves = (slice(num_rows // 2), slice(num_rows // 2, num_rows))
        results = [
            apply_batch(*(c.iloc[half].reset_index(drop=True) for c in columns))
            for half in halves
        ]
        return pd.concat(
            [result.astype(object) for result in results], ignore_index=True
        )

    spark.udf.register(name, F.pandas_udf(apply_batch, return_type))
