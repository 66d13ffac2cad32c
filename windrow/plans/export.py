"""Run a predefined query by name and export the result."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from windrow.plans import (
    lateness,
    models,
    producers,
    record_streams,
    records,
    sliding,
    sliding_streams,
    trailing,
    trailing_streams,
)

_QUERY_MODULES = (
    trailing_streams,
    sliding_streams,
    record_streams,
    trailing,
    sliding,
    records,
    lateness,
    producers,
    models,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def export_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a predefined query on ``data_dir`` and write the result to a new Parquet directory."""
    queries = get_all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    queries[name](spark, data_dir).write.parquet(output)
