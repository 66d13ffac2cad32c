"""Helpers for running predefined queries and testing their results."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tests.compare import collect_rows
from windrow.sources.replay import REPLAY_RANGES_SETTING

CASE_PARAMS = ("query", "data", "stretches")


class Result(NamedTuple):
    schema: StructType
    rows: list[tuple]

    def select(self, *columns: str) -> list[tuple]:
        indexes = [self.schema.names.index(column) for column in columns]
        return [tuple(row[index] for index in indexes) for row in self.rows]


def parametrize_queries(
    *queries: Callable,
    on: Sequence[str] = ("odd", "sample", "empty"),
    stretches: int = 2,
):
    """Parametrize a test by query and dataset, exposed via the ``result`` and ``tables`` fixtures."""
    cases = [(query, dataset, stretches) for dataset in on for query in queries]
    case_ids = [f"{query.__name__}-{dataset}" for query, dataset, _ in cases]
    return pytest.mark.parametrize(CASE_PARAMS, cases, ids=case_ids)


def run_query(
    spark: SparkSession, query: Callable, folder: str, stretches: int
) -> Result:
    session = spark.newSession()
    session.conf.set(REPLAY_RANGES_SETTING, stretches)
    result = query(session, folder)
    return Result(result.schema, collect_rows(result))
