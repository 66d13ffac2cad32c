"""Fixtures for input tables and a Spark session that exercises large-data code paths on small data."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import hypothesis
import pytest

from tests.brute_force import Tables
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.pipes import StreamHarness
from tests.runs import CASE_PARAMS, Result, run_query
from windrow.operators.chunks import MIN_CHUNK_ROWS_SETTING
from windrow.session import build_session

# Disable timing checks: background queries make per-example timings unreliable.
hypothesis.settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(spark_dir / "shared"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "4",
        # Force hot keys to split and groups to span Arrow batches with only a few hundred rows.
        MIN_CHUNK_ROWS_SETTING: "20",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> Tables:
    return Tables(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample(data_dir) -> Tables:
    return Tables(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def largest_sample(data_dir) -> Tables:
    return Tables(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Tables:
    tables_dir = tmp_path_factory.mktemp("odd")
    write_tables(tables_dir, generate_edge_case_tables())
    return Tables(tables_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Tables:
    tables_dir = tmp_path_factory.mktemp("empty")
    write_tables(tables_dir, {})
    return Tables(tables_dir)


@pytest.fixture
def tables(request, data) -> Tables:
    return request.getfixturevalue(data)


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def started_queries(request):
    """Run the selected tests' queries in background threads, since one query leaves most cores idle."""
    futures = {}
    with ThreadPoolExecutor(4) as pool:
        for item in request.session.items:
            if "result" in item.fixturenames:
                query, data, stretches = case = tuple(
                    map(item.callspec.params.get, CASE_PARAMS)
                )
                spark, input_tables = map(request.getfixturevalue, ("spark", data))
                futures[case] = pool.submit(
                    run_query, spark, query, input_tables.folder, stretches
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, query, data, stretches) -> Result:
    return started_queries[query, data, stretches].result()


@pytest.fixture
def pipes(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)
