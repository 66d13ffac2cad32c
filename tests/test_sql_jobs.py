"""Tests for SQL jobs with user-defined tables and functions. Malformed inputs are synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force.inputs import instant
from tests.compare import JsonMatcher, assert_rows
from tests.pipes import raw
from windrow.jobs import sql_tables
from windrow.schemas import SQL_ROWS
from windrow.sources.catalog import NamedTable


def _row(doubles_json: str, project: str = "a"):
    return project, "s", None, doubles_json, None, None, None


def _tables(pipes, prefix: str, ddl_path: str | None = None):
    source = NamedTable(f"{prefix}_source", pipes.source.path)
    return source, NamedTable(f"{prefix}_sink", pipes.path("features"), ddl_path)


def test_sql_insert_is_idempotent_on_replay(spark, pipes):
    args = (
        spark,
        *_tables(pipes, "replayed"),
        pipes.quarantine,
        pipes.stream,
        lambda *cols: cols[3],
    )
    pipes.publish([_row("{}"), _row("{")], SQL_ROWS)
    sql_tables.insert_features(*args)
    pipes.lose_last_commit("insert")
    pipes.lose_last_commit("quarantine")
    assert_rows(sql_tables.insert_features(*args), [("a", "s", None, "{}")])
    assert_rows(pipes.quarantined("doubles_json", "status"), [("{", "bad_json")])


@pytest.mark.parametrize("layout", ["parquet", "orc PARTITIONED BY (result)"])
def test_insert_supports_custom_sink_and_sql_udf(spark, pipes, tmp_path, layout):
    (tmp_path / "sink.sql").write_text(
        "CREATE TABLE IF NOT EXISTS IDENTIFIER(:name)"
        f" (p STRING, s STRING, t STRING, result STRING) USING {layout} LOCATION :location"
    )
    (tmp_path / "function.sql").write_text(
        "CREATE OR REPLACE TEMPORARY FUNCTION label(p STRING, s STRING, t STRING, d STRING)"
        " RETURN concat(p, length(d))"
    )
    tables = _tables(pipes, layout.split()[0], str(tmp_path / "sink.sql"))
    udf_kwargs = {
        "function_file": str(tmp_path / "function.sql"),
        "function_name": "label",
    }
    for batch in ([_row("{}")] * 2, [_row("{ }", "b")]):
        pipes.publish(batch, SQL_ROWS)
        sink_df = sql_tables.insert_features(
            spark, *tables, pipes.quarantine, pipes.stream, **udf_kwargs
        )
        pipes.lose_last_commit("insert")
    assert_rows(sink_df.select("p", "result"), [("a", "a2"), ("a", "a2"), ("b", "b3")])


def test_insert_failure_stops_quarantine_stream(spark, pipes):
    pipes.publish([_row("{}")], SQL_ROWS)
    args = (
        spark,
        *_tables(pipes, "failing"),
        pipes.quarantine,
        replace(pipes.stream, follow=True),
    )
    with pytest.raises(StreamingQueryException, match="IndexError"):
        sql_tables.insert_features(*args, lambda *cols: cols[9])
    assert not spark.streams.active


def test_insert_between_topics_loads_code_directory(spark, pipes):
    files = {
        "source.sql": "-- The raw topic.\n"
        "create table readings (id STRING, doubles MAP<STRING, DOUBLE>);",
        "sink.sql": "CREATE TABLE results (name STRING, doubled DOUBLE)",
        "insert.sql": "INSERT INTO results SELECT id, double_it(doubles.humidity) FROM readings;\n",
        "features.py": "def double_it(x):\n    from factors import TWO\n    return TWO * x",
        "factors.py": "TWO = 2",
    }
    Path(pipes.path("code")).mkdir()
    for name, text in files.items():
        Path(pipes.path("code"), name).write_text(text)
    topics = (pipes.source, pipes.sink, pipes.quarantine)
    invalid_message = (2, instant(0), "a", "[]")
    for batch in ([raw(1, 0, 10, id=7), invalid_message], [raw(3, 0, 20, id=None)]):
        pipes.publish_raw(batch)
        sql_tables.insert_between_topics(
            spark, pipes.path("code"), *topics, pipes.stream, "double_it", "double"
        )
        pipes.lose_last_commit()
    expected = [{"name": "7", "doubled": 20.0}, {"name": None, "doubled": 40.0}]
    assert_rows(pipes.delivered("*"), zip(map(JsonMatcher, expected)))
    assert_rows(pipes.quarantined("*"), [(*invalid_message, "bad_json")])


def test_stream_select_supports_udf(spark, pipes):
    def extract_field_names(payloads):
        return payloads.map(lambda payload: json.dumps(sorted(json.loads(payload))))

    pipes.publish_raw([raw(1, 0, 10), raw(2, 0, 10, "other")])
    query = "SELECT extract_features(payload) AS result FROM topic WHERE msg_key = 'a'"
    topics = pipes.source, pipes.sink
    sql_tables.stream_select(
        spark, *topics, pipes.stream, query, function=extract_field_names
    )
    assert_rows(
        pipes.delivered("result"),
        [(JsonMatcher(["doubles", "project_guid", "timestamp"]),)],
    )
