"""Tests for physical plan properties that determine query performance at scale."""

import re

import pytest

from tests.pipes import raw
from windrow.jobs.sliding import publish_sliding_features
from windrow.jobs.trailing import publish_trailing_features
from windrow.plans import lateness, producers, records, sliding, trailing


def _capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def explained_writes(spark, monkeypatch):
    """Print the plan of every DataFrame written by this session or by a stream it starts."""
    dataframe_class = type(spark.range(0))
    original_write = dataframe_class.write.fget
    conf_key = "spark.windrow.tests.explain"

    def explain_and_get_writer(df):
        if df.sparkSession.conf.get(conf_key, None):
            df.explain("formatted")
        return original_write(df)

    monkeypatch.setattr(dataframe_class, "write", property(explain_and_get_writer))
    spark.conf.set(conf_key, "yes")
    yield
    spark.conf.unset(conf_key)


@pytest.mark.usefixtures("explained_writes")
@pytest.mark.parametrize(
    "query",
    [
        trailing.trailing_event_time_window,
        trailing.trailing_multi_horizon,
        trailing.trailing_spread_features,
        trailing.trailing_deviation_alerts,
        trailing.approx_day_trailing_mean,
        sliding.sliding_long_windows,
        sliding.sliding_partial_readings,
        sliding.same_timestamp_windows,
        sliding.approx_window_quantiles,
        sliding.approx_active_sensors,
        lateness.approx_lateness_quantiles,
        records.payload_field_profile,
        producers.fault_rates_by_sender,
        producers.sensor_outages,
    ],
    ids=lambda query: query.__name__,
)
def test_aggregates_run_in_jvm_with_partial_aggregation(spark, odd, capsys, query):
    plan = _capture_plan(query(spark, odd.folder), capsys)
    assert "partial_" in plan
    for forbidden in ("Python", "Arrow", "SinglePartition", "Cartesian", "NestedLoop"):
        assert forbidden not in plan


@pytest.mark.parametrize(
    "query",
    [
        records.payload_field_profile,
        records.decode_sql_rows,
        producers.fault_rates_by_sender,
    ],
    ids=lambda query: query.__name__,
)
def test_json_is_parsed_once(spark, odd, capsys, query):
    assert _capture_plan(query(spark, odd.folder), capsys).count("parseJson") == 1


def test_unused_columns_are_pruned(spark, odd, capsys):
    plan = _capture_plan(sliding.approx_active_sensors(spark, odd.folder), capsys)
    assert "struct<project_guid:string,sensor_id:string,reading_time:string>" in plan


def _steps(plans: str, operator_type: str) -> list[str]:
    """Return the plan details for every operator of the given type."""
    return re.findall(rf"^\(\d+\) \w*{operator_type}.*(?:\n.+)*", plans, re.MULTILINE)


@pytest.mark.usefixtures("explained_writes")
def test_backfill_uses_hash_aggregation_and_rebalances_by_day(spark, odd, capsys):
    sliding.sliding_by_project_backfill(spark, odd.folder)
    plan = capsys.readouterr().out
    assert "SortAggregate" not in plan and "REBALANCE" in plan
    assert not any("data_id" in node for node in _steps(plan, "Aggregate"))


@pytest.mark.usefixtures("explained_writes")
@pytest.mark.parametrize(
    ("job", "kinds"),
    [
        (publish_sliding_features, ["Window", "Aggregate"]),
        (publish_trailing_features, ["Arrow"]),
    ],
)
def test_payload_is_pruned_from_window_aggregate_and_python_nodes(
    spark, pipes, capsys, job, kinds
):
    pipes.publish_raw([raw(1, 0, 10), raw(2, 30, 10)])
    job(spark, pipes.source, pipes.sink, pipes.quarantine, pipes.stream)
    plans = capsys.readouterr().out
    assert "SortAggregate" not in plans
    for kind in kinds:
        assert _steps(plans, kind) and not any(
            "payload" in node for node in _steps(plans, kind)
        )
