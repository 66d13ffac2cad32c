"""Compare every exact query with its brute-force reference and any DuckDB SQL equivalent."""

import duckdb
from pyspark.sql.types import StructType

from tests.brute_force import EXPECTED
from tests.compare import assert_same_rows, in_utc
from tests.odd_tables import TABLE_SCHEMAS
from tests.runs import parametrize_queries
from windrow.plans import (
    duckdb_sql,
    lateness,
    models,
    record_streams,
    sliding,
    sliding_streams,
    trailing,
    trailing_streams,
)
from windrow.plans.export import get_all_queries

SQL_BY_QUERY = {
    trailing.trailing_event_time_window: duckdb_sql.SHARED_TRAILING_MEANS,
    trailing.trailing_as_known_on_arrival: duckdb_sql.MEANS_KNOWN_ON_ARRIVAL,
    trailing.trailing_by_project_backfill: duckdb_sql.PROJECT_QUEUE_MEANS,
    trailing_streams.trailing_queue_snapshot: duckdb_sql.FINAL_QUEUE_MEMBERS,
    trailing.trailing_multi_horizon: duckdb_sql.MEANS_OVER_THREE_HORIZONS,
    trailing.trailing_measure_map: duckdb_sql.TRAILING_MEANS_PER_MEASURE,
    trailing.trailing_spread_features: duckdb_sql.TRAILING_SPREAD,
    trailing.trailing_deviation_alerts: duckdb_sql.DEVIATION_ALERTS,
    trailing.incremental_feature_refresh: duckdb_sql.REVISED_TRAILING_MEANS,
    sliding_streams.sliding_update_stream: duckdb_sql.PROJECT_WINDOWS,
    sliding.sliding_long_windows: duckdb_sql.HOUR_LONG_WINDOWS,
    sliding.sliding_by_project_backfill: duckdb_sql.WINDOWS_ON_LAST_ARRIVAL,
    sliding_streams.sliding_by_project_stream: duckdb_sql.CLOSED_PROJECT_WINDOWS,
    sliding_streams.sliding_crash_recovery: duckdb_sql.CLOSED_SHARED_WINDOWS,
    sliding.late_window_repair: duckdb_sql.REPAIRED_WINDOWS,
    sliding.sliding_partial_readings: duckdb_sql.WINDOWS_OF_PARTIAL_READINGS,
    sliding.sliding_custom_function: duckdb_sql.WINDOW_MEDIAN_AND_CHANGE,
    sliding.sliding_measure_map: duckdb_sql.WINDOW_MEANS_PER_MEASURE,
    sliding.same_timestamp_windows: duckdb_sql.MEANS_PER_STAMP,
    lateness.watermark_delay_sweep: duckdb_sql.LOSSES_BY_DELAY,
    record_streams.static_enrich_job: duckdb_sql.READINGS_WITH_CURRENT_SITE,
    record_streams.raw_archive_job: duckdb_sql.HOURLY_RECONCILIATION,
}

# One representative job for each type of streaming state.
STATEFUL_QUERIES = [
    trailing_streams.trailing_features_job,
    trailing_streams.trailing_idle_expiry_stream,
    trailing_streams.trailing_queue_snapshot,
    trailing_streams.resend_free_features_stream,
    trailing_streams.smoothing_state_function,
    trailing_streams.protobuf_feature_job,
    sliding_streams.sliding_features_job,
    sliding_streams.sliding_allowed_delay_stream,
    sliding_streams.sliding_update_stream,
    record_streams.feature_consumer_job,
    record_streams.feature_delivery_audit,
]


def test_only_approximate_and_model_queries_lack_brute_force_reference():
    assert set(get_all_queries().values()) - set(EXPECTED) == {
        lateness.approx_lateness_quantiles,
        sliding.approx_window_quantiles,
        sliding.approx_active_sensors,
        models.fault_classifier,
        models.live_model_inference,
    }


def _run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return [tuple(map(in_utc, row)) for row in conn.execute(sql).fetchall()]


@parametrize_queries(*EXPECTED)
def test_query_returns_expected_rows(query, tables, result):
    expected = EXPECTED[query]
    assert (
        result.schema.simpleString()
        == StructType.fromDDL(expected.schema).simpleString()
    )
    assert_same_rows(result.rows, expected.rows(tables))
    if query in SQL_BY_QUERY and tables.readings:
        assert_same_rows(
            result.rows, _run_duckdb_query(SQL_BY_QUERY[query], tables.folder)
        )


@parametrize_queries(*STATEFUL_QUERIES, on=["odd"], stretches=5)
def test_results_are_independent_of_batch_boundaries_and_restarts(
    query, tables, result
):
    assert_same_rows(result.rows, EXPECTED[query].rows(tables))


@parametrize_queries(
    sliding_streams.sliding_features_job,
    sliding_streams.sliding_by_project_stream,
    sliding_streams.sliding_allowed_delay_stream,
    on=["larger_sample"],
    stretches=3,
)
def test_batches_above_sort_threshold_close_expected_windows(query, tables, result):
    assert_same_rows(result.rows, EXPECTED[query].rows(tables))
