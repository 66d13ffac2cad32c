"""Batch plans for validating, decoding and profiling records."""

from contextlib import suppress
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.user_code import load_from_file
from windrow.jobs import sql_tables, validation
from windrow.operators import fields
from windrow.operators.decoding import OK, decode_envelopes, decode_readings
from windrow.plans.workspace import Workspace
from windrow.schemas import MEASURES, SENSOR_KEYS


def validate_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw message's validation status: ``ok``, or the first error found."""
    workspace = Workspace(spark, data_dir)
    messages = workspace.table("raw_messages", spread=True)
    validated = validation.validate_messages(messages, workspace.path("messages"))
    return validated.select("arrival_seq", "status")


def fail_fast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run fail-fast validation and report the first invalid message and how many passed."""
    workspace = Workspace(spark, data_dir)
    reports = workspace.topic("reports")
    with suppress(validation.InvalidMessageError):
        validation.check_strictly(
            workspace.table("raw_messages"), workspace.topic("passed"), reports
        )
    return reports.read(spark).select(
        "failed", "first_bad_seq", "first_bad_payload", "passed_count", "blocked_count"
    )


def decode_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid raw messages into typed rows, keeping undeclared fields as JSON."""
    workspace = Workspace(spark, data_dir)
    messages = workspace.table("raw_messages", spread=True)
    decoded = validation.select_clean_rows(
        validation.store_decoded_messages(messages, workspace.path("typed"))
    )
    metadata_columns = [
        "arrival_seq",
        "project_guid",
        "record_id",
        "event_time",
        "event_ms",
    ]
    return decoded.select(*metadata_columns, *MEASURES, "extra_count", "extra_json")


def unwrap_flagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract flagged readings from the feature topic's envelopes and deduplicate them."""
    decoded = decode_envelopes(Workspace(spark, data_dir).table("feature_messages"))
    metadata_columns = [
        "arrival_seq",
        "readable",
        "project_guid",
        "record_id",
        "reading_time",
    ]
    return decoded.select(*metadata_columns, *MEASURES, "processed").distinct()


def protobuf_decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each Protobuf frame into a typed record, or flag it as unreadable."""
    workspace = Workspace(spark, data_dir)
    records = validation.store_decoded_frames(
        workspace.table("proto_frames"), workspace.path("typed")
    )
    readable = (F.col("status") == OK).alias("readable")
    metadata_columns = [
        "arrival_seq",
        readable,
        "project_guid",
        "data_id",
        "reading_time",
    ]
    measure_count = F.array_size(F.map_keys("doubles")).alias("measure_count")
    return decode_readings(records).select(*metadata_columns, measure_count, *MEASURES)


def unify_record_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine records from all three source schemas into one typed table."""
    workspace = Workspace(spark, data_dir)
    unified = validation.unify_records(
        workspace.table("raw_messages", spread=True),
        workspace.table("sensor_readings"),
        workspace.table("sql_sensor_rows"),
        workspace.path("records"),
    )
    metadata_columns = ["source", "project_guid", "record_id", "event_time"]
    return validation.select_clean_rows(unified).select(*metadata_columns, *MEASURES)


def decode_sql_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the SQL source table's four JSON columns into one typed row per field."""
    sensor_rows = Workspace(spark, data_dir).table("sql_sensor_rows", spread=True)
    return fields.explode_json_fields(sensor_rows, [*SENSOR_KEYS, "reading_time"])


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and measures observed in raw payloads, with their JSON types."""
    return fields.profile_fields(
        Workspace(spark, data_dir).table("raw_messages", spread=True)
    )


def table_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the SQL source table to the sink table and return the sink's contents."""
    workspace = Workspace(spark, data_dir)
    source = workspace.named_table("sql_sensor_rows")
    sink = workspace.named_table("copied_rows")
    return sql_tables.copy_rows(spark, source, sink)


def row_feature_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's dew point with a UDF loaded from a file and called from SQL."""
    readings = Workspace(spark, data_dir).table("sensor_readings")
    with resources.as_file(resources.files("windrow.examples") / "climate.py") as path:
        dew_point_fn = load_from_file(str(path), "dew_point")
    features = sql_tables.apply_row_function(readings, dew_point_fn, "dew_point")
    return features.select("arrival_seq", "project_guid", "dew_point")
