"""SQL-defined jobs that run on topics and named catalog tables."""

from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from windrow.functions.json_text import get_member_text
from windrow.functions.strict_json import (
    allow_repeated_names,
    get_member,
    get_string_member,
    with_json_object,
)
from windrow.functions.user_code import load_from_folder, register_row_function
from windrow.operators.decoding import (
    JSON_OBJECT_COLUMNS,
    decode_readings,
    validate_rows,
    filter_valid_table_rows,
)
from windrow.schemas import MEASURES, RAW_MESSAGES, SQL_ROWS, TRAILING_SECONDS
from windrow.sources.catalog import (
    NamedTable,
    align_to_schema,
    parse_create_table,
    parse_insert,
    load_packaged_sql,
)
from windrow.sources.topics import Sink, Source, create_file_stream_reader
from windrow.streaming.batches import MicroBatch
from windrow.streaming.runner import (
    StreamSettings,
    make_sink_handler,
    run_batches,
    run_query,
    run_concurrently,
    run_topic,
)


def _load_sql(name: str) -> str:
    return load_packaged_sql(__package__, name)


def _read_text(*path_parts: str) -> str:
    return Path(*path_parts).read_text(encoding="utf-8")


def insert_features(
    spark: SparkSession,
    source: NamedTable,
    sink: NamedTable,
    quarantine: Sink,
    stream: StreamSettings,
    function: Callable | None = None,
    function_file: str | None = None,
    function_name: str = "extract_features",
) -> DataFrame:
    """Stream a source table through a feature UDF into a sink table and return the sink.

    The UDF takes project, sensor, timestamp string and ``doubles_json``, and returns a JSON string.
    It is either defined by the SQL in ``function_file`` or given as a ``function`` of pandas
    Series; the default adds the dew point. Rows whose ``doubles_json`` is not a JSON object are
    quarantined. The sink can be any file-based table with four columns; writes are exactly-once.
    """
    allow_repeated_names(spark)
    source.declare(spark, _load_sql("create_sensor_rows"))
    sink.declare(spark, _load_sql("create_feature_rows"))
    if function is not None:
        register_row_function(spark, function_name, function, "string")
    else:
        script = (
            _read_text(function_file)
            if function_file
            else _load_sql("create_feature_function")
        )
        for statement in filter(str.strip, script.split(";\n")):
            spark.sql(statement)

    source_df = create_file_stream_reader(spark, ordered=False).table(source.name)
    parsed_df = with_json_object(source_df, "doubles_json", "document")
    valid_df, invalid_df = validate_rows(
        parsed_df, ["document"], source_df.columns, source_df.columns, lambda df: df
    )
    _, query = parse_insert(_load_sql("insert_feature_rows"))
    writer = sink.stream_writer(
        spark.sql(query, {"function": function_name}, source=valid_df)
    )
    run_concurrently(
        spark,
        stream,
        insert=lambda settings: run_query(spark, writer, settings, sink.name),
        quarantine=lambda settings: run_batches(
            invalid_df, make_sink_handler(quarantine), settings
        ),
    )
    spark.catalog.refreshTable(sink.name)
    return spark.table(sink.name)


def _extract_payload_field(field: StructField) -> Column:
    """Extract a top-level payload field. String columns keep non-string values as raw JSON."""
    if not isinstance(field.dataType, StringType):
        return (
            get_member("document", field.name)
            .try_cast(field.dataType)
            .alias(field.name)
        )
    raw_json = F.nullif(get_member_text(F.col("payload"), field.name), F.lit("null"))
    string_value = F.coalesce(get_string_member("document", field.name), raw_json)
    return F.when(F.isnotnull("document"), string_value).alias(field.name)


def insert_between_topics(
    spark: SparkSession,
    code: str,
    source: Source,
    sink: Sink,
    quarantine: Sink,
    stream: StreamSettings,
    function_name: str = "extract_features",
    return_type: str = "string",
) -> None:
    """Run a user's SQL insert from one JSON topic into another, starting at the earliest message.

    The ``code`` folder contains ``source.sql`` and ``sink.sql``, which declare the topics as tables
    of their messages' top-level fields; ``insert.sql``; and ``features.py`` with a function of
    pandas Series that the insert can call by name. The whole folder is shipped to the executors.
    Payloads that are not JSON objects are quarantined.
    """
    source_name, source_schema = parse_create_table(_read_text(code, "source.sql"))
    sink_name, sink_schema = parse_create_table(_read_text(code, "sink.sql"))
    target, query = parse_insert(_read_text(code, "insert.sql"))
    if target.lower() != sink_name.lower():
        raise ValueError(f"the insert must go into {sink_name}, not into {target}")
    function = load_from_folder(spark, code, "features", function_name)
    register_row_function(spark, function_name, function, return_type)
    columns = [_extract_payload_field(field) for field in source_schema]

    def process_batch(batch: MicroBatch) -> None:
        parsed_df = with_json_object(batch.rows, "payload", "document")
        valid_df, invalid_df = validate_rows(
            parsed_df, JSON_OBJECT_COLUMNS, columns, batch.rows.columns, batch.hold
        )
        batch.deliver(invalid_df, quarantine)
        valid_df.createOrReplaceTempView(source_name)
        result_df = align_to_schema(valid_df.sparkSession.sql(query), sink_schema)
        message = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        batch.deliver(result_df.select(message.alias("payload")), sink)

    run_topic(spark, source, RAW_MESSAGES, process_batch, stream)


def stream_select(
    spark: SparkSession,
    source: Source,
    sink: Sink,
    stream: StreamSettings,
    query: str,
    schema: str = RAW_MESSAGES,
    function: Callable | None = None,
    function_name: str = "extract_features",
    return_type: str = "string",
) -> None:
    """Publish the results of a SQL query over the source, exposed as a temp view named ``topic``.

    The view has the given ``schema``. The query can call ``function`` by name as a UDF.
    """
    if function is not None:
        register_row_function(spark, function_name, function, return_type)

    def apply_query(topic_df: DataFrame) -> DataFrame:
        topic_df.createOrReplaceTempView("topic")
        return spark.sql(query)

    run_topic(spark, source, schema, make_sink_handler(sink), stream, apply_query)


def copy_rows(spark: SparkSession, source: NamedTable, sink: NamedTable) -> DataFrame:
    """Append the record columns of a source table, unchanged, to a sink table; return the sink."""
    for table in (source, sink):
        table.declare(spark, _load_sql("create_sensor_rows"))
    records_df = spark.table(source.name).select(*StructType.fromDDL(SQL_ROWS).names)
    records_df.write.insertInto(sink.name)
    return spark.table(sink.name)


def insert_sensor_means(
    spark: SparkSession,
    source: NamedTable,
    sink: NamedTable,
    seconds: int = TRAILING_SECONDS,
) -> DataFrame:
    """Append trailing means per sensor and timestamp to a feature table and return the table."""
    allow_repeated_names(spark)
    source.declare(spark, _load_sql("create_sensor_rows"))
    sink.declare(spark, _load_sql("create_sensor_means"))
    valid_df = filter_valid_table_rows(spark.table(source.name))
    spark.sql(
        _load_sql("insert_sensor_means"),
        {"sink": sink.name, "seconds": seconds},
        source=valid_df,
    )
    return spark.table(sink.name)


def apply_row_function(
    readings: DataFrame,
    function: Callable,
    function_name: str,
    return_type: str = "double",
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Register a UDF and call it from SQL to add a result column to typed readings.

    The UDF takes one pandas Series per measure, with NaN for missing or non-finite values.
    The result is null for rows on which it raises an exception.
    """
    spark = readings.sparkSession
    register_row_function(
        spark, function_name, function, return_type, null_on_error=True
    )
    arguments = ", ".join(f"`{name}`" for name in measures)
    query = f"SELECT *, `{function_name}`({arguments}) AS `{function_name}` FROM {{readings}}"
    return spark.sql(query, readings=decode_readings(readings, measures))
