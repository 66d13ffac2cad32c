"""Builders for the JSON messages that the jobs publish."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.columns import evaluate_once, filter_finite_entries
from windrow.functions.json_text import (
    build_json_object,
    get_member_text,
    get_members_except,
)
from windrow.functions.strict_json import members

# Field names of the wire format.
DECLARED_FIELDS = ("project_guid", "id", "timestamp", "doubles")
FEATURE_PREFIX = "average_"
PROCESSED_FLAG = "processed"
ENVELOPE_FIELD = "f0"


def feature_name(measure: str) -> str:
    return FEATURE_PREFIX + measure


def build_reading_message() -> Column:
    """Serialize a typed reading as a raw JSON message, omitting null and non-finite measures."""
    record = F.struct(
        "project_guid",
        F.col("data_id").alias("id"),
        F.col("reading_time").alias("timestamp"),
        filter_finite_entries(F.col("doubles")).alias("doubles"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})


def build_feature_message(measures: Sequence[str]) -> Column:
    """Replace ``doubles`` in a valid ``payload`` with a ``features`` object of the row's means."""
    features = F.to_json(F.struct(*map(feature_name, measures)))
    return build_json_object(
        get_members_except(F.col("payload"), ["doubles", "features"]), features=features
    )


def with_flagged_message(parsed_df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``: the payload with ``doubles.processed`` set, in a single-field envelope.

    Also adds ``member_count``, the size of ``doubles`` including the flag. Both columns are null
    unless ``doubles`` is an object in the parsed ``document``.
    """
    measure_names = F.array_remove(
        F.map_keys(members("document", "doubles")), PROCESSED_FLAG
    )
    payload = F.col("payload")
    is_object = F.col("member_count").isNotNull()
    measures = get_members_except(F.col("_doubles"), [PROCESSED_FLAG])
    flagged_doubles = build_json_object(measures, **{PROCESSED_FLAG: F.lit("true")})
    record = build_json_object(
        get_members_except(payload, ["doubles"]), doubles=flagged_doubles
    )
    envelope = F.when(is_object, F.to_json(F.struct(record.alias(ENVELOPE_FIELD))))
    counted_df = parsed_df.withColumn("member_count", F.array_size(measure_names) + 1)
    extracted_df = counted_df.withColumn(
        "_doubles", F.when(is_object, get_member_text(payload, "doubles"))
    )
    return evaluate_once(extracted_df, {output_col: envelope}).drop("_doubles")
