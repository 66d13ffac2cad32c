"""Explode open-schema JSON into rows and profile the fields that producers send."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.strict_json import (
    as_integer,
    as_number,
    json_type,
    members,
    with_json_object,
)

# The SQL source table has a column "<kind>_json" for each of these.
JSON_KINDS = ("doubles", "strings", "integers", "labels")


def _explode_map(
    key_alias: str, value_alias: str, columns: dict[str, Column]
) -> Column:
    """Explode ``columns`` into one (``key_alias``, ``value_alias``) row per entry."""
    pairs = (
        F.struct(F.lit(key).alias(key_alias), value.alias(value_alias))
        for key, value in columns.items()
    )
    return F.inline(F.array(*pairs))


def explode_json_fields(
    rows: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode the JSON columns of SQL source rows into one typed row per field.

    Numbers of kind ``integers`` go to ``integer_value`` losslessly; others go to ``number_value``.
    """
    json_columns = {kind: F.col(f"{kind}_json") for kind in JSON_KINDS}
    unpivoted = rows.select(
        *passthrough_columns, _explode_map("kind", "_text", json_columns)
    )
    exploded = with_json_object(unpivoted, "_text", "_object").select(
        *passthrough_columns,
        "kind",
        F.explode(members("_object")).alias("field_name", "_value"),
    )
    value = F.col("_value")
    is_integer_kind = F.col("kind") == "integers"
    is_string = F.col("_type") == "string"
    is_number = F.col("_type") == "number"
    return exploded.withColumn("_type", json_type(value)).select(
        *passthrough_columns,
        "kind",
        "field_name",
        F.when(is_string, value.cast("string")).alias("text_value"),
        F.when(is_number & is_integer_kind, as_integer(value)).alias("integer_value"),
        F.when(is_number & ~is_integer_kind, as_number(value)).alias("number_value"),
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count the messages per field name and JSON type, at the top level and in ``doubles``."""
    scopes = {"top": members("document"), "doubles": members("document", "doubles")}
    fields = (
        with_json_object(messages, "payload", "document")
        .select("arrival_seq", _explode_map("scope", "_members", scopes))
        .select(
            "arrival_seq", "scope", F.explode("_members").alias("field_name", "_value")
        )
    )
    return fields.groupBy(
        "scope", "field_name", json_type(F.col("_value")).alias("json_type")
    ).agg(
        F.count("*").alias("message_count"),
        F.min("arrival_seq").alias("first_seq"),
        F.max("arrival_seq").alias("last_seq"),
    )
