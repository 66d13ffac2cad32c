"""Strict JSON (RFC 8259) parsing with an open schema, built on Spark's variant type.

Parsing into a struct drops undeclared fields and coerces numbers and objects to strings. Instead,
each string is parsed once into a variant, and each accessor returns null unless the member has the
requested JSON type.
"""

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.columns import evaluate_once

_WHITE_SPACE = " \t\r\n"
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_repeated_names(spark: SparkSession) -> None:
    """Make Spark keep the last value of a duplicate JSON key instead of rejecting the document.

    Every job that parses JSON calls this first.
    """
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, a *document* for the accessors below; null unless given a JSON object."""
    if df.sparkSession.conf.get(_ALLOW_DUPLICATE_KEYS_CONF) != "true":
        warnings.warn(
            "repeated names are rejected without allow_repeated_names()", stacklevel=2
        )
    json_str = F.col(input_col)
    # Spark's parser ignores anything after the first value. Parse "[json_str, checksum]"
    # and verify that the second element is the checksum to rule out trailing content.
    checksum = F.xxhash64(json_str)
    wrapped_json = F.concat(
        F.lit("["), json_str, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    is_object = F.ltrim(json_str, F.lit(_WHITE_SPACE)).startswith(
        "{"
    ) & F.is_valid_utf8(json_str)
    parsed_df = df.withColumn(
        output_col, F.when(is_object, F.try_parse_json(wrapped_json))
    )
    is_fully_parsed = F.try_variant_get(output_col, "$[1]", "bigint") == checksum
    return evaluate_once(
        parsed_df, {output_col: F.when(is_fully_parsed, F.col(output_col))}
    )


def _get(document_col: str, names: Sequence[str], target_type: str) -> Column:
    path = "".join(f"['{name}']" if '"' in name else f'["{name}"]' for name in names)
    return F.try_variant_get(document_col, f"$[0]{path}", target_type)


def get_member(document_col: str, *names: str) -> Column:
    """Return the variant at the exact key path ``names``, or null if any key is missing."""
    return _get(document_col, names, "variant")


def members(document_col: str, *names: str) -> Column:
    """Return the object at path ``names`` as a map of variants, or null if it is not an object."""
    return _get(document_col, names, "map<string, variant>")


def get_string_member(document_col: str, *names: str) -> Column:
    """Return a JSON string member. Any value casts to string, but only strings cast to binary."""
    return _get(document_col, names, "binary").cast("string")


def as_boolean(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.cast("boolean"))


def as_number(value: Column) -> Column:
    """Convert a finite JSON number to a double. Quoted numbers and booleans become null."""
    return F.to_json(value).try_cast("double")


def as_integer(value: Column) -> Column:
    """Convert a JSON number in any notation to a bigint, or null if it does not fit exactly."""
    decimal_value = F.to_json(value).try_cast("decimal(38, 19)")
    int_value = decimal_value.try_cast("bigint")
    return F.when(
        (decimal_value == int_value) & (int_value.cast("double") == as_number(value)),
        int_value,
    )


def filter_numeric_entries(variant_map: Column) -> Column:
    """Convert a map of variants to a map of doubles, keeping only finite numbers."""
    numeric_map = F.transform_values(variant_map, lambda _, value: as_number(value))
    return F.map_filter(numeric_map, lambda _, value: value.isNotNull())


def json_type(value: Column) -> Column:
    """Return a value's JSON type: null, boolean, number, string, array or object."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (schema == "VOID"), "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def drop_map_keys(variant_map: Column, keys: Sequence[str]) -> Column:
    return F.map_filter(variant_map, lambda key, _: ~key.isin(*keys))
