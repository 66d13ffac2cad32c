"""Declare tables and topics from SQL DDL files, and insert into them."""

import json
import re
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from windrow.storage import qualify_path

# Spark's catalog does not support topics, and INSERT does not accept streams. The prefixes of these
# two statements are therefore parsed here; Spark parses the column definitions and the query.
_COMMENTS = r"(?:\s|--[^\n]*)*"
_CREATE_TABLE_PATTERN = re.compile(
    rf"{_COMMENTS}CREATE\s+TABLE\s+(\w+)\s*\((.*)\)[\s;]*", re.I | re.S
)
_INSERT_PATTERN = re.compile(
    rf"{_COMMENTS}INSERT\s+INTO\s+(\S+)\s(.*?)[\s;]*", re.I | re.S
)


def load_packaged_sql(package: str, name: str) -> str:
    """Return the text of ``sql/<name>.sql`` in a package."""
    return (
        resources.files(package)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def parse_create_table(statement: str) -> tuple[str, StructType]:
    """Parse ``CREATE TABLE name (columns)`` into a table name and schema."""
    if not (match := _CREATE_TABLE_PATTERN.fullmatch(statement)):
        raise ValueError(f"expected CREATE TABLE name (columns), not: {statement}")
    return match[1], StructType.fromDDL(match[2])


def parse_insert(statement: str) -> tuple[str, str]:
    """Parse ``INSERT INTO target query`` into a target and query."""
    if not (match := _INSERT_PATTERN.fullmatch(statement)):
        raise ValueError(f"expected INSERT INTO table query, not: {statement}")
    return match[1], match[2]


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match ``schema``, as a SQL INSERT does."""
    renamed_df = df.toDF(*schema.names)
    return renamed_df.select(
        [renamed_df[i].cast(field.dataType) for i, field in enumerate(schema)]
    )


@dataclass(frozen=True)
class NamedTable:
    name: str
    location: str

    definition: str | None = None
    """Path to a SQL file overriding the job's DDL, run with parameters ``:name`` and ``:location``."""

    def declare(self, spark: SparkSession, default_sql: str) -> None:
        ddl = (
            Path(self.definition).read_text(encoding="utf-8")
            if self.definition
            else default_sql
        )
        spark.sql(
            ddl,
            args={"name": self.name, "location": qualify_path(spark, self.location)},
        )

    def stream_writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends using the declared table's schema, format and partitioning."""
        spark = stream_df.sparkSession
        describe_df = spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": self.name}
        )
        metadata = json.loads(describe_df.first()[0])
        aligned_df = align_to_schema(stream_df, spark.table(self.name).schema)
        writer = aligned_df.writeStream.format(metadata["provider"])
        partition_columns = metadata.get("partition_columns")
        return writer.partitionBy(*partition_columns) if partition_columns else writer
