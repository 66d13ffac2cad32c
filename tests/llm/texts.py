"""Synthetic test texts and reference implementations shared by the operator tests."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne su ra te vo dé ñu the and".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """blocked bucket chunk component component_id count document fields fingerprint
    hits ids item_ids kept key label more n_words node original passages pattern quality row_key
    saved_bytes secrets size sketch surprise text_hash toxicity verdict visit window""".split()


def prose(num_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Four WORDS of  text",
    "\x00 nul\x00 \x1f\x7f \x85 no\xa0break \u2028 ÉCOLE école İ ß e\u0301 \u0301",
    "数据处理 😀😀 👩‍🔬 עברית \U0010ffff \ufffd",
    "<|endoftext|> <s> </s> <0x41> it's 1234",
    "x" * 70_000,
    "again " * 9_000,
    prose(60_000, "very long"),
]
# Includes duplicate rows, a duplicate ID, and null, negative and very large IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "word"),
    (4, "the same id with another text"),
    (None, "a text without an id"),
    (-(2**63), "Four words of text"),
    (2**63 - 1, None),
]


def frame(
    spark: SparkSession, rows: Iterable[tuple], id_col="doc_id", text_col="text"
) -> DataFrame:
    schema = pa.schema({id_col: pa.int64(), text_col: pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([{id_col: n, text_col: t} for n, t in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator column names, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def create_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


def stored(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sql_rows(data_dir: Path, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.execute(query).fetchall()


def to_ascii_lowercase(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def shingles(text: str | None, shingle_size: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", to_ascii_lowercase(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def roc_auc(scores_and_labels: Iterable[tuple[float, int]]) -> float:
    scores_and_labels = list(scores_and_labels)
    negatives, positives = (
        [s for s, label in scores_and_labels if label == target] for target in (0, 1)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)
