"""DataFrame helpers for applying vectorized functions to a text column and adding the results."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from windrow.llm.arrays import lengths_to_offsets

# Vectorized code uses tens of bytes per byte of text, and is fastest when that fits in CPU cache.
SLICE_BYTES = 2**20
_SLICE_ROWS = 2048

# This many rows of ids take up to 100 MB as a hash table.
_MAX_BROADCAST_IDS = 1_000_000


def iter_slice_bounds(
    sizes: np.ndarray, max_size: int, max_rows: int = _SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most ``max_size``, or that hold one oversized element."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        end = min(max(end_by_size, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = _SLICE_ROWS
) -> Iterator[pa.Array]:
    """Yield all texts in order, in slices of about ``max_bytes``, without splitting any text."""
    return (
        texts[bounds]
        for bounds in iter_slice_bounds(
            pc.binary_length(texts).to_numpy(), max_bytes, max_rows
        )
    )


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def row_key(text_col: str) -> Column:
    """Return a digest of a row's id and text, used as the key for joining results back.

    Unlike the id, it is never null or shared by different texts; unlike a digest of the text
    alone, it does not cause skew by sending all duplicate texts to one partition.
    """
    digest = F.sha2(F.concat_ws(" ", F.xxhash64("doc_id"), text_col), 256)
    return F.coalesce(digest, F.lit(""))


def map_texts(
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as a scalar Arrow UDF. No other column leaves the JVM."""

    @F.arrow_udf(return_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in iter_text_slices(texts, slice_bytes)]
        )

    return map_slices(sanitize_text(column))


def get_unused_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any of the same name."""
    temp_col = get_unused_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    """Count a table of a few numeric columns, and add a broadcast hint if it is small enough.

    A broadcast join avoids shuffling the texts. Above the threshold the join shuffles.
    """
    return F.broadcast(ids_df) if ids_df.count() <= _MAX_BROADCAST_IDS else ids_df


class _PickleByValue:
    """Unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
