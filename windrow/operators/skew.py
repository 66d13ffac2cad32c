"""Salted joins for skewed keys."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.operators.chunks import get_min_chunk_rows

# Any key outside the top 4 * partitions has under a quarter of an average partition's rows.
_HOT_KEYS_PER_PARTITION = 4

SALT = "_salt"


def _get_hot_key_salt_counts(
    counts: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return a broadcast table of salt counts per hot key, or None if there are no hot keys."""
    spark = counts.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_rows = get_min_chunk_rows(spark)
    candidates_df = counts.filter(F.col("count") > min_rows).select(
        F.xxhash64(*keys), "count"
    )
    hot_key_counts = dict(
        candidates_df.orderBy(F.desc("count")).take(
            _HOT_KEYS_PER_PARTITION * num_partitions
        )
    )
    if not hot_key_counts:
        return None
    salt_counts = [
        {
            "_digest": key_hash,
            "_salts": min(math.ceil(count / min_rows), num_partitions),
        }
        for key_hash, count in hot_key_counts.items()
    ]
    salt_counts_col = F.from_json(
        F.lit(json.dumps(salt_counts)), "array<struct<_digest: bigint, _salts: int>>"
    )
    return F.broadcast(
        spark.range(1, numPartitions=1).select(F.inline(salt_counts_col))
    )


def salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    counts: DataFrame,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys and return both DataFrames along with the join keys to use.

    ``counts`` holds each key's row count in ``count``. Rows of hot keys are salted with a hash of
    ``salt_by``, and their lookup rows are replicated for each salt. If there are no hot keys,
    the inputs are returned unchanged. Only two numbers per hot key are collected and broadcast,
    for at most a few keys per shuffle partition.
    """
    salt_counts_df = _get_hot_key_salt_counts(counts, keys)
    salt_count = F.coalesce("_salts", F.lit(1))
    if salt_counts_df is None:
        return df, lookup_df, list(keys)

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.withColumn("_digest", F.xxhash64(*keys)).join(
            salt_counts_df, "_digest", "left"
        )
        return joined_df.withColumn(SALT, salt).drop("_digest", "_salts")

    salted_df = add_salt(df, F.pmod(F.xxhash64(salt_by), salt_count).cast("int"))
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df, replicated_lookup_df, [*keys, SALT]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, salting hot keys to spread them across tasks.

    See :func:`salt_hot_keys` for the arguments; ``counts`` defaults to ``lookup_df``.
    The counts affect only load balancing, never the result.
    """
    counts = lookup_df if counts is None else counts
    df, lookup_df, salted_keys = salt_hot_keys(df, lookup_df, keys, salt_by, counts)
    return df.join(lookup_df, salted_keys, how).drop(SALT)
