"""Bloom filtering of a large table against a smaller one, without shuffling the large table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has at most 2 ** _WORD_BITS rows of two numbers, so it is always safe to broadcast.
_WORD_BITS = 20
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``lookup_df``.

    The first DataFrame contains every match, with few false positives up to a few million keys.
    The false positive rate grows with the key count, so follow up with an exact comparison. The
    ``keys`` must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_idx = F.pmod(key_hash, F.lit(2**_WORD_BITS))
    bit_positions = (
        F.shiftright(key_hash, _WORD_BITS + 6 * n).bitwiseAND(63)
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos.cast("int"))
        for pos in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter_df = lookup_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined_df = rows.withColumn("_word", word_idx).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    may_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask

    def filter_rows(condition: Column) -> DataFrame:
        return joined_df.filter(condition).drop("_word", "_bits")

    return filter_rows(may_match), filter_rows(~may_match)
