"""Detect benchmark contamination in a corpus by word n-gram overlap.

The benchmark is broadcast as search tables, so the corpus is scanned and never shuffled.
A benchmark too large for one broadcast is split into parts, with one scan per part.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.arrays import to_lists, to_struct
from windrow.llm.frames import (
    SLICE_BYTES,
    map_texts,
    row_key,
    share,
    get_unused_column_name,
    sanitize_text,
    with_struct_fields,
)
from windrow.llm.words import PUNCTUATION_TRANSLATION, Words
from windrow.llm.wu_manber import WindowSearch
from windrow.storage import stage

# A word is a run of letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WINDOWS_PER_ROW = 1000


def _chunk_benchmark_items(benchmark_df: DataFrame, ngram_size: int) -> DataFrame:
    """Split long items into overlapping chunks to balance the parts, preserving all n-grams."""
    words = F.regexp_extract_all(sanitize_text("text"), F.lit(_WORD_PATTERN), 0).alias(
        "words"
    )
    last_start = F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    chunks = F.transform(
        F.sequence(F.lit(1), last_start, F.lit(_WINDOWS_PER_ROW)),
        lambda start: F.array_join(
            F.slice("words", start, _WINDOWS_PER_ROW + ngram_size - 1), " "
        ),
    )
    return benchmark_df.select("item_id", words).select(
        "item_id", F.explode(chunks).alias("text")
    )


def _broadcast_search_tables(items_df: DataFrame, ngram_size: int) -> Broadcast:
    ids, texts = (
        column.combine_chunks() for column in items_df.distinct().toArrow().columns
    )
    return share(items_df.sparkSession, (WindowSearch(texts, ngram_size), ids))


def _find_hits(text_col: str, search_tables: Broadcast, id_type: str) -> Column:
    def search_batch(texts: pa.Array) -> pa.Array:
        searcher, item_ids = search_tables.value
        words = Words(texts, PUNCTUATION_TRANSLATION)
        hit_indices, items_by_text = searcher.search(words)
        start, end = words.character_spans(hit_indices, hit_indices + 1)
        hits_per_text = np.diff(hit_indices.searchsorted(words.offsets))
        empty = np.zeros(0, np.int32)
        matches = [items_by_text.get(i, empty) for i in range(len(texts))]
        return to_struct(
            n_words=words.counts,
            hits=to_lists(to_struct(start=start, end=end), hits_per_text),
            item_ids=to_lists(
                item_ids.take(np.concatenate(matches)), list(map(len, matches))
            ),
        )

    spans_type = "array<struct<start: bigint, end: bigint>>"
    schema = f"n_words bigint, hits {spans_type}, item_ids array<{id_type}>"
    return map_texts(text_col, search_batch, schema, 4 * SLICE_BYTES)


def _merge_partial_hits(
    df: DataFrame, text_col: str, partial_dfs: list[DataFrame]
) -> DataFrame:
    """Merge the hits from the other benchmark parts into ``df``, joining on the row key."""
    key_col = get_unused_column_name(df, "row_key")
    extra_col = get_unused_column_name(df, "more")
    array_cols = ("hits", "item_ids")
    collected = F.struct(
        *(F.flatten(F.collect_set(name)).alias(name) for name in array_cols)
    )
    hits_df = (
        reduce(DataFrame.union, partial_dfs)
        .groupBy("key")
        .agg(collected)
        .toDF(key_col, extra_col)
    )
    joined_df = df.join(hits_df, row_key(text_col) == F.col(key_col), "left")
    merged = {
        name: F.coalesce(F.concat(name, F.col(extra_col)[name]), name)
        for name in array_cols
    }
    joined_df = joined_df.withColumns(merged).withColumn("hits", F.sort_array("hits"))
    distinct_hits = F.filter(
        "hits", lambda span, i: ~span.eqNullSafe(F.get("hits", i - 1))
    )
    return joined_df.withColumn("hits", distinct_hits).drop(key_col, extra_col)


def with_benchmark_hits(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 10,
    part_bytes: int = 8 * 2**20,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``item_ids`` to every row of ``docs_df`` (doc_id, text).

    An n-gram is ``ngram_size`` consecutive words of an item in ``benchmark_df`` (item_id, text), or
    all words of a shorter item. ASCII case and punctuation are ignored. ``hits`` lists the span of
    each document word covered by a matching n-gram, in code points with the end exclusive;
    ``item_ids`` lists the matched items, sorted and deduplicated.

    Null and empty texts, in either table, have no words. An item with a null id produces hits but
    is not listed, and an empty benchmark produces none. Duplicate rows of ``docs_df`` are kept, and
    existing output columns are replaced. About ``part_bytes`` of the benchmark are broadcast at a
    time, as search tables roughly ten times that size; this setting does not affect the result.
    """
    items_df = _chunk_benchmark_items(benchmark_df, ngram_size)
    id_type = items_df.schema["item_id"].dataType.simpleString()
    total_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_parts = math.ceil((total_bytes or 1) / part_bytes)
    part_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts))

    partial_dfs = []
    for part in range(1, num_parts):
        search_tables = _broadcast_search_tables(
            items_df.filter(part_id == part), ngram_size
        )
        hit_fields = F.inline(F.array(_find_hits(text_col, search_tables, id_type)))
        hits_df = docs_df.select(row_key(text_col).alias("key"), hit_fields)
        partial_dfs.append(stage(hits_df.filter(F.size("hits") > 0)))
        search_tables.destroy()
    search_tables = _broadcast_search_tables(items_df.filter(part_id == 0), ngram_size)
    df = with_struct_fields(docs_df, _find_hits(text_col, search_tables, id_type))
    if partial_dfs:
        df = _merge_partial_hits(df, text_col, partial_dfs)
    return df.withColumn(
        "item_ids", F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    )
