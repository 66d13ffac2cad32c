"""Tests comparing Wu-Manber search with a brute-force sliding-window search."""

import hashlib
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    frame,
    to_ascii_lowercase,
    prose,
    sql_rows,
    stored,
    with_conflicting_columns,
)
from windrow.llm.decontamination import with_benchmark_hits
from windrow.llm.duckdb_sql import BENCHMARK_OVERLAP_SQL
from windrow.llm.queries import benchmark_overlap
from windrow.llm.words import PUNCTUATION_TRANSLATION, Words
from windrow.llm.wu_manber import WindowSearch

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force_hits(texts, items, window_size):
    """Yield the word spans, matched word indices and matched benchmark item IDs for each text."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = _WORD_PATTERN.findall(to_ascii_lowercase(text))
        for start in range(max(len(words) - window_size + 1, 1) if words else 0):
            item_ids_by_window[tuple(words[start : start + window_size])].add(item_id)
    for text in texts:
        matches = list(_WORD_PATTERN.finditer(to_ascii_lowercase(text)))
        words = tuple(match[0] for match in matches)
        hit_indices = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(words[start : start + length]):
                    hit_indices.update(range(start, start + length))
                    matched_ids |= item_ids
        yield [match.span() for match in matches], sorted(hit_indices), sorted(
            matched_ids - {None}
        )


_TEXT_STRATEGY = st.lists(
    st.sampled_from(["a ", "A,", "b ", "é ", "longer-", "than8bytes"]), max_size=90
)


@given(
    st.lists(_TEXT_STRATEGY.map("".join), min_size=1),
    st.lists(_TEXT_STRATEGY.map("".join)),
    st.integers(1, 10),
)
def test_finds_all_matches_without_crossing_text_boundaries(texts, items, window_size):
    words = Words(pa.array(texts), PUNCTUATION_TRANSLATION)
    hit_indices, item_ids_by_text = WindowSearch(
        pa.array(items, pa.string()), window_size
    ).search(words)
    expected = list(brute_force_hits(texts, enumerate(items), window_size))
    assert hit_indices.tolist() == [
        n + offset
        for (_, local_indices, _), offset in zip(expected, words.offsets)
        for n in local_indices
    ]
    assert [list(item_ids_by_text.get(n, [])) for n in range(len(texts))] == [
        ids for *_, ids in expected
    ]


def test_skips_most_words_in_uncontaminated_text(monkeypatch):
    search = WindowSearch(pa.array([prose(40, n) for n in range(50)]), 10)
    words = Words(pa.array([prose(50_000, "clean")]), PUNCTUATION_TRANSLATION)
    hashed_counts = []
    original_hashes = words.hashes
    monkeypatch.setattr(
        words,
        "hashes",
        lambda indices: hashed_counts.append(len(indices)) or original_hashes(indices),
    )
    assert len(search.search(words)[0]) == 0
    assert sum(hashed_counts) < len(words) / 2


@pytest.mark.parametrize("part_bytes", [2**20, 6000])
def test_handles_edge_case_rows_and_partitioned_benchmark(spark, odd_docs, part_bytes):
    long_text_words = EDGE_CASE_TEXTS[-1].split()
    items = [
        (1, None),
        (2, " ?! "),
        (10, "WORD"),
        (10, "words, of: text"),
        (9, "Words of text"),
        (None, "same id"),
        (3, "École"),
        (4, "again " * 12),
        (5, " ".join(long_text_words[-2500:])),
        (6, " ".join(long_text_words[-30:-5])),
        (7, " ".join([*long_text_words[100:109], "other"])),
        *[(8, "😀😀 👩‍🔬")] * 2,
    ]
    benchmark_df = with_conflicting_columns(frame(spark, items, "item_id"))
    result_df = with_benchmark_hits(odd_docs, benchmark_df, part_bytes=part_bytes)
    assert result_df.columns == odd_docs.columns
    expected = [
        (
            doc_id,
            len(spans),
            [dict(zip(("start", "end"), spans[n])) for n in hit_indices],
            ids,
        )
        for (doc_id, _), (spans, hit_indices, ids) in zip(
            EDGE_CASE_ROWS, brute_force_hits([t for _, t in EDGE_CASE_ROWS], items, 10)
        )
    ]
    assert_rows(result_df.select("doc_id", "n_words", "hits", "item_ids"), expected)


def test_handles_empty_tables(spark, no_docs):
    docs_df = frame(spark, [(1, "some text")])
    benchmark_df = frame(spark, [(1, "text")], "item_id")
    assert_rows(
        with_benchmark_hits(docs_df, benchmark_df.limit(0)),
        [(1, "some text", 2, [], [])],
    )
    assert collect_rows(with_benchmark_hits(no_docs, benchmark_df)) == []


def test_supports_string_item_ids(spark):
    benchmark_df = spark.createDataFrame(
        [("quiz/2", "a b"), ("quiz/10", "b")], "item_id string, text string"
    )
    result_df = with_benchmark_hits(frame(spark, [(1, "a b")]), benchmark_df)
    assert_rows(result_df.select("item_ids"), [(["quiz/10", "quiz/2"],)])


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark, data_dir):
    doc_ids, texts = zip(*stored(data_dir / "sf0.01", "documents", "doc_id", "text"))
    expected_hits = brute_force_hits(
        texts, stored(data_dir / "sf0.01", "benchmark", "item_id", "text"), 10
    )
    expected = []
    for doc_id, (spans, hit_indices, ids) in zip(doc_ids, expected_hits):
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected.append(
            (doc_id, len(spans), len(hit_indices), len(ids), digest, bool(hit_indices))
        )
    assert any(row[-1] for row in expected)
    assert_rows(benchmark_overlap(spark, data_dir / "sf0.01"), expected)
    assert sorted(sql_rows(data_dir / "sf0.01", BENCHMARK_OVERLAP_SQL)) == sorted(
        expected
    )
