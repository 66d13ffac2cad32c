"""Tests for maximal scoring segments and the toxicity model, with synthetic texts and insults."""

import itertools
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    roc_auc,
    frame,
    create_labels_df,
    prose,
    stored,
    with_conflicting_columns,
)
from windrow.llm.queries import toxicity_scores
from windrow.llm.segments import ExtremeValueLaw, find_maximal_segments
from windrow.llm.toxicity import fit_toxicity, with_toxicity

INSULTS = ["grumbleface", "snortling", "bäh", "wazzock"]


def _find_segments(scores) -> list[tuple]:
    prefix_sums = [0, *itertools.accumulate(scores)]
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    return [
        (s.first, s.end, s.total_after - s.total_before)
        for s in find_maximal_segments(positive_steps)
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_recursive_brute_force(scores):
    def brute_force_segments(start, end):
        spans = itertools.combinations(range(start, end + 1), 2)
        best = max(((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,))
        if best[0] <= 0:
            return []
        total, _, a, b = best
        return [
            *brute_force_segments(start, a),
            (a, b, total),
            *brute_force_segments(b, end),
        ]

    assert _find_segments(scores) == brute_force_segments(0, len(scores))


def test_p_values_are_calibrated_across_sequence_lengths():
    rng = np.random.default_rng(0)

    def sample_segment_scores(length):
        return np.array(
            [
                score
                for *_, score in _find_segments(rng.normal(-0.5, 1, length).tolist())
            ]
        )

    distribution = ExtremeValueLaw.fit(sample_segment_scores(200_000), 200_000)
    for length in (100, 3000):
        max_scores = np.array([sample_segment_scores(length).max() for _ in range(200)])
        assert (
            0.02
            < np.mean(np.exp(-distribution.surprise(max_scores, length)) < 0.1)
            < 0.25
        )


def _make_toxic_text(seed: int) -> str:
    words = prose(60, seed).split()
    rng = random.Random(seed)
    for _ in range(3):
        words.insert(rng.randrange(60), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, _make_toxic_text(n) if n % 5 == 0 else prose(60, n)) for n in range(400)
    ]
    # Add near-duplicates of one toxic text, each with a benign word that appears nowhere else.
    rows += [
        (n, f"{_make_toxic_text(0)} daffodil {prose(15, n)}")
        for n in range(400, 900, 5)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (None, 1),
        (1, None),
        (2, 7),
        (10_000, 1),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, [*rows, (3, None), (None, "no id")])
    )
    return fit_toxicity(docs_df, create_labels_df(spark, labels))


def test_finds_toxic_passages_anywhere_in_long_text(spark, model):
    passages = [
        "Wazzock, ka lo SNORTLING mi bäh",
        "grumbleface ne wazzock su snortling",
    ]
    clean_texts = [prose(40_000, seed) for seed in "ab"]
    texts = [
        " ".join(clean_texts),
        f"{clean_texts[0]} {passages[0]}. {clean_texts[1]} ({passages[1]})",
    ]
    clean_row, toxic_row = (
        with_toxicity(frame(spark, enumerate(texts)), model).orderBy("doc_id").collect()
    )
    assert clean_row.toxicity < 0.1 and clean_row.passages == []
    assert toxic_row.toxicity > 0.5
    assert [texts[1][span.start : span.end] for span in toxic_row.passages] == passages


def test_generalizes_by_stem_without_overfitting_to_near_duplicates(spark, model):
    texts = ["ka snortlings lo grumblefaced wazzocks", "daffodil ka daffodil daffodil"]
    scored_df = with_toxicity(frame(spark, enumerate(texts)), model).orderBy("doc_id")
    assert [row.toxicity > 0.5 for row in scored_df.collect()] == [True, False]


def test_edge_case_rows_are_preserved_and_scored_non_toxic(odd_docs, no_docs, model):
    result = with_toxicity(odd_docs, model)
    assert result.columns == odd_docs.columns
    rows = collect_rows(result.select("doc_id", "text", "passages", "toxicity"))
    assert [row[:3] for row in rows] == [(*row, []) for row in EDGE_CASE_ROWS]
    assert all(0 <= row[3] < 0.1 for row in rows)
    assert collect_rows(with_toxicity(no_docs, model)) == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.1), ([(3, 0)], 0.05), ([(0, 1)], 0.55)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, odd_docs, labels, score
):
    scored_df = with_toxicity(
        odd_docs, fit_toxicity(odd_docs, create_labels_df(spark, labels))
    )
    assert collect_rows(scored_df.select("toxicity").distinct()) == [
        (pytest.approx(score),)
    ]


def test_held_out_accuracy(spark, data_dir):
    labels, quality = (
        dict(stored(data_dir / "sf0.1", "labels", "doc_id", name))
        for name in ("toxic", "quality")
    )
    rows = collect_rows(toxicity_scores(spark, data_dir / "sf0.1").drop("passages"))
    assert len(rows) == len(stored(data_dir / "sf0.1", "documents", "doc_id"))
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, is_held_out, *_ in rows
    )
    test_rows = [
        (doc_id, *prediction)
        for doc_id, is_held_out, *prediction in rows
        if is_held_out and doc_id in labels
    ]
    assert (
        np.mean([predicted == labels[doc_id] for doc_id, _, predicted in test_rows])
        > 0.98
    )
    # Some low-quality documents are labelled toxic but have no toxic words left, which caps the AUC.
    assert roc_auc((score, labels[doc_id]) for doc_id, score, _ in test_rows) > 0.95
    assert (
        roc_auc(
            (score, labels[doc_id]) for doc_id, score, _ in test_rows if quality[doc_id]
        )
        > 0.99
    )
