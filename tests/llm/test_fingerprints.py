"""Tests for shingling, densified MinHash signatures and fingerprint similarity estimates."""

import statistics

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, jaccard, prose, shingles
from windrow.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets
from windrow.llm.fingerprints import FingerprintScheme, as_hex, with_fingerprints
from windrow.llm.minhash import OnePermutationHasher, hash_shingles, build_shingle_sets

_TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "\x00",
    " ",
    "\n",
    "\xa0",
    "12345678",
    "123456789",
]


@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=2,
        max_size=5,
    )
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    hashes, sizes = build_shingle_sets(pa.array(texts), 3)
    hashed_sets = [
        set(part) for part in np.split(hashes, lengths_to_offsets(sizes)[1:-1])
    ]
    shingle_sets = [shingles(text, 3) for text in texts]
    assert sizes.tolist() == list(map(len, shingle_sets))
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@pytest.mark.parametrize("bins", [8, 200, 300])
def test_densification_copies_first_non_empty_bin_in_probe_order(bins):
    hasher = OnePermutationHasher(bins)
    hashes, counts = hash_shingles(
        pa.array([prose(n, n) for n in (1, 7, 30, 200, 5000)]), 5
    )
    expected = []
    for doc_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
        min_by_bin = {
            (value >> 32) * bins >> 32: value
            for value in sorted(doc_hashes.tolist(), reverse=True)
        }
        probe_orders = hasher._donor_at.T.tolist()
        donor_bins = (
            next(b for b in [bin_index, *order] if b in min_by_bin)
            for bin_index, order in enumerate(probe_orders)
        )
        expected.append([min_by_bin[donor_bin] for donor_bin in donor_bins])
    expected_signatures = mix64(
        np.array(expected, np.uint64)
        + GOLDEN_RATIO_64 * np.arange(bins, dtype=np.uint64)
    )
    assert np.array_equal(hasher.signatures(hashes, counts), expected_signatures)


@pytest.mark.parametrize(("bins", "bits"), [(256, 4), (1024, 1), (256, 32)])
def test_jaccard_estimate_is_accurate_and_unbiased(spark, bins, bits):
    pairs = [
        (
            f"{prose(n_shared, n)} {prose(n_unique, (n, 1))}",
            f"{prose(n_shared, n)} {prose(n_unique, (n, 2))}",
        )
        for n_shared, n_unique in [(7, 2), (30, 10), (300, 20), (300, 300), (3000, 600)]
        for n in range(40)
    ]
    scheme = FingerprintScheme(bins, bits)
    similarity = scheme.likeness(scheme.of("one"), scheme.of("other"))
    rows = collect_rows(
        spark.createDataFrame(pairs, "one string, other string").select("*", similarity)
    )
    errors = [
        estimate - jaccard(shingles(left), shingles(right))
        for left, right, estimate in rows
    ]
    assert abs(statistics.mean(errors)) < 0.01
    assert statistics.pstdev(errors) < 0.04


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    scheme = FingerprintScheme()
    left, right = (
        scheme.of(F.format_string(f"{word} %d", "id")) for word in ("one", "other")
    )
    similarity_df = spark.range(300).select(
        scheme.likeness(left, right).alias("likeness")
    )
    min_similarity, max_similarity = similarity_df.agg(
        F.min("likeness"), F.max("likeness")
    ).first()
    assert min_similarity == 0 and max_similarity < 0.08


def test_long_text_is_not_truncated(spark):
    scheme = FingerprintScheme()
    prefix = prose(200_000, "start")
    pair_df = spark.createDataFrame(
        [(prefix, f"{prefix} {prose(200_000, 'end')}")], "a string, b string"
    )
    similarity = pair_df.select(
        scheme.likeness(scheme.of("a"), scheme.of("b"))
    ).first()[0]
    assert similarity == pytest.approx(0.5, abs=0.1)


def test_edge_case_fingerprints_match_iff_shingle_sets_match(odd_docs):
    result_df = with_fingerprints(odd_docs)
    assert result_df.columns == odd_docs.columns
    rows = collect_rows(result_df.select("doc_id", "text", as_hex("fingerprint")))
    assert [row[:2] for row in rows] == EDGE_CASE_ROWS
    pairs = {(frozenset(shingles(text)), fingerprint) for _, text, fingerprint in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert {len(bytes.fromhex(fingerprint)) for _, fingerprint in pairs} == {128}


def test_invalid_utf8_is_treated_as_replacement_character(spark):
    invalid_utf8 = F.unhex(F.lit("61FF")).cast("string")
    scheme = FingerprintScheme()
    assert (
        spark.range(1)
        .select(scheme.of(invalid_utf8) == scheme.of(F.lit("a\ufffd")))
        .first()[0]
    )


def test_handles_empty_input(no_docs):
    assert collect_rows(with_fingerprints(no_docs)) == []


@pytest.mark.parametrize(("bins", "bits"), [(256, 3), (10, 4), (0, 4)])
def test_rejects_bins_and_bits_that_do_not_pack_into_longs(bins, bits):
    with pytest.raises(ValueError):
        FingerprintScheme(bins, bits)
