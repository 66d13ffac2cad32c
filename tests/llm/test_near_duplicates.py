"""Tests comparing near-duplicate grouping with a brute-force all-pairs implementation."""

import itertools
import random

import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    frame,
    prose,
    shingles,
    sql_rows,
    stored,
    with_conflicting_columns,
)
from windrow.llm.components import connected_components
from windrow.llm.duckdb_sql import NEAR_DUPLICATE_COMPONENTS_SQL
from windrow.llm.near_duplicates import (
    NearDuplicateRule,
    drop_near_duplicates,
    group_near_duplicates,
)
from windrow.llm.queries import near_duplicate_groups
from windrow.llm.stars import verify_star_candidates
from windrow.storage import stage


def _find_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return components


def brute_force_near_duplicates(rows):
    shingle_sets = {text: shingles(text) for _, text in rows}
    edges = (
        (left, right)
        for (left, a), (right, b) in itertools.combinations(shingle_sets.items(), 2)
        if (n_shared := len(a & b))
        and 100 * n_shared >= 75 * (len(a) + len(b) - n_shared)
    )
    components = _find_components(shingle_sets, edges)
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if other_text in components[text] and other_id is not None
        ]
        component_id = min(member_ids, default=None) if shingle_sets[text] else doc_id
        yield doc_id, len(shingle_sets[text]), component_id, component_id == doc_id


def _make_numbered_words(start: int, end: int, prefix: str) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def _make_edge_case_texts() -> list[str]:
    rng = random.Random(0)
    base_words = prose(120, "base").split()
    boilerplate = prose(60, "passage")
    variants = [
        " ".join(
            word if rng.random() > 0.025 else f"{word}{rng.randrange(2)}"
            for word in base_words
        )
        for _ in range(150)
    ]
    chain = [
        _make_numbered_words(10 * step, 10 * step + 100, "c") for step in range(40)
    ]
    with_boilerplate = [f"{boilerplate} {prose(n % 45 + 5, n)}" for n in range(150)]
    # Sharing 75 of 100 shingles meets the Jaccard threshold exactly; sharing 74 does not.
    at_threshold = [
        _make_numbered_words(0, end, prefix)
        for prefix, end in zip("xxyy", (104, 79, 104, 78))
    ]
    texts = [
        *variants,
        *chain,
        *with_boilerplate,
        *at_threshold,
        *[prose(30, "hot")] * 170,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "rule",
    [NearDuplicateRule(), NearDuplicateRule(block_shingles=1500, links_per_task=150)],
    ids=["in one piece", "in small pieces"],
)
def test_handles_variants_chains_boilerplate_and_threshold_boundary(spark, rule):
    rows = list(enumerate(_make_edge_case_texts()))
    assert_rows(
        group_near_duplicates(frame(spark, rows), rule),
        brute_force_near_duplicates(rows),
    )


def test_handles_edge_case_rows(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    rows = [
        *EDGE_CASE_ROWS,
        (20, long_text.upper()[:1000] + long_text[1000:]),
        (21, long_text[: len(long_text) // 2]),
    ]
    rows += [(None, "WORD"), (None, None), (22, ""), (22, "")]
    docs_df = with_conflicting_columns(frame(spark, rows))
    expected = list(brute_force_near_duplicates(rows))
    assert_rows(group_near_duplicates(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        {row for row, r in zip(rows, expected) if r[-1]},
    )


def test_handles_empty_input(no_docs):
    assert collect_rows(group_near_duplicates(no_docs)) == []


def test_star_verification_emits_one_edge_per_similar_member(spark):
    nodes_df = spark.range(300).withColumnRenamed("id", "node")
    shingles_df = nodes_df.selectExpr(
        "node", "concat(sequence(1L, 19L), array(100 + node)) AS shingles"
    )
    members_df = nodes_df.selectExpr(
        "0L group", "node", "20L size", "node component", "node = 0 is_hub"
    )
    assert_rows(
        verify_star_candidates(members_df, shingles_df, 75, 500, stage),
        [(n, 0) for n in range(1, 300)],
    )


def test_finds_components_of_long_path_and_large_star_across_tasks(spark):
    path_nodes = random.Random(0).sample(range(200), 200)
    edges = [
        *itertools.pairwise(path_nodes),
        *((999, leaf) for leaf in range(500, 650)),
        (700, 700),
    ]
    components = _find_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), stage, 100
    )
    assert_rows(
        result_df,
        [
            (node, min(members))
            for node, members in components.items()
            if node > min(members)
        ],
    )


def test_duplicate_edges_across_tasks_produce_one_row(spark):
    edges_df = spark.createDataFrame([(2, 1)] * 6, "a bigint, b bigint")
    assert_rows(connected_components(edges_df, stage, 2), [(2, 1)])


def test_groups_match_brute_force_on_sample_data(spark, data_dir):
    expected = list(
        brute_force_near_duplicates(
            stored(data_dir / "sf0.01", "documents", "doc_id", "text")
        )
    )
    assert_rows(near_duplicate_groups(spark, data_dir / "sf0.01"), expected)
    assert sorted(
        sql_rows(data_dir / "sf0.01", NEAR_DUPLICATE_COMPONENTS_SQL)
    ) == sorted(expected)
