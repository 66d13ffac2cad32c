"""Tests for secret detection and redaction. All credentials here are fake."""

import hashlib
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, frame, prose, stored
from windrow.llm.queries import secret_findings
from windrow.llm.secret_scan import (
    SECRET_RULES,
    find_candidates,
    find_secrets,
    redact_secrets,
    with_secrets,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "MadeUp/Key4Tests+" * 2 + "zzzzzz"


def find_strong_spans(text: str) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


_TEXT_FRAGMENTS = [
    "Token",
    "api_key",
    "ſecret",
    "user",
    "host",
    "pwd",
    "=",
    ": ",
    '"',
    " ",
    "é",
    "AKIA",
]
_TEXT_FRAGMENTS += [
    "0123abcd",
    "XYZ0123",
    "abcd",
    "db://",
    "@",
    "." * 9,
    FAKE_SECRET_KEY,
]
_TEXT_STRATEGY = st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=40).map("".join)


@given(_TEXT_STRATEGY)
def test_strong_findings_are_leftmost_matches_meeting_min_length(text):
    assert [
        finding[:3]
        for finding in find_secrets(text)
        if not SECRET_RULES[finding.kind].needs
    ] == find_strong_spans(text)


@given(
    st.lists(
        st.sampled_from(
            [
                "user=ann ",
                "pwd=abcd ",
                "host=db ",
                f"{FAKE_SECRET_KEY} ",
                f"{FAKE_ACCESS_KEY_ID} ",
                "x " * 6,
            ]
        )
    )
)
def test_interval_join_matches_brute_force(fragments):
    text = "".join(fragments)
    spans = [candidate[:3] for candidate in find_candidates(text)]
    expected = [
        (kind, start, end)
        for kind, start, end in spans
        if not SECRET_RULES[kind].needs
        or any(
            k in SECRET_RULES[kind].needs and 0 <= max(a - end, start - b) <= 20
            for k, a, b in spans
        )
    ]
    assert sorted(finding[:3] for finding in find_secrets(text, reach=20)) == sorted(
        expected
    )


CASES = {
    "user=ann": [],
    "password: hunter2": [],
    f"checksum {FAKE_SECRET_KEY}": [],
    "user=ann host=db.example.com": [],
    f"see https://example.com/watch/{FAKE_SECRET_KEY}": [],
    "user=ann password=${PASSWORD}": [],
    "user=ann\n\npassword: hunter2": [],
    "[one]\nuser=ann\n[two]\npassword: hunter2\n": [],
    f"user=ann {'x ' * 200} password: hunter2": [],
    "DB_USER=ann\nDB_PASSWORD=hunter2": [
        ("identifier", "ann"),
        ("password", "hunter2"),
    ],
    "Server=db.example.com;Pwd=p@ss!;": [
        ("endpoint", "db.example.com"),
        ("password", "p@ss!"),
    ],
    f"😀 {FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [
        ("access", FAKE_ACCESS_KEY_ID),
        ("key", FAKE_SECRET_KEY),
    ],
    f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY_ID)],
    '{"login": "ann", "token": "made-up-token"}': [
        ("identifier", "ann"),
        ("assign", "made-up-token"),
    ],
    "postgres://ann:hunter2@db.example.com:5432/shop": [
        ("identifier", "ann"),
        ("password", "hunter2"),
        ("endpoint", "db.example.com:5432"),
    ],
}


def test_weak_findings_require_nearby_supporting_match_in_same_scope(spark):
    for text, findings in collect_rows(
        with_secrets(frame(spark, enumerate(CASES))).drop("doc_id")
    ):
        assert [
            (finding["kind"], text[finding["value_start"] : finding["end"]])
            for finding in findings
        ] == CASES[text]
        assert all(finding["linked"] == (len(findings) > 1) for finding in findings)


def test_redaction_removes_all_detectable_secrets(spark):
    long_text = prose(100_000, 0)
    expected_by_text = {
        None: None,
        "": "",
        "é token = '0123456789abcdef-x' é": "é token = '[REDACTED]' é",
        "db://ann:hunter2@example.com/shop": "db://[REDACTED]:[REDACTED]@[REDACTED]/shop",
        f"{FAKE_ACCESS_KEY_ID} {long_text} {FAKE_ACCESS_KEY_ID}": f"[REDACTED] {long_text} [REDACTED]",
    }
    assert_rows(
        redact_secrets(frame(spark, enumerate(expected_by_text))),
        enumerate(expected_by_text.values()),
    )
    redacted_df = redact_secrets(frame(spark, enumerate([*expected_by_text, *CASES])))
    assert with_secrets(redacted_df).filter("size(secrets) > 0").count() == 0


@pytest.mark.parametrize(
    "unit", ["user=ann pwd=abcd ", "a://b:", "token ", "token=", "aB3", " \n"]
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.thread_time()
    find_secrets(unit * 40_000)
    assert time.thread_time() - start_time < 10


def test_preserves_edge_case_rows(odd_docs, no_docs):
    result = with_secrets(odd_docs)
    assert result.columns == redact_secrets(odd_docs).columns == odd_docs.columns
    assert_rows(
        result.select("doc_id", "text", "secrets"),
        [(*row, []) for row in EDGE_CASE_ROWS],
    )
    assert_rows(redact_secrets(odd_docs).select("doc_id", "text"), EDGE_CASE_ROWS)
    assert collect_rows(with_secrets(redact_secrets(no_docs))) == []


def test_secret_findings_match_reference_on_sample_data(spark, data_dir):
    expected = []
    for doc_id, text in stored(data_dir / "sf0.01", "documents", "doc_id", "text"):
        spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_strong_spans(text)
        )
        counts = map(spans.count, ("assign", "access", "hex"))
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert any(row[-1] for row in expected)
    assert_rows(secret_findings(spark, data_dir / "sf0.01"), expected)
