"""Detection of credentials, which often have several parts: identifier, secret and endpoint.

Strong patterns identify a secret on their own. Weak patterns, such as a user name, a short password
or a URL, are common and mostly harmless. Weak candidates are reported only when an interval join
finds a complementary candidate nearby and in the same scope. Scopes never span documents, so the
join runs locally within each document and needs no shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from windrow.llm.frames import map_texts

MAX_LINK_DISTANCE = 300


class SecretRule(NamedTuple):
    """A detection rule. The last matched capture group is the candidate's value."""

    pattern: str
    least_length: int = 1
    # A match is reported only if one of these kinds is nearby. Empty for strong rules.
    needs: tuple[str, ...] = ()


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""([^\s"',;&<>()\[\]{}$][^\s"',;&<>]*)"""
_SCHEME = r"\b[A-Za-z][A-Za-z0-9+]{1,19}://"
_USER_NAMES = (
    "user(?:_?name|_?id)?|uid|login|(?:client|app|key)_?id|account_?(?:id|sid|name)"
)
_SECRET_NAMES = (
    "passw(?:or)?d|passphrase|pwd|secret|token|(?:api|access|account|secret)_?key"
)
_HOST_NAMES = "host(?:name)?|server|endpoint"

_IDENTIFIER_KINDS = ("access", "identifier")
_SECRET_KINDS = ("assign", "hex", "password")

# Detection rules by kind. Their order breaks ties between findings with the same start.
SECRET_RULES = {
    "assign": SecretRule(
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": SecretRule(r"(AKIA[A-Z0-9]{14,})"),
    "hex": SecretRule(r"([0-9a-f]{16,})"),
    "identifier": SecretRule(
        rf"(?:\b|_)(?i:{_USER_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE}|{_SCHEME}([\w.%+-]+):[^\s/@]+@",
        needs=(*_SECRET_KINDS, "key"),
    ),
    "password": SecretRule(
        rf"(?i:{_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE}|{_SCHEME}[\w.%+-]*:([^\s/@\[]+)@",
        least_length=4,
        needs=(*_IDENTIFIER_KINDS, "endpoint"),
    ),
    "key": SecretRule(r"([A-Za-z0-9+/_-]{24,}={0,2})", needs=_IDENTIFIER_KINDS),
    "endpoint": SecretRule(
        rf"{_SCHEME}(?:[^\s/@]+@)?(\w(?:[\w.-]*\w)?(?::\d+)?)"
        rf"|(?:\b|_)(?i:{_HOST_NAMES}){_ASSIGNMENT_OPERATOR}(?:\w+://)?(\w(?:[\w.-]*\w)?(?::\d+)?)",
        needs=("assign", "password"),
    ),
}
_PATTERNS = {
    kind: re.compile(rule.pattern, re.ASCII) for kind, rule in SECRET_RULES.items()
}
_RANKS = {kind: rank for rank, kind in enumerate(SECRET_RULES)}

# Every finding involves one of these kinds, so one fast pass can rule out most texts.
_PREFILTER_PATTERN = "|".join(
    SECRET_RULES[kind].pattern for kind in (*_SECRET_KINDS, *_IDENTIFIER_KINDS)
)

# A scope ends at a blank line, a section header like [name], a horizontal rule or a code fence.
_SCOPE_BREAK = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n|---|```)")

_POSITION_FIELDS = dict.fromkeys(["start", "end", "value_start"], pa.int64())
_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), **_POSITION_FIELDS, "linked": pa.bool_()})
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    linked: bool = False


def _looks_random(value: str) -> bool:
    return all(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )


def find_candidates(text: str) -> Iterator[Finding]:
    """Yield each rule's leftmost non-overlapping matches whose values pass validation.

    A strong candidate spans the full match. A weak candidate spans only its value, since one URL
    may contain all three parts of a credential.
    """
    for kind, rule in SECRET_RULES.items():
        for match in _PATTERNS[kind].finditer(text):
            value, (value_start, end) = match[match.lastindex], match.span(
                match.lastindex
            )
            if len(value) >= rule.least_length and (
                kind != "key" or _looks_random(value)
            ):
                yield Finding(
                    kind, value_start if rule.needs else match.start(), end, value_start
                )


def _has_neighbour(candidate: Finding, others: list[Finding], reach: int) -> bool:
    """Return whether any of ``others`` is within ``reach`` of the candidate without overlapping it.

    Candidates of one kind are sorted and disjoint, so only the nearest on each side is checked.
    """
    after = bisect_left(others, candidate.end, key=lambda other: other.start)
    before = bisect_right(others, candidate.start, key=lambda other: other.end)
    gaps = [other.start - candidate.end for other in others[after : after + 1]]
    gaps += [
        candidate.start - other.end for other in others[max(before - 1, 0) : before]
    ]
    return any(gap <= reach for gap in gaps)


def find_secrets(text: str, reach: int = MAX_LINK_DISTANCE) -> list[Finding]:
    """Return all strong candidates, plus weak candidates linked to a complementary one."""
    scope_breaks = [match.end() for match in _SCOPE_BREAK.finditer(text)]
    by_scope_and_kind = defaultdict(list)
    strong_spans = set()
    for candidate in find_candidates(text):
        by_scope_and_kind[
            bisect_right(scope_breaks, candidate.start), candidate.kind
        ].append(candidate)
        if not SECRET_RULES[candidate.kind].needs:
            strong_spans.add((candidate.value_start, candidate.end))

    findings = []
    for (scope, kind), candidates in by_scope_and_kind.items():
        required_kinds = SECRET_RULES[kind].needs
        link_kinds = required_kinds or (
            (*_SECRET_KINDS, "key") if kind in _IDENTIFIER_KINDS else _IDENTIFIER_KINDS
        )
        complements = [
            by_scope_and_kind.get((scope, link_kind), []) for link_kind in link_kinds
        ]
        for candidate in candidates:
            linked = any(
                _has_neighbour(candidate, others, reach) for others in complements
            )
            # Skip weak candidates that duplicate the value span of a strong one.
            if not required_kinds or (
                linked and (candidate.value_start, candidate.end) not in strong_spans
            ):
                findings.append(candidate._replace(linked=linked))
    return sorted(findings, key=lambda finding: (finding.start, _RANKS[finding.kind]))


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    has_match = pc.match_substring_regex(
        texts.cast(pa.large_binary()), _PREFILTER_PATTERN
    )
    return zip(np.flatnonzero(has_match).tolist(), texts.filter(has_match).to_pylist())


def with_secrets(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, text: str = "text"
) -> DataFrame:
    """Add ``secrets``: the kind, start, end and ``linked`` flag of each finding in the full text.

    Offsets are in code points, with an exclusive end. An assignment starts at its name, and its
    value at ``value_start``. Candidates are linked if they share a scope, do not overlap, and are
    at most ``reach`` characters apart. Findings are sorted by start, then in ``SECRET_RULES``
    order. Null and empty texts have no findings. All rows are preserved, empty input produces empty
    output, and an existing ``secrets`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = {
            row: find_secrets(content, reach)
            for row, content in _prefilter_texts(texts)
        }
        return pa.array(
            [findings.get(row, ()) for row in range(len(texts))], _FINDINGS_TYPE
        )

    return docs.withColumn(
        "secrets", map_texts(text, scan_batch, from_arrow_type(_FINDINGS_TYPE))
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    reach: int = MAX_LINK_DISTANCE,
    text: str = "text",
) -> DataFrame:
    """Replace each finding's value with ``mask``, using a single mask for overlapping values.

    All rows are preserved. Texts without findings, including nulls, are unchanged.
    """

    def redact_text(content: str) -> str | None:
        fragments, position = [], None
        for finding in sorted(
            find_secrets(content, reach), key=lambda finding: finding.value_start
        ):
            if position is None or finding.value_start >= position:
                fragments.append(content[position : finding.value_start])
            position = max(position or 0, finding.end)
        return mask.join([*fragments, content[position:]]) if fragments else None

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = {
            row: redact_text(content) for row, content in _prefilter_texts(texts)
        }
        return pa.array(map(redacted.get, range(len(texts))), pa.string())

    return docs.withColumn(
        text, F.coalesce(map_texts(text, redact_batch, "string"), text)
    )
