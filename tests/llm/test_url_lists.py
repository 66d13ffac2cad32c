"""Tests comparing URL verdicts with a replay of each list's history. All lists are synthetic."""

import random

from tests.brute_force.inputs import instant
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import with_conflicting_columns
from windrow.llm.url_lists import build_validity_intervals, with_list_verdicts


def _to_timestamp(second: int | None):
    return None if second is None else instant(second)


def _entries(spark, rows):
    timestamp_fields = "effective_at timestamp, expires_at timestamp"
    schema = f"list_name string, pattern string, action string, {timestamp_fields}"
    return spark.createDataFrame(
        [(*row[:3], *map(_to_timestamp, row[3:])) for row in rows], schema
    )


def _create_captures_df(spark, rows):
    return spark.createDataFrame(
        [(url, _to_timestamp(second)) for url, second in rows],
        "url string, fetched_at timestamp",
    )


def test_builds_non_overlapping_validity_intervals(spark):
    changes = [
        ("block", 10, 30),
        ("BLOCK", 20, 40),
        ("block", 50, None),
        ("block", 50, None),
        ("allow", 60, None),
        ("remove", 70, None),
        ("remove", 75, None),
        ("block", 80, 80),
        ("remove", 90, None),
        ("block", 90, 95),
        ("block", 90, None),
        ("rename", 100, None),
        (None, 110, None),
        ("remove", None, None),
    ]
    rows = [("spam", "*.Example.com./a//", *change) for change in changes]
    rows += [("spam", pattern, "block", 0, None) for pattern in (None, "", "/path")]
    intervals = [(True, 10, 40), (True, 50, 60), (False, 60, 70), (True, 90, None)]
    expected = [
        ("spam", "example.com/a", 2, 1, is_blocked, *map(_to_timestamp, bounds))
        for is_blocked, *bounds in intervals
    ]
    assert_rows(build_validity_intervals(_entries(spark, rows)), expected)


def test_edge_case_captures_and_pattern_and_interval_boundaries(spark):
    entries = [
        ("spam", "bad.example", "block", 10, 20),
        (None, "https://bad.example/Good", "allow", -50, None),
        ("spam", "[::1]", "block", 0, None),
    ]
    cases = [
        ("http://bad.example/", 9, None),
        ("http://bad.example/", 10, "bad.example"),
        ("http://bad.example/", 10, "bad.example"),
        ("http://bad.example/", 19, "bad.example"),
        ("http://bad.example/", 20, None),
        (" HTTPS://ann:x@WWW.Bad.Example.:8080?q=/Good#/Good", 15, "bad.example"),
        ("bad.example:80/Goods", 15, "bad.example"),
        ("//bad.example/good", 15, "bad.example"),
        ("http://m.bad.example/Good/page?x", 15, "bad.example/Good"),
        ("http://bad.example//Good", -50, "bad.example/Good"),
        ("http://" + "a." * 50_000 + "bad.example" + "/b" * 50_000, 15, "bad.example"),
        ("http://[::1]:80/", 15, "[::1]"),
        ("http://notbad.example/", 15, None),
        ("http://bad.example.org/", 15, None),
        ("http://bad.example@fine.example/bad.example", 15, None),
        ("http://bad.example/", None, None),
        ("", 15, None),
        (None, 15, None),
    ]
    captures_df = with_conflicting_columns(
        _create_captures_df(spark, [case[:2] for case in cases])
    )
    result = with_list_verdicts(captures_df, _entries(spark, entries))
    assert result.columns == [
        *captures_df.columns,
        "list_name",
        "valid_from",
        "valid_until",
    ]
    expected = [
        (url, _to_timestamp(second), pattern, pattern in ("bad.example", "[::1]"))
        for url, second, pattern in cases
    ]
    assert_rows(result.select("url", "fetched_at", "pattern", "blocked"), expected)


def _replay_list_entries(entries, host, path, second):
    state = {}
    action_priority = {"remove": 0, "allow": 1, "block": 2}
    for list_name, pattern, action, start, end in sorted(
        entries, key=lambda e: (e[3], action_priority[e[2]], e[4] or 1e9)
    ):
        if start <= second:
            state[list_name, pattern] = (
                action if end is None or second < end else "remove"
            )
    verdicts = []
    for (list_name, pattern), action in state.items():
        domain, *segments = pattern.split("/")
        is_match = (
            f".{host}".endswith(f".{domain}") and path[: len(segments)] == segments
        )
        if is_match and action != "remove":
            verdicts.append(
                (-len(domain), -len(segments), action == "allow", list_name, pattern)
            )
    *_, is_allowed, list_name, pattern = min(verdicts, default=(True, None, None))
    return not is_allowed, list_name, pattern


def test_skewed_random_histories_match_replay_with_jvm_only_plan(spark, capsys):
    rng = random.Random(0)

    def sample_host_and_path():
        host = rng.choice(
            ["a.test"] * 4 + ["b.test", "x.a.test", "y.x.a.test", "ba.test"]
        )
        return host, rng.choices("pq", k=rng.randrange(3))

    entries = []
    for host, path in (sample_host_and_path() for _ in range(300)):
        start = rng.randrange(100)
        action = rng.choice(["block", "allow", "remove", "remove"])
        end = rng.choice([None, start + 1 + rng.randrange(9)])
        entries.append((rng.choice("lm"), "/".join([host, *path]), action, start, end))
    fetches = [(*sample_host_and_path(), rng.randrange(-5, 110)) for _ in range(600)]
    captures = [
        ("/".join(["http:/", host, *path]), second) for host, path, second in fetches
    ]
    result = with_list_verdicts(
        _create_captures_df(spark, captures), _entries(spark, entries)
    )
    expected = [
        (url, _to_timestamp(second), *_replay_list_entries(entries, *fetch))
        for (url, second), fetch in zip(captures, fetches)
    ]
    assert_rows(result.drop("valid_from", "valid_until"), expected)
    result.explain()
    plan = capsys.readouterr().out
    assert "_salt" in plan
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_long_history_does_not_cause_join_explosion(spark):
    """A cross join of these 50,000 intervals and 100,000 captures would produce five billion rows."""
    timestamps_df = spark.range(100_000).selectExpr(
        "id", "timestamp_seconds(id) AS instant"
    )
    entries_df = timestamps_df.selectExpr(
        "'spam' AS list_name",
        "'busy.test' AS pattern",
        "if(id % 2 = 0, 'block', 'remove') AS action",
        "instant AS effective_at",
    )
    captures_df = timestamps_df.selectExpr(
        "id", "'http://busy.test/' AS url", "instant AS fetched_at"
    )
    verdicts_df = with_list_verdicts(captures_df, entries_df)
    outcomes_df = verdicts_df.selectExpr(
        "id % 2 AS odd", "blocked", "valid_from = fetched_at AS fresh"
    )
    expected = [(0, True, True, 50_000), (1, False, None, 50_000)]
    assert_rows(outcomes_df.groupBy(outcomes_df.columns).count(), expected)


def test_handles_empty_inputs_and_missing_expiry_column(spark):
    captures_df = _create_captures_df(spark, [("a.test", 5)])
    entries_df = _entries(spark, [("l", "test", "block", 1, None)]).drop("expires_at")
    assert_rows(
        with_list_verdicts(captures_df, entries_df),
        [("a.test", _to_timestamp(5), True, "l", "test", _to_timestamp(1), None)],
    )
    assert_rows(
        with_list_verdicts(captures_df, entries_df.limit(0)).select("blocked"),
        [(False,)],
    )
    assert collect_rows(with_list_verdicts(captures_df.limit(0), entries_df)) == []
