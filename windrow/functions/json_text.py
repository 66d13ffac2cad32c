"""Extract, remove and add members of a JSON object string without reserializing the others.

A parse/serialize round trip would round long numbers and replace lone surrogates. Members are
matched by regex instead, which preserves their original text. Inputs must already be validated as
strict JSON objects. Regexes cannot match unbounded nesting, so objects nested deeper than
``_MAX_DEPTH`` fall back to parsing and reserializing.
"""

import json
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from windrow.functions.strict_json import drop_map_keys

_MAX_DEPTH = 64

# Fast path: matching cost grows with pattern depth, and most inputs have little nesting.
_SHALLOW_DEPTH = 2

# Java matches "[...]+" much faster than "[...]++", and inside "(...)*+" neither backtracks.
_STRING_PATTERN = r'"(?:[^"\\]+|\\.)*+"'
_MEMBER_PREFIX_PATTERN = r'\s*+[{,]\s*+(?=")'


def _build_member_tail_pattern(depth: int) -> str:
    """Build a regex for the remainder of a member, up to the following comma or closing brace."""
    nested = "(?!)"
    for _ in range(depth):
        nested = rf'[\[{{](?:[^"\[\]{{}}]+|{_STRING_PATTERN}|{nested})*+[\]}}]'
    return rf'(?:[^"\[\]{{}},]+|{_STRING_PATTERN}|{nested})*+(?=[,}}])'


_WITHIN_MAX_DEPTH_PATTERN = (
    rf"\A(?:{_MEMBER_PREFIX_PATTERN}{_build_member_tail_pattern(_MAX_DEPTH)})*+\}}"
)


def _build_names_pattern(names: Sequence[str]) -> str:
    """Build a regex for any of the quoted names, allowing a Unicode escape for each character."""

    def build_char_pattern(char: str) -> str:
        escapes = re.sub("(....)", r"\\\\u(?i:\1)", char.encode("utf-16-be").hex())
        return f"(?:{re.escape(json.dumps(char, ensure_ascii=False)[1:-1])}|{escapes})"

    return '"(?:{})"'.format(
        "|".join("".join(map(build_char_pattern, name)) for name in names)
    )


def _is_too_deep(json_str: Column) -> Column:
    # Count brackets first: it is much cheaper than the regex and rules out most inputs.
    many_braces, many_brackets = (
        F.substring_index(json_str, char, _MAX_DEPTH // 2) != json_str for char in "{["
    )
    return (many_braces | many_brackets) & ~json_str.rlike(_WITHIN_MAX_DEPTH_PATTERN)


def _parse_variant_map(json_str: Column) -> Column:
    return F.try_parse_json(json_str).cast("map<string, variant>")


def _dispatch_by_depth(
    json_str: Column, extract: Callable[[str], Column], fallback: Column
) -> Column:
    """Call ``extract`` with a member tail pattern of sufficient depth, or use ``fallback``."""
    is_shallow = ~json_str.contains("[") & (
        F.substring_index(json_str, "{", _SHALLOW_DEPTH + 2) == json_str
    )
    return (
        F.when(is_shallow, extract(_build_member_tail_pattern(_SHALLOW_DEPTH)))
        .when(_is_too_deep(json_str), fallback)
        .otherwise(extract(_build_member_tail_pattern(_MAX_DEPTH)))
    )


def get_members_except(json_str: Column, names: Sequence[str]) -> Column:
    """Return an object's top-level members as an array of strings, excluding ``names``."""

    def extract(tail: str) -> Column:
        pattern = rf"\G(?:{_MEMBER_PREFIX_PATTERN}{_build_names_pattern(names)}{tail})*+{_MEMBER_PREFIX_PATTERN}({tail})"
        return F.regexp_extract_all(json_str, F.lit(pattern), 1)

    fallback = F.regexp_extract_all(
        F.to_json(drop_map_keys(_parse_variant_map(json_str), names)),
        F.lit("(?s).(.+)."),
        1,
    )
    return _dispatch_by_depth(json_str, extract, fallback)


def get_member_text(json_str: Column, name: str) -> Column:
    """Return the raw JSON value of the last top-level member called ``name``, or null if absent."""
    key_pattern = rf"{_MEMBER_PREFIX_PATTERN}{_build_names_pattern([name])}\s*+:\s*+"

    def extract(tail: str) -> Column:
        pattern = rf"\G(?:(?!{key_pattern}){_MEMBER_PREFIX_PATTERN}{tail})*+{key_pattern}({tail})"
        last_match = F.try_element_at(
            F.regexp_extract_all(json_str, F.lit(pattern), 1), F.lit(-1)
        )
        return F.rtrim(last_match, F.lit(" \t\r\n"))

    return _dispatch_by_depth(
        json_str, extract, F.to_json(_parse_variant_map(json_str)[name])
    )


def build_json_object(members: Column, **new_members: Column) -> Column:
    """Build a JSON object string from ``new_members`` (name to raw JSON), then ``members``."""
    leading_members = (
        F.concat(F.lit(f"{json.dumps(name)}:"), value)
        for name, value in new_members.items()
    )
    return F.concat(F.lit("{"), F.concat_ws(",", *leading_members, members), F.lit("}"))
