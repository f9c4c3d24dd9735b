"""Extract raw fragments of valid JSON, preserving the source text.

Spark's JSON functions reserialize nested values, which turns ``1.10`` into ``1.1`` and ``1e400`` into a string.
These regexes only locate value boundaries, using quotes and brackets. Each function takes a SQL expression and
returns one.
"""

from __future__ import annotations

# A regex can't balance brackets, so nesting is unrolled to this depth. Deeper values fall back to Spark's functions.
_MAX_NESTING_DEPTH = 64

# Groups use possessive quantifiers to avoid stack growth; single characters use greedy ones, which are much faster in Java.
_STRING_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_NON_DELIMITER_PATTERN = r'[^"\[\]{}]*'
_NESTED_PATTERN = (
    rf"[\[{{]{_NON_DELIMITER_PATTERN}(?:(?:{_STRING_PATTERN}|" * _MAX_NESTING_DEPTH
    + "(?!)"
    + rf"){_NON_DELIMITER_PATTERN})*+[\]}}]" * _MAX_NESTING_DEPTH
)
_VALUE_PATTERN = rf'(?:{_NESTED_PATTERN}|{_STRING_PATTERN}|[^\s,"\[\]{{}}]++)'


def extract_raw_elements(json_array: str, expected_size: str) -> str:
    """Extract the raw text of each element of a JSON array of length ``expected_size``."""
    raw_elements_sql = (
        rf"regexp_extract_all({json_array}, r'\G\s*+[\[,]\s*+({_VALUE_PATTERN})')"
    )
    fallback_sql = f"from_json({json_array}, 'array<string>')"
    return f"transform(array({raw_elements_sql}), found -> IF(array_size(found) = {expected_size}, found, {fallback_sql}))[0]"


def extract_raw_members(json_object: str) -> str:
    """Extract a JSON object's raw text as an array of alternating quoted keys and values."""
    return rf"regexp_extract_all({json_object}, r'\G\s*+[{{,:]\s*+({_VALUE_PATTERN})')"


def extract_raw_member(json_object: str, raw_members: str, key: str) -> str:
    """Extract the raw value of ``key``, given the object and its ``extract_raw_members`` result."""
    matches_key = f"get_json_object({raw_members}[at - 1], '$') = '{key}'"
    raw_value_sql = f"get(filter({raw_members}, (text, at) -> IF(at % 2 = 1, {matches_key}, false)), 0)"
    return f"coalesce({raw_value_sql}, get_json_object({json_object}, '$.{key}'))"
