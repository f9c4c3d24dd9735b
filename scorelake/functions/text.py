"""Parse typed values from text. Each function takes and returns a SQL expression; invalid input gives null, not an error."""

from __future__ import annotations

import unicodedata

from scorelake.functions.expressions import in_list_sql, quoted

# Placeholders that upstream sources use for missing values: backslash-n, the word null, and the empty string.
NULL_TOKENS = ("\\n", "null", "")

# Latin and Greek letters that decompose into a base letter and accents.
_ACCENTED = "".join(
    letter
    for letter in map(chr, [*range(0xC0, 0x400), *range(0x1E00, 0x2000)])
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
)
_BASE_LETTERS = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def is_null_token(text: str) -> str:
    return in_list_sql(text, NULL_TOKENS)


def nullify_null_tokens(text: str) -> str:
    return f"CASE WHEN NOT {is_null_token(text)} THEN {text} END"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    """Cast only if the whole text matches ``pattern``, since Spark's casts accept padding, signs and partial dates."""
    return rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' THEN try_cast({text} AS {data_type}) END"


def parse_digits(text: str, most: int) -> str:
    """Parse one to ``most`` ASCII digits as a bigint."""
    return _cast_if_matches(text, f"[0-9]{{1,{most}}}", "bigint")


def parse_iso_date(text: str) -> str:
    """Parse a valid calendar date in yyyy-mm-dd format."""
    return _cast_if_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def parse_flag(text: str) -> str:
    """Parse 1 as true and 0 as false."""
    return _cast_if_matches(text, "[01]", "boolean")


def parse_coordinate(text: str, limit: int) -> str:
    """Parse a coordinate with up to six decimal places and an absolute value of at most ``limit``."""
    value = _cast_if_matches(text, r"-?[0-9]+(\.[0-9]{1,6})?", "decimal(10,6)")
    return f"CASE WHEN abs({value}) <= {limit} THEN {value} END"


def normalize_name(text: str) -> str:
    """Normalize a name to a matching key that ignores case, accents, Unicode form, spacing and punctuation."""
    unaccented = f"translate(lower({text}), {quoted(_ACCENTED + 'ςøłđ')}, {quoted(_BASE_LETTERS + 'σold')})"
    stripped = rf"regexp_replace({unaccented}, r'[\p{{M}}\x27’]', '')"
    normalized = rf"trim(regexp_replace({stripped}, r'[^\p{{L}}\p{{N}}]+', ' '))"
    return f"coalesce(nullif({normalized}, ''), {text})"
