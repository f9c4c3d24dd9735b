"""Tests for parsing loosely typed JSON. The malformed inputs are synthetic."""

from __future__ import annotations

import datetime
import json
from unittest.mock import MagicMock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelake.functions.expressions import named
from scorelake.functions.json_values import (
    as_date,
    as_integer,
    as_json,
    as_string,
    as_text,
    json_type,
    parse_json_strict,
)
from scorelake.functions.text import normalize_name
from scorelake.plans import documents
from scorelake.plans.raw import split_documents
from scorelake.schemas import LANDED_FILES, TableSpec, optional
from tests.support.rows import create_df

TEXTS = TableSpec("texts", optional(text="string"))


def _apply_conversion(spark, convert, texts):
    df = create_df(spark, TEXTS, [{"text": text} for text in texts])
    return dict(df.select("text", *named(value=convert("parse_json(text)"))).collect())


def test_as_integer_accepts_only_integer_literals_and_digit_strings(spark):
    accepted = {"7": 7, "-7": -7, '"007"': 7, "9223372036854775807": 2**63 - 1}
    rejected = [
        "7.0",
        "1e2",
        '"-7"',
        '" 7"',
        '"7\\n"',
        '"٧"',
        '"n/a"',
        '""',
        "true",
        "null",
        "[7]",
        str(2**63),
    ]
    assert _apply_conversion(
        spark, as_integer, [*accepted, *rejected]
    ) == accepted | dict.fromkeys(rejected)


def test_as_text_accepts_any_scalar_except_null_tokens(spark):
    accepted = {
        '" a "': " a ",
        '"NULL"': "NULL",
        '"\\n"': "\n",
        '"{}"': "{}",
        "2021": "2021",
        "true": "true",
    }
    rejected = ['""', '"null"', '"\\\\n"', "null", "{}", '["a"]']
    assert _apply_conversion(
        spark, as_text, [*accepted, *rejected]
    ) == accepted | dict.fromkeys(rejected)


def test_as_string_does_not_coerce_other_types(spark):
    assert _apply_conversion(spark, as_string, ['"1"', "1", '"null"']) == {
        '"1"': "1",
        "1": None,
        '"null"': None,
    }


def test_as_date_accepts_only_valid_full_iso_dates(spark):
    rejected = [
        '"2023-02-29"',
        '"2024-2-9"',
        '"2024"',
        '"2024-02-29 10:00"',
        '"0000-01-01"',
        '"TBC"',
        "20240229",
    ]
    expected = {'"2024-02-29"': datetime.date(2024, 2, 29)} | dict.fromkeys(rejected)
    assert _apply_conversion(spark, as_date, expected) == expected


def test_as_json_preserves_nested_values(spark):
    expected = {
        '[{"name": "Em"}]': '[{"name":"Em"}]',
        "[]": "[]",
        '"Em"': '"Em"',
        "null": None,
        '""': None,
    }
    assert _apply_conversion(spark, as_json, expected) == expected


def test_json_type_reports_source_type(spark):
    expected = {
        "{}": "object",
        "[]": "array",
        '"1"': "string",
        "1": "number",
        "1e9": "number",
        "true": "boolean",
    }
    assert _apply_conversion(spark, json_type, [*expected, "null"]) == expected | {
        "null": "null"
    }


def test_strict_parsing_requires_exactly_one_valid_json_value(spark):
    valid = ["{}", " [1]\r\n", "7", '"a"', "null", '{"a": {"a": 1}}']
    malformed = [
        "",
        " ",
        "{} {}",
        "{},{}",
        "{}]",
        "1] 2",
        '1,"x"] 2',
        "[1",
        '"a',
        "[1,]",
        "NaN",
        "{'a': 1}",
        "01",
    ]
    duplicate_keys = ['{"a": 1, "a": 1}', '[{"b": {"a": 1, "\\u0061": 2}}]']
    df = create_df(
        spark, TEXTS, [{"text": text} for text in valid + malformed + duplicate_keys]
    )
    accepted_df = parse_json_strict(df, "text").filter("is_json")
    assert sorted(row.text for row in accepted_df.select("text").collect()) == sorted(
        valid
    )


@pytest.mark.parametrize(
    "job",
    [
        split_documents,
        documents.match_details,
        documents.match_players,
        documents.match_deliveries,
    ],
)
def test_jobs_reject_non_utf8_jvm_encoding(job):
    mock_df = MagicMock()
    mock_df.sparkSession.range().selectExpr().first.return_value = ["\ufffd\ufffd0"]
    with pytest.raises(RuntimeError, match="file.encoding=UTF-8"):
        job(mock_df)


def test_normalize_name_merges_spelling_variants_but_not_distinct_names(spark):
    groups = [
        ["JP Névámïld", "jp névámïld ", "JP  NEVAMILD"],
        ["O'Day", "O’DAY"],
        ["Νίκος", "ΝΙΚΟΣ"],
    ]
    groups += [["J Nevamild"], ["?"], ["!"]]
    df = create_df(spark, TEXTS, [{"text": text} for group in groups for text in group])
    keys = dict(df.select("text", *named(key=normalize_name("text"))).collect())
    assert all(len({keys[text] for text in group}) == 1 for group in groups)
    assert len(set(keys.values())) == len(groups)


_JSON_VALUE_STRATEGY = st.recursive(
    st.none() | st.booleans() | st.integers(-99, 99) | st.text(max_size=3),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.text(max_size=2), inner, max_size=2),
    max_leaves=4,
)
_DOCUMENT_STRATEGY = _JSON_VALUE_STRATEGY | st.fixed_dictionaries(
    {
        "meta": st.just({"x": 1}) | _JSON_VALUE_STRATEGY,
        "innings": st.lists(_JSON_VALUE_STRATEGY, max_size=2) | _JSON_VALUE_STRATEGY,
    },
    optional={"info": _JSON_VALUE_STRATEGY},
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(_DOCUMENT_STRATEGY, min_size=1, max_size=5), min_size=6, max_size=10
    )
)
def test_every_document_is_either_loaded_unchanged_or_rejected(spark, files):
    landed_files = [
        {"file_name": str(i), "body": json.dumps(docs)} for i, docs in enumerate(files)
    ]
    rows = split_documents(create_df(spark, LANDED_FILES, landed_files)).collect()
    assert len(rows) == sum(map(len, files))
    for row in rows:
        document = files[int(row.stg_file_name)][row.stg_file_row_number - 1]
        fields = document if isinstance(document, dict) else {}
        meta, info, innings = map(fields.get, ("meta", "info", "innings"))
        is_loadable = (
            isinstance(meta, dict) and info is not None and isinstance(innings, list)
        )
        assert (row.reason is None) == is_loadable
        if is_loadable:
            assert {key: json.loads(row[key]) for key in fields} == document
