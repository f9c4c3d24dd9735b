"""Test patience alignment and license scanning. The notices and their copyright holders are synthetic."""

from __future__ import annotations

from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelake.llm.license_templates import TEMPLATES, Template
from scorelake.llm.licenses import scan_licenses
from scorelake.llm.patience import align
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(st.text("abcd", max_size=14), st.text("abcd", max_size=14))
def test_alignment_pairs_equal_words_in_order_and_is_maximal(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    for (i, j), (next_i, next_j) in pairwise(
        [(-1, -1), *pairs, (len(text), len(template))]
    ):
        assert i < next_i and j < next_j
        assert not set(text[i + 1 : next_i]) & set(template[j + 1 : next_j])
    assert len(align(template, template)) == len(template)


@HYPOTHESIS_SETTINGS
@given(st.permutations(range(7)))
def test_unique_words_align_as_a_longest_increasing_subsequence(text):
    lis_length = max(
        size
        for size in range(8)
        for subseq in combinations(text, size)
        if list(subseq) == sorted(subseq)
    )
    assert len(align(text, range(7))) == lis_length


def test_alignment_anchors_on_unique_words_then_aligns_gaps():
    assert align("aaau", "uaaa") == [(3, 0)]
    assert align("xa.u.ay", "a-u-a") == [(1, 0), (3, 2), (5, 4)]


def _scan_texts(spark, texts, **options):
    rows = scan_licenses(documents(spark, enumerate(texts)), **options).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def test_identifies_each_template_embedded_in_text(spark):
    actual = _scan_texts(
        spark,
        [
            f"the {generate_text(1, 299)}\n# {template.text.upper()}\n{generate_text(2, 50)} of"
            for template in TEMPLATES
        ],
    )
    assert [
        [(notice.license, notice.coverage, notice.first_word) for notice in row.notices]
        for row in actual
    ] == [[(template.license, 1.0, 300)] for template in TEMPLATES]


def test_matches_edited_notices_but_not_scattered_or_unrelated_text(spark):
    cases = {
        "Distributed under the terms of the MIT license.": ("MIT", 0.8),
        "licensed (by us) under the Apache Software License, version 2.0": (
            "Apache-2.0",
            1.0,
        ),
        "Released under the Foo License": (None, 0.0),
        "License MIT the under released": (None, 0.0),
        f"all {generate_text(1, 9)} rights {generate_text(2, 9)} reserved": (None, 0.0),
        "Licensed under the GNU General Public License, version 1": (None, 0.0),
        "Released under the MIT License. Photos: all rights reserved": (
            "All-Rights-Reserved",
            1.0,
        ),
    }
    assert [(row.license, row.coverage) for row in _scan_texts(spark, cases)] == list(
        cases.values()
    )


def test_reports_all_notices_at_end_of_long_text(spark):
    (row,) = _scan_texts(
        spark, [generate_text(3, 250_000) + " Released under the MIT License." * 500]
    )
    assert [(notice.first_word, notice.end_word) for notice in row.notices] == list(
        pairwise(range(250_000, 252_501, 5))
    )


def test_custom_templates_support_non_ascii_text(spark):
    template = Template(
        "Eigen",
        "proprietary",
        "geschützt",
        "Dieses Werk ist urheberrechtlich geschützt",
    )
    (row,) = _scan_texts(
        spark, ["„DIESES Werk ist urheberrechtlich GESCHÜTZT“"], templates=[template]
    )
    assert (row.license, row.coverage) == ("Eigen", 1.0)
    with pytest.raises(ValueError, match="key words"):
        _scan_texts(spark, [], templates=[template._replace(key_words="frei")])


def test_edge_case_rows_have_no_license(spark):
    actual = scan_licenses(documents(spark, make_edge_case_rows())).collect()
    assert [(row.notices, row.license, row.coverage) for row in actual] == [
        ([], None, 0.0)
    ] * len(make_edge_case_rows())
