"""Tests for quality metrics, checked against a Python reference, and for filter policies. Low-quality text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

from scorelake.llm.quality import (
    BASE_POLICY,
    POLICIES,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    ablate_rules,
    apply_policy,
    with_quality_metrics,
    write_quality_metrics,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def _reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


def test_quality_metrics_match_reference(spark):
    rng = random.Random(6)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "A",
        "\n",
        "\r\n",
        "\t",
        "\v",
        "\f",
        "😀",
        "#",
        "<&",
        "\u00a0",
        "\x00",
    ]
    rows = make_edge_case_rows() + [
        (i, "".join(rng.choices(fragments, k=i % 40))) for i in range(100, 700)
    ]
    actual = with_quality_metrics(
        documents(spark, rows + [(9, "ha " * 100_000)])
    ).collect()
    assert len(actual) == len(rows) + 1
    for row in actual:
        expected = _reference_quality_metrics(row.text or "")
        assert {name: row[name] for name in expected} == expected
        assert row.words == "words"


def test_rules_set_failure_bits_and_policies_and_ablations_use_only_stored_metrics(
    spark, tmp_path
):
    clean_text = generate_text(1, 100)
    failing_texts = {
        "few_words": generate_text(1, 49),
        "repeated_phrases": f"{generate_text(1, 26)} {generate_text(2, 48)} {generate_text(1, 26)}",
        "repeated_lines": "\n".join([clean_text, *["again"] * 4]),
        "many_symbols": clean_text + "#" * 11,
        "short_words": " ".join(chr(0x4E00 + i) for i in range(60)),
        "long_words": " ".join(word * 5 for word in clean_text.split()),
        "many_capitals": clean_text.replace("e", "é").upper(),
        "few_letters": generate_text(1, 100, "0123456789"),
        "some_repeated_lines": "\n".join([clean_text, *["again"] * 2]),
    }
    borderline_texts = [
        generate_text(1, 50),
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}",
        clean_text + "#" * 10,
    ]
    metrics_df = write_quality_metrics(
        documents(spark, enumerate([*failing_texts.values(), *borderline_texts])),
        str(tmp_path / "ledger"),
    )

    metric_rows = sorted(metrics_df.collect())
    failed_rules = [
        [rule for bit, rule in enumerate(RULES) if row.failure_bits >> bit & 1]
        for row in metric_rows
    ]
    implied_rules = {"repeated_lines": ["some_repeated_lines"]}
    assert (
        failed_rules
        == [[rule, *implied_rules.get(rule, [])] for rule in RULES] + [[]] * 3
    )
    assert "text" not in metrics_df.columns
    kept_counts = {
        policy.version: apply_policy(metrics_df, policy).filter("kept").count()
        for policy in POLICIES
    }
    assert kept_counts == {
        BASE_POLICY.version: 10,
        STANDARD_POLICY.version: 4,
        STRICT_POLICY.version: 3,
    }

    expected = [
        (
            *(policy.version, rule, kept_counts[policy.version]),
            sum(rule in doc_failures for doc_failures in failed_rules),
            sum(
                set(doc_failures) & set(policy.rules) == {rule}
                for doc_failures in failed_rules
            ),
        )
        for policy in POLICIES
        for rule in policy.rules
    ]
    assert sorted(row[:5] for row in ablate_rules(metrics_df).collect()) == sorted(
        expected
    )
