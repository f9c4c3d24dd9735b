"""Tests for repeated-passage deduplication against a reference that counts every sliding window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from scorelake.llm.anchors import find_anchor_runs
from scorelake.llm.queries import repeated_passages
from scorelake.llm.suffix_dedup import ShardingConfig, find_repeats, remove_repeats
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

# Force many shards and tasks, skewed buckets and queue spills with only a few kilobytes of input.
TINY_SHARDING = ShardingConfig(
    home_bytes=64,
    crowded_bytes=400,
    shard_bytes=8000,
    task_bytes=20_000,
    queue_bytes=50_000,
    page_rows=900,
)


def _reference_byte_dedup(rows, window_bytes):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + window_bytes]
        for text in texts
        for i in range(len(text) - window_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window_bytes + 1):
            if counts[text[i : i + window_bytes]] > 1:
                removal_mask[i : i + window_bytes] = b"\1" * window_bytes
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def _assert_matches_reference(spark, rows, window_bytes, sharding):
    actual = find_repeats(documents(spark, rows), window_bytes, sharding).collect()
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.spans)), row.remaining) for row in actual
    ) == sort_rows(_reference_byte_dedup(rows, window_bytes))


@pytest.mark.parametrize("anchor_bytes", [1, 4, 12])
def test_anchor_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    anchor_bytes,
):
    rng = random.Random(anchor_bytes)
    texts = [
        bytes(rng.choices(b"aab", k=size))
        for size in (0, 11, 12, 13, 40_000, 5, 30_000, 12)
    ] + [b"a" * 99]
    anchor_by_window, positions = {}, []
    for text_index, start, end, anchor, may_repeat in zip(
        *find_anchor_runs(pa.array(texts), 12, anchor_bytes)
    ):
        windows = [texts[text_index][i : i + 12] for i in range(start, end)]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(set(windows)) == len(windows)
        positions += [(text_index, i) for i in range(start, end)]
    assert positions == [
        (text_index, i)
        for text_index, text in enumerate(texts)
        for i in range(len(text) - 11)
    ]


def test_edge_cases_and_injected_duplicates_match_reference_with_400_byte_window(spark):
    passage = generate_text(50, 200)[:400]
    short_passage = generate_text(51, 200)[:399]
    injected_texts = [
        f"1{passage}1",
        f"2{passage}",
        f"3{short_passage}3",
        f"4{short_passage}4",
    ]
    injected_texts += ["ab" * 200, "cd" * 201, "é" * 250 + generate_text(1, 9)]
    text_and_halves = [
        generate_text(52, 200)[:600],
        generate_text(52, 200)[:300],
        generate_text(52, 200)[300:600],
    ]
    self_repeating_text = (
        f"{generate_text(53, 90)} 5 {generate_text(54, 3000)} 6 {generate_text(53, 90)}"
    )
    _assert_matches_reference(
        spark,
        make_edge_case_rows()
        + list(enumerate([*injected_texts, *text_and_halves, self_repeating_text], 20)),
        400,
        ShardingConfig(),
    )


def test_overlapping_repeats_match_reference_with_tiny_shards(spark, at_any_size):
    rng = random.Random(7)
    hot_passage = generate_text(1, 12)
    source_text = generate_text(2, 300)
    rows = [
        (i, f"{generate_text(i, 6)} {hot_passage} {generate_text(-i, 3, 'xyz')}")
        for i in range(10, 70)
    ]
    rows += [
        (i % 5 or None, "".join(rng.choices("aaaaaaab", k=rng.randrange(120))))
        for i in range(40)
    ]
    rows += [
        (100 + i, source_text[rng.randrange(1700) :][: rng.randrange(300)])
        for i in range(15)
    ]
    _assert_matches_reference(
        spark, rows + [(7, source_text[:200])] * 20, 24, TINY_SHARDING
    )


def test_repeated_reanchoring_handles_passages_and_periodic_text_in_many_contexts(
    spark,
):
    passage = generate_text(60, 100)
    rows = [
        (i, generate_text(i, 60, "xyz") + passage + generate_text(i + 99, 60, "xyz"))
        for i in range(30)
    ]
    rows += [
        (i, generate_text(i, 9) + period * (400 + i))
        for period in ("a", "on and ")
        for i in range(40, 45)
    ]
    _assert_matches_reference(spark, rows, 400, ShardingConfig(crowded_bytes=1000))


def test_remove_repeats_leaves_valid_utf8_and_drops_only_newly_empty_documents(spark):
    passage = generate_text(1, 10)
    rows = [
        (1, f"kept é{passage}😀 too"),
        (2, f"also ©{passage}😁 here"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "alone"),
    ]
    assert sort_rows(remove_repeats(documents(spark, rows), 20).collect()) == [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in [(1, "kept  too"), (2, "also  here"), *rows[3:]]
    ]


def test_pipeline_removes_repeats_over_fifty_words_regardless_of_byte_length(spark):
    over_limit = generate_text(70, 51)
    at_limit = generate_text(71, 50)
    one_letter_words = " ".join("abc" * 17)
    long_word = "é" * 200
    assert len(over_limit) < 400 and len(one_letter_words.split()) == 51
    expected_by_input = {
        f"né {over_limit} one": "né  one",
        over_limit.replace(" ", "\r\n") + " two": " two",
        f"three {one_letter_words}": "three ",
    }
    expected_by_input |= {
        f"{one_letter_words}\tfour": "\tfour",
        f"5{long_word}5": "55",
        f"6{long_word}6": "66",
    }
    unchanged_texts = [
        f"seven {at_limit} seven",
        f"eight {at_limit} eight",
        f"x{over_limit}",
        f"{over_limit}x",
        "",
        None,
    ]
    deduplicated_df = corpus_pipeline.suffix_array_dedup(
        spark,
        documents(spark, enumerate([*expected_by_input, *unchanged_texts, over_limit])),
        "",
    )
    assert [row.text for row in sorted(deduplicated_df.collect())] == [
        *expected_by_input.values(),
        *unchanged_texts,
    ]


def _reference_byte_and_word_dedup(rows, window_bytes, window_words):
    def iter_word_windows(text):
        return zip(*(text.split()[i:] for i in range(window_words)))

    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(window for text in texts for window in iter_word_windows(text))
    for (doc_id, spans, _), text in zip(
        _reference_byte_dedup(rows, window_bytes), texts
    ):
        words = list(re.finditer(rb"\S+", text))
        repeated_word_mask, removal_mask = bytearray(len(words)), bytearray(len(text))
        for i, window in enumerate(iter_word_windows(text)):
            if counts[window] > 1:
                repeated_word_mask[i : i + window_words] = b"\1" * window_words
        spans += [
            (words[run.start()].start(), words[run.end() - 1].end())
            for run in re.finditer(b"\1+", repeated_word_mask)
        ]
        for start, end in spans:
            removal_mask[start:end] = b"\1" * (end - start)
        yield doc_id, [match.span() for match in re.finditer(b"\1+", removal_mask)]


def test_combined_word_and_byte_windows_match_reference_with_tiny_shards(
    spark, at_any_size
):
    rng = random.Random(8)
    hot_passage = generate_text(1, 12)
    source_words = generate_text(2, 300, "aé😀").split()
    rows = make_edge_case_rows(longest=40_000) + [
        (i, f"{generate_text(i, 6)} {hot_passage} {generate_text(-i, 3, 'xyz')}")
        for i in range(10, 70)
    ]
    rows += [
        (i % 5 or None, " ".join(rng.choices(["a", "aa", "b"], k=rng.randrange(60))))
        for i in range(40)
    ]
    for i in range(100, 120):
        words = source_words[rng.randrange(280) :][: rng.randrange(40)]
        rows.append(
            (
                i,
                "".join(
                    rng.choice([" ", "\n", " \t", "\v\f\r"]) + word for word in words
                ),
            )
        )
    actual = find_repeats(
        documents(spark, rows), 400, TINY_SHARDING, window_words=8
    ).collect()
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.spans))) for row in actual
    ) == sort_rows(_reference_byte_and_word_dedup(rows, 400, 8))


def test_reports_repeats_over_fifty_words_alongside_removed_bytes(spark, tmp_path):
    over_limit = generate_text(70, 51)
    at_limit = generate_text(71, 50)
    long_word = "é" * 200
    texts = [
        f"né {over_limit} one",
        over_limit.replace(" ", "\r\n"),
        f"2 {at_limit} 2",
        f"3 {at_limit} 3",
        f"4{long_word}4",
        f"5{long_word}5",
    ]
    rows = make_edge_case_rows(longest=3000) + list(enumerate(texts, 20))
    documents(spark, rows, clashing=False).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = repeated_passages(spark, str(tmp_path)).collect()

    def sum_span_lengths(spans):
        return sum(end - start for start, end in spans)

    byte_results = _reference_byte_dedup(rows, 400)
    word_results = _reference_byte_and_word_dedup(rows, 1 << 30, 51)
    assert sort_rows(actual) == sort_rows(
        (
            doc_id,
            sum_span_lengths(spans) + len(remaining),
            sum_span_lengths(spans),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            sum_span_lengths(passage_spans),
        )
        for (doc_id, spans, remaining), (_, passage_spans) in zip(
            byte_results, word_results
        )
    )
    metrics_by_id = {row.doc_id: (row.n_removed, row.n_passage_bytes) for row in actual}
    expected = [
        (0, len(over_limit)),
        (0, len(over_limit) + 50),
        (0, 0),
        (0, 0),
        (400, 0),
        (400, 0),
    ]
    assert [metrics_by_id[doc_id] for doc_id in range(20, 26)] == expected
