"""Tests for external-memory induced suffix sorting against a naive suffix sort."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scorelake.llm.spill_queue import SpillArea, SpillQueue
from scorelake.llm.suffix_sort import sorted_suffixes, sorted_word_suffixes
from tests.llm.corpus import generate_text


def _assert_sorted(strings, spill_area):
    suffixes = [string[i:] for string in strings for i in range(len(string) + 1)]
    expected_order = sorted(range(len(suffixes)), key=suffixes.__getitem__)[::-1]
    pages = list(
        sorted_suffixes(
            [pa.array(strings[:2], pa.binary()), pa.array(strings[2:], pa.binary())],
            spill_area,
        )
    )
    assert [
        position for positions, _ in pages for position in positions
    ] == expected_order
    expected_lcp = [
        len(os.path.commonprefix([suffixes[i], suffixes[j]]))
        for i, j in zip(expected_order, expected_order[1:])
    ]
    assert [length for _, lcp_lengths in pages for length in lcp_lengths][
        1:
    ] == expected_lcp


@pytest.mark.parametrize("page_rows", [3, 20, 1000])
@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\0\1\xff", bytes(range(256))], ids=len
)
def test_suffix_order_and_lcp_match_reference_for_random_strings(
    tmp_path, alphabet, page_rows
):
    rng = random.Random(page_rows)
    for _ in range(3):
        strings = [
            bytes(rng.choices(alphabet, k=rng.choice([0, 1, 9, 50]))) for _ in range(4)
        ]
        strings += [string[rng.randrange(5) :] * 2 for string in strings[:2]]
        with SpillArea(f"file:{tmp_path}", 4000, page_rows) as spill_area:
            _assert_sorted(strings, spill_area)


@pytest.mark.parametrize("page_rows", [8, 1000])
@pytest.mark.parametrize("alphabet", [b"aaaaab", b"abbbbbbbbc", b"abcd"], ids=len)
def test_prunes_only_suffixes_without_a_minimum_length_match(
    tmp_path, alphabet, page_rows
):
    rng = random.Random(page_rows)
    for min_length in (2, 7, 15):
        strings = [bytes(rng.choices(alphabet, k=60)) for _ in range(4)]
        strings.append(strings[0][9:40])
        suffixes = [string[i:] for string in strings for i in range(len(string) + 1)]
        with SpillArea(f"file:{tmp_path}", 1 << 20, page_rows) as spill_area:
            positions, lcp_lengths = np.hstack(
                list(sorted_suffixes([pa.array(strings)], spill_area, min_length))
            )
        actual = [suffixes[position] for position in positions]
        assert actual == sorted(actual, reverse=True)
        assert lcp_lengths[1:].tolist() == [
            len(os.path.commonprefix(pair)) for pair in zip(actual, actual[1:])
        ]
        prefix_counts = Counter(
            suffix[:min_length] for suffix in suffixes if len(suffix) >= min_length
        )
        assert {
            i
            for i, suffix in enumerate(suffixes)
            if prefix_counts[suffix[:min_length]] > 1
        } <= set(positions)


def test_handles_deep_recursion_on_fibonacci_strings_and_empty_input(tmp_path):
    shorter, longer = b"b", b"a"
    for _ in range(14):
        shorter, longer = longer, longer + shorter
    for strings in ([longer, shorter], []):
        with SpillArea(f"file:{tmp_path}", 1 << 20, 64) as spill_area:
            _assert_sorted(strings, spill_area)


def test_peak_memory_does_not_scale_with_shard_size(tmp_path):
    def measure_memory_and_spill(n_batches):
        batches = (
            pa.array(
                [generate_text(40 * batch_index + i, 60) for i in range(40)],
                pa.binary(),
            )
            for batch_index in range(n_batches)
        )
        baseline_bytes = pa.total_allocated_bytes()
        with SpillArea(f"file:{tmp_path}", 1 << 18, 4096) as spill_area:
            peak_bytes = max(
                pa.total_allocated_bytes() - baseline_bytes
                for _ in sorted_suffixes(batches, spill_area)
            )
        return peak_bytes, spill_area.spilled_bytes

    (small_peak, _), (large_peak, spilled_bytes) = measure_memory_and_spill(
        3
    ), measure_memory_and_spill(24)
    assert large_peak < 2 * small_peak and spilled_bytes > 30 * large_peak
    assert not os.listdir(tmp_path)


@pytest.mark.parametrize("period", ["=", "buy now "])
def test_spill_size_scales_linearly_for_periodic_text(tmp_path, period):
    def measure_spilled_bytes(n_periods):
        texts = pa.array(
            [
                f"{generate_text(i, 5)} {period * n_periods} {generate_text(-i, 5)}"
                for i in range(4)
            ],
            pa.binary(),
        )
        # A zero memory budget makes the queues spill everything at every recursion level.
        with SpillArea(f"file:{tmp_path}", 0, 1 << 16) as spill_area:
            list(sorted_suffixes([texts], spill_area))
        return spill_area.spilled_bytes

    assert measure_spilled_bytes(1000) < 5 * measure_spilled_bytes(250)


@pytest.mark.parametrize("page_rows", [3, 20, 1000])
def test_word_suffix_order_and_lcp_match_reference(tmp_path, page_rows):
    rng = random.Random(page_rows)
    vocabulary = [
        b"a",
        b"a",
        b"a",
        b"ab",
        b"\0",
        b"\xff",
        *generate_text(1, 3).encode().split(),
    ]
    strings = [b" ".join(rng.choices(vocabulary, k=size)) for size in (0, 1, 9, 50)]
    strings += [
        b" \n",
        strings[3].replace(b" ", b"\r\n") * 2,
        b"\tab " * 30,
        generate_text(2, 200).encode(),
    ]
    suffixes = [
        words[i:] for words in map(bytes.split, strings) for i in range(len(words) + 1)
    ]
    expected_order = sorted(range(len(suffixes)), key=suffixes.__getitem__)[::-1]
    with SpillArea(f"file:{tmp_path}", 4000, page_rows) as spill_area:
        positions, lcp_lengths = np.hstack(
            list(
                sorted_word_suffixes(
                    [pa.array(strings[:2]), pa.array(strings[2:])], spill_area
                )
            )
        )
        assert not list(sorted_word_suffixes([], spill_area))
    assert positions.tolist() == expected_order
    expected_lcp = [
        len(os.path.commonprefix([suffixes[i], suffixes[j]]))
        for i, j in zip(expected_order, expected_order[1:])
    ]
    assert lcp_lengths[1:].tolist() == expected_lcp


def test_queue_preserves_priority_and_insertion_order_across_spills(tmp_path):
    priorities = np.random.default_rng(1).integers(-3, 300, size=(20, 50))
    with SpillArea(f"file:{tmp_path}", 1000, 7) as spill_area:
        queue = SpillQueue(spill_area)
        for batch_index, batch_priorities in enumerate(priorities):
            queue.push(
                pa.record_batch({"arrival": 50 * batch_index + np.arange(50)}),
                batch_priorities,
            )
        actual = []
        while queue:
            actual += queue.pop(queue.least())["arrival"].to_pylist()
        assert spill_area.spilled_bytes and not any(
            path.is_file() for path in tmp_path.rglob("*")
        )
    assert actual == np.argsort(priorities.ravel(), kind="stable").tolist()
