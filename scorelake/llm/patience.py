"""Patience alignment of two word sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

# (text position, template position) of a matching word.
Pair = tuple[int, int]


def longest_increasing(pairs: Sequence[Pair]) -> list[Pair]:
    """Find the longest increasing subsequence by template position (patience sorting). Ties go to the earliest end."""
    pile_tops: list[int] = []
    top_indices: list[int] = []
    predecessors: list[int] = []
    last_index = -1
    for index, (_, template_pos) in enumerate(pairs):
        pile = bisect_left(pile_tops, template_pos)
        last_index = index if pile == len(pile_tops) else last_index
        predecessors.append(top_indices[pile - 1] if pile else -1)
        pile_tops[pile : pile + 1], top_indices[pile : pile + 1] = [template_pos], [
            index
        ]
    subsequence = []
    while last_index >= 0:
        subsequence.append(pairs[last_index])
        last_index = predecessors[last_index]
    return subsequence[::-1]


def _index_word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for pos in span:
        positions[words[pos]].append(pos)
    return positions


def _find_anchors(
    text: Sequence[Hashable],
    template: Sequence[Hashable],
    text_span: range,
    template_span: range,
) -> list[Pair]:
    """Find anchors among words that occur once in each span, falling back to the longest common subsequence."""
    text_index = _index_word_positions(text, text_span)
    template_index = _index_word_positions(template, template_span)
    unique = [
        (*hits, *template_index[word])
        for word, hits in text_index.items()
        if len(hits) == len(template_index[word]) == 1
    ]
    return longest_increasing(
        unique or [(i, j) for i in text_span for j in reversed(template_index[text[i]])]
    )


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the position pairs of matching words, strictly increasing in both sequences.

    Anchors are found first, then extended over adjacent matching words. The rest of each gap is aligned in the same
    way, since words that repeat in the full sequence may be unique within the gap.
    """
    aligned: list[Pair] = []
    start_sentinel = (-1, -1)
    end_sentinel = (len(text), len(template))
    gaps = [(start_sentinel, end_sentinel)]
    while gaps:
        left, right = gaps.pop()
        text_span = range(left[0] + 1, right[0])
        template_span = range(left[1] + 1, right[1])
        while (
            left != start_sentinel
            and text_span
            and template_span
            and text[text_span[0]] == template[template_span[0]]
        ):
            aligned.append(left := (text_span[0], template_span[0]))
            text_span = text_span[1:]
            template_span = template_span[1:]
        while (
            right != end_sentinel
            and text_span
            and template_span
            and text[text_span[-1]] == template[template_span[-1]]
        ):
            aligned.append(right := (text_span[-1], template_span[-1]))
            text_span = text_span[:-1]
            template_span = template_span[:-1]
        if (
            text_span
            and template_span
            and (anchors := _find_anchors(text, template, text_span, template_span))
        ):
            aligned += anchors
            gaps += pairwise([left, *anchors, right])
    return sorted(aligned)
