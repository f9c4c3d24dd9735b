r"""Pre-tokenization for byte-level BPE, using a parallel prefix scan instead of a regex.

The pre-tokens are the matches of the standard GPT-2 pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's lookahead. Each class defines a transition
function of a small finite-state machine. Function composition is associative, so a prefix scan computes the state at
every position in a logarithmic number of array operations (Ladner and Fischer, 1980).
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from scorelake.llm.strings import (
    character_starts,
    code_points,
    flatten_binary,
    unflatten_binary,
)

# English contraction suffixes, each of which forms its own pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# LAST_SPACE (U+0020) and LAST_BLANK (other whitespace) directly precede a non-whitespace character. QUOTE_1 and QUOTE_2
# are apostrophes followed by a one- or two-letter contraction suffix.
_Class = IntEnum(
    "_Class", "OTHER LETTER NUMBER BLANK LAST_SPACE LAST_BLANK QUOTE_1 QUOTE_2", start=0
)
# CLOSED: the previous pre-token is complete. OWES_1 and OWES_2: a contraction has one or two letters remaining.
_State = IntEnum(
    "_State", "CLOSED OTHERS LETTERS NUMBERS BLANKS AFTER_SPACE OWES_1 OWES_2", start=0
)


def _next_state(state: _State, char_class: _Class) -> tuple[_State, bool]:
    """Return the state after a character, and whether that character starts a new pre-token."""
    if state in (_State.OWES_1, _State.OWES_2):
        return _State.CLOSED if state == _State.OWES_1 else _State.OWES_1, False
    if char_class in (_Class.LAST_SPACE, _Class.LAST_BLANK):
        return (
            _State.AFTER_SPACE if char_class == _Class.LAST_SPACE else _State.CLOSED
        ), True
    if char_class in (_Class.QUOTE_1, _Class.QUOTE_2) and state not in (
        _State.OTHERS,
        _State.AFTER_SPACE,
    ):
        return _State.OWES_1 if char_class == _Class.QUOTE_1 else _State.OWES_2, True
    run_states = {
        _Class.LETTER: _State.LETTERS,
        _Class.NUMBER: _State.NUMBERS,
        _Class.BLANK: _State.BLANKS,
    }
    run_state = run_states.get(char_class, _State.OTHERS)
    return run_state, state not in (run_state, _State.AFTER_SPACE)


class _Transitions:
    """Prefix scan lookup tables, with an id for every transition function a sequence of classes can produce."""

    def __init__(self) -> None:
        reset = tuple(_State.CLOSED for _ in _State)
        steps = [
            tuple(_next_state(state, char_class)[0] for state in _State)
            for char_class in _Class
        ]
        functions = [*steps, reset]
        for first in functions:
            functions += sorted(
                {self._chained(first, step) for step in steps} - set(functions)
            )
        self.reset = len(steps)
        function_ids = {function: index for index, function in enumerate(functions)}
        self.composed = np.array(
            [[function_ids[self._chained(f, g)] for g in functions] for f in functions],
            np.int32,
        )
        self.begins_piece = np.array(
            [
                [_next_state(f[_State.CLOSED], char_class)[1] for char_class in _Class]
                for f in functions
            ]
        )

    @staticmethod
    def _chained(
        first: tuple[_State, ...], second: tuple[_State, ...]
    ) -> tuple[_State, ...]:
        return tuple(second[state] for state in first)

    def scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill in the rest."""
        if len(function_ids) < 2:
            return function_ids
        prefixes = function_ids.copy()
        prefixes[1::2] = self.scan(
            _look_up(self.composed, function_ids[:-1:2], function_ids[1::2])
        )
        prefixes[2::2] = _look_up(self.composed, prefixes[1:-1:2], function_ids[2::2])
        return prefixes


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * table.shape[1] + columns)


_get_transitions = cache(_Transitions)


@cache
def code_point_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Python's built-in Unicode tables are older than those used with BPE rank files, so character properties are
    queried once from ``tiktoken`` instead. No corpus text is passed to it.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_table = np.full(sys.maxunicode + 1, _Class.OTHER, np.uint8)
    for char_class, pattern in {
        _Class.LETTER: r"\p{L}",
        _Class.NUMBER: r"\p{N}",
        _Class.BLANK: r"\s",
    }.items():
        encoding = tiktoken.Encoding(
            char_class.name,
            pat_str=pattern,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        class_table[
            code_points(np.array(encoding.encode_ordinary(characters), np.uint8))
        ] = char_class
    return class_table


def _classify(
    chars: np.ndarray, text_bounds: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Classify each character, using lookahead that does not cross text boundaries."""
    char_classes = class_table.take(chars)
    same_text = np.ones(len(chars) + 2, bool)
    same_text[text_bounds] = False

    is_blank = char_classes == _Class.BLANK.value
    last_blanks = np.flatnonzero(
        is_blank[:-1] & ~is_blank[1:] & same_text[1 : len(chars)]
    )
    char_classes[last_blanks] = np.where(
        chars[last_blanks] == ord(" "), _Class.LAST_SPACE, _Class.LAST_BLANK
    )

    quotes = np.flatnonzero(chars == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = quotes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                same_text[matches + offset]
                & (chars.take(matches + offset, mode="clip") == ord(letter))
            ]
        char_classes[matches] = _Class.QUOTE_1 if len(suffix) == 1 else _Class.QUOTE_2
    return char_classes


def split_pieces(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize valid UTF-8 texts. Return the byte slices and the n + 1 offsets that group them by text."""
    data, offsets = flatten_binary(texts)
    char_offsets = character_starts(data)
    text_bounds = np.searchsorted(char_offsets, offsets)
    char_classes = _classify(code_points(data), text_bounds, class_table)

    transitions = _get_transitions()
    function_ids = char_classes.astype(np.int32)
    function_ids[text_bounds[text_bounds > 0] - 1] = transitions.reset
    # The last character resets the state machine, so rolling it to the front also supplies the initial state.
    exclusive_scan = np.roll(transitions.scan(function_ids), 1)
    starts = char_offsets[
        np.flatnonzero(_look_up(transitions.begins_piece, exclusive_scan, char_classes))
    ]
    return unflatten_binary(data, np.append(starts, len(data))), np.searchsorted(
        starts, offsets
    )
