"""Window types that define the minimum length of a duplicate passage, in bytes or in words.

Each type measures text positions in its own *units* and sorts the suffixes that start on a unit boundary.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, split

from scorelake.llm.anchors import AnchorRuns, find_anchor_runs, find_word_anchor_runs
from scorelake.llm.columns import WHITE_SPACE
from scorelake.llm.spill_queue import SpillArea
from scorelake.llm.strings import flatten_binary, split_at_white_space
from scorelake.llm.suffix_sort import (
    SortedSuffixes,
    sorted_suffixes,
    sorted_word_suffixes,
)


@dataclass(frozen=True)
class ByteWindows:
    """Windows of ``length`` bytes, starting at any byte offset."""

    length: int

    def runs(self, texts: pa.Array, slack: int) -> AnchorRuns:
        return find_anchor_runs(texts, self.length, self.length - slack)

    def units(self, data: Column) -> Column:
        return data

    def stretch(self, start: str, count: str) -> str:
        """Return SQL that extracts ``count`` elements of ``units`` as bytes, from zero-based offset ``start``."""
        return f"substring(units, {start} + 1, {count})"

    def offsets(self, segments: pa.Array) -> np.ndarray:
        """Return the n + 1 boundary offsets of n text segments, measured in units."""
        return flatten_binary(segments)[1]

    def suffixes(
        self, segments: Iterable[pa.Array], spill_area: SpillArea
    ) -> SortedSuffixes:
        """Return the sorted suffixes. Those that share no window with another suffix may be omitted."""
        return sorted_suffixes(segments, spill_area, least_shared=self.length)


@dataclass(frozen=True)
class WordWindows:
    """Windows of ``length`` whole words, regardless of the whitespace between them.

    Segments join their words with a single space, so segments with the same words compare equal.
    """

    length: int

    def runs(self, texts: pa.Array, slack: int) -> AnchorRuns:
        return find_word_anchor_runs(texts, self.length, self.length - slack)

    def units(self, data: Column) -> Column:
        return array_remove(split(data.cast("string"), f"[{WHITE_SPACE}]"), "")

    def stretch(self, start: str, count: str) -> str:
        return f"binary(array_join(slice(units, {start} + 1, {count}), ' '))"

    def offsets(self, segments: pa.Array) -> np.ndarray:
        return split_at_white_space(segments).by_text

    def suffixes(
        self, segments: Iterable[pa.Array], spill_area: SpillArea
    ) -> SortedSuffixes:
        return sorted_word_suffixes(segments, spill_area, least_shared=self.length)


Windows = ByteWindows | WordWindows
