"""Detect license notices in documents by patience alignment against license templates.

Words are lower-cased runs of letters and digits, so punctuation, comment markers and line breaks are ignored. Each
template is aligned against sliding windows a few times its length, so words that repeat across the document can still
be unique within a window. A word-overlap prefilter discards nearly all windows, with no false negatives.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    lit,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from scorelake.llm.license_templates import CATEGORIES, TEMPLATES, Template
from scorelake.llm.patience import Pair, align
from scorelake.llm.strings import Words, split_by_character_class
from scorelake.llm.workers import apply_in_workers, to_valid_utf8

MIN_COVERAGE = 0.8

# Maximum length of a notice, as a multiple of its template's word count.
_MAX_SPAN_FACTOR = 2
_NOTICES = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "category": pa.string(),
            "coverage": pa.float64(),
            "first_word": pa.int64(),
            "end_word": pa.int64(),
        }
    )
)


class _Notice(NamedTuple):
    license: str
    category: str
    coverage: float
    first_word: int
    end_word: int
    aligned_words: int


def _words(texts: pa.Array) -> Words:
    return split_by_character_class(pc.utf8_lower(texts.cast(pa.string())), r"[\pL\pN]")


class _TemplateMatcher:
    """Matches texts against a single template, with words encoded as vocabulary ids."""

    def __init__(
        self,
        template: Template,
        words: list[int],
        key_words: list[int],
        min_coverage: float,
    ) -> None:
        if not words or not set(key_words) <= set(words):
            raise ValueError(
                f"the template of {template.license} must have words, its key words among them"
            )
        self._template = template
        self._words = words
        self._key_words = set(key_words)
        self._counts = Counter(words)
        self._needed = max(math.ceil(round(min_coverage * len(words), 9)), 1)

    def candidates(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the indices of rows that contain every keyword and share enough words with the template."""
        overlap = np.minimum(
            word_counts[:, list(self._counts)], list(self._counts.values())
        ).sum(axis=1)
        return np.flatnonzero(
            (overlap >= self._needed)
            & word_counts[:, list(self._key_words)].all(axis=1)
        )

    def _aligned(self, window: list[int]) -> list[Pair]:
        """Return the window's alignment, or an empty list if it misses a keyword or the coverage threshold."""
        if (
            not self._key_words.issubset(window)
            or (Counter(window) & self._counts).total() < self._needed
        ):
            return []
        pairs = align(window, self._words)
        return (
            pairs
            if len(pairs) >= self._needed
            and self._key_words <= {window[pos] for pos, _ in pairs}
            else []
        )

    def notices(self, word_ids: np.ndarray) -> Iterator[_Notice]:
        """Yield matching notices, trying a window at each template word that has enough others within range."""
        window_size = _MAX_SPAN_FACTOR * len(self._words)
        hits = np.flatnonzero(np.isin(word_ids, self._words))
        first_hits = hits[: len(hits) - self._needed + 1]
        last_hits = hits[self._needed - 1 :]
        skip_until = 0
        for start in first_hits[last_hits - first_hits < window_size].tolist():
            if start >= skip_until and (
                pairs := self._aligned(word_ids[start : start + window_size].tolist())
            ):
                first = start + pairs[0][0]
                end = start + pairs[-1][0] + 1
                yield _Notice(
                    *self._template[:2],
                    len(pairs) / len(self._words),
                    first,
                    end,
                    len(pairs),
                )
                # Skip windows that start inside an exact match, since they cannot improve on it.
                skip_until = (
                    end if len(pairs) == end - first == len(self._words) else skip_until
                )


def _resolve_overlaps(notices: list[_Notice]) -> list[dict]:
    """Resolve overlapping notices, preferring the most aligned words, then highest coverage, then shortest span."""
    is_covered = np.zeros(max(notice.end_word for notice in notices), bool)
    selected = []
    for notice in sorted(
        notices,
        key=lambda n: (-n.aligned_words, -n.coverage, n.end_word - n.first_word, n),
    ):
        if not is_covered[notice.first_word : notice.end_word].any():
            is_covered[notice.first_word : notice.end_word] = True
            selected.append(notice)
    return [
        notice._asdict()
        for notice in sorted(selected, key=lambda notice: notice.first_word)
    ]


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        self._vocabulary = (
            _words(pa.array([template.text for template in templates], pa.string()))
            .values()
            .unique()
        )
        self._matchers = []
        for template in templates:
            word_ids, keyword_ids = (
                self._numbered(_words(pa.array([text])))
                for text in (template.text, template.key_words)
            )
            self._matchers.append(
                _TemplateMatcher(
                    template, word_ids.tolist(), keyword_ids.tolist(), min_coverage
                )
            )

    def _numbered(self, words: Words) -> np.ndarray:
        """Map each word to its id in the template vocabulary, or -1 if it is out of vocabulary."""
        return pc.index_in(words.values(), self._vocabulary).fill_null(-1).to_numpy()

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        vocab_size = len(self._vocabulary)
        word_ids = self._numbered(words)
        flat_indices = (words.text_numbers() * vocab_size + word_ids)[word_ids >= 0]
        word_counts = np.bincount(
            flat_indices, minlength=len(texts) * vocab_size
        ).reshape(len(texts), vocab_size)
        matches = defaultdict(list)
        for matcher in self._matchers:
            for row in matcher.candidates(word_counts):
                matches[row] += matcher.notices(
                    word_ids[words.by_text[row] : words.by_text[row + 1]]
                )
        return pa.array(
            [
                _resolve_overlaps(matches[row]) if matches[row] else []
                for row in range(len(texts))
            ],
            _NOTICES,
        )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add each text's ``notices``, and the ``license``, ``category`` and ``coverage`` of the most restrictive one.

    Coverage is the fraction of a template's words that were aligned. Notices are listed in document order with their
    word ranges. Ties in restrictiveness are broken by highest coverage, then earliest position. Texts with no notice,
    including null and empty texts, get an empty list, a null license and coverage 0. Rows are scanned independently.
    """
    scanner = _LicenseScanner(templates, min_coverage)
    return_type = from_arrow_type(_NOTICES).simpleString()
    scanned = documents.withColumn(
        "notices",
        apply_in_workers(documents.sparkSession, scanner, to_valid_utf8(), return_type),
    )
    ranked = transform(
        "notices",
        lambda notice, index: struct(
            array_position(lit(list(CATEGORIES)), notice.category),
            notice.coverage,
            -index,
            notice.alias("notice"),
        ),
    )
    top_notice = array_max(ranked).notice
    coverage = coalesce(top_notice.coverage, lit(0.0))
    return scanned.withColumns(
        {
            "license": top_notice.license,
            "category": top_notice.category,
            "coverage": coverage,
        }
    )
