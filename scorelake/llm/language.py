"""Word-based language identification with backoff to character n-grams (Jauhiainen et al., 2016).

A word seen in training scores its log frequency in each language. An out-of-vocabulary word scores the mean log
frequency of its known n-grams, at the longest length that has any. The language with the highest total is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from scorelake.llm.columns import with_struct_fields
from scorelake.llm.memo import MemoCache
from scorelake.llm.strings import (
    Words,
    as_bytes,
    flatten_binary,
    lengths_to_offsets,
    unflatten_binary,
    split_by_character_class,
)
from scorelake.llm.workers import apply_in_workers, to_valid_utf8
from scorelake.sources.scratch import save

UNDETERMINED = "und"
SAMPLE_BYTES = 8 << 20
MAX_FEATURES = 1_000_000
MAX_NGRAM_LENGTH = 4
MIN_SCORE = 0.5

# The default frequency for a feature not seen in a language's training data.
_UNSEEN_FREQUENCY = 1e-7
_HASH_BUCKETS = 1 << 40


def _words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters and combining marks."""
    return split_by_character_class(pc.utf8_lower(texts.cast(pa.string())), r"[\pL\pM]")


def _tokenize_words(texts: pa.Array) -> pa.Array:
    words = _words(texts)
    return pa.ListArray.from_arrays(words.by_text, words.values().cast(pa.string()))


def _group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(offsets) - 1, values.shape[1]))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=float)
    return sums


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``features`` has a ``log_frequency`` row per language and word (``n`` is 0) or n-gram."""

    features: pa.Table

    @cached_property
    def languages(self) -> list[str]:
        return sorted(self.features["lang"].unique().to_pylist())

    @cached_property
    def _index(self) -> tuple[list[dict[str, int]], np.ndarray]:
        """A feature-to-row lookup for each ``n``, and the feature-by-language matrix of log frequencies they index."""
        lookups, matrices, offset = [], [], 0
        for n in range((pc.max(self.features["n"]).as_py() or 0) + 1):
            subset = self.features.filter(pc.field("n") == n)
            encoded = subset["feature"].combine_chunks().dictionary_encode()
            matrix = np.full(
                (len(encoded.dictionary), len(self.languages)),
                np.log(_UNSEEN_FREQUENCY),
                np.float32,
            )
            lang_indices = pc.index_in(
                subset["lang"], pa.array(self.languages, pa.string())
            )
            matrix[encoded.indices.to_numpy(), lang_indices.to_numpy()] = subset[
                "log_frequency"
            ].to_numpy()
            lookups.append(
                {
                    feature: row
                    for row, feature in enumerate(as_bytes(encoded.dictionary), offset)
                }
            )
            matrices.append(matrix)
            offset += len(matrix)
        return lookups, np.concatenate(matrices)

    def _evidence(self, word: str) -> list[int]:
        """Return the matrix rows used to score a word: its own if known, otherwise those of its longest known n-grams."""
        lookups = self._index[0]
        if word in lookups[0]:
            return [lookups[0][word]]
        padded = f" {word} "
        for n in reversed(range(1, len(lookups))):
            matches = [
                lookups[n].get(padded[i : i + n]) for i in range(len(padded) - n + 1)
            ]
            if rows := [row for row in matches if row is not None]:
                return rows
        return []

    def _score_each(self, words: list[bytes]) -> list[bytes]:
        feature_rows = [self._evidence(word.decode()) for word in words]
        counts = np.fromiter(map(len, feature_rows), int)
        sums = _group_sums(
            self._index[1][[row for rows in feature_rows for row in rows]],
            lengths_to_offsets(counts),
        )
        means = (sums / np.maximum(counts, 1)[:, None]).astype(np.float32)
        return as_bytes(
            unflatten_binary(
                means.ravel(), np.arange(len(words) + 1) * len(self.languages)
            )
        )

    @cached_property
    def _word_scores(self) -> MemoCache:
        return MemoCache(self._score_each)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            words = _words(texts)
            scores, indices = self._word_scores.distinct(words.values())
            word_scores = flatten_binary(scores, np.float32)[0].reshape(
                -1, len(self.languages)
            )
            totals = _group_sums(word_scores.take(indices, axis=0), words.by_text)
            # Words are far from independent, so use the square root of the word count as the effective sample size.
            logits = totals / np.sqrt(np.maximum(np.diff(words.by_text), 1))[:, None]
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            has_letter = pc.match_substring_regex(
                texts.cast(pa.string()), r"\pL"
            ).to_numpy(zero_copy_only=False)
            best_idx = np.where(has_letter, odds.argmax(axis=1), best_idx)
            score = has_letter / odds.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], ["lang_pred", "score"]
        )


def _sample_per_language(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample each language's distinct texts in hash order until they fill its equal share of ``sample_bytes``."""
    hashed = labelled.filter("lang IS NOT NULL AND text != ''").selectExpr(
        "lang",
        "text",
        "octet_length(text) AS size",
        f"pmod(xxhash64(text), {_HASH_BUCKETS}) / {_HASH_BUCKETS} AS lot",
    )
    sizes = (
        hashed.drop("text")
        .distinct()
        .groupBy("lang")
        .agg(F.sum("size").alias("total"), F.min("lot").alias("first"))
    )
    lang_stats = save(sizes)
    quota = max(sample_bytes // max(lang_stats.count, 1), 1)
    # Pre-sample about twice the quota map-side, so the window below processes a bounded number of rows.
    sampled = (
        hashed.join(lang_stats.lookup(), "lang")
        .filter(f"lot <= greatest(first, 2 * {quota} / total)")
        .distinct()
    )
    prior_bytes = expr("sum(size) OVER (PARTITION BY lang ORDER BY lot, text) - size")
    return (
        sampled.withColumn("earlier", prior_bytes)
        .filter(f"earlier < {quota}")
        .select("lang", "text")
        .repartition("text")
    )


def fit_language_model(
    labelled: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    max_features: int = MAX_FEATURES,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``. Rows missing either are ignored, and duplicate texts count once.

    The sample is bounded by ``sample_bytes`` plus one text for each language, and doesn't depend on the partitioning.
    The model, which is broadcast, keeps the sample's ``max_features`` most frequent features.
    """
    spark = labelled.sparkSession
    sample = _sample_per_language(labelled, sample_bytes)
    tokenized = sample.select(
        "lang",
        apply_in_workers(
            spark, _tokenize_words, to_valid_utf8(), "array<string>"
        ).alias("words"),
    )
    word_counts = (
        tokenized.selectExpr("lang", "explode(words) AS word")
        .groupBy("lang", "word")
        .count()
    )

    ngrams_expr = (
        "regexp_extract_all(concat(' ', word, ' '), concat('(?=(.{', n, '}))'))"
    )
    feature_counts = (
        word_counts.selectExpr("*", f"explode(sequence(0, {max_ngram_length})) AS n")
        .selectExpr(
            "lang",
            "n",
            "count",
            f"explode(IF(n = 0, array(word), {ngrams_expr})) AS feature",
        )
        .filter("feature != ' '")
        .groupBy("lang", "n", "feature")
        .agg(F.sum("count").alias("count"))
    )
    frequencies = feature_counts.selectExpr(
        "lang",
        "n",
        "feature",
        "float(ln(count / sum(count) OVER (PARTITION BY lang, n))) AS log_frequency",
    )
    features = save(frequencies)
    if features.count <= max_features:
        return LanguageModel(features.rows.toArrow())
    top_features = features.rows.orderBy(
        desc("log_frequency"), "lang", "n", "feature"
    ).limit(max_features)
    return LanguageModel(top_features.toArrow())


def _prediction_column(documents: DataFrame, model: LanguageModel) -> Column:
    return apply_in_workers(
        documents.sparkSession,
        model.predict,
        to_valid_utf8(),
        "lang_pred string, score double",
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, from 0 to 1, classifying each row independently on its full text.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Ties are broken alphabetically; a text in an unknown script is a tie between all languages.
    """
    return with_struct_fields(documents, _prediction_column(documents, model))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score above ``min_score`` for one of the model's languages, unchanged."""
    return documents.filter(_prediction_column(documents, model)["score"] > min_score)
