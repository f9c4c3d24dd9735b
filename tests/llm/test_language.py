"""Test language identification against a pure-Python reference model. The languages are synthetic."""

from __future__ import annotations

import math
from collections import Counter
from statistics import mean

import pytest
import regex

from scorelake.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

ALPHABETS = {"aa": "aeinorst", "bb": "aäikmuzh", "cc": "eéoulnçv"}
LABELLED_SAMPLES = [
    (lang, generate_text(seed, 60, alphabet))
    for lang, alphabet in ALPHABETS.items()
    for seed in range(12)
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_samples = [
        (None, "zzz"),
        ("dd", None),
        ("dd", ""),
        ("dd", "12 34"),
        LABELLED_SAMPLES[0],
    ]
    return fit_language_model(
        spark.createDataFrame(
            LABELLED_SAMPLES + ignored_samples, "lang string, text string"
        )
    )


def _extract_features(word, n):
    padded = f" {word} "
    return (
        [
            ngram
            for i in range(len(padded) - n + 1)
            if (ngram := padded[i : i + n]) != " "
        ]
        if n
        else [word]
    )


def _reference_language_id(texts):
    counts = {(lang, n): Counter() for lang in ALPHABETS for n in range(5)}
    for (lang, n), counter in counts.items():
        counter.update(
            f
            for label, text in LABELLED_SAMPLES
            if label == lang
            for word in text.split()
            for f in _extract_features(word, n)
        )
    totals = {key: counter.total() for key, counter in counts.items()}

    def score_word(word, lang):
        for n in (0, 4, 3, 2, 1):
            if known_features := [
                f
                for f in _extract_features(word, n)
                if any(f in counts[label, n] for label in ALPHABETS)
            ]:
                return mean(
                    math.log(counts[lang, n][f] / totals[lang, n] or 1e-7)
                    for f in known_features
                )
        return 0.0

    for text in texts:
        words = regex.findall(r"[\pL\pM]+", text.lower())
        scores = {
            lang: sum(score_word(word, lang) for word in words) / math.sqrt(len(words))
            for lang in ALPHABETS
        }
        best_lang = max(scores, key=scores.get)
        yield best_lang, pytest.approx(
            1 / sum(math.exp(score - scores[best_lang]) for score in scores.values()),
            abs=1e-4,
        )


def test_scores_known_words_directly_and_backs_off_to_ngrams(spark, model):
    known_words = [text.split()[0].upper() for _, text in LABELLED_SAMPLES[::5]]
    texts = [
        *known_words,
        "xax",
        "eon, 12 lou",
        "漢字",
        *[generate_text(seed, 2, "aeinoulkx") for seed in range(60)],
    ]
    predictions = sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )
    assert model.languages == list(ALPHABETS)
    assert [(row.lang_pred, row.score) for row in predictions] == list(
        _reference_language_id(texts)
    )


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark, model):
    mixed_text = f"{generate_text(1, 5000, ALPHABETS['aa'])} {generate_text(2, 20_000, ALPHABETS['bb'])}"
    rows = [
        *make_edge_case_rows(),
        (20, mixed_text),
        (21, "12 + 3 \u0301"),
        (22, "漢字"),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        (row.lang_pred == "und") == (not regex.search(r"\pL", row.text or ""))
        for row in predictions
    )
    assert [row.lang_pred for row in predictions if row.doc_id == 20] == ["bb"]

    retained = filter_by_language_score(documents(spark, rows), model).collect()
    assert sort_rows(retained) == sort_rows(
        (*row[:2], *CONFLICTING_COLUMN_NAMES) for row in predictions if row.score > 0.5
    )
    assert {5, 8, 20} <= {row.doc_id for row in retained} and not {1, 2, 3, 21, 22} & {
        row.doc_id for row in retained
    }


def test_respects_sample_and_feature_limits_regardless_of_partitioning(spark):
    labelled_df = spark.createDataFrame(LABELLED_SAMPLES, "lang string, text string")
    features, repartitioned_features = (
        fit_language_model(
            labelled_df.repartition(n_partitions), 1, 500
        ).features.to_pylist()
        for n_partitions in (1, 5)
    )
    assert len(features) == 500 and features == repartitioned_features
    for lang in ALPHABETS:
        words = {
            row["feature"] for row in features if (row["lang"], row["n"]) == (lang, 0)
        }
        assert words and any(words <= set(text.split()) for _, text in LABELLED_SAMPLES)


def test_model_without_labels_predicts_undetermined(spark):
    empty_model = fit_language_model(
        spark.createDataFrame([(None, "some words")], "lang string, text string")
    )
    (row,) = identify_languages(
        documents(spark, [(1, "some words")]), empty_model
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0.0)
