"""Tests for language identification on held-out documents and at each n-gram backoff level."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pytest

from curbpulse.llm.language_id import identify_languages, train_language_model
from curbpulse.llm.queries import language_predictions
from tests.llm import corpus
from tests.support import to_multiset

# Two synthetic languages. ``tata`` is a word in ``aa``, but its character n-grams resemble ``bb``.
TRAINING_ROWS = [
    (1, "Kolo kolo, momo tata", "aa"),
    (2, "tatatata sisi kolo", "bb"),
    (3, "zzz", None),
]


@pytest.fixture(scope="module")
def model(spark):
    docs = corpus.make_dataframe(spark, [*TRAINING_ROWS, (4, None, "cc")])
    return train_language_model(
        corpus.with_conflicting_columns(docs, "word", "count", "size")
    )


def predict(spark, model, *texts: str | None) -> list[tuple]:
    docs = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, enumerate(texts)), "score", "lang_pred"
    )
    return [
        (row.lang_pred, row.score)
        for row in sorted(identify_languages(docs, model).collect())
    ]


def extract_ngrams(word: str, size: int) -> list[str]:
    padded = f" {word} " if size > 1 else word
    return (
        [padded[start : start + size] for start in range(len(padded) - size + 1)]
        if size
        else [word]
    )


def reference_prediction(training_texts: dict[str, str], text: str) -> tuple:
    counts = {
        (lang, size): Counter(
            f
            for w in re.findall(r"\w+", training_text)
            for f in extract_ngrams(w, size)
        )
        for lang, training_text in training_texts.items()
        for size in range(6)
    }
    words = re.findall(r"\w+", text)
    costs = dict.fromkeys(training_texts, 0.0)
    for word in words:
        for size in (0, 5, 4, 3, 2, 1):
            counts_by_lang = {lang: counts[lang, size] for lang in training_texts}
            if known_features := [
                f
                for f in extract_ngrams(word, size)
                if any(f in c for c in counts_by_lang.values())
            ]:
                for lang, feature_counts in counts_by_lang.items():
                    frequencies = [
                        feature_counts[f] / feature_counts.total() or 2e-7
                        for f in known_features
                    ]
                    costs[lang] -= sum(map(math.log10, frequencies)) / len(
                        known_features
                    )
                break
    best_lang = min(costs, key=costs.get)
    normalizer = sum(
        10 ** ((costs[best_lang] - cost) / len(words) ** 0.5) for cost in costs.values()
    )
    return best_lang, pytest.approx(1 / normalizer, rel=1e-5)


def test_identifies_held_out_documents_without_label_leakage(spark, tmp_path):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1

    sample = corpus.sample_rows("documents", "doc_id", "text", "lang")
    rows = [(n, text, "wrong" if is_held_out(n) else lang) for n, text, lang in sample]
    rows += corpus.edge_case_documents()
    result = language_predictions(
        spark, corpus.write_tables(tmp_path, documents=rows)
    ).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (row[0], is_held_out(row[0])) for row in rows
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "wrong" for row in result)
    predicted = {row.doc_id: row.lang_pred for row in result}
    is_correct = [predicted[n] == lang for n, _, lang in sample if is_held_out(n)]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_known_words_are_scored_by_frequency(spark, model):
    shared_word_pred, exclusive_word_pred = predict(spark, model, "KOLO!", "tata")
    assert shared_word_pred == ("aa", pytest.approx((2 / 4) / (2 / 4 + 1 / 3)))
    assert exclusive_word_pred[0] == "aa"


def test_unseen_words_back_off_to_shorter_ngrams(spark, model):
    results = predict(spark, model, "atata", "xomox", "xsix", "xmx", "xix")
    assert [lang for lang, _ in results] == ["bb", "aa", "bb", "aa", "bb"]


def test_handles_texts_without_letters_or_known_features(spark, model):
    results = predict(spark, model, None, "", "12 !? 😀", "́", "zzz 語")
    assert results == [("und", 0.0)] * 4 + [("aa", 0.5)]


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = train_language_model(corpus.make_dataframe(spark, TRAINING_ROWS[2:]))
    assert predict(spark, empty_model, "kolo") == [("und", 0.0)]


def test_model_size_is_bounded(spark):
    docs = corpus.make_dataframe(spark, [(1, corpus.prose(1, 3000), "aa")])
    pruned_model = train_language_model(docs, min_frequency=0.01)
    assert all(
        len(features) <= math.ceil(1 / 0.01)
        for features, _ in pruned_model.tables.values()
    )
    capped_model = train_language_model(docs, max_cells=100)
    assert 0 < sum(len(features) for features, _ in capped_model.tables.values()) <= 100


@pytest.mark.parametrize("bound", [{"min_frequency": 0.005}, {"max_cells": 0}])
def test_predictions_are_independent_of_broadcast_limit(spark, bound):
    training_texts = {
        "aa": corpus.prose(1, 600) + " kolo",
        "bb": corpus.prose(2, 90) + " kolo",
    }
    docs = corpus.make_dataframe(
        spark, [(0, text, lang) for lang, text in training_texts.items()]
    )
    texts = [
        "kolo",
        "kolo kolo xox",
        "xkx",
        "qq",
        corpus.prose(1, 3),
        corpus.prose(2, 1),
    ]
    texts += [corpus.prose(seed, 3) for seed in range(3, 30)]
    actual = predict(spark, train_language_model(docs, **bound), *texts)
    assert actual == [reference_prediction(training_texts, text) for text in texts]


def test_word_seen_once_in_high_resource_language_favors_that_language(spark):
    rows = [*[(1, "o " * 100_000, "aa")] * 60, (2, "tata", "aa"), (3, "tatatata", "bb")]
    actual = predict(
        spark, train_language_model(corpus.make_dataframe(spark, rows)), "tata"
    )
    assert actual == [("aa", pytest.approx(10 / 11))]
