"""Tests for language identification: held-out accuracy, n-gram backoff and edge cases."""

from __future__ import annotations

import math

import pytest
import regex

from tests.helpers import data_dir, make_df, collect_tuples
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_docs_df, sample
from tickflow.llm import language, queries

TRAINING_SAMPLES = [
    ("the cat sat on the mat with the other cat", "en"),
    ("der hund und die katze schlafen", "de"),
    ("кошка спит", "ru"),
    ("zzz zzz zzz zzz zzz zzz zzz zzz zzz zzz zzz zzz", None),
    (None, "fr"),
]


@pytest.fixture(scope="module")
def model(spark):
    return language.train(make_df(spark, TRAINING_SAMPLES, "text string, lang string"))


def features(word: str, length: int) -> list[str]:
    padded = word if length < 2 else f" {word} "
    ngrams = [padded[i : i + length] for i in range(len(padded) - length + 1)]
    return ngrams if length else [word]


def reference_prediction(text: str | None, least_share: float) -> tuple[str, float]:
    def tokenize(text):
        return [
            w
            for w in regex.findall(r"[\pL\pM]+", text.lower())
            if regex.search(r"\pL", w)
        ]

    train_features = {
        (lang, length): [
            f for word in tokenize(train_text) for f in features(word, length)
        ]
        for train_text, lang in TRAINING_SAMPLES[:3]
        for length in range(5)
    }
    scores = dict.fromkeys(["en", "de", "ru"], 0.0)
    for word in tokenize(text or ""):
        for length in (0, 4, 3, 2, 1):
            vocabulary = {
                feature for lang in scores for feature in train_features[lang, length]
            }
            known = [
                feature for feature in features(word, length) if feature in vocabulary
            ]
            for lang in scores:
                probs = (
                    train_features[lang, length].count(f)
                    / len(train_features[lang, length])
                    for f in known
                )
                scores[lang] += sum(
                    math.log(p or least_share / 10) / len(known) for p in probs
                )
            if known:
                break
    best_lang = max(scores, key=scores.get)
    posterior = 1 / sum(
        math.exp(score - scores[best_lang]) for score in scores.values()
    )
    return (best_lang, posterior) if tokenize(text or "") else ("und", 0.0)


def test_scores_match_reference_backoff(spark, model):
    texts = ["THE Cat!", "hundekatze", "кошками", "q", "ж", "other und", "mat,katze"]
    texts += EDGE_CASE_TEXTS[:-1]
    actual = collect_tuples(
        language.identify(make_docs_df(spark, texts, "verdict", "score"), model),
        "doc_id",
    )
    for (_, lang, score), text in zip(actual, texts, strict=True):
        expected, posterior = reference_prediction(text, least_share=15 / 4_000_000)
        assert (lang, score) == (expected, pytest.approx(posterior)), text


def test_trains_only_on_labelled_texts(model):
    assert model.languages == ["en", "de", "ru"]


def test_held_out_accuracy(spark):
    labels = {row[0]: row[2] for row in sample("documents", "sf0.01")}
    predictions = collect_tuples(queries.document_languages(spark, data_dir("sf0.01")))
    correct = [
        labels[doc_id] == lang for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert len(predictions) == len(labels) and 0.2 < len(correct) / len(labels) < 0.3
    assert sum(correct) / len(correct) > 0.97


def test_model_respects_max_features(spark):
    model = language.train(
        make_df(spark, sample("documents"), DOCUMENTS_SCHEMA), max_features=500
    )
    assert 0 < len(model.features) <= 500 and len(model.languages) == 4


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    rows = [
        (1, "the cat", "x"),
        (1, "the cat", "x"),
        (None, "hund", None),
        (3, "1 2", "x"),
    ]
    rows += [(4, "ж", "x"), (5, None, "x")]
    docs = make_df(spark, rows, "doc_id long, text string, score string")
    assert collect_tuples(language.filter_identified(docs, model)) == rows[:3]


def test_language_is_undetermined_without_training_data(spark):
    model = language.train(make_df(spark, [], DOCUMENTS_SCHEMA))
    assert collect_tuples(language.identify(make_docs_df(spark, ["cat"]), model)) == [
        (0, "und", 0.0)
    ]
    filtered = language.filter_identified(
        make_docs_df(spark, ["cat", "1", None]), model
    )
    assert collect_tuples(filtered) == [(0, "cat")]
