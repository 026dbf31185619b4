"""Tests for text scoring against reference unigram and context tree weighting (CTW) models."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    reference_words,
    sample_texts,
    with_conflicting_columns,
)
from tickflow.llm import lm_scoring


def decisions(text: str | None, depth: int) -> list[tuple[str, bytes, int]]:
    """Return (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    data = b"\xff" * depth + " ".join(reference_words(text)).encode() + b"\xff"
    return [
        (f"{data[i]:08b}"[:bit], data[i - depth : i][::-1], data[i] >> 7 - bit & 1)
        for i in range(depth, len(data))
        for bit in range(8)
    ]


@cache
def weighted(seen: tuple[tuple[bytes, int], ...]) -> Fraction:
    estimate, counts = Fraction(1), [0, 0]
    for _, bit in seen:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
    if not seen or not seen[0][0]:
        return estimate
    child_keys = {context[0] for context, _ in seen}
    children = (
        tuple((c[1:], bit) for c, bit in seen if c[0] == byte) for byte in child_keys
    )
    return (estimate + math.prod(map(weighted, children))) / 2


def reference_tree_score(
    text: str | None, train_texts: list[str | None], depth: int
) -> float:
    train_steps = [step for doc in train_texts for step in decisions(doc, depth)]
    log_prob = 0.0
    for prefix, context, bit in decisions(text, depth):
        seen = tuple(step[1:] for step in train_steps if step[0] == prefix)
        log_prob += math.log10(weighted((*seen, (context, bit))) / weighted(seen))
    return log_prob


def reference_unigram_stats(text: str | None, counts: Counter) -> tuple:
    tokens = [*reference_words(text), None]
    total = counts.total()
    score = sum(
        math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
        for t in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        total,
        pytest.approx(score),
    )


def token_counts(texts: list[str | None]) -> Counter:
    return Counter(token for text in texts for token in [*reference_words(text), None])


@pytest.mark.parametrize("depth, common_keys", [(3, 20), (0, 1000), (7, 1)])
def test_scores_match_reference_models(spark, depth, common_keys):
    train_texts = ["abab ABAB abab", "abab ABAB abab", "the  cat\tthe hat é", None, "b"]
    rows = [(n % 4, text, False) for n, text in enumerate(train_texts)]
    rows += [(7, "the bat abab", True), (8, "", True), (None, "zz 中", None)]
    docs = make_df(spark, rows, "doc_id long, text string, aside boolean")
    docs = with_conflicting_columns(docs, "held_out", "row", "parts", "score")
    actual = collect_tuples(
        lm_scoring.score_texts(docs, F.col("aside"), depth, common_keys=common_keys)
    )
    assert len(actual) == len(rows)
    for doc_id, text, held_out in rows:
        score = pytest.approx(reference_tree_score(text, train_texts, depth))
        expected = (
            doc_id,
            held_out is not False,
            *reference_unigram_stats(text, token_counts(train_texts)),
            score,
        )
        assert expected in [row[:-1] for row in actual]


def test_prose_scores_better_than_reversed_text_and_edge_case_counts_match(spark):
    prose = sample_texts()[1]
    texts = [prose, prose[::-1], *EDGE_CASE_TEXTS, "a" * 20_002, *sample_texts()[2:]]
    actual = sorted(
        collect_tuples(
            lm_scoring.score_texts(make_docs_df(spark, texts), F.col("doc_id") < 9)
        )
    )
    counts = token_counts(texts[9:])
    assert [row[2:6] for row in actual] == [
        reference_unigram_stats(text, counts) for text in texts
    ]
    assert actual[0][-1] < 3 < 5 < actual[1][-1]


def test_scores_multi_megabyte_text_without_truncation(spark):
    texts = ["ab cd " * count for count in (10, 11, 1_500_000)]
    actual = sorted(
        collect_tuples(
            lm_scoring.score_texts(make_docs_df(spark, texts), F.col("doc_id") > 0, 2)
        )
    )
    score_10, score_11, score_long = (row[6] for row in actual)
    assert score_long == pytest.approx(
        score_10 + (1_500_000 - 10) * (score_11 - score_10), rel=1e-9
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored = lm_scoring.score_texts(make_docs_df(spark, ["ab c"]), F.lit(True), depth=1)
    expected_scores = pytest.approx(-40 * math.log10(2)), pytest.approx(8)
    assert collect_tuples(scored) == [(0, True, 3, 0, 0, 0.0, *expected_scores)]
