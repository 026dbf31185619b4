"""Tests for PII detection and redaction. All addresses and numbers here are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from tests.helpers import data_dir, make_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    sample,
    with_conflicting_columns,
)
from tickflow.llm import identifiers, pii, queries


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match: str) -> bool:
        weighted = (digit * (1 + i % 2) for i, digit in enumerate(digits(match)[::-1]))
        return (
            16 <= len(digits(match)) <= 19
            and sum(w // 10 + w % 10 for w in weighted) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_luhn_valid),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rules_match_reference_regexes():
    rng = random.Random(3)
    fragments = [*"@.+- _()é🙂٣a", "0", "255", "256", "007", "1.2.", "a@b.c", "+49"]
    fragments += ["4111 1111 ", "1111 1111"]
    detected_kinds = set()
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        actual = [
            (m.kinds[0], m.start, m.end)
            for m in identifiers.mentions(text)
            if m.certain
        ]
        assert actual == reference_spans(text), text
        detected_kinds.update(kind for kind, *_ in actual)
    assert detected_kinds == set(identifiers.KINDS)


@pytest.mark.parametrize("run", ["a", "1", "1 ", "a@", "+1", "(", "@a-", "1.1"])
def test_scans_repetitive_input_in_linear_time(run):
    text = f"@ {run * 200_000} 1.1.1.{'9' * 9000}"
    start_time = time.process_time()
    identifiers.mentions(text)
    assert time.process_time() - start_time < 20


def test_bootstrapping_finds_unseen_identifiers_over_multiple_rounds(spark):
    seeds = [f"Ring me +49 30 555 01{n:02}" for n in range(300)]
    national = [f"Ring me 030 555 02{n:02}" for n in range(40)]
    second_context = [f"Mobile: 030-555-02{n:02}" for n in range(40)]
    invoices = [f"Invoice 555 03{n:02} 77" for n in range(30)] + [
        "Invoice +49 30 555 0999"
    ] * 50
    cases = [
        "Mobile: 0171 5550123",
        "Ring me 2024-01-15",
        "Ring me",
        invoices[0],
        national[0],
    ]
    texts = [*cases, *EDGE_CASE_TEXTS, *seeds, *national, *second_context, *invoices]
    docs = make_docs_df(spark, texts, "key", "spans", "found")

    actual = [spans for _, spans in collect_tuples(pii.find_spans(docs), "doc_id")]
    assert actual[0] == [{"kind": "phone_like", "start": 8, "end": 20}] == actual[4]
    assert not any(actual[1:4]) and not any(actual[5 : 5 + len(EDGE_CASE_TEXTS)])
    single_round = collect_tuples(
        pii.find_spans(docs, pii.BootstrapSettings(rounds=1)), "doc_id"
    )
    assert (single_round[0][1], single_round[4][1]) == ([], actual[4])


def test_redaction_changes_only_detected_spans(spark):
    rows = [
        (1, "é🙂 to a.b@mail.test, from 10.0.0.1.", 0),
        (1, "pay 4111-1111-1111-1111 not 4111-1111-1111-1112", 0),
        (None, "+1 10.20.30.40 overlap", None),
        (4, "version 2.0", 0),
        (5, None, None),
        (6, "clean", 0),
    ]
    docs = make_df(spark, rows, "doc_id long, text string, n long")
    redacted = pii.redact(
        with_conflicting_columns(docs, "row", "key", "masked"), length_column="n"
    )
    assert redacted.columns == [*docs.columns, "row", "key", "masked"]
    assert {row[:3] for row in collect_tuples(redacted)} == {
        (1, "é🙂 to [EMAIL], from [IP].", 25),
        (1, "pay [CARD] not 4111-1111-1111-1112", 34),
        (None, "[PHONE] overlap", 15),
        *rows[3:],
    }


def test_query_matches_reference_spans_on_sample_data(spark):
    expected = []
    for doc_id, text, *_ in sample("documents", "sf0.01"):
        spans = reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in identifiers.KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert (
        sorted(collect_tuples(queries.personal_data(spark, data_dir("sf0.01"))))
        == expected
    )
