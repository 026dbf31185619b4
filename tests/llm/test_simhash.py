"""Test SimHash fingerprints and grouping against brute-force implementations."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from tests.helpers import data_dir, make_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    make_docs_df,
    reference_words,
    sample_texts,
    with_conflicting_columns,
)
from tickflow.llm import queries, simhash


def plain_fingerprint(text: str | None) -> int:
    words = reference_words(text)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(keys: list[int], distance: int) -> list[int]:
    pairs = combinations(range(len(keys)), 2)
    edges = (
        pair
        for pair in pairs
        if (keys[pair[0]] ^ keys[pair[1]]).bit_count() <= distance
    )
    return list(reference_components(range(len(keys)), edges).values())


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    result_df = make_docs_df(spark, EDGE_CASE_TEXTS).select(
        "doc_id", simhash.fingerprint("text")
    )
    unsigned_keys = [key % 2**64 for _, key in sorted(collect_tuples(result_df))]
    assert unsigned_keys == list(map(plain_fingerprint, EDGE_CASE_TEXTS))


@pytest.mark.parametrize(
    "distance, node_keys", [(4, 50_000), (4, 25), (0, 50_000), (9, 50_000)]
)
def test_groups_match_brute_force(spark, distance, node_keys):
    rng = random.Random(distance)

    def flip_bits(key: int, num_bits: int, positions: range = range(64)) -> int:
        return key ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    keys = [0, 0, 1, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    keys += [flip_bits(key, distance + i % 2) for i, key in enumerate(keys)]
    keys += [flip_bits(keys[9], 7, range(48)) for _ in range(300)]
    for _ in range(20):
        keys.append(flip_bits(keys[-1], distance))
    rows = [(i, key - (key >> 63 << 64)) for i, key in enumerate(keys)]
    fingerprints_df = make_df(spark, rows, "doc_id long, fingerprint long")
    groups_df = simhash.group(fingerprints_df, distance, node_keys)
    assert [row[2] for row in sorted(collect_tuples(groups_df))] == reference_groups(
        keys, distance
    )


def test_similar_documents_matches_brute_force(spark):
    keys = list(map(plain_fingerprint, sample_texts()))
    expected = [
        (i, f"{keys[i]:016x}", group)
        for i, group in enumerate(reference_groups(keys, 4))
    ]
    assert (
        sorted(collect_tuples(queries.similar_documents(spark, data_dir("sf0.001"))))
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = max(sample_texts(), key=len)
    rows = [
        (3, long_text),
        (2, f"{long_text} more"),
        *[(5, "alone")] * 2,
        (7, None),
        (8, ""),
        (None, "x"),
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string")
    docs_df = with_conflicting_columns(docs_df, "row", "place", "fingerprint")
    deduplicated = collect_tuples(simhash.drop_near_duplicates(docs_df), "doc_id")
    assert deduplicated == [(*rows[i], "clash", "clash", "clash") for i in (1, 2, 4)]
