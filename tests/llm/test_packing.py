"""Tests for sequence packing: the bin-packing heuristic and lossless token round trips."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import data_dir, make_df, collect_tuples
from tests.llm.corpus import sample_texts, tokenizer_file, with_conflicting_columns
from tickflow.llm import packing, queries


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps: list[int]) -> int:
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 20)

    rng, gaps = random.Random(4), [20]
    lengths = [rng.randint(1, 20) for _ in range(300)]
    for length, (sequence, offset) in zip(
        lengths, packing.pack_sum_of_squares(lengths, 20)
    ):
        candidates = (i for i, gap in enumerate(gaps) if gap >= length)
        min_cost = min(
            sum_of_squares([*gaps[:i], gaps[i] - length, *gaps[i + 1 :]])
            for i in candidates
        )
        assert offset == 20 - gaps[sequence]
        gaps[sequence] -= length
        assert gaps[sequence] >= 0 and sum_of_squares(gaps) == min_cost
        gaps += [20] * (20 not in gaps)


def test_repacking_partial_sequences_approaches_lower_bound():
    lengths = -np.sort(
        -(np.random.default_rng(1).lognormal(6.4, 1, 20_000) % 4096 + 1).astype(int)
    )
    sequences, offsets = packing.pack_and_compact(lengths, 4096).T
    ends = np.zeros(sequences.max() + 1, int)
    np.maximum.at(ends, sequences, offsets + lengths)
    assert (ends == np.bincount(sequences, lengths)).all() and ends.max() == 4096
    assert len(set(sequences)) <= math.ceil(lengths.sum() / 4096) + 1


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="21 tokens"):
        list(packing.pack_sum_of_squares([21], 20))


def test_packs_every_token_exactly_once_across_tasks(spark):
    rng = random.Random(5)
    sizes = [0, 14, 15, 16, 31, 32, 1000, *(rng.randrange(25) for _ in range(300))]
    rows = [
        (i, [rng.randrange(2, 2**31) for _ in range(size)])
        for i, size in enumerate(sizes)
    ]
    rows += [rows[3], (None, [7, 8])]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, ids array<int>"), "pieces", "length"
    )
    pieces = with_conflicting_columns(
        packing.split_into_pieces(docs, F.col("ids"), 16, 1), "n", "group", "offset"
    )
    sequences = collect_tuples(
        packing.assemble_sequences(packing.pack(pieces, 16, pieces_per_task=150))
    )

    actual = Counter()
    for _, doc_ids, offsets, tokens in sequences:
        assert len(tokens) <= 4 * 16 and offsets[0] == 0
        parts = np.split(np.frombuffer(tokens, "<u4"), offsets[1:])
        actual.update(zip(doc_ids, (tuple(part.tolist()) for part in parts)))
    expected = (
        (n, (*ids, 1)[i : i + 16])
        for n, ids in rows
        for i in range(0, len(ids) + 1, 16)
    )
    assert actual == Counter(expected)
    assert len(sequences) <= 1.03 * sum(len(ids) + 1 for _, ids in rows) / 16


@pytest.mark.parametrize("crowded_id", [None, 7])
def test_distributes_skewed_doc_ids_across_tasks(spark, crowded_id):
    rows = [(crowded_id if i % 3 == 0 else i, 0, 4) for i in range(6000)]
    pieces = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, piece int, length long"), "key"
    )
    packed = packing.pack(pieces, 16, pieces_per_task=500).select(
        "sequence_id", "offset"
    )
    placements = set(collect_tuples(packed))
    # Sequence IDs are interleaved across the 12 tasks, so the remainder identifies the task.
    task_counts = Counter(sequence % 12 for sequence, _ in placements)
    assert len(placements) == len(rows) and max(task_counts.values()) < 600


def test_query_matches_reference_tokenizer_and_packs_efficiently(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = []
    for doc_id, text in enumerate(sample_texts()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected.append(
                (doc_id, piece, start, len(part), zlib.crc32(part.tobytes()))
            )
    actual = sorted(
        collect_tuples(queries.packed_documents(spark, data_dir("sf0.001")))
    )
    assert [row[:5] for row in actual] == expected

    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence, offset in sorted(actual, key=lambda row: row[-1]):
        assert offset == sequence_lengths[sequence] <= 4096 - length
        sequence_lengths[sequence] += length
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 4096) + 1
