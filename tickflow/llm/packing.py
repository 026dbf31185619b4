"""Training sequence packing with Sum-of-Squares bin packing (Csirik et al., 2006).

Open sequences are counted by remaining capacity (gap). Each piece is placed to minimize the sum of
the squared counts. This keeps gaps of every size available, so later pieces are likely to find an
exact fit.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm import batches
from tickflow.operators.joins import join_lookup
from tickflow.sources.workspace import materialize_to_parquet

_PIECES_SCHEMA = (
    "array<struct<piece: int, start: long, length: long, token_ids: binary>>"
)
# Skew threshold: a (doc_id, piece) key with more rows than this is spread across tasks.
_MAX_ID_REPEATS = 100


def split_into_pieces(
    docs: DataFrame, token_ids: Column, capacity: int, eos_id: int
) -> DataFrame:
    """Append `eos_id` to each row's `token_ids` and split only rows that then exceed `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `token_ids` (little-endian
    uint32). A row with no tokens yields one piece of length 1. Duplicate rows are each split.
    """

    def split_batch(token_lists: pa.ListArray) -> pa.ListArray:
        offsets = batches.get_offsets(token_lists)
        with_eos = np.insert(
            token_lists.flatten().to_numpy().astype("<u4"), offsets[1:], eos_id
        )
        offsets = offsets + np.arange(len(offsets))
        counts = -(-np.diff(offsets) // capacity)
        piece_indices = batches.concat_ranges(np.zeros_like(counts), counts)
        boundaries = np.append(
            np.repeat(offsets[:-1], counts) + piece_indices * capacity, len(with_eos)
        )
        tokens = batches.array_from_bytes(with_eos, 4 * boundaries, pa.binary())
        fields = [
            piece_indices.astype(np.int32),
            piece_indices * capacity,
            np.diff(boundaries),
            tokens,
        ]
        pieces = pa.StructArray.from_arrays(
            fields, ["piece", "start", "length", "token_ids"]
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)).astype(np.int32), pieces
        )

    pieces = batches.map_slices(split_batch, token_ids, _PIECES_SCHEMA).alias("pieces")
    return docs.select("doc_id", pieces).select("doc_id", F.inline_outer("pieces"))


def pack(pieces: DataFrame, capacity: int, pieces_per_task: int = 100_000) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `doc_id`, `piece` and `length`.

    Existing `sequence_id` and `offset` columns are replaced; all others are preserved. Pieces are
    hash-partitioned into groups of about `pieces_per_task` with similar length distributions, and
    only their lengths are passed to the packer. Duplicate rows and null IDs are packed normally.
    The result is independent of input partitioning unless more than 100 documents share an ID or
    have a null one.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = pieces.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("n")
    )
    numbered = materialize_to_parquet(numbered, "pieces")
    num_groups = max(1, math.ceil(numbered.count() / pieces_per_task))

    def pack_group(group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        group = group.sort_by(sort_keys)
        packed = pack_and_compact(group["length"].to_numpy(), capacity)
        sequence_ids = packed[:, 0] * num_groups + group["group"][0].as_py()
        return pa.table(
            {"n": group["n"], "sequence_id": sequence_ids, "offset": packed[:, 1]}
        )

    lengths = numbered.select("n", "row.doc_id", "row.piece", "row.length")
    with_group = _assign_groups(lengths, num_groups)
    placements = with_group.groupBy("group").applyInArrow(
        pack_group, "n long, sequence_id long, offset long"
    )
    return numbered.join(placements, "n").select("row.*", "sequence_id", "offset")


def _assign_groups(lengths: DataFrame, num_groups: int) -> DataFrame:
    """Add a `group` column by hashing (`doc_id`, `piece`), or stored row ID `n` for skewed keys."""
    keyed = lengths.withColumn("key", F.xxhash64("doc_id", "piece"))
    key_counts = keyed.groupBy("key").agg(F.count("*").alias("repeats"))
    skewed_keys = materialize_to_parquet(
        key_counts.where(F.col("repeats") > _MAX_ID_REPEATS), "crowded-ids"
    )
    partition_hash = F.when(F.col("repeats").isNull(), F.col("key")).otherwise(
        F.xxhash64("n")
    )
    group = F.pmod(partition_hash, F.lit(num_groups)).alias("group")
    return join_lookup(keyed, skewed_keys, ["key"], "n").select(*lengths.columns, group)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed pieces into rows of `sequence_id`, `doc_ids`, `offsets` and `token_ids`."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    tokens = F.aggregate("parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    grouped = packed.groupBy("sequence_id").agg(parts)
    sequences = grouped.select("sequence_id", "parts.doc_id", "parts.offset", tokens)
    return sequences.toDF("sequence_id", "doc_ids", "offsets", "token_ids")


def pack_and_compact(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return a (sequence, offset) row for each length.

    Gaps that the algorithm leaves open become wasted space at the end of the input, so partially
    filled sequences are repacked with the same algorithm until their number stops decreasing.
    """
    placements = np.array(list(pack_sum_of_squares(lengths.tolist(), capacity)))
    while len(
        unfilled := np.flatnonzero(np.bincount(placements[:, 0], lengths) % capacity)
    ):
        repack_mask = np.isin(placements[:, 0], unfilled)
        repacked = np.array(
            list(pack_sum_of_squares(lengths[repack_mask].tolist(), capacity))
        )
        if repacked[:, 0].max() + 1 >= len(unfilled):
            break
        placements[repack_mask] = np.column_stack(
            [unfilled[repacked[:, 0]], repacked[:, 1]]
        )
    return placements


def pack_sum_of_squares(lengths: list[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield (sequence, offset) for each length in order, breaking ties by tightest fit."""
    gap_counts = np.zeros(capacity + 1)
    # Change in the sum of squares when a sequence is removed from or added to each gap size.
    # Empty and full sequences are not counted.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity] = add_cost[0] = 0
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    num_sequences = 0

    def update_gap_count(gap: int, delta: int) -> None:
        gap_counts[gap] += delta
        remove_cost[gap] = 1 - 2 * gap_counts[gap] if gap_counts[gap] else np.inf
        add_cost[gap] = 1 + 2 * gap_counts[gap]

    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not suit sequences of {capacity}"
            )
        remaining = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = remaining + length
        if gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            update_gap_count(gap, -1)
        if remaining:
            sequences_by_gap[remaining].append(sequence_id)
            update_gap_count(remaining, 1)
        yield sequence_id, capacity - gap
