"""Hamming-distance self-join of 64-bit keys using binary tries.

Pairs of trie nodes are traversed together and pruned once the Hamming distance between their
prefixes exceeds an error budget. The budget grows with depth: the key is split into `distance + 1`
blocks, with no mismatch allowed in the first, one in the first two, and so on. By the cycle lemma,
every pair within the distance meets these budgets for some starting block, so one trie per key
rotation finds all matches while visiting only a small fraction of the node pairs.

Spark joins expand the top levels of the tries until each node pair fits in a task. Tasks traverse
the remaining levels and return a spanning forest, so the pairs in a dense cluster are never fully
enumerated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.forest import UnionFind
from tickflow.operators.joins import join_lookup
from tickflow.sources.workspace import materialize_to_parquet

_BITS = 64
# Number of trie levels to descend per iteration when splitting an oversized node pair.
_STRIDE = 4
# Maximum number of node pairs that a task expands at once.
_MAX_FRONTIER_SIZE = 2**15
_PAIR_KEYS = ["turn", "depth", "left", "right"]


def spanning_links(
    keys: DataFrame, distance: int, max_node_keys: int = 50_000
) -> DataFrame:
    """Return edges (`node`, `root`) spanning the connected components of keys within `distance` bits.
    Each input row has a unique `key` and its `node`. Tasks get at most `max_node_keys` keys per trie node.
    """
    if not 0 <= distance < _BITS or max_node_keys < 1:
        raise ValueError(
            "distance must lie between 0 and 63, and node_keys must be positive"
        )
    block_starts = [block * _BITS // (distance + 1) for block in range(distance + 1)]
    budgets = np.searchsorted(block_starts[1:], np.arange(_BITS + 1))
    rotations = F.array(*(_rotate_left(F.col("key"), start) for start in block_starts))
    leaves = keys.select("node", F.posexplode(rotations).alias("turn", "key"))

    depth = int(np.flatnonzero(budgets == 0)[-1])
    pairs = _count_keys_by_prefix(leaves, depth).selectExpr(
        "turn", "prefix AS left", "prefix AS right", "size"
    )
    member_dfs = []
    while True:
        can_link = (F.col("left") != F.col("right")) | (F.col("size") > 1)
        pairs = materialize_to_parquet(pairs.where(can_link), "trie-pairs")
        member_dfs.append(
            _join_pair_members(
                leaves, pairs.where(F.col("size") <= max_node_keys), depth
            )
        )
        oversized_pairs = pairs.where(F.col("size") > max_node_keys)
        if oversized_pairs.isEmpty():
            break
        prefixes_to_split = (
            _explode_pair_sides(oversized_pairs).select("turn", "prefix").distinct()
        )
        remaining_leaves = join_lookup(
            _with_prefix(leaves, depth),
            prefixes_to_split,
            ["turn", "prefix"],
            "key",
            "semi",
        )
        leaves = materialize_to_parquet(remaining_leaves.drop("prefix"), "trie-leaves")
        step = min(_STRIDE, _BITS - depth)
        depth += step
        pairs = _child_pairs(
            oversized_pairs,
            _count_keys_by_prefix(leaves, depth),
            step,
            int(budgets[depth]),
        )

    def link_partition(
        member_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _forest_links(batch, budgets) for batch in _rebatch_by_pair(member_batches)
        )

    partitioned = reduce(DataFrame.unionByName, member_dfs).repartition(*_PAIR_KEYS)
    return partitioned.sortWithinPartitions(*_PAIR_KEYS, "key").mapInArrow(
        link_partition, "node long, root long"
    )


def _rotate_left(key: Column, bits: int) -> Column:
    return F.shiftleft(key, bits).bitwiseOR(F.shiftrightunsigned(key, -bits % _BITS))


def _with_prefix(leaves: DataFrame, depth: int) -> DataFrame:
    return leaves.withColumn("prefix", F.shiftrightunsigned("key", _BITS - depth))


def _count_keys_by_prefix(leaves: DataFrame, depth: int) -> DataFrame:
    return (
        _with_prefix(leaves, depth)
        .groupBy("turn", "prefix")
        .agg(F.count("*").alias("size"))
    )


def _child_pairs(
    pairs: DataFrame, children: DataFrame, step: int, budget: int
) -> DataFrame:
    """Return the node pairs `step` levels down that are within budget, with the larger node's size."""
    children = children.select(
        "turn", F.shiftrightunsigned("prefix", step), "prefix", "size"
    )
    for side in ("left", "right"):
        side_children = children.toDF("turn", side, f"{side}_child", f"{side}_size")
        pairs = pairs.join(side_children, ["turn", side])
    left = F.col("left_child")
    right = F.col("right_child")
    is_canonical = (F.col("left") != F.col("right")) | (left <= right)
    candidates = pairs.where(
        is_canonical & (F.bit_count(left.bitwiseXOR(right)) <= budget)
    )
    size = F.greatest("left_size", "right_size")
    return candidates.select("turn", left, right, size).toDF(
        "turn", "left", "right", "size"
    )


def _explode_pair_sides(pairs: DataFrame) -> DataFrame:
    prefix = F.explode(F.array_distinct(F.array("left", "right"))).alias("prefix")
    return pairs.select("turn", "left", "right", prefix)


def _join_pair_members(leaves: DataFrame, pairs: DataFrame, depth: int) -> DataFrame:
    """Join each node pair to the keys in both of its subtrees."""
    members = join_lookup(
        _with_prefix(leaves, depth),
        _explode_pair_sides(pairs),
        ["turn", "prefix"],
        "key",
        "inner",
    )
    return members.withColumn("depth", F.lit(depth))


def _run_starts(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    changes = (np.diff(batch[name].to_numpy()) != 0 for name in columns)
    return np.flatnonzero(np.append(True, reduce(np.logical_or, changes)))


def _rebatch_by_pair(
    member_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no node pair is split across batches."""
    buffered = []
    for batch in member_batches:
        combined = pa.concat_batches([*buffered, batch])
        last_pair_start = _run_starts(combined, _PAIR_KEYS)[-1]
        buffered = [combined[last_pair_start:]]
        if last_pair_start:
            yield combined[:last_pair_start]
    yield from buffered


def _forest_links(batch: pa.RecordBatch, budgets: np.ndarray) -> pa.RecordBatch:
    trie = _Tries(
        batch["key"].to_numpy().view(np.uint64),
        _run_starts(batch, [*_PAIR_KEYS, "prefix"]),
    )
    first_indices = _run_starts(batch, _PAIR_KEYS)
    last_indices = np.append(first_indices[1:], len(batch)) - 1
    forest = UnionFind(len(batch))
    trie.link_close_keys(
        trie.top[first_indices], trie.top[last_indices], budgets, forest
    )
    non_roots = np.flatnonzero(forest.roots != np.arange(len(batch)))
    endpoints = [
        batch["node"].take(non_roots),
        batch["node"].take(forest.roots[non_roots]),
    ]
    return pa.record_batch(endpoints, ["node", "root"])


class _Tries:
    """A path-compressed trie for each sorted run of keys.

    Node `i` is the leaf for key `i`; node `len(keys) + i` is the branch between keys `i` and `i + 1`.
    `top` stores each run's root at the indices of its first and last keys.
    """

    def __init__(self, keys: np.ndarray, run_starts: np.ndarray) -> None:
        num_keys = len(keys)
        suffix_masks = keys[:-1] ^ keys[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> np.uint64(shift)
        prefix_lengths = _BITS - np.bitwise_count(suffix_masks).astype(np.int64)
        prefix_lengths[run_starts[1:] - 1] = -1

        self.top = np.arange(num_keys)
        self._depth = np.append(np.full(num_keys, _BITS), prefix_lengths)
        self._zero, self._one = np.zeros((2, 2 * num_keys), np.int64)
        first, last = np.tile(self.top, (2, 2))
        for depth in np.unique(prefix_lengths[prefix_lengths >= 0])[::-1]:
            splits = np.flatnonzero(prefix_lengths == depth)
            branches = num_keys + splits
            zero_child = self.top[splits]
            one_child = self.top[splits + 1]
            self._zero[branches], self._one[branches] = zero_child, one_child
            first[branches], last[branches] = first[zero_child], last[one_child]
            self.top[first[branches]] = self.top[last[branches]] = branches
        self._first = first
        self._last = last
        self._path = keys[first]

    def link_close_keys(
        self,
        left: np.ndarray,
        right: np.ndarray,
        budgets: np.ndarray,
        forest: UnionFind,
    ) -> None:
        """Traverse the given node pairs depth-first and union the keys that are within budget.

        Pairs whose keys already belong to a single component are pruned, so traversal of a dense
        cluster finishes without visiting most of its pairs.
        """
        depth = self._depth
        zero = self._zero
        one = self._one
        stack = [(left, right)]
        components = self._trees(forest)
        while stack:
            left, right = stack.pop()
            level = np.minimum(depth[left], depth[right])
            diff_bits = (self._path[left] ^ self._path[right]) >> (
                _BITS - level
            ).astype(np.uint64)
            is_unmerged = (components[left] < 0) | (
                components[left] != components[right]
            )
            is_candidate = is_unmerged & (np.bitwise_count(diff_bits) <= budgets[level])
            is_match = is_candidate & (level == _BITS)
            if is_match.any():
                forest.link(left[is_match], right[is_match])
                components = self._trees(forest)

            left = left[is_candidate & ~is_match]
            right = right[is_candidate & ~is_match]
            self_pairs = left[left == right]
            left, right = left[left != right], right[left != right]
            shallower = np.where(depth[left] <= depth[right], left, right)
            deeper = left + right - shallower
            left = np.concatenate(
                [
                    zero[self_pairs],
                    one[self_pairs],
                    zero[self_pairs],
                    zero[shallower],
                    one[shallower],
                ]
            )
            right = np.concatenate(
                [zero[self_pairs], one[self_pairs], one[self_pairs], deeper, deeper]
            )
            for start in range(0, len(left), _MAX_FRONTIER_SIZE):
                stack.append(
                    (
                        left[start : start + _MAX_FRONTIER_SIZE],
                        right[start : start + _MAX_FRONTIER_SIZE],
                    )
                )

    def _trees(self, forest: UnionFind) -> np.ndarray:
        """Return the union-find root shared by all keys under each node, or -1 if they differ."""
        run_ids = np.cumsum(np.diff(forest.roots, prepend=0) != 0)
        return np.where(
            run_ids[self._first] == run_ids[self._last], forest.roots[self._first], -1
        )
