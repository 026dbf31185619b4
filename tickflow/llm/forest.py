"""Connected components: union-find within each task, merged across tasks by Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.components import find_component_roots


class UnionFind:
    """Union-find over `size` nodes. Reduces any number of edges to at most one per node."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets containing each pair of `left` and `right` nodes."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `component_id` to each distinct `node`: the smallest node in its connected component."""
    joined_df = nodes_df.join(find_component_roots(edges_df), "node", "left")
    return joined_df.withColumn("component_id", F.coalesce("root", "node")).drop("root")
