"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter,
and a node's neighbours are only aggregated or joined, never collected in one place. All edges of a
large component converge on its root, so the joins spread these skewed keys across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.joins import join_lookup
from tickflow.sources.workspace import materialize_to_parquet


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves have no row in the output.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = materialize_to_parquet(
        edges.where(F.col("node") != F.col("root")).distinct(), "links"
    )
    while not _is_star_forest(edges):
        for star_step in (_large_star, _small_star):
            edges = materialize_to_parquet(star_step(edges).distinct(), "links")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = join_lookup(edges, min_neighbours, ["root"], "node")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_lookup(edges, min_neighbours, ["node"], "root", "inner")
    return joined.select(node, "least").toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()
