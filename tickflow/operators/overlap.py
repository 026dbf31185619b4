"""Pairwise sums of products over the timestamps that two members have in common.

A self-join would produce one row per timestamp and member pair. Instead, each period is pivoted
into a member-by-timestamp matrix, and one matrix multiplication computes the sums for all pairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.sources.workspace import materialize

# Name of an indicator column that is 1 wherever a member has a row.
PRESENT = "_present"


def sum_pairwise_products(
    df: DataFrame,
    member_col: str,
    period_cols: Sequence[str],
    time_col: str,
    products: Mapping[str, tuple[str, str]],
    steps: Sequence[str] = (),
    tile_members: int = 256,
) -> DataFrame:
    """Sum column products for each member pair `a` < `b` that shares a timestamp within a period.

    `products` maps each output column to the columns of `a` and `b` to multiply; `n_common` counts
    the shared timestamps. A member must have at most one row per timestamp. Periods with many
    members are split into tiles, so no task holds more than about twice `tile_members` members.

    The `steps` columns split a period into matrices of bounded size. All steps of a tile run in one
    task and are aggregated map-side, so each pair's sums are shuffled only once per period.
    """
    products = {"n_common": (PRESENT, PRESENT), **products}
    df = materialize(df.withColumn(PRESENT, F.lit(1.0)))
    n_tiles = F.ceil(F.count_distinct(member_col) / tile_members).alias("n_tiles")
    tiled = (
        df.join(df.groupBy(*period_cols).agg(n_tiles), list(period_cols), "left")
        .withColumn("tile", F.pmod(F.xxhash64(member_col), "n_tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .drop("n_tiles", "other")
    )

    def multiply_tiles(tiles: pa.Table) -> pa.Table:
        members, row_idx = _factorize(tiles[member_col])
        timestamps, col_idx = _factorize(tiles[time_col])
        matrices = {}
        for name in {name for pair in products.values() for name in pair}:
            matrices[name] = np.zeros((len(members), len(timestamps)))
            matrices[name][row_idx, col_idx] = tiles[name].to_numpy()
        sums = {name: matrices[x] @ matrices[y].T for name, (x, y) in products.items()}

        # To avoid double counting, emit same-tile pairs only from the group where `low` == `high`.
        tile_ids = np.zeros(len(members), dtype=np.int64)
        tile_ids[row_idx] = tiles["tile"].to_numpy()
        pair_mask = (
            np.add.outer(tile_ids, tile_ids)
            == tiles["low"][0].as_py() + tiles["high"][0].as_py()
        )
        a, b = np.nonzero(np.triu(pair_mask & (sums["n_common"] > 0), k=1))
        pairs = {"a": members.take(a), "b": members.take(b)}
        return pa.table(
            {**pairs, **{name: total[a, b] for name, total in sums.items()}}
        )

    member_type = df.schema[member_col].dataType.simpleString()
    schema = f"a {member_type}, b {member_type}, " + ", ".join(
        f"{name} double" for name in products
    )
    return (
        tiled.repartition(*period_cols, "low", "high")
        .groupBy(*period_cols, "low", "high", *steps)
        .applyInArrow(multiply_tiles, schema)
        .groupBy("a", "b")
        .agg(*[F.sum(name).alias(name) for name in products])
        .withColumn("n_common", F.col("n_common").cast("long"))
    )


def _factorize(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    distinct = pc.unique(values).sort()
    return distinct, pc.index_in(values, distinct).to_numpy()
