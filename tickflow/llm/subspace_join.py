"""Exact near-duplicate detection for embeddings using the pigeonhole principle over subspaces.

Unit vectors with cosine similarity at least `c` have squared distance at most `2 - 2c`. If their
coordinates are split into `m` equal blocks, at least one block has squared distance at most `1/m`
of that bound. A range join on each low-dimensional block therefore finds every match, and the
candidates are verified by exact cosine similarity. A random rotation is applied first to spread
the variance evenly, so every block is selective.

Each range join uses a grid whose number of axes depends on the label's row count. A vector is
assigned to its own cell and replicated to the next cell along each axis if that cell is in range.
A pair is assigned to the first block where it is in range, and to the lowest shared cell in that
block, so it is verified and counted once. Skewed cells are split into tiles. Only a block's own
coordinates are shuffled to its tiles; full vectors are joined in only for rows with a candidate.
Tasks return counts and a spanning forest, never the matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm import batches
from tickflow.llm.forest import UnionFind, with_components
from tickflow.llm.vectors import is_finite, to_matrix, rowwise_dot
from tickflow.operators.joins import join_lookup
from tickflow.sources.workspace import materialize_to_parquet

_BLOCK_DIMS = 8
# Rotated unit vectors are quantized at this scale so that all tasks compute identical distances.
_QUANTIZATION_STEPS = 2**14
# Cell width as a multiple of the search radius, and the approximate fraction of a cell's rows that
# remains after adding a grid axis.
_CELL_RANGES = 2
_AXIS_SHARE = 0.45
_BATCH_ROWS = 128
_CELL_KEYS = ["label", "width", "block", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "low", "high"]
_LINKS_SCHEMA = "node long, root long, links long"


def near_duplicates(
    vectors: DataFrame, min_cosine: float = 0.98, tile_rows: int = 2048
) -> DataFrame:
    """Link rows of `vec_id`, `embedding` and `label` with equal labels and cosine >= `min_cosine`.

    For each row, returns `vec_id`, `n_links` (number of other rows directly linked), `component_id`
    (minimum ID in the connected component) and `kept` (whether `vec_id` equals `component_id`).
    Identical vectors are deduplicated before the join. A row has no links if its ID, label or
    vector is null, or if the vector is zero or has a null or non-finite element. Vectors of
    different dimensions never link. Duplicate rows link to each other. Each task holds at most
    about `2 * tile_rows` vectors.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )
    content = F.to_json(F.struct("label", "embedding"))
    keyed = vectors.select("vec_id", "label", "embedding").withColumn(
        "key", F.when(is_valid, F.unhex(F.md5(content)))
    )
    keyed = materialize_to_parquet(keyed, "vectors")
    dedup_aggs = F.min("vec_id").cast("long").alias("node"), F.count("*").alias(
        "copies"
    )
    distinct = (
        keyed.dropna(subset="key").groupBy("key", "label", "embedding").agg(*dedup_aggs)
    )
    point = batches.map_slices(_rotated_points, F.col("embedding"), "array<short>")
    distinct = materialize_to_parquet(
        distinct.withColumn("point", point), "distinct-vectors"
    )

    tiles = _split_into_tiles(_assign_cells(distinct, min_cosine, tile_rows), tile_rows)
    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _filter_candidate_rows(tile, min_cosine),
        tiles.drop("point").schema,
    )
    candidate_tiles = candidates.join(distinct.drop("key", "label"), "node").groupBy(
        *_TILE_KEYS
    )
    verified = materialize_to_parquet(
        candidate_tiles.applyInArrow(
            lambda tile: _verify_candidates(tile, min_cosine), _LINKS_SCHEMA
        ),
        "vector-links",
    )
    degrees = verified.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct.select("key", "node", "copies").join(degrees, "node", "left")
    components = materialize_to_parquet(
        with_components(nodes, verified.select("node", "root")), "vector-groups"
    )

    link_count = F.coalesce("links", F.lit(0)) + F.coalesce(
        F.col("copies") - 1, F.lit(0)
    )
    component_id = F.coalesce("component_id", "vec_id")
    return join_lookup(
        keyed.select("vec_id", "key"), components, ["key"], "vec_id"
    ).select(
        "vec_id",
        link_count.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _block_radius(min_cosine: float, dim: int) -> int:
    """Return the per-block search radius in quantization steps, padded for rounding error."""
    num_blocks = math.ceil(dim / _BLOCK_DIMS)
    return (
        math.ceil(
            _QUANTIZATION_STEPS * math.sqrt((2 - 2 * min_cosine) / num_blocks)
            + math.sqrt(_BLOCK_DIMS)
        )
        + 1
    )


def _rescale_rows(vectors: pa.Array) -> np.ndarray:
    """Return float64 rows scaled by powers of two, preserving cosines and preventing overflow."""
    matrix = to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _rotation_matrix(dim: int) -> np.ndarray:
    """Return orthonormal rows that map `dim` coordinates to a whole number of blocks."""
    padded_dim = -(-dim // _BLOCK_DIMS) * _BLOCK_DIMS
    q, r = np.linalg.qr(
        np.random.RandomState(0).standard_normal((padded_dim, padded_dim))
    )
    return (q * np.sign(np.diag(r)))[:dim]


def _rotated_points(vectors: pa.Array) -> pa.Array:
    """Normalize, rotate and quantize each vector."""
    dims = np.diff(batches.get_offsets(vectors))
    padded_dims = -(-dims // _BLOCK_DIMS) * _BLOCK_DIMS
    quantized = np.zeros(padded_dims.sum(), np.int16)
    for dim in np.unique(dims).tolist():
        scaled = _rescale_rows(vectors.filter(dims == dim))
        normalized = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        quantized[np.repeat(dims == dim, padded_dims)] = np.rint(
            normalized @ _rotation_matrix(dim) * _QUANTIZATION_STEPS
        ).ravel()
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(padded_dims)), quantized)


def _assign_cells(distinct: DataFrame, min_cosine: float, tile_rows: int) -> DataFrame:
    """Return one row per vector, block and cell, with the block's coordinates in `point`.

    `guest` is a bitmask of the axes along which the vector was replicated from its own cell.
    """
    required_axes = F.log(F.count("*") / tile_rows) / -math.log(_AXIS_SHARE)
    num_axes = F.least(
        F.greatest(F.ceil(required_axes), F.lit(0)), F.lit(_BLOCK_DIMS)
    ).alias("axes")
    axes_by_label = materialize_to_parquet(
        distinct.groupBy("label").agg(num_axes), "labels"
    )
    points = distinct.select(
        "label", "node", F.size("embedding").alias("width"), "point"
    )
    with_axes = join_lookup(points, axes_by_label, ["label"], "node")

    def replicate_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            dims = batch["width"].to_numpy()
            for dim in np.unique(dims).tolist():
                yield from _replicate_to_cells(
                    batch.filter(dims == dim), _block_radius(min_cosine, dim)
                )

    base_schema = with_axes.drop("axes", "point").schema.toNullable().toDDL()
    return with_axes.mapInArrow(
        replicate_batches,
        f"{base_schema}, point array<short>, block int, cell long, guest int",
    )


def _replicate_to_cells(batch: pa.RecordBatch, radius: int) -> Iterator[pa.RecordBatch]:
    points = to_matrix(batch["point"]).reshape(len(batch), -1, _BLOCK_DIMS)
    num_axes = batch["axes"].to_numpy()
    batch = batch.drop_columns(["axes", "point"])
    for block in range(points.shape[1]):
        indices = np.arange(len(batch))
        cells = np.zeros(len(batch), np.int64)
        replica_bits = np.zeros(len(batch), np.int32)
        for axis in range(num_axes.max()):
            uses_axis = num_axes[indices] > axis
            axis_coords = points[indices, block, axis].astype(np.int64)
            cell_index, cell_offset = np.divmod(axis_coords, _CELL_RANGES * radius)
            # Cell IDs use one byte per axis. Collisions between distant cells only enlarge a group.
            cell_index = np.where(uses_axis, cell_index, 0)
            needs_replica = uses_axis & (cell_offset + radius >= _CELL_RANGES * radius)
            cells = np.append(
                cells << 8 | cell_index & 255,
                (cells << 8 | (cell_index + 1) & 255)[needs_replica],
            )
            replica_bits = np.append(
                replica_bits, replica_bits[needs_replica] | 1 << axis
            )
            indices = np.append(indices, indices[needs_replica])
        offsets = _BLOCK_DIMS * np.arange(len(indices) + 1)
        coordinates = pa.ListArray.from_arrays(offsets, points[indices, block].ravel())
        new_columns = [
            coordinates,
            np.full(len(indices), block, np.int32),
            cells,
            replica_bits,
        ]
        names = [*batch.column_names, "point", "block", "cell", "guest"]
        yield pa.record_batch([*batch.take(indices).columns, *new_columns], names)


def _split_into_tiles(cells: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition skewed cells into parts, with one tile per (`low`, `high`) pair of parts."""
    num_parts = F.ceil(F.count("*") / tile_rows).alias("parts")
    skewed_cells = materialize_to_parquet(
        cells.groupBy(*_CELL_KEYS).agg(num_parts).where("parts > 1"), "crowded-cells"
    )
    salted = join_lookup(cells, skewed_cells, _CELL_KEYS, "node").fillna({"parts": 1})
    salted = salted.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    replicated = salted.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    tile_columns = {
        "low": F.least("part", "other"),
        "high": F.greatest("part", "other"),
    }
    return replicated.withColumns(tile_columns).drop("parts", "other")


def _filter_candidate_rows(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the rows of a tile that have a candidate within the search radius."""
    has_candidate = np.zeros(len(tile), bool)
    for left, right, _ in _iter_candidate_pairs(tile, min_cosine):
        has_candidate[left] = has_candidate[right] = True
    return tile.drop_columns("point").filter(has_candidate)


def _verify_candidates(tile: pa.Table, min_cosine: float) -> pa.Table:
    vectors = _rescale_rows(tile["embedding"])
    copies = tile["copies"].to_numpy()
    squared_norms = rowwise_dot(vectors, vectors)
    forest = UnionFind(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for left, right, pair_mask in _iter_candidate_pairs(tile, min_cosine):
        norm_products = np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
        pair_mask &= vectors[left] @ vectors[right].T / norm_products >= min_cosine
        link_counts[left] += pair_mask @ copies[right]
        link_counts[right] += copies[left] @ pair_mask
        new_left, new_right = np.nonzero(
            pair_mask & (forest.roots[left, None] != forest.roots[right])
        )
        forest.link(left[new_left], right[new_right])
    columns = {
        "node": tile["node"],
        "root": tile["node"].take(forest.roots),
        "links": link_counts,
    }
    return pa.table(columns).filter(link_counts > 0)


def _iter_candidate_pairs(
    tile: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Sweep the block's last coordinate, yielding (left indices, right indices, pair mask).

    When the points include all blocks, pairs already in range in an earlier block are excluded.
    """
    points = (
        to_matrix(tile["point"]).astype(np.float64).reshape(len(tile), -1, _BLOCK_DIMS)
    )
    block = min(tile["block"][0].as_py(), points.shape[1] - 1)
    radius = _block_radius(min_cosine, tile["width"][0].as_py())
    replica_bits = tile["guest"].to_numpy()
    parts = tile["part"].to_numpy()
    squared_norms = rowwise_dot(points, points)

    def in_range(left: np.ndarray, right: np.ndarray, block_index: int) -> np.ndarray:
        scores = 2 * points[left, block_index] @ points[right, block_index].T
        scores -= squared_norms[right, block_index]
        return scores >= squared_norms[left, block_index, None] - radius**2

    sweep_coords = points[:, block, -1]
    order = np.argsort(sweep_coords)
    low, high = (
        order[parts[order] == tile[side][0].as_py()] for side in ("low", "high")
    )
    is_self_join = tile["low"][0] == tile["high"][0]
    for offset in range(0, len(low), _BATCH_ROWS):
        left = low[offset : offset + _BATCH_ROWS]
        start, stop = np.searchsorted(
            sweep_coords[high], sweep_coords[left[[0, -1]]] + [-radius, radius + 1]
        )
        right = high[offset if is_self_join else start : stop]
        pair_mask = in_range(left, right, block) & (
            replica_bits[left, None] & replica_bits[right] == 0
        )
        pair_mask = np.triu(pair_mask, 1) if is_self_join else pair_mask
        has_right = pair_mask.any(axis=1)
        has_left = pair_mask.any(axis=0)
        left, right, pair_mask = (
            left[has_right],
            right[has_left],
            pair_mask[has_right][:, has_left],
        )
        for earlier_block in range(block):
            pair_mask &= ~in_range(left, right, earlier_block)
        yield left, right, pair_mask
