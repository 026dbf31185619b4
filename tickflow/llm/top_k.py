"""Exact top-k inner product search over vectors bucketed by norm (Teflioudi et al., 2015).

If a query's current k-th best score is `t`, only vectors with a cosine similarity of at least
`t / (|q| |p|)` can improve its results. Evaluating this bound at a bucket's maximum norm gives the
query's local threshold. Above 1, the bucket is skipped. Near 1, each coordinate is restricted to a
narrow interval, which prunes most vectors. Otherwise, vectors are pruned by norm alone. The
remaining candidates are scored exactly.

Spark range-partitions the vectors into shards by descending norm. Query blocks search the first
shard, and the resulting thresholds determine which other shards each query is routed to. A shard is
replicated only for the blocks routed to it, so a shard pruned by every query is not shuffled again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.columns import alias_columns
from tickflow.llm.vectors import is_finite, to_matrix, rowwise_dot
from tickflow.operators.joins import join_lookup
from tickflow.sources.workspace import materialize_to_parquet

_BUCKET_ROWS = 512
# Minimum local threshold at which coordinate pruning is worth its cost.
_COORDINATE_COSINE = 0.85
_FOCUS_COORDINATES = 4
# Widen every bound by this tolerance so that rounding never prunes a valid result.
_TOLERANCE = 1e-6
# Maximum number of norm bounds to broadcast, one per group of consecutive shards.
_MAX_LIMITS = 65_536
_LONG = np.iinfo(np.int64)


def quantize(embedding: Column | str, scale: int) -> Column:
    """Return `floor(scale * x)` per component, or null if any component is null or non-finite."""
    quantized = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite(embedding), quantized)


def search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_rows: int = 32_768,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, `rank` (1-based), `vec_id`, `score`.

    Both inputs need `vec_id` and an integer `vector`; rows with a null in either are dropped. A
    query never matches its own id, and ties go to the lower id. Vectors with fewer dimensions are
    zero-padded. Scores are clamped to the range of a long. Queries are deduplicated by id, while
    duplicate vectors can each appear in the results. Each task holds about `shard_rows` vectors
    and `block_rows` queries.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_df = _with_norm(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    query_df = materialize_to_parquet(
        query_df.withColumnRenamed("vec_id", "query_id"), "queries"
    )
    num_blocks = max(1, math.ceil(query_df.count() / block_rows))
    query_df = query_df.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(num_blocks)).cast("int")
    )

    vector_df = _with_norm(vectors)
    num_shards = max(1, math.ceil(vector_df.count() / shard_rows))
    partitioned = vector_df.repartitionByRange(num_shards, F.desc("length"), "vec_id")
    shards = materialize_to_parquet(
        partitioned.withColumn("shard", F.spark_partition_id()), "length-shards"
    )

    def search_shards(visits: DataFrame, probes: DataFrame) -> DataFrame:
        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(block, shard, k)

        replicated = _copies_for(visits, probes)
        cogrouped = visits.groupBy("shard", "block").cogroup(
            replicated.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score long"
        )

    unbounded = query_df.withColumns({"shard": F.lit(0), "floor": F.lit(_LONG.min)})
    first_results = materialize_to_parquet(
        search_shards(unbounded, shards.where("shard = 0")), "first-results"
    )
    kth_score = F.when(F.count("*") >= k, F.min("score")).alias("floor")
    bounded = query_df.join(
        first_results.groupBy("query_id").agg(kth_score), "query_id", "left"
    )
    bounded = bounded.withColumn("floor", F.coalesce("floor", F.lit(_LONG.min)))
    other_results = search_shards(
        _route_queries_to_shards(bounded, shards, num_shards), shards.where("shard > 0")
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = first_results.unionByName(other_results).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def _with_norm(rows: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    columns = F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    return rows.select(*columns, F.sqrt(squared_norm).alias("length")).dropna()


def _route_queries_to_shards(
    queries: DataFrame, shards: DataFrame, num_shards: int
) -> DataFrame:
    """Return a row per query and remaining shard whose maximum norm could meet its threshold."""
    shard_groups = shards.groupBy(
        F.floor(F.col("shard") / math.ceil(num_shards / _MAX_LIMITS))
    )
    bounds = (
        shard_groups.agg(*alias_columns(last=F.max("shard"), length=F.max("length")))
        .toArrow()
        .sort_by("last")
    )
    bounds_bc = queries.sparkSession.sparkContext.broadcast(bounds)

    def find_last_shard(thresholds: pa.Array, norms: pa.Array) -> pa.Array:
        min_norms = _min_required_norms(thresholds.to_numpy(), norms.to_numpy())
        group_counts = np.searchsorted(
            -bounds_bc.value["length"].to_numpy(), -min_norms, "right"
        )
        return pa.array(
            np.append(0, bounds_bc.value["last"].to_numpy())[group_counts], pa.int32()
        )

    last_shard = F.arrow_udf(find_last_shard, "int").asNondeterministic()(
        "floor", "length"
    )
    active_queries = queries.withColumn("last", last_shard).where("last > 0")
    return active_queries.withColumn("shard", F.explode(F.sequence(F.lit(1), "last")))


def _copies_for(visits: DataFrame, probes: DataFrame) -> DataFrame:
    """Replicate each vector once per query `block` routed to its shard."""
    shard_blocks = materialize_to_parquet(
        visits.groupBy("shard").agg(F.collect_set("block").alias("block")), "visitors"
    )
    joined = join_lookup(probes, shard_blocks, ["shard"], "vec_id", "inner")
    return joined.withColumn("block", F.explode("block"))


def _min_required_norms(thresholds: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
    """Return the minimum vector norm needed to reach each query's score threshold."""
    return np.maximum(thresholds, 0) / np.maximum(query_norms, 1) * (1 - _TOLERANCE)


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by([("length", "descending")])
    probes = to_matrix(shard["vector"], 1)
    queries = to_matrix(block["vector"], probes.shape[1])[:, : probes.shape[1]]
    query_ids = block["query_id"].to_numpy()
    probe_ids = shard["vec_id"].to_numpy()
    query_norms = block["length"].to_numpy()
    probe_norms = shard["length"].to_numpy()
    # float64 is exact for small integer products; fall back to Python integers for larger ones.
    fits_float64 = query_norms.max(initial=0) * probe_norms.max(initial=0) < 2**52
    queries, probes = (
        matrix.astype(np.float64 if fits_float64 else object)
        for matrix in (queries, probes)
    )

    thresholds = block["floor"].to_numpy().copy()
    top_k = np.zeros((3, 0), np.int64)
    for start in range(0, len(shard), _BUCKET_ROWS):
        bucket = slice(start, start + _BUCKET_ROWS)
        min_norms = _min_required_norms(thresholds, query_norms)
        for query_idx, probe_idx, scores in _score_bucket(
            queries, query_norms, min_norms, probes[bucket], probe_norms[bucket]
        ):
            candidate_ids = probe_ids[bucket][probe_idx]
            not_self = candidate_ids != query_ids[query_idx]
            if scores.ndim == 2 and scores.shape[1] > k:
                kth_scores = np.partition(np.where(not_self, scores, _LONG.min), -k)[
                    :, -k
                ]
                thresholds[query_idx[:, 0]] = np.maximum(
                    thresholds[query_idx[:, 0]], kth_scores
                )
            is_candidate = not_self & (scores >= thresholds[query_idx])
            candidates = [
                values[is_candidate]
                for values in np.broadcast_arrays(query_idx, candidate_ids, scores)
            ]
            top_k = _keep_top_k(np.append(top_k, candidates, axis=1), k, thresholds)
    return pa.table(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _score_bucket(
    queries: np.ndarray,
    query_norms: np.ndarray,
    min_norms: np.ndarray,
    probes: np.ndarray,
    probe_norms: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Prune a bucket by norm or coordinate and yield (query indices, probe indices, scores)."""
    is_active = min_norms <= probe_norms[0]
    min_cosines = min_norms / max(probe_norms[0], 1)

    norm_query_idx = np.flatnonzero(is_active & (min_cosines < _COORDINATE_COSINE))
    if len(norm_query_idx):
        norm_probe_idx = np.flatnonzero(probe_norms >= min_norms[norm_query_idx].min())
        scores = queries[norm_query_idx] @ probes[norm_probe_idx].T
        yield norm_query_idx[:, None], norm_probe_idx, _as_long(scores)

    coord_query_idx = np.flatnonzero(is_active & (min_cosines >= _COORDINATE_COSINE))
    if len(coord_query_idx):
        query_angles = _axis_angles(
            queries[coord_query_idx], query_norms[coord_query_idx]
        )
        probe_angles = _axis_angles(probes, probe_norms).T
        max_angles = np.arccos(min_cosines[coord_query_idx, None]) + _TOLERANCE
        is_candidate = probe_norms >= min_norms[coord_query_idx, None]
        # Two vectors' angles to any axis differ by at most the angle between the vectors.
        for axis in np.argsort(np.sin(query_angles))[:, :_FOCUS_COORDINATES].T:
            is_candidate &= (
                np.abs(
                    probe_angles[axis]
                    - np.take_along_axis(query_angles, axis[:, None], 1)
                )
                <= max_angles
            )
        rows, cols = np.nonzero(is_candidate)
        batch_size = 2**20 // probes.shape[1] + 1
        for start in range(0, len(rows), batch_size):
            query_idx = coord_query_idx[rows[start : start + batch_size]]
            probe_idx = cols[start : start + batch_size]
            yield query_idx, probe_idx, _as_long(
                rowwise_dot(queries[query_idx], probes[probe_idx])
            )


def _axis_angles(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return the angle between each vector and each coordinate axis."""
    return np.arccos(
        np.clip(vectors.astype(np.float64) / np.maximum(norms, 1)[:, None], -1, 1)
    )


def _as_long(scores: np.ndarray) -> np.ndarray:
    clamped = (
        np.clip(scores, _LONG.min, _LONG.max) if scores.dtype == object else scores
    )
    return clamped.astype(np.int64)


def _keep_top_k(candidates: np.ndarray, k: int, thresholds: np.ndarray) -> np.ndarray:
    """Keep the top `k` (query index, vector id, score) columns for each query.

    Updates `thresholds` in place to the k-th best score of each query that has `k` candidates.
    """
    candidates = candidates[
        :, np.lexsort((candidates[1], ~candidates[2], candidates[0]))
    ]
    ranks = np.arange(candidates.shape[1]) - np.searchsorted(
        candidates[0], candidates[0]
    )
    thresholds[candidates[0, ranks == k - 1]] = candidates[2, ranks == k - 1]
    return candidates[:, ranks < k]
