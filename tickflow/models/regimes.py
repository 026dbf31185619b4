"""Market regime detection using k-means clustering on price activity and trend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.statistics import z_score
from tickflow.models.holdout import repartition_deterministically
from tickflow.sources.workspace import materialize

_REGIME_FEATURES = ("activity", "trend")


def with_regimes(blocks_df: DataFrame, n_regimes: int = 4, seed: int = 7) -> DataFrame:
    """Add `regime` to `market.compute_block_activity` output, ranked by activity (0 is lowest)."""
    blocks_df = materialize(blocks_df)
    moments = [F.struct(F.avg(name), F.stddev_pop(name)) for name in _REGIME_FEATURES]
    n_blocks, *feature_stats = blocks_df.agg(F.count("*"), *moments).first()
    if not n_blocks:
        return blocks_df.withColumn("regime", F.lit(0))

    z_scores = [
        z_score(F.col(name), F.lit(mean), F.lit(stddev))
        for name, (mean, stddev) in zip(_REGIME_FEATURES, feature_stats)
    ]
    features_df = repartition_deterministically(
        blocks_df, n_blocks, ["block_start", "symbol"]
    )
    features_df = materialize(
        features_df.withColumn("features", array_to_vector(F.array(*z_scores)))
    )
    clustered_df = (
        KMeans(k=n_regimes, seed=seed, maxIter=100, tol=5e-3)
        .fit(features_df)
        .transform(features_df)
    )

    clusters_by_activity = sorted(
        clustered_df.groupBy("prediction")
        .agg(F.avg("activity").alias("activity"))
        .collect(),
        key=lambda cluster: (cluster.activity, cluster.prediction),
    )
    sorted_cluster_ids = F.lit([cluster.prediction for cluster in clusters_by_activity])
    regime = (F.array_position(sorted_cluster_ids, F.col("prediction")) - 1).cast("int")
    return clustered_df.select(*blocks_df.columns, regime.alias("regime"))
