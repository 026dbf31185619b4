"""Queries that derive features, indicators and labels from the bar archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.jobs import features as jobs
from tickflow.operators import feature_stats, labels
from tickflow.plans import inputs
from tickflow.sources.tables import table_path
from tickflow.sources.workspace import new_shared_path


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-bar features: price changes, rolling statistics, crossover and a forward label."""
    source_path = table_path(data_dir, "raw_bars")
    return jobs.build_features(
        spark, source_path, new_shared_path(spark, "features")
    ).table


def incremental_features(
    spark: SparkSession, data_dir: str, first_load_before: str = "2024-01-01"
) -> DataFrame:
    """Build the feature table from files before the cutoff, then load the rest incrementally."""
    source_path = table_path(data_dir, "raw_bars")
    output_path = new_shared_path(spark, "feature-store")
    listing_path = table_path(data_dir, "bar_files")
    first_load_report = jobs.update_features(
        spark, source_path, output_path, listing_path, first_load_before
    )
    jobs.update_features(spark, source_path, output_path)
    in_first_load = F.coalesce(
        F.col("added_by") == first_load_report.figures["load"], F.lit(False)
    )
    features = jobs.features_by_load(spark, output_path)
    return features.withColumn("in_first_load", in_first_load).drop("added_by")


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three- and six-bar forward return and direction labels with their availability times."""
    return labels.build_forward_labels(inputs.load_bar_series(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set: leakage-free features and a label with a six-row horizon."""
    return labels.training_rows(inputs.features(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's distribution and correlation with the label, per symbol."""
    return feature_stats.profile_features(training_rows(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift against the first-year baseline to decide when to retrain."""
    return feature_stats.compute_drift(inputs.features(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quantiles for clipping bounds and sanity checks."""
    return feature_stats.estimate_quantiles(inputs.features(spark, data_dir))
