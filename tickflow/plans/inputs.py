"""Preprocessed inputs shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators.archive import deduplicate_bars
from tickflow.operators.decisions import enrich_decisions, filter_valid_decisions
from tickflow.operators.features import build_feature_table
from tickflow.operators.ticks import parse_ticks
from tickflow.sources.tables import read_table
from tickflow.sources.workspace import materialize


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic's valid messages as typed ticks."""
    return parse_ticks(read_table(spark, data_dir, "tick_messages"))


def load_bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bar archive, deduplicated by symbol and time."""
    return deduplicate_bars(read_table(spark, data_dir, "raw_bars")).drop("file_id")


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the bar archive."""
    return build_feature_table(load_bar_series(spark, data_dir))


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the feature table for trainers that read it more than once."""
    return materialize(features(spark, data_dir))


def decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid predictions from the decision logs."""
    return filter_valid_decisions(read_table(spark, data_dir, "decision_logs"))


def traded_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid predictions of known runs, applying each run's threshold and fee."""
    runs = read_table(spark, data_dir, "experiment_runs")
    return enrich_decisions(read_table(spark, data_dir, "decision_logs"), runs)
