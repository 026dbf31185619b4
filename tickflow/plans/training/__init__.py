"""Queries that train price direction models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.jobs import training as jobs
from tickflow.jobs.chain import run_chain
from tickflow.models import attribution, boosted, holdout, logistic, trainers
from tickflow.operators.labels import training_rows
from tickflow.operators.market import build_market_index
from tickflow.plans import inputs
from tickflow.settings import MonitorSettings, TradingSettings
from tickflow.sources.tables import table_path
from tickflow.sources.workspace import materialize, new_shared_path


def train_decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision log of per-symbol models that predict, trade, then train on each row."""
    features = inputs.materialize_features(spark, data_dir)
    return jobs.train_trading(features, new_shared_path(spark, "runs")).table


def train_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative and rolling online training accuracy every 1,000 rows and at the end."""
    return jobs.train_monitoring(inputs.materialize_features(spark, data_dir)).table


def ticks_to_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (ticks, bars, features, online training) and summarize per symbol."""
    return run_chain(
        spark, table_path(data_dir, "tick_messages"), new_shared_path(spark, "chain")
    ).table


def online_model_state(
    spark: SparkSession, data_dir: str, checkpoint_at: str = "2024-01-01"
) -> DataFrame:
    """Return each symbol's final online model state after resuming from one checkpoint."""
    features = inputs.materialize_features(spark, data_dir)
    models_dir = new_shared_path(spark, "online-models")
    initial_features = features.where(
        F.col("bar_time") < F.to_timestamp(F.lit(checkpoint_at))
    )
    jobs.save_online_models(initial_features, f"{models_dir}/first")
    final_report = jobs.save_online_models(
        features, f"{models_dir}/final", saved=f"{models_dir}/first"
    )
    return final_report.table.drop("learned_until")


def delayed_label_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run online training, delaying each update until the row's label would be available."""
    delayed_settings = TradingSettings(label_delay=TradingSettings.horizon)
    decisions = trainers.build_trading_decisions(
        inputs.materialize_features(spark, data_dir), delayed_settings
    )
    return decisions.drop("ret_fwd")


def horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the online trainer over a grid of label horizons and learning rates."""
    return trainers.horizon_sweep(inputs.materialize_features(spark, data_dir))


def label_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much label leakage from forward-looking columns would inflate accuracy."""
    return trainers.audit_leakage(inputs.materialize_features(spark, data_dir))


def market_index_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring trainer on the market index to test market-wide predictability."""
    market_index = materialize(
        build_market_index(inputs.load_bar_series(spark, data_dir))
    )
    progress_df = jobs.train_monitoring(
        market_index, MonitorSettings(price_column="index_level")
    ).table
    return progress_df.drop("symbol")


def fit_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one logistic regression model across all symbols and return its coefficients."""
    return jobs.fit_logistic(
        inputs.features(spark, data_dir), new_shared_path(spark, "logistic")
    ).table


def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each year with a logistic regression model fitted to prior years."""
    return logistic.score_walk_forward(training_rows(inputs.features(spark, data_dir)))


def promote_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each quarter's logistic model beat the serving model on that quarter's data."""
    registry_path = new_shared_path(spark, "model-registry")
    return jobs.promote_models(inputs.features(spark, data_dir), registry_path).table


def pooled_online_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from one model pooled across all symbols and updated monthly."""
    return jobs.train_pooled(
        inputs.features(spark, data_dir), new_shared_path(spark, "pooled")
    ).table


def boosted_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and return predictions for the holdout period."""
    return jobs.train_boosted(
        inputs.features(spark, data_dir), new_shared_path(spark, "boosted")
    ).table


def sequence_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recurrent neural network and return predictions for the holdout period."""
    return jobs.train_sequence(
        inputs.features(spark, data_dir), new_shared_path(spark, "network")
    ).table


def feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley values and feature ranks for the boosted model's holdout predictions."""
    settings = boosted.BoostingSettings()
    labeled_df = materialize(training_rows(inputs.features(spark, data_dir)))
    model = boosted.fit(labeled_df, settings)
    predictions = boosted.predict(
        model, labeled_df.where(holdout.is_held_out(settings.held_out_from))
    )
    return attribution.explain(model, predictions)
