"""Jobs that train models on the stored feature table."""

from __future__ import annotations

from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickflow.functions.times import format_iso_time
from tickflow.functions.trading import signal
from tickflow.jobs import Report, report
from tickflow.models import (
    boosted,
    holdout,
    logistic,
    online,
    pooled,
    registry,
    sequence,
    trainers,
)
from tickflow.operators.decisions import result_aggregates
from tickflow.operators.labels import training_rows
from tickflow.operators.scoring import summarize_accuracy, build_accuracy_log
from tickflow.schemas import get_numeric_features
from tickflow.settings import MonitorSettings, TradingSettings
from tickflow.sources import folders
from tickflow.sources.csv_logs import csv_writer, read_csv, run_name
from tickflow.sources.tables import read_parquet, write_table
from tickflow.sources.workspace import materialize, materialize_to_parquet


def train_trading(
    features: DataFrame,
    logs: str,
    trading: TradingSettings = TradingSettings(),
    started_at: str | None = None,
) -> Report:
    """Train online, trade on each prediction, and log the decisions to a per-run folder.

    `started_at` is the UTC timestamp used in the folder name. It defaults to the current time.
    """
    start_time = F.to_timestamp(F.lit(started_at or datetime.now(UTC).isoformat()))
    run_name_col = run_name(
        start_time, F.lit(trading.threshold), F.lit(trading.fee_bps)
    )
    run_path = f"{logs}/run_{features.sparkSession.sql('VALUES 0').select(run_name_col).first()[0]}"
    observation = Observation()
    decisions_df = trainers.build_trading_decisions(features, trading).observe(
        observation, *result_aggregates()
    )
    log_df = write_decision_log(decisions_df, run_path)
    return report("train_trading", log_df, folder=run_path, **observation.get)


def write_decision_log(decisions_df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with the decisions as CSV with ISO timestamps, and read them back."""
    formatted_df = decisions_df.withColumn(
        "bar_time", format_iso_time(F.col("bar_time"))
    )
    csv_writer(formatted_df).mode("overwrite").save(path)
    log_df = read_csv(decisions_df.sparkSession, path, formatted_df.schema)
    return log_df.withColumn("bar_time", F.col("bar_time").cast("timestamp"))


def train_monitoring(
    features: DataFrame, monitor: MonitorSettings = MonitorSettings()
) -> Report:
    """Train online, log accuracy at each logging step, and report a summary across all symbols."""
    hits_df = materialize(trainers.compute_monitoring_hits(features, monitor))
    accuracy_log_df = build_accuracy_log(
        hits_df, monitor.rolling_window, monitor.log_every
    )
    summary = summarize_accuracy(hits_df, monitor.rolling_window).first()
    return report("train_monitoring", accuracy_log_df, **summary.asDict())


def save_online_models(
    features: DataFrame,
    output: str,
    trading: TradingSettings = TradingSettings(),
    saved: str | None = None,
) -> Report:
    """Train an online model per symbol and save the models as a table.

    With `saved`, training resumes from that table and skips rows it was already trained on.
    """
    feature_names = get_numeric_features(features)
    initial_models_df = None
    if saved:
        folders.require_disjoint_paths(features.sparkSession, saved, output)
        terms_df = read_parquet(features.sparkSession, saved, online.MODEL_TERMS_SCHEMA)
        initial_models_df = materialize(online.from_terms(terms_df, feature_names))
    trained_models_df = trainers.train_trading_model(
        features, trading, initial_models_df
    ).models()
    return report(
        "save_online_models",
        write_table(online.to_terms(trained_models_df, feature_names), output),
    )


def fit_logistic(
    features: DataFrame, output: str, horizon: int = TradingSettings.horizon
) -> Report:
    """Fit one logistic model to all symbols and save it with its scaling and feature names."""
    model = logistic.fit(
        materialize_to_parquet(training_rows(features, horizon), "training-rows")
    )
    model_df = logistic.save(features.sparkSession, model, output)
    return report(
        "fit_logistic", model_df, model is not None, rows=model.n if model else 0
    )


def promote_models(
    features: DataFrame, output: str, horizon: int = TradingSettings.horizon
) -> Report:
    """Register a logistic model for each new quarter, and promote it if it beats the champion.

    Scoring jobs load the champion from `output`/serving.
    """
    versions = registry.register_versions(
        materialize_to_parquet(training_rows(features, horizon), "training-rows"),
        output,
    )
    champion = registry.serving(versions)
    versions_df = registry.versions_to_df(features.sparkSession, versions)
    return report(
        "promote_models",
        versions_df,
        bool(champion),
        serving=champion and champion.version,
    )


def train_pooled(
    features: DataFrame, output: str, horizon: int = TradingSettings.horizon
) -> Report:
    """Score every row with the pooled monthly model, and save the model's final state."""
    scores_df, final_model_df = pooled.score_then_train(
        training_rows(features, horizon)
    )
    write_table(final_model_df, output)
    return report("train_pooled", scores_df)


def train_boosted(
    features: DataFrame,
    output: str,
    boosting: boosted.BoostingSettings = boosted.BoostingSettings(),
    horizon: int = TradingSettings.horizon,
    threshold: float = TradingSettings.threshold,
) -> Report:
    """Train and save boosted trees, then score the holdout period and report evaluation metrics."""
    labeled_df = materialize(training_rows(features, horizon))
    model = boosted.fit(labeled_df, boosting)
    if model is not None:
        model.write().overwrite().save(output)
        settings = asdict(boosting) | {
            "horizon": horizon,
            "features": boosted.get_feature_names(model),
        }
        folders.write_json_atomic(
            features.sparkSession, f"{output}/settings.json", settings
        )
    predictions_df = boosted.predict(
        model, labeled_df.where(holdout.is_held_out(boosting.held_out_from))
    )
    signal_col = signal(threshold).alias("signal")
    scores_df = materialize(
        predictions_df.select("symbol", "bar_time", "label", "proba_up", signal_col)
    )
    return report(
        "train_boosted",
        scores_df,
        model is not None,
        **holdout.evaluate_scores(scores_df),
    )


def train_sequence(
    features: DataFrame,
    output: str,
    network: sequence.SequenceSettings = sequence.SequenceSettings(),
    horizon: int = TradingSettings.horizon,
) -> Report:
    """Train and save the recurrent network, then score the holdout period."""
    scaled_df = sequence.scale_training_rows(training_rows(features, horizon))
    parameters = sequence.fit(scaled_df, network)
    if parameters is not None:
        sequence.save(features.sparkSession, parameters, network, output)
    scores_df = sequence.predict(scaled_df, parameters, network)
    return report("train_sequence", scores_df, parameters is not None)
