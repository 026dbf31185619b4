"""Queries that evaluate the logged predictions of past model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.jobs.experiments import export_decisions
from tickflow.operators import backtest, decisions, positions, scoring
from tickflow.plans import inputs
from tickflow.sources.tables import read_table, table_path, write_table
from tickflow.sources.workspace import new_shared_path


def export_decision_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's decision log to CSV, applying the run's threshold and fee."""
    logs_path = table_path(data_dir, "decision_logs")
    runs_path = table_path(data_dir, "experiment_runs")
    return export_decisions(
        spark, logs_path, runs_path, new_shared_path(spark, "decision-logs")
    ).table


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative PnL and drawdown at each decision, per run and symbol."""
    return backtest.compute_equity_curve(inputs.traded_decisions(spark, data_dir))


def rolling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative accuracy and 500-decision rolling accuracy at each decision."""
    return scoring.compute_decision_accuracy(inputs.decisions(spark, data_dir))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per run, ranked by PnL."""
    runs = read_table(spark, data_dir, "experiment_runs")
    return decisions.build_leaderboard(inputs.traded_decisions(spark, data_dir), runs)


def run_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's daily PnL volatility, worst day and maximum drawdown."""
    return backtest.compute_run_risk(inputs.traded_decisions(spark, data_dir))


def threshold_fee_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each run over a grid of thresholds and fees to find where it stays profitable."""
    return backtest.sweep_thresholds_and_fees(inputs.decisions(spark, data_dir))


def walk_forward_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly PnL using a threshold selected from prior months only."""
    return backtest.walk_forward_threshold(inputs.traded_decisions(spark, data_dir))


def non_overlapping_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades taken when a run holds at most one position per symbol."""
    return positions.non_overlapping_trades(inputs.traded_decisions(spark, data_dir))


def run_auc_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's probability metrics, such as AUC and log loss, and confusion matrix."""
    return scoring.compute_probability_metrics(inputs.decisions(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed frequencies in ten bins per run."""
    return scoring.build_calibration_table(inputs.decisions(spark, data_dir))


def recalibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each run's isotonic mapping from logged probability to observed frequency."""
    calibration_maps = scoring.fit_isotonic_calibration(
        inputs.decisions(spark, data_dir)
    )
    return write_table(calibration_maps, new_shared_path(spark, "calibration-maps"))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement and performance for each pair of runs on the bars both scored."""
    return decisions.compare_runs(inputs.traded_decisions(spark, data_dir))


def decision_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality errors in each run's log to assess the reliability of its results."""
    logs = read_table(spark, data_dir, "decision_logs")
    return decisions.count_log_errors(
        logs, read_table(spark, data_dir, "experiment_runs")
    )


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an averaging ensemble of each horizon's runs with the best individual run."""
    return scoring.compute_ensemble_scores(inputs.traded_decisions(spark, data_dir))


def entry_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's PnL for a range of delays between signal and trade entry."""
    return backtest.sweep_entry_delays(inputs.traded_decisions(spark, data_dir))


def run_result_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 90% confidence interval for each run's mean daily PnL to assess significance."""
    return backtest.bootstrap_daily_pnl_intervals(
        inputs.traded_decisions(spark, data_dir)
    )
