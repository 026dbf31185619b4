"""End-to-end pipelines from tick messages or stored bars to summary results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.jobs import Report, report
from tickflow.jobs.bars import clean_bars
from tickflow.jobs.features import build_features
from tickflow.jobs.training import train_monitoring, write_decision_log
from tickflow.models.trainers import build_trading_decisions
from tickflow.operators.archive import clean, deduplicate_bars
from tickflow.operators.bars import build_closed_bars
from tickflow.operators.decisions import summarize_results
from tickflow.operators.features import build_feature_table
from tickflow.operators.ticks import (
    decode_messages,
    filter_rejected_messages,
    filter_valid_ticks,
)
from tickflow.schemas import BARS_SCHEMA, column_names, require_columns
from tickflow.settings import BarSettings, MonitorSettings, TradingSettings
from tickflow.sources.tables import create_small_df, write_table
from tickflow.sources.topic import open_topic
from tickflow.sources.workspace import scratch_folder

_MONITOR_RESULT_SCHEMA = (
    "rows_raw bigint, rows_clean bigint, rows_features bigint, "
    "n bigint, acc_global double, acc_rolling double"
)


def run_chain(
    spark: SparkSession,
    topic: str,
    output: str,
    bars: BarSettings = BarSettings(),
    trading: TradingSettings = TradingSettings(),
) -> Report:
    """Build and clean bars, compute features, train online and summarize the decisions.

    Each stage validates its input columns and overwrites its own directory under `output`, which
    the next stage reads. Rerunning after an interruption at any stage produces the same tables.
    """
    closed_bars_df = _store_bars_and_quarantine(spark, topic, output, bars)
    require_columns(closed_bars_df, column_names(BARS_SCHEMA), "cleaning")
    cleaned_df = write_table(clean(closed_bars_df), f"{output}/clean_bars")
    features_df = write_table(
        build_feature_table(deduplicate_bars(cleaned_df)), f"{output}/features"
    )
    decisions_df = write_decision_log(
        build_trading_decisions(features_df, trading), f"{output}/decisions"
    )
    return report("run_chain", summarize_results(decisions_df, ["symbol"]))


def _store_bars_and_quarantine(
    spark: SparkSession, topic: str, output: str, bars: BarSettings
) -> DataFrame:
    """Read and parse the topic once, so both tables use the same snapshot of a growing topic."""
    decoded_df = decode_messages(open_topic(topic).read(spark)).drop("msg_key")
    pruned_df = decoded_df.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )
    with scratch_folder(spark, "decoded") as staging_dir:
        staged_df = write_table(pruned_df, f"{staging_dir}/messages")
        write_table(filter_rejected_messages(staged_df), f"{output}/quarantine")
        return write_table(
            build_closed_bars(filter_valid_ticks(staged_df), bars), f"{output}/bars"
        )


def monitor_archive(
    spark: SparkSession,
    source: str,
    clean_output: str,
    feature_output: str,
    monitor: MonitorSettings = MonitorSettings(),
) -> Report:
    """Clean a bar directory, compute its features and run the monitoring trainer on them.

    Each stage reads the directory the previous stage overwrote, using the archive's column names.
    The result is one row with per-stage row counts and the trainer's accuracy across all symbols.
    """
    clean_metrics = clean_bars(spark, source, clean_output, monitor).figures
    features_df = build_features(spark, clean_output, feature_output, monitor).table
    train_metrics = train_monitoring(features_df, monitor).figures
    row = (
        clean_metrics["rows_before"],
        clean_metrics["rows_after"],
        features_df.count(),
        *train_metrics.values(),
    )
    summary_df = create_small_df(spark, [row], _MONITOR_RESULT_SCHEMA)
    return report("monitor_archive", summary_df, **dict(zip(summary_df.columns, row)))
