"""Queries that run the streaming jobs by replaying stored tables in arrival order."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow import schemas
from tickflow.jobs.price_log import serve_price
from tickflow.jobs.training import fit_logistic, save_online_models
from tickflow.models.trainers import DECISION_SCHEMA
from tickflow.operators.bars import mean_price
from tickflow.operators.labels import training_rows
from tickflow.plans import inputs
from tickflow.settings import StreamSettings
from tickflow.sources import price_logs
from tickflow.sources.csv_logs import read_csv
from tickflow.sources.replay import Replay, replay
from tickflow.sources.tables import (
    BATCH_COLUMN,
    TABLE_SCHEMAS,
    create_empty_df,
    read_parquet,
    read_table,
    table_path,
    write_table,
)
from tickflow.sources.workspace import new_shared_path, scratch_folder
from tickflow.streaming import bars, feeds, learning, signals, sinks, ticks, trading

# Spark config key that sets `StreamSettings.intake_bytes` for these queries.
INTAKE_SETTING = "spark.tickflow.stream.intakeBytes"

ARRIVAL_ORDER = {
    "tick_messages": ("arrived_at", "msg_id"),
    "ticker_responses": ("polled_at", "poll_id"),
    "raw_bars": ("bar_time", "symbol"),
    "decision_logs": ("decision_id",),
}
_STOP_AT = "2025-03-11 00:00:00"


def _make_output_and_settings(
    spark: SparkSession, job_name: str
) -> tuple[str, StreamSettings]:
    job_dir = new_shared_path(spark, job_name)
    intake_bytes = int(spark.conf.get(INTAKE_SETTING, "0"))
    return f"{job_dir}/output", StreamSettings(
        f"{job_dir}/progress", intake_bytes=intake_bytes or None
    )


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    settings: StreamSettings,
    *order_cols: str,
) -> AbstractContextManager[Replay]:
    path = table_path(data_dir, table)
    schema = TABLE_SCHEMAS[table]
    return replay(spark, path, schema, order_cols or ARRIVAL_ORDER[table], settings)


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    table: str = "tick_messages",
    **options: object,
) -> str:
    """Run a streaming job to completion over a replayed table and return its output path."""
    output_path, settings = _make_output_and_settings(
        spark, start_query.__name__.removeprefix("start_")
    )
    with _replay_table(spark, data_dir, table, settings) as source:
        start_query(
            source.release(), output=output_path, stream=settings, **options
        ).awaitTermination()
    return output_path


def stream_price_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic to the CSV price log and return its fields as strings."""
    log_path, settings = _make_output_and_settings(spark, "consumer")
    with _replay_table(spark, data_dir, "tick_messages", settings) as topic:
        ticks.start_price_log(
            topic.release(), log_path, f"{log_path}-quarantine", settings
        ).awaitTermination()
    return read_csv(spark, log_path, schemas.PRICE_LOG_CSV_SCHEMA).toDF(
        "logged_at", "symbol", "price_text"
    )


def ticks_to_price_lookup(
    spark: SparkSession, data_dir: str, stop_at: str = _STOP_AT
) -> DataFrame:
    """Run the price service end to end and return numbered log entries, flagging those served.

    The consumer stops once, before the first message that arrived at or after `stop_at`. The
    latest price is looked up after each of the two runs.
    """
    log_path, settings = _make_output_and_settings(spark, "price-service")
    messages = read_table(spark, data_dir, "tick_messages")
    after_stop_df = messages.where(
        F.col("arrived_at") >= F.to_timestamp(F.lit(stop_at))
    )
    resume_msg_id = after_stop_df.select(F.min("msg_id")).first()[0]
    before_stop_predicate = (
        "true" if resume_msg_id is None else f"msg_id < {resume_msg_id}"
    )
    with _replay_table(spark, data_dir, "tick_messages", settings, "msg_id") as topic:
        lookups = [
            serve_price(
                topic.release(predicate), log_path, f"{log_path}-quarantine", settings
            )
            for predicate in (before_stop_predicate, f"NOT ({before_stop_predicate})")
        ]

    served_files = [lookup.figures["file"] for lookup in lookups if lookup.succeeded]
    entries = price_logs.read_log_records(spark, log_path)
    last_lines_df = (
        entries.where(F.col("file").isin(served_files)).groupBy("file").max("line_id")
    )
    served_line_ids = [line_id for _, line_id in last_lines_df.collect()]
    fields = (F.get("fields", index) for index in range(3))
    log_df = entries.select("line_id", *fields, F.col("line_id").isin(served_line_ids))
    return log_df.toDF("entry_no", "logged_at", "symbol", "price_text", "served")


def stream_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream finalized mean prices over one-minute windows that slide every ten seconds."""
    output_path = _run_stream_job(
        spark,
        data_dir,
        bars.start_bars,
        debug_output=new_shared_path(spark, "debug-bars"),
    )
    return read_parquet(spark, output_path, schemas.BARS_SCHEMA)


def stream_bars_restart(
    spark: SparkSession, data_dir: str, stop_at: str = _STOP_AT
) -> DataFrame:
    """Stream bars with one restart from checkpoint, tagging each bar with the run that wrote it."""
    output_path, settings = _make_output_and_settings(spark, "resumed-bars")

    def run_bars_job(messages: DataFrame) -> DataFrame:
        bars.start_bars(messages, output_path, settings).awaitTermination()
        return sinks.read_batches(spark, output_path, schemas.BARS_SCHEMA)

    with _replay_table(spark, data_dir, "tick_messages", settings) as topic:
        first_run_bars = run_bars_job(
            topic.release(f"arrived_at < TIMESTAMP '{stop_at}'")
        )
        last_batch_before_stop = first_run_bars.select(F.max(BATCH_COLUMN)).first()[0]
        all_bars = run_bars_job(topic.release(f"arrived_at >= TIMESTAMP '{stop_at}'"))
    run_no = F.when(F.col(BATCH_COLUMN) <= last_batch_before_stop, 1).otherwise(2)
    return all_bars.withColumn("run_no", run_no).drop(BATCH_COLUMN)


def stream_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks that the streaming bar job drops as late or early."""
    return read_parquet(
        spark,
        _run_stream_job(spark, data_dir, ticks.start_late_ticks),
        ticks.MISTIMED_TICKS_SCHEMA,
    )


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of on-time ticks."""
    output_path = _run_stream_job(spark, data_dir, ticks.start_distinct_ticks)
    return read_parquet(spark, output_path, ticks.DISTINCT_TICKS_SCHEMA)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the latest-price table from the topic and return it."""
    return ticks.get_latest_prices_table(
        spark, _run_stream_job(spark, data_dir, ticks.start_latest_prices)
    ).read()


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming bars, including open bars and corrections from late ticks."""
    bar_totals = bars.get_open_bars_table(
        spark, _run_stream_job(spark, data_dir, bars.start_open_bars)
    ).read()
    return bar_totals.select(
        "symbol", "bar_time", "n_ticks", mean_price(), "updated_at"
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's feed and return the closed sessions."""
    return read_parquet(
        spark,
        _run_stream_job(spark, data_dir, feeds.start_sessions),
        feeds.SESSIONS_SCHEMA,
    )


def stream_compare_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the topic with polled responses for each minute finalized in both streams."""
    output_path, settings = _make_output_and_settings(spark, "compared-feeds")
    with (
        _replay_table(spark, data_dir, "tick_messages", settings) as topic,
        _replay_table(spark, data_dir, "ticker_responses", settings) as responses,
    ):
        feeds.start_comparison(
            topic.release(), responses.release(), output_path, settings
        ).awaitTermination()
    return read_parquet(spark, output_path, feeds.FEED_COMPARISON_SCHEMA)


def stream_crossover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each moving average crossover in the streaming bars."""
    output_path = _run_stream_job(spark, data_dir, signals.start_crossover_alerts)
    return read_parquet(spark, output_path, signals.ALERTS_SCHEMA)


def stream_paper_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger of paper trades, each filled at the first price after a crossover is known."""
    return trading.get_paper_ledger_table(
        spark, _run_stream_job(spark, data_dir, trading.start_paper_trades)
    ).read()


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from a stream of archived bars."""
    output_path = _run_stream_job(spark, data_dir, signals.start_features, "raw_bars")
    return read_parquet(spark, output_path, schemas.FEATURE_TABLE_SCHEMA)


def stream_decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the online trainer on a stream of training rows and return its decisions."""
    output_path, settings = _make_output_and_settings(spark, "live-training")
    with scratch_folder(spark, "training-rows") as staging_dir:
        training_df = write_table(
            training_rows(inputs.features(spark, data_dir)), staging_dir
        )
        with replay(
            spark, staging_dir, training_df.schema, ARRIVAL_ORDER["raw_bars"], settings
        ) as source:
            learning.start_decision_log(
                source.release(), output_path, settings
            ).awaitTermination()
    return read_parquet(spark, output_path, DECISION_SCHEMA).drop("ret_fwd")


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track accuracy and PnL per run and symbol from the stream of logged decisions."""
    runs = read_table(spark, data_dir, "experiment_runs")
    output_path = _run_stream_job(
        spark, data_dir, learning.start_run_monitor, "decision_logs", runs=runs
    )
    return learning.run_figures(spark, output_path)


def stream_live_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate trading signals for streaming bars using a model fitted to the archive."""
    model_path = new_shared_path(spark, "signal-model")
    if not fit_logistic(inputs.features(spark, data_dir), model_path).succeeded:
        return create_empty_df(spark, signals.SIGNALS_SCHEMA)
    output_path = _run_stream_job(
        spark, data_dir, signals.start_signals, model=model_path
    )
    return read_parquet(spark, output_path, signals.SIGNALS_SCHEMA)


def stream_trading_bot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading bot's signals and outcomes, using models pretrained on the archive."""
    models_path = new_shared_path(spark, "bot-models")
    save_online_models(inputs.materialize_features(spark, data_dir), models_path)
    output_path = _run_stream_job(
        spark, data_dir, trading.start_trading_bot, models=models_path
    )
    return trading.bot_decisions(spark, output_path).table
