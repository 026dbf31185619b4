"""Online training on a stream, and live metrics for logged decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.trading import is_correct_prediction
from tickflow.models.learner import MODELS_SCHEMA
from tickflow.models.online import is_learned, with_learned_until
from tickflow.models.stretches import Stretches
from tickflow.models.trainers import predictions_to_decisions, train_on_labelled_rows
from tickflow.operators.decisions import (
    DECISION_ORDER,
    RUN_AND_SYMBOL,
    enrich_decisions,
)
from tickflow.settings import StreamSettings, TradingSettings
from tickflow.sources import folders
from tickflow.sources.merged_table import MergedTable, hash_bucket
from tickflow.streaming import sinks
from tickflow.streaming.carry import DoubleBufferedState

_RUN_TOTALS_SCHEMA = (
    "run_id bigint, symbol string, n bigint, trades bigint, pnl double, hits bigint, "
    "latest array<struct<bar_time: timestamp, decision_id: bigint, hit: boolean>>"
)
_COUNTER_COLUMNS = ("n", "trades", "pnl", "hits")


def start_decision_log(
    training_rows: DataFrame,
    output: str,
    stream: StreamSettings,
    trading: TradingSettings = TradingSettings(),
) -> StreamingQuery:
    """Score and train on labelled rows as they arrive. Per-symbol model state never expires.

    Rows at or before the last row their symbol's model was trained on are quarantined.
    """
    if trading.label_delay > 1:
        raise ValueError("a stream of labelled rows is learned without delay")
    model_state = DoubleBufferedState(training_rows.sparkSession, stream, MODELS_SCHEMA)
    folders.make_folder(training_rows.sparkSession, output)

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        models_df = model_state.load(batch_id)
        new_df = sinks.drop_late_rows(
            with_learned_until(batch_df, models_df), is_learned(), stream, batch_id
        )
        training = train_on_labelled_rows(
            Stretches.of(new_df.select(*batch_df.columns)), trading, models_df
        )
        sinks.write_batch(predictions_to_decisions(training, trading), output, batch_id)
        model_state.save(training.models(), batch_id)

    return sinks.for_each_batch(training_rows, train_on_batch, stream)


def _get_run_totals_table(spark: SparkSession, output: str) -> MergedTable:
    return MergedTable(spark, output, _RUN_TOTALS_SCHEMA, hash_bucket(*RUN_AND_SYMBOL))


def run_figures(spark: SparkSession, output: str) -> DataFrame:
    """Return the current metrics from the table maintained by `start_run_monitor`."""
    recent_hits = F.size(F.filter("latest", lambda decision: decision["hit"]))
    return (
        _get_run_totals_table(spark, output)
        .read()
        .withColumn("acc_global", F.col("hits") / F.col("n"))
        .withColumn("acc_rolling", recent_hits / F.size("latest"))
        .drop("hits", "latest")
    )


def start_run_monitor(
    decisions: DataFrame,
    runs: DataFrame,
    output: str,
    stream: StreamSettings,
    rolling_window: int = 500,
) -> StreamingQuery:
    """Maintain totals and recent outcomes per run and symbol. Decisions may arrive out of order."""
    table = _get_run_totals_table(decisions.sparkSession, output)

    def take_latest(outcomes: Column) -> Column:
        return F.slice(F.sort_array(outcomes, asc=False), 1, rolling_window).alias(
            "latest"
        )

    def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in _COUNTER_COLUMNS]
        grouped = existing_df.unionByName(updates_df).groupBy(*RUN_AND_SYMBOL)
        return grouped.agg(*sums, take_latest(F.flatten(F.collect_list("latest"))))

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = enrich_decisions(batch_df, runs).withColumn(
            "hit", is_correct_prediction("proba_up", "y_true")
        )
        totals_df = enriched_df.groupBy(*RUN_AND_SYMBOL).agg(
            F.count("*").alias("n"),
            F.sum("signal").alias("trades"),
            F.sum("trade_pnl").alias("pnl"),
            F.count_if("hit").alias("hits"),
        )
        recency_window = Window.partitionBy(*RUN_AND_SYMBOL).orderBy(
            *map(F.desc, DECISION_ORDER)
        )
        latest_df = (
            enriched_df.withColumn("age", F.row_number().over(recency_window))
            .where(F.col("age") <= rolling_window)
            .groupBy(*RUN_AND_SYMBOL)
            .agg(F.collect_list(F.struct(*DECISION_ORDER, "hit")).alias("latest"))
        )
        table.merge(
            totals_df.join(latest_df, list(RUN_AND_SYMBOL)),
            merge_totals,
            f"batch-{batch_id}",
        )

    return sinks.for_each_batch(decisions, upsert, stream)
