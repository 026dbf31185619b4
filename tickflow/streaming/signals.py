"""Streaming features, alerts and trading signals computed from closed bars."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.columns import are_defined
from tickflow.functions.trading import signal
from tickflow.models import logistic
from tickflow.operators.archive import deduplicate_bars, cast_bar_columns
from tickflow.operators.crossovers import crossings
from tickflow.operators.features import (
    LOOKAHEAD_BARS,
    LOOKBACK_BARS,
    LONG_BARS,
    build_feature_rows,
    filter_complete_rows,
)
from tickflow.schemas import BARS_SCHEMA, FEATURES, column_names, require_columns
from tickflow.settings import BarSettings, StreamSettings, TradingSettings
from tickflow.sources import folders
from tickflow.streaming import sinks
from tickflow.streaming.bars import aggregate_closed_bars, watermark_bar_ticks
from tickflow.streaming.carry import RecentBars

ALERTS_SCHEMA = "symbol string, bar_time timestamp, direction string, ma_short double, ma_long double"
SIGNALS_SCHEMA = (
    "symbol string, bar_time timestamp, ma1 double, proba_up double, signal int"
)


def is_new_feature_row() -> Column:
    """Return whether a row is from the current batch and has all lookback features defined."""
    return (F.col("age") == 0) & are_defined(FEATURES)


def compute_new_feature_rows(series: DataFrame) -> DataFrame:
    """Compute lookback features for the current batch, dropping rows where any is undefined."""
    return build_feature_rows(series).where(is_new_feature_row())


def new_alerts(series: DataFrame) -> DataFrame:
    """Return the moving average crossovers in the current batch."""
    return (
        crossings(series).where(F.col("age") == 0).select(*column_names(ALERTS_SCHEMA))
    )


def _make_lookback_handler(
    spark: SparkSession,
    depth: int,
    transform: Callable[[DataFrame], DataFrame],
    output: str,
    stream: StreamSettings,
) -> sinks.BatchHandler:
    """Return a handler that transforms each batch with `depth` prior bars and appends the result."""
    recent_bars = RecentBars(spark, stream, depth)
    folders.make_folder(spark, output)
    return lambda df, batch_id: sinks.write_batch(
        transform(recent_bars.extend(df, batch_id)), output, batch_id
    )


def start_features(
    stored_bars: DataFrame, output: str, stream: StreamSettings
) -> StreamingQuery:
    """Append each bar's feature row once the lookahead bars needed to label it have arrived."""

    def compute_features(series: DataFrame) -> DataFrame:
        return filter_complete_rows(
            build_feature_rows(series).where(F.col("age") <= LOOKAHEAD_BARS)
        )

    require_columns(stored_bars, column_names(BARS_SCHEMA), "deriving features")
    handler = _make_lookback_handler(
        stored_bars.sparkSession,
        LOOKBACK_BARS + LOOKAHEAD_BARS,
        compute_features,
        output,
        stream,
    )
    typed_df = cast_bar_columns(stored_bars)
    return sinks.for_each_batch(
        typed_df, lambda df, batch_id: handler(deduplicate_bars(df), batch_id), stream
    )


def start_crossover_alerts(
    messages: DataFrame,
    output: str,
    stream: StreamSettings,
    bars: BarSettings = BarSettings(),
) -> StreamingQuery:
    """Append an alert whenever a symbol's short and long moving averages cross."""
    handler = _make_lookback_handler(
        messages.sparkSession, LONG_BARS, new_alerts, output, stream
    )
    source = watermark_bar_ticks(messages, bars)
    return source.for_each_result(aggregate_closed_bars(source), handler, stream)


def start_signals(
    messages: DataFrame,
    model: str,
    output: str,
    stream: StreamSettings,
    bars: BarSettings = BarSettings(),
    threshold: float = TradingSettings.threshold,
) -> StreamingQuery:
    """Score each closed bar with a saved logistic model and append its signal."""
    fitted_model = logistic.load(messages.sparkSession, model)
    if fitted_model is None:
        raise ValueError(f"no model was fitted at {model}")
    if missing := sorted({term.feature for term in fitted_model.terms} - set(FEATURES)):
        raise ValueError(
            f"the model needs features that the stream lacks: {', '.join(missing)}"
        )

    def compute_signals(series: DataFrame) -> DataFrame:
        scored_df = compute_new_feature_rows(series).withColumn(
            "proba_up", fitted_model.probability()
        )
        return scored_df.withColumn("signal", signal(threshold)).select(
            *column_names(SIGNALS_SCHEMA)
        )

    handler = _make_lookback_handler(
        messages.sparkSession, LOOKBACK_BARS, compute_signals, output, stream
    )
    source = watermark_bar_ticks(messages, bars)
    return source.for_each_result(
        aggregate_closed_bars(source, exact=True), handler, stream
    )
