"""Streaming trading jobs: an online-learning bot and a paper trading ledger."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow import schemas
from tickflow.functions.columns import alias_columns
from tickflow.functions.times import MINUTE_S, period_number
from tickflow.functions.trading import BASIS_POINTS, signal, trade_columns
from tickflow.jobs import Report, report
from tickflow.models import online
from tickflow.models.learner import MODELS_SCHEMA, Head
from tickflow.models.stretches import IS_LAST, Stretches
from tickflow.operators import labels
from tickflow.operators.decisions import result_aggregates
from tickflow.operators.features import LOOKBACK_BARS, LONG_BARS, build_feature_series
from tickflow.operators.series import IS_OVERLAP
from tickflow.operators.ticks import TICK_ORDER
from tickflow.settings import BarSettings, StreamSettings, TradingSettings
from tickflow.sources import folders
from tickflow.sources.merged_table import MergedTable, upsert_by
from tickflow.sources.tables import read_parquet
from tickflow.sources.workspace import materialize, materialize_to_parquet
from tickflow.streaming import sinks
from tickflow.streaming.bars import aggregate_closed_bars, watermark_bar_ticks
from tickflow.streaming.carry import DoubleBufferedState, RecentBars
from tickflow.streaming.signals import is_new_feature_row, new_alerts
from tickflow.streaming.watermarks import read_batch_watermark

_KEY_COLUMNS = ["symbol", "bar_time"]
_TIME_BUCKET_S = 10 * MINUTE_S
_SIGNALS_SCHEMA = "symbol string, bar_time timestamp, proba_up double, signal int"
_OUTCOMES_SCHEMA = f"{_SIGNALS_SCHEMA}, y_true int, ret_fwd double, trade_pnl double"
_QUOTES_SCHEMA = (
    "symbol string, fill struct<epoch_s: double, msg_id: bigint, price: double>"
)
_ORDERS_SCHEMA = f"{_QUOTES_SCHEMA}, bar_time timestamp, direction string"
_LEDGER_SCHEMA = (
    "symbol string, signal_time timestamp, entry_msg_id bigint, entry_price double, "
    "exit_msg_id bigint, exit_price double, trade_pnl double"
)


def start_trading_bot(
    messages: DataFrame,
    models: str,
    output: str,
    stream: StreamSettings,
    bars: BarSettings = BarSettings(),
    horizon: int = TradingSettings.horizon,
    threshold: float = TradingSettings.threshold,
    fee_bps: float = TradingSettings.fee_bps,
) -> StreamingQuery:
    """Emit a signal as each bar closes, then settle and train on it `horizon` feature rows later.

    Each symbol warm-starts from its online model in the `models` table, if it has one.
    Signals are appended to `output`/signals, and settled decisions to `output`/outcomes.
    """
    spark = messages.sparkSession
    trading = TradingSettings(horizon, threshold, fee_bps)
    initial_models_df = online.from_terms(
        read_parquet(spark, models, online.MODEL_TERMS_SCHEMA), schemas.FEATURES
    )
    model_state = DoubleBufferedState(
        spark, stream, MODELS_SCHEMA, "models", at_first=initial_models_df
    )
    unsettled_state = DoubleBufferedState(
        spark, stream, f"{schemas.FEATURE_ROWS_SCHEMA}, proba_up double", "unsettled"
    )
    recent_bars = RecentBars(spark, stream, LOOKBACK_BARS)
    for table in ("signals", "outcomes"):
        folders.make_folder(spark, f"{output}/{table}")

    def process_batch(closed_bars_df: DataFrame, batch_id: int) -> None:
        # Only the bars are shuffled. Features, labels and training are partition-local.
        features = build_feature_series(
            Stretches.of(recent_bars.extend(closed_bars_df, batch_id))
        )
        new_features = features.where(is_new_feature_row()).select(
            *_KEY_COLUMNS, *schemas.FEATURES
        )
        rows = new_features.preceded_by(unsettled_state.load(batch_id))
        training = online.OnlineTraining(
            _build_train_and_predict_rows(rows, trading.horizon),
            schemas.FEATURES,
            [Head(output="answer")],
            saved=model_state.load(batch_id),
        )
        predictions_df, models_df = training.answers_and_models(
            "proba_up", "ret_fwd", "waiting"
        )
        new_predictions_df = predictions_df.where("proba_up IS NULL").select(
            *_KEY_COLUMNS, F.col("answer").alias("proba_up")
        )
        signals_df = new_predictions_df.withColumn("signal", signal(trading.threshold))
        sinks.write_batch(signals_df, f"{output}/signals", batch_id)

        decisions_df = predictions_df.withColumns(
            {
                "proba_up": F.coalesce("proba_up", "answer"),
                "y_true": labels.direction_label(F.col("ret_fwd")),
            }
        )
        settled_df = decisions_df.dropna(subset="y_true").withColumns(
            trade_columns(threshold, fee_bps)
        )
        outcomes_df = settled_df.select(*schemas.column_names(_OUTCOMES_SCHEMA))
        sinks.write_batch(outcomes_df, f"{output}/outcomes", batch_id)
        model_state.save(models_df, batch_id)
        dtypes = dict(new_features.rows.dtypes)
        feature_cols = {
            name: F.get("waiting", i).cast(dtypes[name])
            for i, name in enumerate(schemas.FEATURES)
        }
        unsettled_state.save(
            decisions_df.dropna(subset="waiting").withColumns(feature_cols), batch_id
        )

    source = watermark_bar_ticks(messages, bars)
    return source.for_each_result(
        aggregate_closed_bars(source, exact=True), process_batch, stream
    )


def _build_train_and_predict_rows(rows: Stretches, horizon: int) -> Stretches:
    """Expand each row into a prediction step and, once its `label` is known, a training step.

    The training step is timestamped just before the row `horizon` ahead, which determines the
    label. If that row has not arrived yet, the features are also stored in `waiting`.
    """
    lead_name = f"partner_{horizon}"
    lead_expr = f"lead(struct(bar_time, ma1, {IS_OVERLAP}, {IS_LAST}), {horizon})"
    with_lead = rows.with_neighbours(horizon, horizon).with_functions(
        **{lead_name: lead_expr}
    )
    lead_row = F.col(lead_name)
    ret_fwd = labels.forward_return(horizon)

    def build_step(
        bar_time: Column, label: Column, is_due: Column, is_last: Column
    ) -> Column:
        return F.struct(
            *alias_columns(bar_time=bar_time, label=label, is_due=is_due),
            is_last.alias(IS_LAST),
        )

    # A training step belongs to the same slice as the row that determines its label.
    train_time = F.timestamp_micros(F.unix_micros(lead_row["bar_time"]) - 1)
    is_settled_in_slice = ret_fwd.isNotNull() & ~lead_row[IS_OVERLAP]
    train_step = build_step(
        train_time,
        labels.direction_label(ret_fwd),
        is_settled_in_slice,
        lead_row[IS_LAST],
    )
    predict_step = build_step(
        F.col("bar_time"), F.lit(None).cast("int"), ~F.col(IS_OVERLAP), F.col(IS_LAST)
    )
    outcome_cols = alias_columns(
        ret_fwd=ret_fwd, waiting=F.when(lead_row.isNull(), F.array(*schemas.FEATURES))
    )
    shared_cols = *rows.slice_keys, *schemas.FEATURES, "proba_up", *outcome_cols
    steps_df = with_lead.rows.select(
        *shared_cols, F.inline(F.array(train_step, predict_step))
    )
    return replace(rows, rows=steps_df.where("is_due").drop("is_due"))


def _find_unresolved_signals(signals: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the signals that have no outcome yet.

    Every outcome matches exactly one signal, so the anti join is limited to time buckets with
    fewer outcomes than signals.
    """
    bucket = period_number("bar_time", _TIME_BUCKET_S)
    join_keys = ["symbol", "block"]
    signals = signals.withColumn("block", bucket)
    outcomes = outcomes.withColumn("block", bucket)
    deltas_df = signals.select(*join_keys, F.lit(1).alias("n")).union(
        outcomes.select(*join_keys, F.lit(-1))
    )
    unresolved_counts_df = (
        deltas_df.groupBy(*join_keys).agg(F.sum("n").alias("n")).where("n > 0")
    )
    buckets_df = materialize_to_parquet(
        unresolved_counts_df.select(*join_keys), "unsettled-blocks"
    )
    resolved_keys_df = outcomes.join(buckets_df, join_keys, "semi").select(
        *_KEY_COLUMNS
    )
    return (
        signals.join(buckets_df, join_keys, "semi")
        .drop("block")
        .join(resolved_keys_df, _KEY_COLUMNS, "anti")
    )


def bot_decisions(spark: SparkSession, output: str) -> Report:
    """Report the bot's signals with any known outcomes, plus summary metrics for settled ones."""
    # List outcome files first, so a running bot cannot add an outcome whose signal is missed.
    outcomes_df = read_parquet(spark, f"{output}/outcomes", _OUTCOMES_SCHEMA)
    signals_df = read_parquet(spark, f"{output}/signals", _SIGNALS_SCHEMA)
    decisions_df = outcomes_df.unionByName(
        _find_unresolved_signals(signals_df, outcomes_df), allowMissingColumns=True
    )
    return report(
        "bot_decisions",
        decisions_df,
        **outcomes_df.agg(*result_aggregates()).first().asDict(),
    )


def get_paper_ledger_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the positions table maintained by `start_paper_trades`, partitioned by signal date."""
    return MergedTable(spark, output, _LEDGER_SCHEMA, F.to_date("signal_time"))


def start_paper_trades(
    messages: DataFrame,
    output: str,
    stream: StreamSettings,
    bars: BarSettings = BarSettings(),
    fee_bps: float = TradingSettings.fee_bps,
) -> StreamingQuery:
    """Buy on each upward crossover and sell on the next crossover, recording positions in a ledger.

    An order is filled by its symbol's first tick with a positive price once the alert's bar has
    closed. The fill is recorded once no earlier tick can arrive within the allowed lateness.
    """
    spark = messages.sparkSession
    recent_bars = RecentBars(spark, stream, LONG_BARS)
    ledger = get_paper_ledger_table(spark, output)
    order_state = DoubleBufferedState(spark, stream, _ORDERS_SCHEMA, "orders")
    quote_state = DoubleBufferedState(spark, stream, _QUOTES_SCHEMA, "quotes")

    def process_batch(
        closed_bars_df: DataFrame, ticks_df: DataFrame, batch_id: int
    ) -> None:
        watermark_s = read_batch_watermark(spark, stream, batch_id).cast("double")
        is_final = F.coalesce(F.floor("fill.epoch_s") < watermark_s, F.lit(False))
        alerts_df = new_alerts(recent_bars.extend(closed_bars_df, batch_id)).select(
            *_KEY_COLUMNS, "direction"
        )
        orders_df = order_state.load(batch_id).unionByName(
            alerts_df, allowMissingColumns=True
        )
        quote_cols = alias_columns(fill=F.struct(*TICK_ORDER, "price"))
        quotes_df = (
            ticks_df.where("price > 0")
            .select("symbol", *quote_cols)
            .union(quote_state.load(batch_id))
        )
        filled_df = materialize(
            _fill_orders(orders_df, quotes_df.where(is_final), bars)
        )

        symbol_window = Window.partitionBy("symbol").orderBy("bar_time")
        exit_cols = {
            "sale": F.lead("fill").over(symbol_window),
            "sold": F.lead("is_new").over(symbol_window),
        }
        paired_df = filled_df.withColumns(exit_cols)
        updates_df = paired_df.where("direction = 'up' AND (is_new OR sold)")
        if not updates_df.isEmpty():
            upsert = upsert_by("symbol", "signal_time")
            ledger.merge(
                _build_positions(updates_df, fee_bps), upsert, f"batch-{batch_id}"
            )
        order_state.save(
            paired_df.where("if(direction = 'up', sale, fill) IS NULL"), batch_id
        )
        quote_state.save(quotes_df.where(~is_final), batch_id)

    source = watermark_bar_ticks(messages, bars)
    return source.for_each_result_with_ticks(
        aggregate_closed_bars(source), process_batch, stream
    )


def _fill_orders(
    orders_df: DataFrame, quotes_df: DataFrame, bars: BarSettings
) -> DataFrame:
    """Return all orders, filling each open one with the first quote at or after its bar's close.

    Only a quote that directly follows an order or starts a time bucket can match. The rest are
    pruned per bucket, so the rows per symbol are bounded by elapsed time rather than tick volume.
    """
    order_events_df = orders_df.withColumn(
        "at", F.unix_seconds("bar_time").cast("double") + bars.closes_after_s
    )
    quote_events_df = quotes_df.selectExpr(
        "symbol", "fill.epoch_s AS at", "fill AS quote"
    )
    events_df = order_events_df.unionByName(quote_events_df, allowMissingColumns=True)
    bucket_window = Window.partitionBy(
        F.floor(F.col("at") / _TIME_BUCKET_S), "symbol"
    ).orderBy("at", "quote")
    is_quote = F.col("quote").isNotNull()
    is_redundant = is_quote & F.lag(is_quote, 1, False).over(bucket_window)
    pruned_df = events_df.withColumn("is_needless", is_redundant).where(
        "NOT is_needless"
    )

    next_quote = F.min("quote").over(Window.partitionBy("symbol").orderBy(F.desc("at")))
    is_new_fill = F.col("fill").isNull() & F.col("first").isNotNull()
    matched_df = pruned_df.withColumn("first", next_quote).where(~is_quote)
    fill_cols = alias_columns(is_new=is_new_fill, fill=F.coalesce("fill", "first"))
    return matched_df.select(*_KEY_COLUMNS, "direction", *fill_cols)


def _build_positions(buys_df: DataFrame, fee_bps: float) -> DataFrame:
    pnl = F.col("sale.price") / F.col("fill.price") - 1 - fee_bps / BASIS_POINTS
    fill_cols = "fill.msg_id", "fill.price", "sale.msg_id", "sale.price"
    return buys_df.select(*_KEY_COLUMNS, *fill_cols, pnl).toDF(
        *schemas.column_names(_LEDGER_SCHEMA)
    )
