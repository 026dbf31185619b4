"""Streaming feed monitoring: sessionization and feed comparison.

Both jobs persist their open groups in a state table between batches. A feed's latest row is always
in an open group, so the table also tracks each feed's maximum event time, which therefore cannot
move backwards after a restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.columns import alias_columns
from tickflow.functions.times import MINUTE_S, period_number, period_start, add_seconds
from tickflow.operators.responses import has_price, parse_responses
from tickflow.operators.ticks import on_time_ticks
from tickflow.settings import BarSettings, StreamSettings
from tickflow.sources import folders
from tickflow.sources.tables import BATCH_COLUMN, write_table
from tickflow.sources.workspace import materialize
from tickflow.streaming import sinks
from tickflow.streaming.carry import DoubleBufferedState

_SESSION_BASE_SCHEMA = (
    "symbol string, first_ts timestamp, last_ts timestamp, n_ticks bigint"
)
SESSIONS_SCHEMA = f"{_SESSION_BASE_SCHEMA}, mean_price double"
FEED_COMPARISON_SCHEMA = (
    "symbol string, minute_start timestamp, "
    "n_ticks bigint, tick_mean double, n_polls bigint, poll_mean double"
)
_OPEN_MINUTES_SCHEMA = "symbol string, minute_start timestamp, feed string, n bigint, total double, last_ts timestamp"
_FEEDS = ("tick", "poll")


def start_sessions(
    messages: DataFrame,
    output: str,
    stream: StreamSettings,
    bars: BarSettings = BarSettings(),
    silence_s: int = 60,
) -> StreamingQuery:
    """Sessionize ticks by symbol, emitting each session after a gap longer than `silence_s`.

    In the second a session expires, a tick at the maximum allowed lateness can still extend it.
    Until they are final, such sessions go to output batch -1, which each batch overwrites.
    """
    spark = messages.sparkSession
    state = DoubleBufferedState(
        spark, stream, f"{_SESSION_BASE_SCHEMA}, price_sum double"
    )
    folders.make_folder(spark, output)
    expires_at = add_seconds("last_ts", silence_s + bars.lateness_s)

    def process_batch(ticks_df: DataFrame, batch_id: int) -> None:
        open_df = state.load(batch_id)
        is_late = add_seconds("ts", bars.lateness_s) < _aggregate_time_literal(
            open_df, F.max("last_ts")
        )
        ticks_df = sinks.drop_late_rows(ticks_df, is_late, stream, batch_id)
        sessions_df = materialize(_merge_sessions(ticks_df, open_df, silence_s))
        max_event_time = _aggregate_time_literal(sessions_df, F.max("last_ts"))
        mean_price = (F.col("price_sum") / F.col("n_ticks")).alias("mean_price")
        output_df = sessions_df.select("*", mean_price).drop("price_sum")
        sinks.write_batch(
            output_df.where(expires_at < max_event_time), output, batch_id
        )
        write_table(
            output_df.where(expires_at == max_event_time), f"{output}/{BATCH_COLUMN}=-1"
        )
        state.save(sessions_df.where(expires_at >= max_event_time), batch_id)

    return sinks.for_each_batch(on_time_ticks(messages, bars), process_batch, stream)


def _merge_sessions(
    ticks_df: DataFrame, open_df: DataFrame, silence_s: int
) -> DataFrame:
    """Sessionize new ticks together with the open sessions.

    Ticks are pre-aggregated into buckets of `silence_s` seconds, which are too short to contain
    a session gap.
    """
    aggregates = alias_columns(
        first_ts=F.min("first_ts"),
        last_ts=F.max("last_ts"),
        n_ticks=F.sum("n_ticks"),
        price_sum=F.sum("price_sum"),
    )
    tick_sessions_df = ticks_df.select("symbol", "ts", "ts", F.lit(1), "price").toDF(
        *open_df.columns
    )
    by_period = tick_sessions_df.groupBy(
        "symbol", period_number("first_ts", silence_s).alias("period")
    )
    partial_df = by_period.agg(*aggregates).drop("period").unionByName(open_df)

    symbol_window = Window.partitionBy("symbol").orderBy("first_ts")
    prev_end = F.max("last_ts").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partial_df.withColumn(
        "begins", F.col("first_ts") > add_seconds(prev_end, silence_s)
    )
    sessionized_df = flagged_df.withColumn(
        "session", F.count_if("begins").over(symbol_window)
    )
    return sessionized_df.groupBy("symbol", "session").agg(*aggregates).drop("session")


def start_comparison(
    messages: DataFrame,
    responses: DataFrame,
    output: str,
    stream: StreamSettings,
    bars: BarSettings = BarSettings(),
) -> StreamingQuery:
    """Compare tick and polled prices per symbol and minute, once both feeds pass that minute."""
    state = DoubleBufferedState(messages.sparkSession, stream, _OPEN_MINUTES_SCHEMA)
    folders.make_folder(messages.sparkSession, output)

    def max_for_feed(feed: str, value: Column) -> Column:
        return F.max(F.when(F.col("feed") == feed, value))

    def is_closed(minutes_df: DataFrame) -> Column:
        tick_ts, poll_ts = (max_for_feed(feed, F.col("last_ts")) for feed in _FEEDS)
        min_feed_ts = _aggregate_time_literal(
            minutes_df,
            F.when(tick_ts <= poll_ts, tick_ts).when(poll_ts < tick_ts, poll_ts),
        )
        closes_at = add_seconds("minute_start", MINUTE_S + bars.lateness_s)
        return F.coalesce(closes_at <= min_feed_ts, F.lit(False))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_df = state.load(batch_id)
        batch_df = sinks.drop_late_rows(batch_df, is_closed(open_df), stream, batch_id)
        increments_df = batch_df.select(
            "symbol", "minute_start", "feed", F.lit(1), "price", "ts"
        )
        aggregates = alias_columns(
            n=F.sum("n"), total=F.sum("total"), last_ts=F.max("last_ts")
        )
        grouped = open_df.union(increments_df).groupBy("symbol", "minute_start", "feed")
        minutes_df = materialize(grouped.agg(*aggregates))

        closed, metrics = is_closed(minutes_df), {}
        for feed in _FEEDS:
            metrics[f"n_{feed}s"] = F.zeroifnull(max_for_feed(feed, F.col("n")))
            metrics[f"{feed}_mean"] = max_for_feed(feed, F.col("total") / F.col("n"))
        comparison_df = (
            minutes_df.where(closed)
            .groupBy("symbol", "minute_start")
            .agg(*alias_columns(**metrics))
        )
        sinks.write_batch(comparison_df, output, batch_id)
        state.save(minutes_df.where(~closed), batch_id)

    ticks_df = on_time_ticks(messages, bars).selectExpr(
        "'tick' AS feed", "symbol", "ts", "price"
    )
    polls_df = parse_responses(responses).where(has_price())
    prices_df = ticks_df.union(
        polls_df.selectExpr("'poll'", "symbol", "polled_at", "price")
    )
    bucketed_df = prices_df.withColumn("minute_start", period_start("ts", MINUTE_S))
    return sinks.for_each_batch(bucketed_df, process_batch, stream)


def _aggregate_time_literal(df: DataFrame, agg_expr: Column) -> Column:
    """Evaluate a timestamp aggregate over `df` and return it as a literal, which may be null."""
    micros = df.select(F.unix_micros(agg_expr)).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("long"))
