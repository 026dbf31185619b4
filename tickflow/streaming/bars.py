"""Streaming aggregation of ticks into bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.columns import alias_columns
from tickflow.functions.times import period_start, add_seconds
from tickflow.operators import ticks
from tickflow.operators.bars import (
    add_bar_totals,
    compute_bar_totals,
    exact_mean_price,
    exact_price,
    mean_price,
)
from tickflow.settings import BarSettings, StreamSettings
from tickflow.sources import folders
from tickflow.sources.csv_logs import csv_writer
from tickflow.sources.merged_table import MergedTable
from tickflow.streaming import sinks
from tickflow.streaming.watermarks import WatermarkedTicks

CONSOLE = "console"

_BAR_TOTALS_SCHEMA = "symbol string, bar_time timestamp, n_ticks bigint, price_sum double, updated_at timestamp"


def watermark_bar_ticks(messages: DataFrame, bars: BarSettings) -> WatermarkedTicks:
    """Return the watermarked tick source for bars. A tick expires when its earliest window ends."""
    first_window_end = add_seconds(period_start("ts", bars.slide_s), bars.slide_s)
    return WatermarkedTicks(messages, bars, expires_at=first_window_end)


def aggregate_closed_bars(source: WatermarkedTicks, exact: bool = False) -> DataFrame:
    """Compute sliding-window mean prices, emitting each bar once the watermark passes its end.

    With `exact`, means use decimal arithmetic, so they do not depend on summation order.
    """
    aggregates = {"n_ticks": F.count("*"), "price_sum": F.sum("price")}
    ticks_df, bars = source.ticks(), source.bars
    if exact:
        # Convert before the sliding window expands each tick into multiple rows.
        ticks_df = ticks_df.withColumn("exact_price", exact_price())
        aggregates["exact_sum"] = F.try_sum("exact_price")
    window = F.window("ts", f"{bars.width_s} seconds", f"{bars.slide_s} seconds")
    ma1 = exact_mean_price() if exact else mean_price()
    return (
        ticks_df.groupBy(window, "symbol")
        .agg(*alias_columns(**aggregates))
        .select(F.col("window.start").alias("bar_time"), "symbol", ma1)
    )


def start_bars(
    messages: DataFrame,
    output: str,
    stream: StreamSettings,
    bars: BarSettings = BarSettings(),
    debug_output: str | None = None,
) -> StreamingQuery:
    """Append each closed bar to a Parquet folder exactly once.

    Set `debug_output` to a folder to also write the bars as CSV, or to `console` to print the
    first rows of each batch. Batches with no closed bars write no files.
    """
    folders.make_folder(messages.sparkSession, output)

    def write_bars(closed_bars_df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(closed_bars_df, output, batch_id)
        if debug_output == CONSOLE:
            closed_bars_df.orderBy("bar_time", "symbol").show(truncate=False)
        elif debug_output:
            sinks.write_batch(closed_bars_df, debug_output, batch_id, csv_writer)

    source = watermark_bar_ticks(messages, bars)
    return source.for_each_result(aggregate_closed_bars(source), write_bars, stream)


def get_open_bars_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the bar totals table maintained by `start_open_bars`, partitioned by hour."""
    return MergedTable(
        spark, output, _BAR_TOTALS_SCHEMA, F.date_format("bar_time", "yyyy-MM-dd-HH")
    )


def start_open_bars(
    messages: DataFrame,
    output: str,
    stream: StreamSettings,
    bars: BarSettings = BarSettings(),
) -> StreamingQuery:
    """Upsert bar totals on every batch, including open bars and arbitrarily late ticks.

    Bars are never finalized, so streaming state would be unbounded. The totals are stored in the
    table instead, and each batch rewrites only the affected hourly partitions.
    """
    table = get_open_bars_table(messages.sparkSession, output)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            compute_bar_totals(batch_df, bars), add_bar_totals, f"batch-{batch_id}"
        )

    ticks_df = ticks.parse_ticks(messages).where(ticks.delay_s() >= 0)
    return sinks.for_each_batch(ticks_df.drop(*ticks.TICK_ORDER), upsert, stream)
