"""Streaming tick jobs: the price log, mistimed ticks, deduplicated ticks and latest prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators import ticks
from tickflow.operators.price_log import format_log_entries
from tickflow.settings import BarSettings, StreamSettings
from tickflow.sources import folders, price_logs
from tickflow.sources.merged_table import MergedTable, hash_bucket, upsert_by
from tickflow.streaming import sinks
from tickflow.streaming.watermarks import WatermarkedTicks

MISTIMED_TICKS_SCHEMA = "msg_id bigint, symbol string, ts timestamp, price double, delay_s double, reason string"
DISTINCT_TICKS_SCHEMA = "symbol string, epoch_s double, price double, ts timestamp"
_LATEST_PRICES_SCHEMA = (
    "symbol string, msg_id bigint, ts timestamp, price double, n_ticks bigint"
)


def start_price_log(
    messages: DataFrame, log: str, quarantine: str, stream: StreamSettings
) -> StreamingQuery:
    """Append valid messages to the CSV price log in order, and quarantine invalid ones."""
    folders.make_folder(messages.sparkSession, log)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = ticks.filter_valid_ticks(batch_df).select(
            "msg_id", "ts", "symbol", "price"
        )
        entries_df = format_log_entries(
            price_logs.sort_for_write(valid_df, "msg_id"), "ts"
        )
        price_logs.append_entries(
            entries_df, log, receipt=f"{stream.progress}/appends/{batch_id}"
        )
        rejected_df = ticks.filter_rejected_messages(batch_df)
        if not rejected_df.isEmpty():
            sinks.write_batch(rejected_df, quarantine, batch_id)

    # Batches are cached, so keep the raw payload only for rejected messages, which still need it.
    payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    decoded_df = ticks.decode_messages(messages.drop("msg_key")).withColumn(
        "payload", payload
    )
    return sinks.for_each_batch(decoded_df, process_batch, stream)


def start_late_ticks(
    messages: DataFrame,
    output: str,
    stream: StreamSettings,
    bars: BarSettings = BarSettings(),
) -> StreamingQuery:
    """Append the ticks excluded from live bars for arriving late or early."""
    folders.make_folder(messages.sparkSession, output)
    mistimed_df = ticks.filter_mistimed_ticks(ticks.parse_ticks(messages), bars)
    return sinks.for_each_batch(mistimed_df, sinks.make_append_handler(output), stream)


def start_distinct_ticks(
    messages: DataFrame,
    output: str,
    stream: StreamSettings,
    bars: BarSettings = BarSettings(),
) -> StreamingQuery:
    """Deduplicate on-time ticks and append them to `output`.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated tick cannot overload one task. A tick is new if it appears only in the current batch.
    """
    folders.make_folder(messages.sparkSession, output)
    # Add a grace period: an on-time tick can fall exactly on the watermark, where Spark drops it.
    source = WatermarkedTicks(messages, bars, expires_at=F.col("ts"), grace_s=1)
    new_ticks_df = (
        source.ticks()
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("symbol", "epoch_s", "price", "ts")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )
    return source.for_each_result(
        new_ticks_df, sinks.make_append_handler(output), stream, output_mode="update"
    )


def get_latest_prices_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table maintained by `start_latest_prices`."""
    return MergedTable(spark, output, _LATEST_PRICES_SCHEMA, hash_bucket("symbol"))


def start_latest_prices(
    messages: DataFrame, output: str, stream: StreamSettings
) -> StreamingQuery:
    """Upsert each symbol's latest price, ignoring future-dated ticks, which would block updates."""
    latest_df = (
        ticks.parse_ticks(messages)
        .where(ticks.delay_s() >= 0)
        .groupBy("symbol")
        .agg(
            F.max(F.struct(*ticks.TICK_ORDER, "ts", "price")).alias("tick"),
            F.count("*").alias("n_ticks"),
        )
        .select("symbol", "tick.msg_id", "tick.ts", "tick.price", "n_ticks")
    )
    table = get_latest_prices_table(messages.sparkSession, output)

    def upsert(updates_df: DataFrame, batch_id: int) -> None:
        table.merge(updates_df, upsert_by("symbol"), f"batch-{batch_id}")

    return sinks.for_each_batch(latest_df, upsert, stream, output_mode="update")
