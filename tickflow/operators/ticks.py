"""Parse raw topic messages into typed ticks. All functions support batch and streaming input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.columns import evaluate_once
from tickflow.functions.numbers import is_finite, parse_number
from tickflow.functions.times import seconds_between
from tickflow.schemas import require_columns
from tickflow.settings import BarSettings

# Larger epochs are milliseconds sent by mistake.
_EPOCH_LIMIT_S = 1e10

# Sorts a symbol's ticks by event time rather than arrival time.
TICK_ORDER = ("epoch_s", "msg_id")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each `epoch,symbol,price` payload and add a rejection `reason` (null if valid)."""
    require_columns(
        messages, ["msg_id", "arrived_at", "payload"], "decoding tick messages"
    )
    payload_text = F.col("payload").cast("string")
    decoded_df = messages.select(
        "*", evaluate_once(fields=F.split(payload_text, ","))
    ).select(
        "*",
        evaluate_once(
            epoch_s=parse_number(F.get("fields", 0)),
            symbol=F.get("fields", 1),
            price=parse_number(F.get("fields", 2)),
        ),
    )
    epoch, price = F.col("epoch_s"), F.col("price")
    reason = (
        F.when(F.col("payload").isNull() | (F.length("payload") == 0), "empty")
        .when(~F.is_valid_utf8(payload_text), "encoding")
        .when(F.size("fields") != 3, "field_count")
        .when(epoch.isNull() | (epoch < 0) | (epoch >= _EPOCH_LIMIT_S), "epoch")
        .when(F.col("symbol") == "", "symbol")
        .when(price.isNull() | ~is_finite(price), "price")
    )
    return decoded_df.withColumn("reason", reason).drop("fields")


def filter_valid_ticks(decoded_df: DataFrame) -> DataFrame:
    """Return valid decoded messages as ticks, with event time truncated to the second in `ts`."""
    ts = F.timestamp_seconds(F.floor("epoch_s")).alias("ts")
    valid_df = decoded_df.where(F.col("reason").isNull())
    return valid_df.select("msg_id", "arrived_at", "epoch_s", ts, "symbol", "price")


def filter_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return invalid decoded messages, keeping the raw payload for later replay."""
    n_bytes = F.zeroifnull(F.length("payload")).alias("n_bytes")
    rejected_df = decoded_df.where(F.col("reason").isNotNull())
    return rejected_df.select("msg_id", "arrived_at", "payload", "reason", n_bytes)


def parse_ticks(messages: DataFrame) -> DataFrame:
    """Parse raw messages into typed ticks, dropping invalid messages."""
    return filter_valid_ticks(decode_messages(messages))


def delay_s() -> Column:
    """Return the seconds from event time to arrival; negative if the producer's clock is ahead."""
    return seconds_between("ts", "arrived_at")


def is_on_time(settings: BarSettings = BarSettings()) -> Column:
    """Check whether a tick arrived within the allowed lateness.

    Using each tick's arrival time instead of a watermark makes the result independent of
    micro-batch boundaries and prevents clock skew from advancing event time.
    """
    return delay_s().between(0, settings.lateness_s)


def on_time_ticks(
    messages: DataFrame, settings: BarSettings = BarSettings()
) -> DataFrame:
    """Parse raw messages and return the on-time ticks used by streaming jobs."""
    return parse_ticks(messages).where(is_on_time(settings))


def filter_mistimed_ticks(
    ticks: DataFrame, settings: BarSettings = BarSettings()
) -> DataFrame:
    """Return the ticks excluded from streaming bars, tagged as `late` or `early`."""
    reason = F.when(delay_s() < 0, "early").otherwise("late").alias("reason")
    mistimed_df = ticks.where(~is_on_time(settings))
    return mistimed_df.select(
        "msg_id", "symbol", "ts", "price", delay_s().alias("delay_s"), reason
    )
