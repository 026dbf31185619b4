"""Probes (synthetic ticks sent through the feed): delivery checks and removal from the price log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import format_epoch, format_log_time, period_start


def _expected_line() -> Column:
    return F.concat_ws(",", format_log_time("sent_at"), "symbol", "price_text").alias(
        "line_text"
    )


def _distinct_expected_lines(probes: DataFrame) -> DataFrame:
    """Build the expected log lines, deduplicating first so Spark can split a skewed join on them."""
    probe_fields = probes.select(
        period_start("sent_at", 1).alias("sent_at"), "symbol", "price_text"
    )
    return probe_fields.distinct().select(_expected_line())


def build_probe_messages(probes: DataFrame) -> DataFrame:
    """Convert probes to topic messages."""
    payload = F.concat_ws(",", format_epoch("sent_at"), "symbol", "price_text").cast(
        "binary"
    )
    messages = probes.select("probe_id", "sent_at", "symbol", payload)
    return messages.toDF("msg_id", "arrived_at", "msg_key", "payload")


def check_deliveries(probes: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each probe's number of exact matches in the log and the first matching line ID."""
    matches = (
        only_probes(lines, probes)
        .groupBy("line_text")
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )
    expected = probes.select("probe_id", _expected_line())
    return expected.join(matches, "line_text", "left").select(
        "probe_id",
        F.zeroifnull("n_lines").alias("n_lines"),
        "first_line_id",
        F.col("first_line_id").isNotNull().alias("delivered"),
    )


def only_probes(lines: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the log lines that exactly match a probe."""
    return lines.join(_distinct_expected_lines(probes), "line_text", "semi")


def without_probes(lines: DataFrame, probes: DataFrame) -> DataFrame:
    """Drop the log lines that exactly match a probe."""
    return lines.join(_distinct_expected_lines(probes), "line_text", "anti").select(
        *lines.columns
    )


def get_log_tail(lines: DataFrame, probes: DataFrame, n_lines: int = 10) -> DataFrame:
    """Return the last `n_lines` lines, flagging those that contain any probe's symbol and price.

    The tail is small and inlined as literals, so the probes are scanned once without a join.
    """
    tail = lines.orderBy(F.desc("line_id")).limit(n_lines).collect()
    probe_text = F.concat_ws(",", "symbol", "price_text")
    entries = [
        F.struct(
            F.lit(line.line_id).cast("long"),
            F.lit(from_end),
            F.lit(line.line_text),
            F.count_if(F.lit(line.line_text).contains(probe_text)) > 0,
        )
        for from_end, line in enumerate(tail, start=1)
    ]
    entry_type = (
        "struct<line_id: bigint, from_end: int, line_text: string, has_probe: boolean>"
    )
    flagged_tail = probes.agg(
        F.array(*entries).cast(f"array<{entry_type}>").alias("entries")
    )
    return flagged_tail.select(F.inline("entries"))
