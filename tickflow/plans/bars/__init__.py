"""Batch queries that aggregate the tick topic into bars and candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.jobs import bars as jobs
from tickflow.operators import bars
from tickflow.plans import inputs
from tickflow.sources.tables import table_path
from tickflow.sources.workspace import new_shared_path


def backfill_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean prices over sliding one-minute and one-hour windows, including late ticks."""
    topic_path = table_path(data_dir, "tick_messages")
    return jobs.backfill_bars(
        spark, topic_path, new_shared_path(spark, "backfill")
    ).table


def upsert_late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving ticks into the stored bars and return the updated table."""
    topic_path = table_path(data_dir, "tick_messages")
    return jobs.repair_bars(
        spark, topic_path, new_shared_path(spark, "repaired-bars")
    ).table


def ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLC candles per minute, hour and day."""
    return bars.build_candles(inputs.ticks(spark, data_dir))


def ticks_with_known_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each tick to the latest closed bar to avoid look-ahead bias in signals."""
    return bars.with_known_bar(inputs.ticks(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five symbols with the largest price moves in each hour."""
    return bars.find_top_movers(inputs.ticks(spark, data_dir))
