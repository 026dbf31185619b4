"""Feed health and data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import feed_quality
from tickflow.plans import inputs
from tickflow.sources.tables import read_table


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic's volume, error and latency metrics per five-minute window."""
    return feed_quality.compute_health_metrics(
        read_table(spark, data_dir, "tick_messages")
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's feed to identify what needs backfilling."""
    return feed_quality.find_gaps(inputs.ticks(spark, data_dir))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of failed requests to the price service and when it recovered."""
    return feed_quality.find_outages(read_table(spark, data_dir, "ticker_responses"))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a price was unchanged for at least one minute."""
    return feed_quality.find_stale_prices(inputs.ticks(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks that deviate more than 5% from their symbol's rolling median."""
    return feed_quality.find_spikes(inputs.ticks(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery latency quantiles per symbol to help tune the allowed lateness."""
    return feed_quality.estimate_delay_quantiles(inputs.ticks(spark, data_dir))


def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tick and symbol counts per hour, per day and overall."""
    return feed_quality.estimate_distinct_counts(inputs.ticks(spark, data_dir))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five symbols by tick count in each hour to detect excessive polling."""
    return feed_quality.find_busiest_symbols(inputs.ticks(spark, data_dir))


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks per symbol that streaming bars would drop at each allowed lateness."""
    return feed_quality.count_dropped_by_lateness(inputs.ticks(spark, data_dir))
