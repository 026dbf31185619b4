"""CSV price log queries: lookups, delivery checks and reconciliation with the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.jobs import price_log as jobs
from tickflow.operators.price_log import (
    get_latest_per_symbol,
    parse_valid_lines,
    reconcile,
)
from tickflow.operators.probes import get_log_tail
from tickflow.plans import inputs
from tickflow.sources.tables import read_table, table_path
from tickflow.sources.workspace import new_shared_path


def load_price_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid log lines as typed rows, flagging duplicates of earlier lines."""
    log_path = table_path(data_dir, "price_log")
    output_dir = new_shared_path(spark, "loaded-log")
    return jobs.load_price_log(
        spark, log_path, f"{output_dir}/entries", f"{output_dir}/quarantine"
    ).table


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last price in the log by file position."""
    return jobs.latest_price(spark, table_path(data_dir, "price_log")).table


def latest_price_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest logged price by event time, along with its staleness."""
    return get_latest_per_symbol(
        parse_valid_lines(read_table(spark, data_dir, "price_log"))
    )


def probe_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each smoke test probe reached the log, and how many times."""
    log_path = table_path(data_dir, "price_log")
    probes_path = table_path(data_dir, "smoke_probes")
    return jobs.check_probes(spark, log_path, probes_path).table


def purge_probe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the log with smoke test probe lines removed."""
    log_path = table_path(data_dir, "price_log")
    probes_path = table_path(data_dir, "smoke_probes")
    return jobs.purge_probes(
        spark, log_path, probes_path, new_shared_path(spark, "purged-log")
    ).table


def price_log_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten log lines, flagging smoke test probes."""
    lines = read_table(spark, data_dir, "price_log")
    return get_log_tail(lines, read_table(spark, data_dir, "smoke_probes"))


def reconcile_log_with_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged price with the topic's nearest tick to find source discrepancies."""
    entries = parse_valid_lines(read_table(spark, data_dir, "price_log"))
    return reconcile(entries, inputs.ticks(spark, data_dir))
