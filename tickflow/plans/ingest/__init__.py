"""Ingestion queries for ticker responses, topic messages and the merged price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.jobs import ingest
from tickflow.operators.responses import parse_responses
from tickflow.plans import inputs
from tickflow.sources.tables import read_table, table_path
from tickflow.sources.workspace import new_shared_path


def parse_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic's valid messages into typed ticks."""
    return inputs.ticks(spark, data_dir)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed messages with a rejection reason so that producers can be fixed."""
    topic_path = table_path(data_dir, "tick_messages")
    quarantined_df = ingest.quarantine_messages(
        spark, topic_path, new_shared_path(spark, "quarantine")
    ).table
    return quarantined_df.select("msg_id", "reason", "n_bytes")


def parse_ticker_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each polled response into a price or a failure reason."""
    return parse_responses(read_table(spark, data_dir, "ticker_responses"))


def fetch_price_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CSV price log from polled responses and return its fields as strings."""
    responses_path = table_path(data_dir, "ticker_responses")
    log_df = ingest.fetch_price_log(
        spark, responses_path, new_shared_path(spark, "price-log")
    ).table
    return log_df.toDF("logged_at", "symbol", "price_text")


def publish_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ticks from polled responses to the topic and return the payloads as strings."""
    responses_path = table_path(data_dir, "ticker_responses")
    published_df = ingest.publish_ticks(
        spark, responses_path, new_shared_path(spark, "topic")
    ).table
    return published_df.select(
        F.col("msg_id").alias("poll_id"), F.col("payload").cast("string")
    )


def merge_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic, polled responses and price log into one price per symbol and second."""
    return ingest.merge_price_history(
        spark,
        new_shared_path(spark, "price-history"),
        topic=table_path(data_dir, "tick_messages"),
        responses=table_path(data_dir, "ticker_responses"),
        log=table_path(data_dir, "price_log"),
        sent_probes=table_path(data_dir, "smoke_probes"),
    ).table
