"""Jobs that ingest ticker responses into the log and topic, and merge the price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.jobs import Report, report
from tickflow.operators import history, probes, ticks
from tickflow.operators.price_log import format_log_entries, parse_valid_lines
from tickflow.operators.responses import has_price, parse_responses, tick_messages
from tickflow.sources import price_logs
from tickflow.sources.csv_logs import read_csv
from tickflow.sources.merged_table import MergedTable, partial_upsert_by
from tickflow.sources.tables import read_parquet, write_table
from tickflow.sources.topic import open_topic


def _filter_with_metrics(
    df: DataFrame, condition: Column
) -> tuple[DataFrame, Observation]:
    """Filter rows, observing `written` and `skipped` counts in the same pass as the write."""
    observation = Observation()
    metrics = F.count_if(condition).alias("written"), F.count_if(~condition).alias(
        "skipped"
    )
    return df.observe(observation, *metrics).where(condition), observation


def fetch_price_log(spark: SparkSession, responses: str, log: str) -> Report:
    """Append each valid response's price to the CSV log, in order; skip and count failed polls."""
    polls_df = price_logs.sort_for_write(
        read_parquet(spark, responses, schemas.TICKER_RESPONSES_SCHEMA), "poll_id"
    )
    valid_df, observation = _filter_with_metrics(parse_responses(polls_df), has_price())
    price_logs.append_entries(format_log_entries(valid_df, "polled_at"), log)
    return report(
        "fetch_price_log",
        read_csv(spark, log, schemas.PRICE_LOG_CSV_SCHEMA),
        **observation.get,
    )


def publish_ticks(spark: SparkSession, responses: str, topic: str) -> Report:
    """Publish a tick message for each response with a price; skip and count the rest."""
    messages_df = tick_messages(
        read_parquet(spark, responses, schemas.TICKER_RESPONSES_SCHEMA)
    )
    valid_df, observation = _filter_with_metrics(
        messages_df, F.col("payload").isNotNull()
    )
    destination = open_topic(topic)
    destination.publish(valid_df)
    return report("publish_ticks", destination.read(spark), **observation.get)


def quarantine_messages(spark: SparkSession, topic: str, output: str) -> Report:
    """Quarantine the topic's malformed messages with their raw bytes and rejection reason."""
    rejected_df = ticks.filter_rejected_messages(
        ticks.decode_messages(open_topic(topic).read(spark))
    )
    return report("quarantine_messages", write_table(rejected_df, output))


def merge_price_history(
    spark: SparkSession,
    output: str,
    topic: str | None = None,
    responses: str | None = None,
    log: str | None = None,
    sent_probes: str | None = None,
) -> Report:
    """Upsert each given source into the price history, excluding the log's probe lines."""
    source_dfs = []
    if topic:
        ticks_df = ticks.parse_ticks(open_topic(topic).read(spark))
        source_dfs.append(
            history.aggregate_per_second(ticks_df, "topic", "ts", "msg_id")
        )
    if responses:
        polls_df = parse_responses(
            read_parquet(spark, responses, schemas.TICKER_RESPONSES_SCHEMA)
        )
        source_dfs.append(
            history.aggregate_per_second(
                polls_df.where(has_price()), "poll", "polled_at", "poll_id"
            )
        )
    if log:
        lines_df = price_logs.read_log_records(spark, log)
        if sent_probes:
            probes_df = read_parquet(spark, sent_probes, schemas.SMOKE_PROBES_SCHEMA)
            lines_df = probes.without_probes(lines_df, probes_df)
        source_dfs.append(
            history.aggregate_per_second(
                parse_valid_lines(lines_df), "log", "ts", "line_id"
            )
        )

    table = MergedTable(spark, output, history.STORED_HISTORY_SCHEMA, F.to_date("ts"))
    # The topic is by far the largest source, so merge it last to minimize rewrites of its rows.
    for source_df in reversed(source_dfs):
        table.merge(source_df, partial_upsert_by("symbol", "ts"))
    return report(
        "merge_price_history",
        history.select_preferred_prices(table.read()),
        origins=len(source_dfs),
    )
