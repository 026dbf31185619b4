"""CSV price log jobs. `log` is the path to a text file, a folder or a Parquet table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.jobs import Report, report
from tickflow.operators import price_log, probes
from tickflow.settings import StreamSettings
from tickflow.sources import folders, price_logs
from tickflow.sources.tables import read_parquet, create_small_df, write_table
from tickflow.sources.topic import open_topic
from tickflow.sources.workspace import materialize
from tickflow.streaming.ticks import start_price_log

_LAST_ENTRY_SCHEMA = "logged_at string, symbol string, price double"


def latest_price(spark: SparkSession, log: str) -> Report:
    """Look up the log's last price. A missing or empty log is reported as not found.

    Reads only the latest append, falling back to the full log if that append has no price.
    """
    status = "not found: the log is missing"
    for path in (f"{log}/append={price_logs.get_latest_append(spark, log)}", log):
        if not folders.exists(spark, path):
            continue
        status = "not found: the log is empty"
        for position, *entry in price_log.get_last_entry(
            price_logs.read_records_with_positions(spark, path)
        ).collect():
            latest_df = create_small_df(spark, [entry], _LAST_ENTRY_SCHEMA)
            metrics = dict(
                zip(latest_df.columns, entry), file=getattr(position, "file", log)
            )
            return report("latest_price", latest_df, status="found", **metrics)
    return report(
        "latest_price",
        create_small_df(spark, [], _LAST_ENTRY_SCHEMA),
        False,
        status=status,
    )


def serve_price(
    messages: DataFrame, log: str, quarantine: str, stream: StreamSettings
) -> Report:
    """Append the topic's new ticks to the log, and then look up its last price."""
    _process_backlog(messages, log, quarantine, stream)
    return latest_price(messages.sparkSession, log)


def load_price_log(
    spark: SparkSession, log: str, output: str, quarantine: str
) -> Report:
    """Write valid log lines as typed rows with duplicates flagged; quarantine malformed lines."""
    lines_df = price_logs.read_log_records(spark, log)
    quarantined_df = write_table(price_log.filter_malformed_lines(lines_df), quarantine)
    entries_df = write_table(
        price_log.flag_duplicates(price_log.parse_valid_lines(lines_df)), output
    )
    return report("load_price_log", entries_df, quarantined=quarantined_df.count())


def send_probes(spark: SparkSession, sent_probes: str, topic: str) -> Report:
    """Publish test ticks to the topic so `check_probes` can verify that they reach the log."""
    messages_df = probes.build_probe_messages(_read_probes(spark, sent_probes))
    open_topic(topic).publish(messages_df)
    return report("send_probes", messages_df, sent=messages_df.count())


def check_probes(
    spark: SparkSession, log: str, sent_probes: str, after_append: str | None = None
) -> Report:
    """Report whether each probe reached the log. Succeeds only if all were delivered.

    With `after_append`, only lines from later appends are checked, numbered from 1.
    """
    lines_df = price_logs.placed_lines(spark, log)
    if after_append:
        lines_df = lines_df.where(F.col("line_id.append") > after_append)
    deliveries_df = probes.check_deliveries(
        _read_probes(spark, sent_probes), price_logs.assign_line_numbers(lines_df)
    )
    deliveries_df = materialize(deliveries_df)
    probe_count, missing_count = deliveries_df.agg(
        F.count("*"), F.count_if(~F.col("delivered"))
    ).first()
    return report(
        "check_probes",
        deliveries_df,
        missing_count == 0,
        probes=probe_count,
        missing=missing_count,
    )


def purge_probes(
    spark: SparkSession, log: str, sent_probes: str, output: str | None = None
) -> Report:
    """Write the log to `output` without probe lines, preserving its format and line order.

    Without `output`, appends that contain a probe are rewritten in place. Writers can continue
    appending to a purged CSV log.
    """
    lines_df = price_logs.placed_lines(spark, log)
    probes_df = _read_probes(spark, sent_probes)
    original_count = lines_df.count()
    if output is None:
        _purge_in_place(lines_df, probes_df, log)
    else:
        folders.require_disjoint_paths(spark, log, output)
        if folders.contains_parquet(spark, log):
            write_table(probes.without_probes(lines_df, probes_df), output)
        else:
            price_logs.write_appends(
                probes.without_probes(lines_df, probes_df), output, whole=True
            )
    purged_df = price_logs.placed_lines(spark, output or log)
    return report("purge_probes", purged_df, removed=original_count - purged_df.count())


def smoke_test(
    spark: SparkSession,
    sent_probes: str,
    topic: str,
    log: str,
    quarantine: str,
    stream: StreamSettings,
) -> Report:
    """Send test ticks through the topic into an active log, then purge them.

    Succeeds only if every probe was delivered in this run. Probe lines are always purged,
    including those from earlier runs.
    """
    latest_append = price_logs.get_latest_append(spark, log)
    send_probes(spark, sent_probes, topic)
    try:
        _process_backlog(
            open_topic(topic).stream(spark, stream), log, quarantine, stream
        )
        check_report = check_probes(spark, log, sent_probes, latest_append)
    finally:
        purge_report = purge_probes(spark, folders.make_folder(spark, log), sent_probes)
    metrics = check_report.figures | purge_report.figures
    return report("smoke_test", check_report.table, check_report.succeeded, **metrics)


def _read_probes(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.SMOKE_PROBES_SCHEMA)


def _process_backlog(
    messages: DataFrame, log: str, quarantine: str, stream: StreamSettings
) -> None:
    if stream.live:
        raise ValueError(
            "this job reports once it has caught up, so it cannot run live"
        )
    start_price_log(messages, log, quarantine, stream).awaitTermination()


def _purge_in_place(lines_df: DataFrame, sent: DataFrame, log: str) -> None:
    if folders.contains_parquet(lines_df.sparkSession, log):
        raise ValueError(
            f"{log} is a table, so it can only be purged to another location"
        )
    lines_df = lines_df.withColumn("append", F.col("line_id.append"))
    affected_appends_df = (
        probes.only_probes(lines_df, sent)
        .groupBy("append")
        .agg(F.min("line_id").alias("line_id"))
    )
    affected_appends_df = materialize(affected_appends_df)
    if not affected_appends_df.where("append = ''").isEmpty():
        raise ValueError(
            f"{log} has probes in files from elsewhere; purge it to another location"
        )
    # Broadcast to avoid skew: shuffling by append would send a large append to a single task.
    affected_lines_df = lines_df.join(
        F.broadcast(affected_appends_df.select("append")), "append", "semi"
    )
    retained_df = materialize(probes.without_probes(affected_lines_df, sent))
    # An append partition is overwritten only if it receives rows, so give empty ones a header.
    empty_appends_df = affected_appends_df.join(
        retained_df.select("append").distinct(), "append", "anti"
    )
    headers_df = empty_appends_df.withColumn("line_text", F.lit(price_logs.HEADER))
    price_logs.write_appends(retained_df.unionByName(headers_df), log, whole=False)
