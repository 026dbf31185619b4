"""Streaming tests for multiple micro-batches, idle sources and out-of-order data."""

import logging
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    at,
    make_df,
    from_sql,
    make_message,
    collect_tuples,
    write_tables,
)
from tickflow import schemas
from tickflow.models.trainers import DECISION_SCHEMA
from tickflow.settings import BarSettings, StreamSettings
from tickflow.sources import folders
from tickflow.sources.replay import replay
from tickflow.sources.tables import read_parquet, stream_parquet
from tickflow.streaming import bars, feeds, learning, signals, sinks, ticks


@pytest.fixture
def spark(session_with):
    return session_with({"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def stream(tmp_path):
    return StreamSettings(f"{tmp_path}/progress")


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def deliver(spark, stream, tmp_path):
    """Append rows to the input directory for their schema and return a stream over it."""

    def append_rows(rows, schema=schemas.TICK_MESSAGES_SCHEMA):
        input_dir = f"{tmp_path}/{schema.split()[0]}"
        make_df(spark, rows, schema).coalesce(1).write.mode("append").parquet(input_dir)
        return stream_parquet(spark, input_dir, schema, stream)

    return append_rows


def test_replay_orders_batches_in_one_query_and_deletes_staged_copy(spark, tmp_path):
    spark.range(30_000).select(F.xxhash64("id").alias("at")).write.parquet(
        f"{tmp_path}/table"
    )
    stream = StreamSettings(f"{tmp_path}/progress", intake_bytes=70_000)
    batches = []

    def record_batch_stats(batch_df, _):
        batches.append(batch_df.agg(F.min("at"), F.max("at"), F.count("*")).first())

    with replay(spark, f"{tmp_path}/table", "at long", ["at"], stream) as source:
        query = sinks.for_each_batch(source.release(), record_batch_stats, stream)
        query.awaitTermination()
        staging_path = query.lastProgress["sources"][0]["description"].partition("[")[
            2
        ][:-1]
        assert folders.exists(spark, staging_path)
    assert len(batches) >= 4 and sum(count for *_, count in batches) == 30_000
    assert all(earlier[1] < later[0] for earlier, later in pairwise(batches))
    assert not folders.exists(spark, staging_path)


def test_comparison_handles_either_feed_being_idle_after_restart(
    spark, deliver, output, stream, tmp_path
):
    messages = [make_message(n, 10 * n, "A", n) for n in range(120)]
    polls = [(n, at(10 * n), "A", 200, f'{{"price":"{n}"}}') for n in range(120)]
    failed_polls = [(500, at(1300), "A", None, None)]
    steps = [
        (messages[:40], polls[:80], 4),
        (messages[40:], [], 11),
        ([], polls[80:], 17),
        ([], failed_polls, 17),
    ]
    for message_batch, poll_batch, expected_count in steps:
        sources = deliver(message_batch), deliver(
            poll_batch, schemas.TICKER_RESPONSES_SCHEMA
        )
        feeds.start_comparison(*sources, output, stream).awaitTermination()
        assert (
            read_parquet(spark, output, feeds.FEED_COMPARISON_SCHEMA).count()
            == expected_count
        )
    tables = write_tables(
        tmp_path, tick_messages=messages, ticker_responses=polls + failed_polls
    )
    actual_df = read_parquet(spark, output, feeds.FEED_COMPARISON_SCHEMA)
    assert_same_rows(actual_df, from_sql("stream_compare_feeds", tables))


def test_tick_at_lateness_limit_extends_just_closed_session(
    spark, deliver, output, stream
):
    def run_and_collect_sessions(*messages):
        feeds.start_sessions(deliver(list(messages)), output, stream).awaitTermination()
        return collect_tuples(read_parquet(spark, output, feeds.SESSIONS_SCHEMA))

    initial = run_and_collect_sessions(
        make_message(1, 0, "A", 1), make_message(2, 180, "B", 1, delay=0)
    )
    assert initial == [("A", at(0), at(0), 1, 1)]
    assert run_and_collect_sessions(make_message(3, 60, "A", 3, delay=120)) == []
    assert run_and_collect_sessions(make_message(4, 241, "B", 1)) == [
        ("A", at(0), at(60), 2, 2)
    ]


@pytest.mark.parametrize(
    "start", [bars.start_bars, ticks.start_distinct_ticks, feeds.start_sessions]
)
def test_late_ticks_are_counted_and_quarantined(
    spark, deliver, output, stream, start, caplog
):
    leading = [make_message(n, 10 * n, "A", 1) for n in range(120)]
    lagging = [make_message(200 + n, 10 * n, "B", 1) for n in range(120)]
    with caplog.at_level(logging.WARNING, "tickflow"):
        for messages in (leading, lagging):
            start(deliver(messages), output, stream).awaitTermination()
    quarantined_ids = collect_tuples(
        spark.read.parquet(stream.set_aside).select("msg_id"), "msg_id"
    )
    assert (
        quarantined_ids == [(200 + n,) for n in range(107)]
        and "107 rows" in caplog.text
    )


def test_correction_to_emitted_bar_is_quarantined(spark, deliver, output, stream):
    initial_bars = [(at(10 * n), "A", 1.0 + n % 3, 1) for n in range(9)]
    for batch in (initial_bars, [(at(20), "A", 7.0, 2), (at(90), "A", 5.0, 2)]):
        signals.start_features(
            deliver(batch, schemas.RAW_BARS_SCHEMA), output, stream
        ).awaitTermination()
    assert collect_tuples(
        spark.read.parquet(stream.set_aside).select("bar_time", "ma1")
    ) == [(at(20), 7)]
    assert read_parquet(spark, output, schemas.FEATURE_TABLE_SCHEMA).count() == 6


def test_out_of_order_training_row_is_quarantined(spark, deliver, output, stream):
    for seconds in ([0, 20], [10, 30]):
        rows = [(at(second), "A", *[second] * 13, 0.1, 1, at(99)) for second in seconds]
        source_df = deliver(rows, schemas.TRAINING_ROWS_SCHEMA)
        learning.start_decision_log(source_df, output, stream).awaitTermination()
    assert collect_tuples(spark.read.parquet(stream.set_aside).select("bar_time")) == [
        (at(10),)
    ]
    assert read_parquet(spark, output, DECISION_SCHEMA).count() == 3


def test_upserts_rewrite_only_affected_buckets(spark, deliver, tmp_path):
    runs_df = make_df(spark, [(1, at(0), 6, 0.6, 1.0)], schemas.EXPERIMENT_RUNS_SCHEMA)

    def prices(symbols, *args):
        return ticks.start_latest_prices(
            deliver([make_message(1, 0, s, 1) for s in symbols]), *args
        )

    def totals(symbols, *args):
        decisions_df = deliver(
            [(1, 1, at(0), s, 0.7, 1, 0.1) for s in symbols],
            schemas.DECISION_LOGS_SCHEMA,
        )
        return learning.start_run_monitor(decisions_df, runs_df, *args)

    for start in (prices, totals):
        table_dir, files = tmp_path / start.__name__, []
        for symbols in ("ABCDEFGH", "A"):
            start(
                symbols, str(table_dir), StreamSettings(f"{table_dir}-progress")
            ).awaitTermination()
            files.append(set(table_dir.glob("data/*/*.parquet")))
        assert (
            len(files[0]) > 4
            and len(files[0] - files[1]) == len(files[1] - files[0]) == 1
        )


def test_reading_closed_bars_avoids_one_task_per_state_partition(
    spark, deliver, stream, tmp_path
):
    spark.conf.set("spark.sql.shuffle.partitions", 24)
    messages_df = deliver([make_message(n, 200 * n, "A", 1) for n in range(2)])
    batches = []

    def record_batch_stats(batch_df, _):
        batches.append((batch_df.count(), batch_df.rdd.getNumPartitions()))

    source = bars.watermark_bar_ticks(messages_df, BarSettings())
    source.for_each_result(
        bars.aggregate_closed_bars(source), record_batch_stats, stream
    ).awaitTermination()
    [(n_rows, n_tasks)] = batches
    assert n_tasks <= n_rows == 6
    assert [path.name for path in tmp_path.glob("progress/*")] == ["query"]
