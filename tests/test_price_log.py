"""Test that the CSV price log preserves line order and text across appends, lookups and purges."""

import pytest

from tests.helpers import (
    at,
    make_df,
    make_message,
    get_plan,
    capture_plans,
    collect_tuples,
    write_tables,
)
from tickflow import schemas
from tickflow.jobs import ingest
from tickflow.jobs import price_log as jobs
from tickflow.plans.live import ticks_to_price_lookup
from tickflow.settings import StreamSettings
from tickflow.sources import price_logs
from tickflow.sources.tables import table_path
from tickflow.sources.topic import FolderTopic

PROBE_LINE = "2025-03-10 23:50:00,PROBE,1.50"
SPECIAL_CHAR_SYMBOLS = ['QU"OTE', '"', " a\r\nb ", "é\r"]


@pytest.fixture
def spark(session_with):
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    return session_with({"spark.sql.shuffle.partitions": 3, coalesce_conf_key: False})


@pytest.fixture
def log(tmp_path):
    return f"{tmp_path}/log"


@pytest.fixture
def serve(spark, log, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    stream = StreamSettings(f"{tmp_path}/progress")

    def publish_and_look_up(messages):
        topic.publish(make_df(spark, messages, schemas.TICK_MESSAGES_SCHEMA))
        return jobs.serve_price(
            topic.stream(spark, stream), log, f"{tmp_path}/bad", stream
        ).figures

    return publish_and_look_up


def read_data_lines(spark, log):
    lines = collect_tuples(
        price_logs.read_log_records(spark, log).select("line_id", "line_text"),
        "line_id",
    )
    return [text for _, text in lines if text != price_logs.HEADER]


def test_latest_message_is_served_after_multi_task_append(spark, serve, log, tmp_path):
    messages = [make_message(n, 5000 - n, "A", n) for n in range(3000)]
    assert (
        serve([*messages[::-1], (9000, at(0), None, b"\xff broken")])["price"] == 2999
    )
    assert len(list(tmp_path.glob("log/*/*.csv"))) == 3
    prices = [text.rpartition(",")[2] for text in read_data_lines(spark, log)]
    assert prices == [f"{n}.00" for n in range(3000)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad").select(
        "msg_id", "payload", "reason"
    )
    assert collect_tuples(quarantined_df) == [(9000, b"\xff broken", "encoding")]
    assert serve([(9001, at(0), None, b"")])["price"] == 2999


@pytest.mark.parametrize("in_place", [True, False])
def test_lookups_and_purges_preserve_quoted_symbols(
    spark, serve, log, tmp_path, in_place
):
    symbols = [
        *SPECIAL_CHAR_SYMBOLS[:2],
        "PROBE",
        *SPECIAL_CHAR_SYMBOLS[2:],
        SPECIAL_CHAR_SYMBOLS[0],
    ]
    assert (
        serve([make_message(n, 0, s, 1.5) for n, s in enumerate(symbols)])["symbol"]
        == SPECIAL_CHAR_SYMBOLS[0]
    )
    polls = [(1, at(9), "a,b", 200, '{"price":"2"}')]
    sent_probes = [(1, at(0), "PROBE", "1.50")]
    data_dir = write_tables(tmp_path, smoke_probes=sent_probes, ticker_responses=polls)
    purged_path = log if in_place else f"{log}-purged"
    probes_path = table_path(data_dir, "smoke_probes")
    result = jobs.purge_probes(
        spark, log, probes_path, None if in_place else purged_path
    )
    assert result.figures["removed"] == 1

    ingest.fetch_price_log(spark, table_path(data_dir, "ticker_responses"), purged_path)
    assert jobs.latest_price(spark, purged_path).figures["symbol"] == "a,b"
    loaded_df = jobs.load_price_log(
        spark, purged_path, f"{log}-loaded", f"{log}-unread"
    ).table
    assert [row[2] for row in collect_tuples(loaded_df, "line_id")] == [
        *SPECIAL_CHAR_SYMBOLS,
        SPECIAL_CHAR_SYMBOLS[0],
        "a,b",
    ]


@pytest.mark.parametrize(
    "lost", [[], [(2, at(0), "LOST", "no price")]], ids=["whole", "lossy"]
)
def test_smoke_test_counts_only_new_lines_and_always_purges(spark, log, tmp_path, lost):
    old_lines = [
        'torn,"',
        PROBE_LINE,
        "",
        "2025-03-10 23:50:00,LOST,no price",
        "2025-03-10 23:50:01,A,2",
    ]
    price_logs.import_lines(
        make_df(spark, list(enumerate(old_lines)), schemas.PRICE_LOG_SCHEMA), log
    )
    data_dir = write_tables(
        tmp_path, smoke_probes=[(1, at(0.5), "PROBE", "1.50"), *lost]
    )
    job_args = (
        f"{tmp_path}/topic",
        log,
        f"{tmp_path}/bad",
        StreamSettings(f"{tmp_path}/progress"),
    )
    result = jobs.smoke_test(spark, table_path(data_dir, "smoke_probes"), *job_args)
    assert result.succeeded == (not lost)
    base_counts = {"probes": 1, "missing": 0, "removed": 2}
    assert result.figures == {
        name: count + len(lost) for name, count in base_counts.items()
    }
    assert read_data_lines(spark, log) == [
        old_lines[0],
        old_lines[2],
        *old_lines[3 + len(lost) :],
    ]


def test_malformed_lines_are_quarantined_with_line_numbers(spark, tmp_path):
    lines = [
        price_logs.HEADER,
        PROBE_LINE,
        "",
        '2025-02-30 00:00:00,"A,1',
        price_logs.HEADER,
    ]
    (tmp_path / "prices.csv").write_text("\n".join(lines))
    jobs.load_price_log(
        spark, f"{tmp_path}/prices.csv", f"{tmp_path}/good", f"{tmp_path}/bad"
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/bad"), "line_id") == [
        (3, ""),
        (4, lines[3]),
    ]


def test_lines_are_numbered_across_input_splits_without_sorting(session_with, tmp_path):
    spark = session_with({"spark.sql.files.maxPartitionBytes": 2000})
    (tmp_path / "prices.csv").write_text("\n".join(map(str, range(3000))))
    lines_df = price_logs.read_text_with_positions(
        spark, f"{tmp_path}/prices.csv"
    ).where("line_text % 7 > 0")
    numbered_df = price_logs.assign_line_numbers(lines_df).select(
        "line_id", "line_text"
    )
    expected_lines = [str(n) for n in range(3000) if n % 7]
    assert collect_tuples(numbered_df, "line_id") == list(
        enumerate(expected_lines, start=1)
    )
    sort_nodes = [
        node for node in get_plan(numbered_df).splitlines() if "Sort [" in node
    ]
    assert not any("row#" in node for node in sort_nodes)


def test_large_append_is_purged_in_bounded_partitions(
    spark, log, tmp_path, monkeypatch
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    old_lines = [PROBE_LINE if n % 1000 == 0 else f"line {n}" for n in range(3000)]
    price_logs.import_lines(
        make_df(spark, list(enumerate(old_lines)), schemas.PRICE_LOG_SCHEMA), log
    )
    data_dir = write_tables(tmp_path, smoke_probes=[(1, at(0), "PROBE", "1.50")])
    monkeypatch.setattr(price_logs, "_LINES_PER_TASK", 300, raising=False)
    plans = capture_plans(monkeypatch, jobs, "materialize")
    jobs.purge_probes(spark, log, table_path(data_dir, "smoke_probes"))
    assert read_data_lines(spark, log) == [
        line for line in old_lines if line != PROBE_LINE
    ]
    assert "hashpartitioning(append" not in plans[-1]
    assert (
        max(file.read_text().count("\n") for file in tmp_path.glob("log/*/part-*"))
        < 600
    )


def test_served_entries_are_flagged_without_partitioning_by_file(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, tick_messages=[make_message(n, 10 * n, "A", n) for n in range(90)]
    )
    entries_df = ticks_to_price_lookup(spark, data_dir)
    assert collect_tuples(
        entries_df.where("served").select("entry_no"), "entry_no"
    ) == [(60,), (90,)]
    assert "hashpartitioning(file" not in get_plan(entries_df)
