"""Tests for parsing and formatting numbers, messages and logs. Malformed inputs are synthetic."""

import os
import sys
from datetime import datetime
from random import Random

from pyspark.sql import functions as F

from tests.helpers import at, make_df, collect_tuples
from tickflow import schemas
from tickflow.functions.numbers import format_two_decimals
from tickflow.functions.times import format_epoch
from tickflow.operators.responses import parse_responses, tick_messages
from tickflow.operators.ticks import decode_messages, parse_ticks
from tickflow.sources.csv_logs import csv_writer, read_csv
from tickflow.sources.price_logs import read_lines


def test_format_two_decimals_rounds_exact_binary_value(spark):
    rng = Random(1)
    values = [0.0, -0.0, -0.001, 5e-324, 1e12 + 0.125, 1e22, 1e23, -sys.float_info.max]
    values += [half_cents / 200 for half_cents in range(-2000, 2000)]
    values += [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(20), 3) for _ in range(4000)
    ]
    df = make_df(spark, [(value,) for value in values], "x double")
    assert collect_tuples(df.select(format_two_decimals(F.col("x")))) == [
        (f"{x:.2f}",) for x in values
    ]


def test_format_epoch_uses_fixed_point_with_six_decimals(spark):
    times = [
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 750000),
        at(0.000001),
    ]
    df = make_df(spark, [(time,) for time in times], "t timestamp").select(
        format_epoch("t")
    )
    assert collect_tuples(df) == [("0.000000",), ("-0.250000",), ("1741650600.000001",)]


def test_rejection_reason_is_first_failed_validation(spark):
    reasons = {
        None: "empty",
        b"\xc3,": "encoding",
        b"1,A": "field_count",
        b"1,A,2,9": "field_count",
        b"1e10,,x": "epoch",
        b"1,,x": "symbol",
        b"1,A,0x1p3": "price",
        b"1,A,.5": "price",
        b" 1700000000.987 , a ,-1.5E0": None,
    }
    rows = [(n, at(0), None, payload) for n, payload in enumerate(reasons)]
    messages_df = make_df(spark, rows, schemas.TICK_MESSAGES_SCHEMA)
    assert (
        dict(collect_tuples(decode_messages(messages_df).select("payload", "reason")))
        == reasons
    )
    expected_tick = datetime(2023, 11, 14, 22, 13, 20), " a ", -1.5
    assert collect_tuples(parse_ticks(messages_df).select("ts", "symbol", "price")) == [
        expected_tick
    ]


def test_response_body_must_be_single_strict_json_object(spark):
    outcomes = {
        "": "no_body",
        '{"price":"1"}]': "not_object",
        '{"price":"1"},': "not_object",
        '{"price":"1",}': "not_object",
        '{"price":NaN}': "not_object",
        '{"price":01}': "not_object",
        '"price"': "not_object",
        '{"price":null}': "no_price",
        '{"price":1e999}': "bad_price",
        '{"price":"oops"}': "bad_price",
        '{"price":1.5e-9}': "ok",
    }
    rows = [(n, at(0), "A", 500, body) for n, body in enumerate(outcomes)]
    responses_df = make_df(spark, rows, schemas.TICKER_RESPONSES_SCHEMA)
    actual = collect_tuples(parse_responses(responses_df).select("outcome"))
    assert {body: outcome for body, (outcome,) in zip(outcomes, actual)} == outcomes
    published_df = tick_messages(responses_df).select("payload").dropna()
    assert collect_tuples(published_df) == [(b"1741650600.000000,A,oops",)]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    texts = [
        " a ",
        '"',
        'a""b',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        "#",
        "null",
        "\t",
        "\0",
        "é😀",
    ]
    df = make_df(spark, list(enumerate(texts)), "n int, text string")
    csv_writer(df).save(f"{tmp_path}/log")
    assert collect_tuples(read_csv(spark, f"{tmp_path}/log", df.schema), "n") == list(
        enumerate(texts)
    )


def test_read_lines_preserves_order_across_splits_and_files(session_with, tmp_path):
    lines = [f"line {n}" for n in range(600)]
    for mtime_offset, (name, chunk) in enumerate(
        {"z.csv": lines[:400], "a.csv": lines[400:]}.items()
    ):
        (tmp_path / name).write_text("\r\n".join(chunk))
        os.utime(tmp_path / name, (1e9 + mtime_offset, 1e9 + mtime_offset))
    spark = session_with({"spark.sql.files.maxPartitionBytes": 1000})
    assert [
        text for _, text in collect_tuples(read_lines(spark, str(tmp_path)), "line_id")
    ] == lines
