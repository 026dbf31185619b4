"""Tests that live trading minimizes data movement, regardless of how its series are chunked."""

import re

import pytest

from tests.helpers import (
    assert_same_rows,
    from_sql,
    make_message,
    capture_plans,
    write_tables,
)
from tickflow.models import online
from tickflow.models.stretches import STRETCH_ROWS_SETTING
from tickflow.plans import live
from tickflow.sources.workspace import materialize
from tickflow.streaming import trading

FEW_PARTITIONS = {"spark.sql.shuffle.partitions": 2}


@pytest.fixture
def spark(session_with):
    return session_with(FEW_PARTITIONS)


@pytest.fixture
def waves(tmp_path):
    """Write oscillating prices for two symbols, from 23:50 until well after midnight."""
    ticks = [
        (10 * n, symbol, 10 + n % 17 + n % 5) for n in range(200) for symbol in "AB"
    ]
    return write_tables(
        tmp_path, tick_messages=[make_message(n, *t) for n, t in enumerate(ticks)]
    )


def test_bot_does_not_shuffle_between_features_and_training(spark, waves, monkeypatch):
    plans = capture_plans(monkeypatch, online, "materialize")
    assert (
        live.stream_trading_bot(spark, waves).where("y_true IS NULL").count() == 2 * 6
    )
    [training_plan] = plans
    plan_after_features = re.search(
        r"FlatMapCoGroupsInArrow(.*?)lag\(ma1", training_plan, re.DOTALL
    )[1]
    assert "Exchange" not in plan_after_features


def test_bot_settles_decisions_across_chunks(spark, session_with, waves):
    chunked_spark = session_with(FEW_PARTITIONS | {STRETCH_ROWS_SETTING: 20})
    expected = live.stream_trading_bot(spark, waves)
    assert_same_rows(
        live.stream_trading_bot(chunked_spark, waves), expected, {"proba_up": 1e-6}
    )


def test_paper_trades_materialize_only_orders_after_matching(
    spark, tmp_path, monkeypatch
):
    seconds = [10 * n + 3600 * (n // 40) for n in range(160)]
    ticks = [
        (s, "A", 10 + n % 17 + price_offset)
        for n, s in enumerate(seconds)
        for price_offset in (2, 1)
    ]
    tables = write_tables(
        tmp_path, tick_messages=[make_message(n, *t) for n, t in enumerate(ticks)]
    )
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(trading, "materialize", materialize_spy)
    expected = from_sql("stream_paper_trades", tables)
    assert len(expected) > 4
    assert_same_rows(live.stream_paper_trades(spark, tables), expected)
    assert max(df.count() for df in materialized_dfs) == len(
        from_sql("stream_crossover_alerts", tables)
    )
