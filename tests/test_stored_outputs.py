"""Tests for the side outputs that jobs persist and for idempotent reruns."""

import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    assert_same_values,
    from_sql,
    to_naive_arrow,
    to_pandas,
    collect_tuples,
)
from tickflow import schemas
from tickflow.jobs import bars, chain, ingest, training
from tickflow.models import boosted, logistic
from tickflow.operators.labels import training_rows
from tickflow.settings import StreamSettings
from tickflow.sources.tables import read_table, table_path
from tickflow.sources.topic import FolderTopic
from tickflow.streaming.signals import start_signals


@pytest.fixture
def spark(session_with):
    return session_with({"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def odd(data_dirs):
    return data_dirs["odd"]


@pytest.fixture
def features(spark, odd):
    return spark.createDataFrame(
        from_sql("build_features", odd), schemas.FEATURE_TABLE_SCHEMA
    )


def test_chain_quarantines_raw_payloads_and_is_idempotent(spark, odd, tmp_path):
    topic = table_path(odd, "tick_messages")
    first, second = (
        to_naive_arrow(chain.run_chain(spark, topic, str(tmp_path)).table)
        for _ in range(2)
    )
    assert_same_rows(second, first)
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    reasons_df = quarantined_df.select("msg_id", "reason", "n_bytes")
    assert_same_rows(reasons_df, from_sql("quarantine_messages", odd))
    source_df = read_table(spark, odd, "tick_messages").select("msg_id", "payload")
    assert set(collect_tuples(quarantined_df.select(*source_df.columns))) < set(
        collect_tuples(source_df)
    )


def test_clean_table_is_partitioned_by_month(spark, odd, tmp_path):
    bars.clean_bars(spark, table_path(odd, "raw_bars"), str(tmp_path))
    times = from_sql("clean_bars", odd)["bar_time"].to_pylist()
    monthly_counts = collect_tuples(
        spark.read.parquet(str(tmp_path)).groupBy("bar_month").count()
    )
    assert dict(monthly_counts) == Counter(f"{time:%Y-%m}" for time in times)


def test_cleans_bars_without_time_column(spark, tmp_path):
    source = f"{tmp_path}/raw"
    rows = [("A", 1.0), ("A", 1.0), ("B", None)]
    spark.createDataFrame(rows, "symbol string, ma1 double").write.parquet(source)
    assert (
        collect_tuples(bars.clean_bars(spark, source, f"{tmp_path}/clean").table)
        == rows[:1]
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (bars.compact_bars, "raw_bars"),
        (bars.clean_bars, "raw_bars"),
        (bars.backfill_bars, "tick_messages"),
    ],
)
def test_rerun_overwrites_previous_output(spark, odd, tmp_path, job, table):
    def run_and_count_output():
        job(spark, table_path(odd, table), str(tmp_path))
        return spark.read.parquet(str(tmp_path)).count(), len(
            list(tmp_path.rglob("*.parquet"))
        )

    assert run_and_count_output() == run_and_count_output()


def test_producer_reports_written_and_skipped_counts(spark, odd, tmp_path):
    result = ingest.publish_ticks(
        spark, table_path(odd, "ticker_responses"), str(tmp_path)
    )
    n_written = len(from_sql("publish_tick_messages", odd))
    responses_df = read_table(spark, odd, "ticker_responses")
    assert result.figures == {
        "written": n_written,
        "skipped": responses_df.count() - n_written,
    }


def test_saved_boosted_model_matches_reported_scores_and_metrics(features, tmp_path):
    result = training.train_boosted(
        features, f"{tmp_path}/m", boosted.BoostingSettings(trees=2)
    )
    scores = to_pandas(result.table, "symbol", "bar_time")
    assert result.figures == {
        "scored_rows": len(scores),
        "accuracy": pytest.approx(((scores.proba_up > 0.5) == scores.label).mean()),
        "auc": pytest.approx(brute_force.auc(scores.proba_up, scores.label)),
    }
    holdout_df = training_rows(features).where("year(bar_time) >= 2024")
    rescored_df = boosted.predict(PipelineModel.load(f"{tmp_path}/m"), holdout_df)
    assert_same_values(rescored_df.select("symbol", "bar_time", "proba_up"), scores)
    settings = json.loads((tmp_path / "m/settings.json").read_text())
    assert (settings["trees"], len(settings["features"])) == (2, len(schemas.FEATURES))


def test_saved_pooled_model_is_trained_on_all_rows(spark, odd, features, tmp_path):
    training.train_pooled(features, str(tmp_path))
    assert collect_tuples(spark.read.parquet(str(tmp_path)).select("n_learned")) == [
        (len(from_sql("training_rows", odd)),)
    ]


def test_stream_rejects_model_requiring_unavailable_features(spark, tmp_path):
    model = logistic.LogisticModel(2, [logistic.Term("ma1_fwd3", 0.0, 1.0, 1.0)], 0.0)
    logistic.save(spark, model, f"{tmp_path}/model")
    stream = StreamSettings(f"{tmp_path}/progress")
    messages_df = FolderTopic(str(tmp_path)).stream(spark, stream)
    with pytest.raises(ValueError, match="lacks: ma1_fwd3"):
        start_signals(messages_df, f"{tmp_path}/model", f"{tmp_path}/signals", stream)


def test_versions_are_registered_once_and_champion_is_served(
    spark, odd, features, tmp_path
):
    def promote(df):
        result = training.promote_models(df, str(tmp_path))
        return result, {
            file: file.stat().st_mtime_ns for file in tmp_path.glob("versions/*.json")
        }

    _, initial_mtimes = promote(features.where("year(bar_time) < 2024"))
    result, mtimes = promote(features)
    rerun_result, rerun_mtimes = promote(features)
    assert initial_mtimes.items() < mtimes.items() and mtimes == rerun_mtimes
    assert_same_rows(rerun_result.table, result.table)

    champion = result.table.where("promoted").orderBy("version").collect()[-1]
    rows = to_pandas(from_sql("training_rows", odd), "symbol", "bar_time")
    expected = brute_force.BatchModel(
        rows[rows.label_time < pd.Timestamp(champion.quarter_start)]
    )
    serving_model = logistic.load(spark, f"{tmp_path}/serving")
    assert (result.figures["serving"], serving_model.n) == (
        champion.version,
        champion.n_train,
    )
    np.testing.assert_allclose(
        [t.weight for t in serving_model.terms], expected.weights[:-1], atol=1e-4
    )
