"""Test that batch jobs neither lose nor duplicate data when interrupted mid-write or rerun."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    at,
    make_df,
    from_sql,
    get_plan,
    capture_plans,
    collect_tuples,
    write_tables,
)
from tickflow.jobs import bars as bar_jobs
from tickflow.jobs import features, ingest
from tickflow.plans import inputs
from tickflow.plans.features import incremental_features
from tickflow.sources import merged_table
from tickflow.sources.merged_table import MergedTable
from tickflow.sources.tables import table_path
from tickflow.streaming import sinks


class StopError(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture
def spark(session_with):
    return session_with({"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def odd(data_dirs):
    return data_dirs["odd"]


def test_interrupted_merge_is_recovered_and_applied_once(spark, tmp_path, monkeypatch):
    schema = "day int, total bigint"
    table = MergedTable(spark, str(tmp_path), schema, F.col("day"))

    def sum_totals(existing_df, updates_df):
        return (
            existing_df.union(updates_df)
            .groupBy("day")
            .agg(F.sum("total").alias("total"))
        )

    def simulate_crash(*_):
        raise StopError

    table.merge(make_df(spark, [(1, 10), (2, 20)], schema), sum_totals, "first")
    untouched_files = set(tmp_path.glob("data/period=1/*"))
    change_df = make_df(spark, [(2, 5), (3, 5)], schema)
    with monkeypatch.context() as patch, pytest.raises(StopError):
        patch.setattr(MergedTable, "_publish", simulate_crash)
        table.merge(change_df, sum_totals, "second")
    for change_id in ("second", "second", "first"):
        table.merge(change_df, sum_totals, change_id)
    assert collect_tuples(table.read(), "day") == [(1, 10), (2, 25), (3, 5)]
    assert set(tmp_path.glob("data/period=1/*")) == untouched_files


def test_incremental_feature_update_loads_each_bar_batch_once(spark, odd, tmp_path):
    bars_df = inputs.load_bar_series(spark, odd)
    source = f"{tmp_path}/bars"
    output = f"{tmp_path}/features"
    for batch_id, batch_filter in enumerate(
        ["year(bar_time) <> 2023", "year(bar_time) = 2023"]
    ):
        sinks.write_batch(bars_df.where(batch_filter), source, batch_id)
        update = features.update_features(spark, source, output)
        assert update.figures["new_files"] == 1
    assert_same_rows(update.table, from_sql("build_features", odd), {"zscore_6": 1e-6})
    files = set(tmp_path.rglob("*"))
    assert features.update_features(spark, source, output).figures["new_files"] == 0
    assert set(tmp_path.rglob("*")) == files


def test_partial_batch_is_skipped_then_fully_loaded_once_complete(spark, odd, tmp_path):
    source = tmp_path / "bars"
    output = f"{tmp_path}/features"
    sinks.write_batch(inputs.load_bar_series(spark, odd).repartition(2), str(source), 0)
    pending_files = [max(source.glob("*/*.parquet")), source / "batch=0/_SUCCESS"]
    moved_files = [file.rename(tmp_path / file.name) for file in pending_files]
    assert (
        features.update_features(spark, str(source), output).figures["new_files"] == 0
    )
    for file, original_path in zip(moved_files, pending_files):
        file.rename(original_path)
    update = features.update_features(spark, str(source), output)
    assert_same_rows(update.table, from_sql("build_features", odd), {"zscore_6": 1e-6})


def test_late_tick_merge_is_idempotent(spark, odd, tmp_path):
    topic = table_path(odd, "tick_messages")
    bar_jobs.repair_bars(spark, topic, str(tmp_path))
    rerun = bar_jobs.repair_bars(spark, topic, str(tmp_path), late_only=True)
    assert_same_rows(rerun.table, from_sql("upsert_late_bars", odd))


def test_merging_sources_is_order_independent_and_idempotent(spark, odd, tmp_path):
    topic = {"topic": table_path(odd, "tick_messages")}
    polls = {"responses": table_path(odd, "ticker_responses")}
    log = {
        "log": table_path(odd, "price_log"),
        "sent_probes": table_path(odd, "smoke_probes"),
    }
    for source in (polls, topic, log, polls):
        history = ingest.merge_price_history(spark, str(tmp_path), **source)
    assert_same_rows(history.table, from_sql("merge_price_history", odd))


def test_update_does_not_shuffle_unchanged_rows_or_final_table(
    spark, tmp_path, monkeypatch
):
    def make_bars(day, file_id, price_fn=lambda n: 1.0 + n % 7):
        return [
            (at(86_400 * day + 10 * n), "A", price_fn(n), file_id) for n in range(40)
        ]

    initial_bars = [
        *make_bars(0, 1),
        *make_bars(1, 1),
        *make_bars(2, 1, lambda n: 5.0),
        *make_bars(4, 1),
    ]
    new_bars = [
        *make_bars(2, 2)[20:],
        *make_bars(3, 2),
        *make_bars(4, 2, lambda n: 5.0)[10:30],
    ]
    files = [(1, "old.parquet", 900, at(-86_400 * 500))]
    data_dir = write_tables(tmp_path, raw_bars=initial_bars + new_bars, bar_files=files)
    plans = capture_plans(monkeypatch, merged_table, "parquet_writer")
    final_df = incremental_features(spark, data_dir)
    assert_same_rows(
        final_df, from_sql("incremental_features", data_dir), {"zscore_6": 1e-6}
    )
    assert "Join" not in get_plan(final_df)
    _, staging_plan, _ = plans
    assert staging_plan.index("Union") < staging_plan.index("Exchange")
