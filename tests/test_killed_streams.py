"""Exactly-once tests for streaming jobs that crash after each batch write but before its commit."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, from_sql, to_naive_arrow
from tickflow import schemas
from tickflow.jobs import training
from tickflow.models.trainers import DECISION_SCHEMA
from tickflow.operators.bars import mean_price
from tickflow.plans.catalog import discover_queries, load_sql_files
from tickflow.session import ROCKSDB_STATE_CONF
from tickflow.settings import StreamSettings
from tickflow.sources.csv_logs import read_csv
from tickflow.sources.tables import read_parquet, read_table, stream_parquet, table_path
from tickflow.streaming import bars, feeds, learning, signals, sinks, ticks, trading


class StopError(Exception):
    """Raised to simulate a job crash."""


def no_options(spark, odd, folder):
    return {}


@dataclass(frozen=True)
class Job:
    start: Callable
    read: Callable
    options: Callable = no_options
    table: str = "tick_messages"
    time: str = "arrived_at"


def stored(schema):
    return partial(read_parquet, schema=schema)


def logged_prices(spark, log):
    return read_csv(spark, log, schemas.PRICE_LOG_CSV_SCHEMA).toDF(
        "logged_at", "symbol", "price_text"
    )


def open_bars(spark, output):
    totals_df = bars.get_open_bars_table(spark, output).read()
    return totals_df.select("symbol", "bar_time", "n_ticks", mean_price(), "updated_at")


def sibling_path_options(option):
    return lambda spark, odd, folder: {option: f"{folder}/{option}"}


def trained_model_options(training_job, option):
    def build_options(spark, odd, folder):
        features_df = spark.createDataFrame(
            from_sql("build_features", odd), schemas.FEATURE_TABLE_SCHEMA
        )
        training_job(features_df, f"{folder}/{option}")
        return {option: f"{folder}/{option}"}

    return build_options


def with_polls(spark, odd, folder):
    polls_path = table_path(odd, "ticker_responses")
    return {
        "responses": stream_parquet(
            spark, polls_path, schemas.TICKER_RESPONSES_SCHEMA, StreamSettings("")
        )
    }


JOBS = {
    "stream_trading_bot": Job(
        trading.start_trading_bot,
        lambda spark, output: trading.bot_decisions(spark, output).table,
        trained_model_options(training.save_online_models, "models"),
    ),
    "stream_paper_trades": Job(
        trading.start_paper_trades,
        lambda spark, output: trading.get_paper_ledger_table(spark, output).read(),
    ),
    "stream_live_signals": Job(
        signals.start_signals,
        stored(signals.SIGNALS_SCHEMA),
        trained_model_options(training.fit_logistic, "model"),
    ),
    "stream_bars": Job(
        bars.start_bars,
        stored(schemas.BARS_SCHEMA),
        sibling_path_options("debug_output"),
    ),
    "stream_price_log": Job(
        ticks.start_price_log, logged_prices, sibling_path_options("quarantine")
    ),
    "stream_dedup_ticks": Job(
        ticks.start_distinct_ticks, stored(ticks.DISTINCT_TICKS_SCHEMA)
    ),
    "stream_late_ticks": Job(
        ticks.start_late_ticks, stored(ticks.MISTIMED_TICKS_SCHEMA)
    ),
    "stream_feed_sessions": Job(feeds.start_sessions, stored(feeds.SESSIONS_SCHEMA)),
    "stream_compare_feeds": Job(
        feeds.start_comparison, stored(feeds.FEED_COMPARISON_SCHEMA), with_polls
    ),
    "stream_crossover_alerts": Job(
        signals.start_crossover_alerts, stored(signals.ALERTS_SCHEMA)
    ),
    "stream_upsert_bars": Job(bars.start_open_bars, open_bars),
    "stream_latest_prices": Job(
        ticks.start_latest_prices,
        lambda spark, output: ticks.get_latest_prices_table(spark, output).read(),
    ),
    "stream_features": Job(
        signals.start_features,
        stored(schemas.FEATURE_TABLE_SCHEMA),
        table="raw_bars",
        time="bar_time",
    ),
    "stream_decision_log": Job(
        learning.start_decision_log,
        lambda spark, output: read_parquet(spark, output, DECISION_SCHEMA).drop(
            "ret_fwd"
        ),
        table="training_rows",
        time="bar_time",
    ),
    "stream_run_monitor": Job(
        learning.start_run_monitor,
        learning.run_figures,
        lambda spark, odd, folder: {"runs": read_table(spark, odd, "experiment_runs")},
        table="decision_logs",
        time="decision_id",
    ),
}


@pytest.fixture(scope="module")
def spark(session_with):
    """Return a session that uses the RocksDB state store, as on a cluster."""
    return session_with({"spark.sql.shuffle.partitions": 2, **ROCKSDB_STATE_CONF})


@pytest.fixture(scope="module")
def odd(data_dirs):
    return data_dirs["odd"]


@pytest.fixture(scope="module")
def killed_batches():
    """Yield failed batch IDs by stream. Any stream added to the dict fails once per batch."""
    failed_batches = {}
    for_every_batch = sinks.for_every_batch

    def failing_for_every_batch(df, handle, stream, output_mode):
        def handle_and_fail_once(batch_df, batch_id):
            handle(batch_df, batch_id)
            if stream in failed_batches and batch_id not in failed_batches[stream]:
                failed_batches[stream].append(batch_id)
                raise StopError

        return for_every_batch(df, handle_and_fail_once, stream, output_mode)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sinks, "for_every_batch", failing_for_every_batch)
        yield failed_batches


@pytest.fixture(scope="module")
def finished(spark, odd, killed_batches, tmp_path_factory):
    """Run every job and yield futures of their working directories, keyed by job name.

    The earlier half of the input is processed normally and the rest with injected failures.
    """

    def run_job(job, folder):
        if job.table == "training_rows":
            input_df = spark.createDataFrame(
                from_sql(job.table, odd), schemas.TRAINING_ROWS_SCHEMA
            )
        else:
            input_df = read_table(spark, odd, job.table)
        time_col = F.col(job.time).cast("double")
        stream = StreamSettings(f"{folder}/progress")
        is_early = time_col <= input_df.select(F.median(time_col)).first()[0]
        input_df.where(is_early).write.parquet(f"{folder}/inbox/early")
        stream_df = stream_parquet(spark, f"{folder}/inbox", input_df.schema, stream)
        output_options = {
            (
                "log" if job.start is ticks.start_price_log else "output"
            ): f"{folder}/output"
        }
        options = output_options | job.options(spark, odd, folder)
        job.start(stream_df, stream=stream, **options).awaitTermination()

        input_df.where(~is_early).write.parquet(f"{folder}/inbox/late")
        killed_batches[stream] = []
        while True:
            try:
                job.start(stream_df, stream=stream, **options).awaitTermination()
            except StreamingQueryException as error:
                assert "StopError" in str(error)
            else:
                assert killed_batches[stream]
                return folder

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_job, JOBS[name], tmp_path_factory.mktemp(name))
            for name in JOBS
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_uninterrupted_run(spark, odd, finished, name):
    has_sql = name in load_sql_files()
    expected = (
        from_sql(name, odd)
        if has_sql
        else to_naive_arrow(discover_queries()[name](spark, odd))
    )
    actual = JOBS[name].read(spark, f"{finished[name].result()}/output")
    assert_same_rows(actual, expected, {"proba_up": 1e-6, "zscore_6": 1e-6})


def test_live_bars_persist_debug_output_and_state(spark, odd, finished):
    folder = finished["stream_bars"].result()
    debug_df = read_csv(spark, f"{folder}/debug_output", schemas.BARS_SCHEMA)
    assert_same_rows(debug_df, from_sql("stream_bars", odd))
    assert list(folder.glob("progress/query/state/**/*.changelog"))


def test_consumer_quarantines_each_invalid_message_once(spark, odd, finished):
    rejected_df = spark.read.parquet(
        f"{finished['stream_price_log'].result()}/quarantine"
    )
    reasons_df = rejected_df.select("msg_id", "reason", "n_bytes")
    assert_same_rows(reasons_df, from_sql("quarantine_messages", odd))


def test_bot_reports_metrics_for_settled_decisions(spark, finished):
    decisions = trading.bot_decisions(
        spark, f"{finished['stream_trading_bot'].result()}/output"
    )
    settled = to_naive_arrow(decisions.table).to_pandas().dropna()
    assert decisions.figures == {
        "n": len(settled),
        "accuracy": pytest.approx((settled.signal == settled.y_true).mean()),
        "trades": settled.signal.sum(),
        "pnl": pytest.approx(settled.trade_pnl.sum()),
    }
