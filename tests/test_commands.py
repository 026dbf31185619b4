"""End-to-end tests that run the jobs through the CLI on file inputs."""

import json
import time

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    make_arrow_table,
    at,
    make_df,
    from_sql,
    make_message,
    collect_tuples,
)
from tickflow import cli, schemas
from tickflow.settings import StreamSettings
from tickflow.sources.tables import table_path
from tickflow.sources.topic import FolderTopic
from tickflow.streaming.bars import CONSOLE, start_bars


@pytest.fixture
def run(spark, capsys):
    """Run a command, check its exit status and parse its last output line, if any, as JSON."""

    def run_command(command, status=0, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert cli.main([command, *flags]) == status
        stdout_lines = capsys.readouterr().out.splitlines()
        return json.loads(stdout_lines[-1]) if stdout_lines else None

    return run_command


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "--master" in capsys.readouterr().out


def test_probe_is_streamed_from_topic_to_log_and_purged(run, tmp_path):
    probes, topic, log, purged = (
        tmp_path / name for name in ("probes", "topic", "log", "purged")
    )
    pq.write_table(
        make_arrow_table(
            [(1, at(0.5), "PROBE", "123.45")], schemas.SMOKE_PROBES_SCHEMA
        ),
        probes,
    )
    assert "missing" in run("latest-price", status=1, log=log)["status"]

    run("send-probes", sent_probes=probes, topic=topic)
    paths = {"quarantine": tmp_path / "bad", "progress": tmp_path / "progress"}
    run("stream-price-log", messages=topic, log=log, **paths)
    csv_contents = {file.read_text() for file in log.rglob("*.csv")}
    assert csv_contents == {
        "timestamp,symbol,price\n2025-03-10 23:50:00,PROBE,123.45\n"
    }
    latest = run("latest-price", log=log)
    assert (latest["status"], latest["symbol"], latest["price"]) == (
        "found",
        "PROBE",
        123.45,
    )
    assert run("check-probes", log=log, sent_probes=probes)["missing"] == 0

    assert (
        run("purge-probes", log=log, sent_probes=probes, output=purged)["removed"] == 1
    )
    assert run("check-probes", status=1, log=purged, sent_probes=probes)["missing"] == 1
    assert "empty" in run("latest-price", status=1, log=purged)["status"]


def test_fetcher_appends_and_counts_failed_polls(run, data_dirs, tmp_path):
    responses = table_path(data_dirs["odd"], "ticker_responses")
    log = tmp_path / "log"
    valid_count = len(from_sql("fetch_price_log", data_dirs["odd"]))
    expected = {
        "written": valid_count,
        "skipped": len(pq.read_table(responses)) - valid_count,
    }
    assert run("fetch-price-log", responses=responses, log=log) == expected
    run("fetch-price-log", responses=responses, log=log, save_to=tmp_path / "copy")
    assert len(pq.read_table(tmp_path / "copy")) == 2 * valid_count


def test_untyped_archive_runs_through_cleaning_features_and_training(run, tmp_path):
    raw_bars = [(str(at(10 * i)), "A", str(100 + i % 7)) for i in range(40)]
    raw_bars += [raw_bars[0], ("never", "A", "1"), (str(at(0)), "A", "x")]
    raw, clean, features = (tmp_path / name for name in ("raw", "clean", "features"))
    raw.mkdir()
    pq.write_table(
        make_arrow_table(raw_bars, "time string, symbol string, ma1 string"),
        raw / "b.parquet",
    )
    (raw / "a.txt").write_text("no bars here")

    assert run("inspect-bars", source=raw)["files"] == ["b.parquet"]
    summary = run("clean-bars", source=raw, output=clean)
    assert (summary["rows_before"], summary["rows_after"], len(summary["sample"])) == (
        43,
        40,
        10,
    )
    earliest = run("build-features", source=clean, output=features)["earliest"]
    assert [row["time"] for row in earliest] == [str(at(10 * i)) for i in range(1, 11)]
    settings = {
        "horizon": 2,
        "threshold": 0.57,
        "fee_bps": 2.5,
        "started_at": "2025-01-02 03:04",
    }
    result = run("train-trading", features=features, logs=tmp_path, **settings)
    assert (result["n"], result["folder"]) == (
        34,
        f"{tmp_path}/run_20250102_030400_th57_bps2.5",
    )


def test_earliest_features_span_month_partitions(run, tmp_path):
    times = [at(7 * 86_400 * week) for week in range(30)]
    bars = [(time, "A", 100.0 + week % 7) for week, time in enumerate(times)]
    pq.write_table(
        make_arrow_table(bars, schemas.BARS_SCHEMA), tmp_path / "bars.parquet"
    )
    summary = run(
        "build-features", source=tmp_path / "bars.parquet", output=tmp_path / "features"
    )
    assert [row["bar_time"] for row in summary["earliest"]] == list(
        map(str, times[1:11])
    )


@pytest.fixture
def time_archive(tmp_path):
    bars = [(at(10 * i), "A", 100.0 + i % 7) for i in range(60)]
    (tmp_path / "raw").mkdir()
    for name, rows in {"bars": bars, "empty": []}.items():
        table = make_arrow_table(rows, "time timestamp, symbol string, ma1 double")
        pq.write_table(table, tmp_path / f"raw/{name}.parquet")
    return tmp_path / "raw"


def test_stream_features_accepts_archive_with_time_column(
    run, spark, time_archive, tmp_path
):
    paths = {"output": tmp_path / "features", "progress": tmp_path / "progress"}
    run("stream-features", stored_bars=time_archive, **paths)
    assert spark.read.parquet(str(paths["output"])).count() == 56
    spark.range(1).write.parquet(f"{tmp_path}/no-bars")
    with pytest.raises(ValueError, match="missing column"):
        run("stream-features", stored_bars=tmp_path / "no-bars", **paths)


def test_monitoring_pipeline_preserves_time_column_and_reports_metrics(
    run, time_archive, tmp_path
):
    paths = {
        "clean_output": tmp_path / "clean",
        "feature_output": tmp_path / "features",
    }
    settings = {"time_column": "time", "rolling_window": 10}
    summary = run("monitor-archive", source=time_archive, **paths, **settings)
    assert list(summary.values())[:4] == [60, 60, 56, 50]
    for pattern in (
        "clean/bar_month=2025-03/*.parquet",
        "features/bar_month=2025-03/*.parquet",
    ):
        assert pq.read_schema(next(tmp_path.glob(pattern))).names[:3] == [
            "time",
            "symbol",
            "ma1",
        ]

    log = tmp_path / "log"
    result = run(
        "train-monitoring", features=tmp_path / "features", save_to=log, **settings
    )
    (final_metrics,) = (
        pq.read_table(log).select(["n", "acc_global", "acc_rolling"]).to_pylist()
    )
    assert result == pytest.approx(final_metrics) and result.items() <= summary.items()


def test_export_overwrites_one_directory_per_run(run, data_dirs, tmp_path):
    logs, runs = (
        table_path(data_dirs["odd"], name)
        for name in ("decision_logs", "experiment_runs")
    )
    for _ in range(2):
        run("export-decisions", logs=logs, run_settings=runs, output=tmp_path, show=0)
    run_dirs = sorted(file.parent.name for file in tmp_path.rglob("*.csv"))
    assert len(run_dirs) == 4 and run_dirs[2] == "run=3_20250310_235100_th57_bps2.5"


@pytest.mark.parametrize("command", ["clean-bars", "compact-bars", "build-features"])
def test_rejects_overlapping_input_and_output_paths(run, command, tmp_path):
    with pytest.raises(ValueError, match="apart from the input"):
        run(command, source=tmp_path / "bars", output=tmp_path.as_uri())


def test_unknown_query_error_lists_available_queries(run, tmp_path):
    with pytest.raises(ValueError, match="build_features"):
        run("query", name="nothing", data_dir=tmp_path)


def test_live_stream_ingests_new_messages(spark, tmp_path, capsys):
    topic = FolderTopic(f"{tmp_path}/topic")
    output = f"{tmp_path}/bars"
    topic.publish(
        make_df(spark, [make_message(1, 7, "A", 2)], schemas.TICK_MESSAGES_SCHEMA)
    )
    settings = StreamSettings(f"{tmp_path}/progress", live=True, trigger_s=1)
    query = start_bars(
        topic.stream(spark, settings), output, settings, debug_output=CONSOLE
    )
    try:
        while query.isActive and not query.lastProgress:
            time.sleep(0.1)
        topic.publish(
            make_df(spark, [make_message(2, 180, "B", 9)], schemas.TICK_MESSAGES_SCHEMA)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    closed_bars_df = spark.read.parquet(output).drop("batch")
    assert collect_tuples(closed_bars_df, "bar_time") == [
        (at(second), "A", 2) for second in range(-50, 10, 10)
    ]
    assert "2025-03-10 23:49:10" in capsys.readouterr().out
