"""CLI with one subcommand per job, exposing the job's parameters and settings as options."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass
from functools import partial
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickflow import schemas
from tickflow.jobs import (
    Report,
    bars,
    chain,
    experiments,
    features,
    ingest,
    price_log,
    training,
)
from tickflow.plans import catalog
from tickflow.session import build_session, object_store_conf
from tickflow.settings import StreamSettings
from tickflow.sources.tables import (
    read_bar_folder,
    read_parquet,
    stream_bar_folder,
    stream_parquet,
    write_table,
)
from tickflow.sources.topic import open_topic
from tickflow.streaming import bars as live_bars
from tickflow.streaming import feeds, learning, signals, ticks, trading

Job = Callable[..., Report | StreamingQuery]

COMMANDS: dict[str, Job] = {
    "fetch-price-log": ingest.fetch_price_log,
    "publish-ticks": ingest.publish_ticks,
    "quarantine-messages": ingest.quarantine_messages,
    "merge-price-history": ingest.merge_price_history,
    "latest-price": price_log.latest_price,
    "load-price-log": price_log.load_price_log,
    "send-probes": price_log.send_probes,
    "check-probes": price_log.check_probes,
    "purge-probes": price_log.purge_probes,
    "serve-price": price_log.serve_price,
    "smoke-test": price_log.smoke_test,
    "backfill-bars": bars.backfill_bars,
    "repair-bars": bars.repair_bars,
    "inspect-bars": bars.inspect_bar_folder,
    "compact-bars": bars.compact_bars,
    "clean-bars": bars.clean_bars,
    "build-features": features.build_features,
    "update-features": features.update_features,
    "train-trading": training.train_trading,
    "train-monitoring": training.train_monitoring,
    "save-online-models": training.save_online_models,
    "fit-logistic": training.fit_logistic,
    "promote-models": training.promote_models,
    "train-pooled": training.train_pooled,
    "train-boosted": training.train_boosted,
    "train-sequence": training.train_sequence,
    "export-decisions": experiments.export_decisions,
    "run-chain": chain.run_chain,
    "monitor-archive": chain.monitor_archive,
    "stream-price-log": ticks.start_price_log,
    "stream-late-ticks": ticks.start_late_ticks,
    "stream-distinct-ticks": ticks.start_distinct_ticks,
    "stream-latest-prices": ticks.start_latest_prices,
    "stream-bars": live_bars.start_bars,
    "stream-open-bars": live_bars.start_open_bars,
    "stream-sessions": feeds.start_sessions,
    "stream-comparison": feeds.start_comparison,
    "stream-features": signals.start_features,
    "stream-crossover-alerts": signals.start_crossover_alerts,
    "stream-signals": signals.start_signals,
    "stream-paper-trades": trading.start_paper_trades,
    "stream-trading-bot": trading.start_trading_bot,
    "bot-decisions": trading.bot_decisions,
    "stream-decision-log": learning.start_decision_log,
    "stream-run-monitor": learning.start_run_monitor,
    "query": catalog.run_query,
}

# Readers that load a DataFrame argument from its location, keyed by parameter name.
_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "features": read_bar_folder,
    "runs": partial(read_parquet, schema=schemas.EXPERIMENT_RUNS_SCHEMA),
}
_STREAM_READERS: dict[str, Callable[..., DataFrame]] = {
    "messages": lambda spark, address, stream: open_topic(address).stream(
        spark, stream
    ),
    "responses": partial(stream_parquet, schema=schemas.TICKER_RESPONSES_SCHEMA),
    "stored_bars": stream_bar_folder,
    "training_rows": partial(stream_parquet, schema=schemas.TRAINING_ROWS_SCHEMA),
    "decisions": partial(stream_parquet, schema=schemas.DECISION_LOGS_SCHEMA),
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = COMMANDS,
    program: str = "tickflow",
) -> int:
    """Run a command and return its exit code: 1 if the job reports a failure, otherwise 0."""
    args = build_parser(jobs, program).parse_args(argv)
    conf = object_store_conf(args.s3_endpoint) if args.s3_endpoint else {}
    spark = build_session(
        f"tickflow {args.command}", args.master, conf | dict(args.conf)
    )
    result = _call(jobs[args.command], args, spark)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return 0
    result_df = (
        write_table(result.table, args.save_to) if args.save_to else result.table
    )
    if args.show:
        result_df.show(args.show, truncate=False)
    print(json.dumps(result.figures, default=str))
    return 0 if result.succeeded else 1


def build_parser(
    jobs: Mapping[str, Job] = COMMANDS, program: str = "tickflow"
) -> ArgumentParser:
    """Build the CLI parser. `@file` reads additional arguments from a file, one per line."""
    parser = ArgumentParser(prog=program, fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        _add_options(subparser, job)
        if get_type_hints(job)["return"] is Report:
            result_group = subparser.add_argument_group("result table")
            result_group.add_argument(
                "--show", type=int, default=20, metavar="ROWS", help="default: 20"
            )
            result_group.add_argument(
                "--save-to", metavar="FOLDER", help="also write it as Parquet"
            )
        session_group = subparser.add_argument_group("Spark session")
        session_group.add_argument("--master")
        session_group.add_argument(
            "--s3-endpoint", metavar="URL", help="the store behind s3a:// paths"
        )
        session_group.add_argument(
            "--conf",
            action="append",
            type=_parse_key_value,
            default=[],
            metavar="KEY=VALUE",
        )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _iter_parameters(target: Callable) -> Iterator[tuple[str, type, Any]]:
    """Yield the name, type and default of each parameter of a job or settings class."""
    type_hints = get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        non_optional_type = next(iter(get_args(type_hints[name])), type_hints[name])
        yield name, non_optional_type, parameter.default


def _add_options(parser: ArgumentParser, target: Callable) -> None:
    for name, param_type, default in _iter_parameters(target):
        flag = f"--{name.replace('_', '-')}"
        if is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action=BooleanOptionalAction, default=default)
        elif default is not inspect.Parameter.empty:
            parser.add_argument(
                flag, type=param_type, default=default, help=f"default: {default}"
            )
        elif param_type is not SparkSession:
            parser.add_argument(flag, required=True)


def _call(target: Callable, args: Namespace, spark: SparkSession) -> Any:
    def resolve_arg(name: str, param_type: type) -> Any:
        if param_type is SparkSession:
            return spark
        if is_dataclass(param_type):
            return _call(param_type, args, spark)
        value = getattr(args, name)
        if param_type is not DataFrame:
            return value
        if name in _STREAM_READERS:
            return _STREAM_READERS[name](
                spark, value, stream=_call(StreamSettings, args, spark)
            )
        return _READERS[name](spark, value)

    return target(
        **{
            name: resolve_arg(name, param_type)
            for name, param_type, _ in _iter_parameters(target)
        }
    )
