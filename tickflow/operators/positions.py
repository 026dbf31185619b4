"""Trade selection with at most one open position per run and symbol.

Whether a signal is executed depends on all earlier trades, but a position carried over from earlier
slices can block only the first few signals of a slice. Each slice is therefore summarized for every
candidate first trade, the summaries are chained, and all slices select their trades in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.decisions import RUN_AND_SYMBOL, to_decision_series
from tickflow.operators.series import SLICE

_SLICE_KEYS = [*RUN_AND_SYMBOL, SLICE]
_ENTRY_FIELDS = f"run_id bigint, symbol string, {SLICE} bigint, position bigint"
_CANDIDATE_PATH_SCHEMA = f"{_ENTRY_FIELDS}, trades bigint, free_from bigint"
_SLICE_ENTRY_SCHEMA = f"{_ENTRY_FIELDS}, trades_before bigint"
_TRADE_SCHEMA = (
    "decision_id bigint, run_id bigint, symbol string, bar_time timestamp, "
    "trade_no bigint, trade_pnl double"
)


def non_overlapping_trades(decisions: DataFrame, span: int = 50_000) -> DataFrame:
    """Return the signals executed when each trade blocks its run and symbol for the run's horizon.

    Each slice covers `span` decisions, which bounds the number of signals a task processes at once.
    """
    holding_period = F.greatest("horizon", F.lit(1)).alias("hold")
    signals = (
        to_decision_series(decisions, holding_period, "signal", "trade_pnl")
        .with_running_sums(position=F.lit(1))
        .where(F.col("signal") == 1)
        .with_columns(**{SLICE: F.floor(F.col("position") / span)})
        .materialized()
    )
    paths = signals.map_slices(_build_candidate_paths, _CANDIDATE_PATH_SCHEMA).rows
    entries = paths.groupBy(*RUN_AND_SYMBOL).applyInArrow(
        _resolve_slice_entries, _SLICE_ENTRY_SCHEMA
    )
    signals_with_entry = signals.with_carry(
        entries, entry=F.col("position"), trades_before=F.col("trades_before")
    ).where(F.isnotnull("entry"))
    return signals_with_entry.map_slices(_select_executed_trades, _TRADE_SCHEMA).rows


def _find_successors(signals: pa.Table) -> tuple[np.ndarray, list[int]]:
    """Return each sorted signal's exit position and the index of the first signal at or after it."""
    positions = signals["position"].to_numpy()
    exit_positions = positions + signals["hold"][0].as_py()
    return exit_positions, np.searchsorted(positions, exit_positions).tolist()


def _build_candidate_paths(signals: pa.Table) -> pa.Table:
    """Compute the trade count and final exit position for each candidate first trade of a slice."""
    signals = signals.sort_by("position")
    exit_positions, successors = _find_successors(signals)
    n_signals = len(successors)
    trade_counts = [1] * n_signals
    last_indices = list(range(n_signals))
    for index in reversed(range(n_signals)):
        if (successor := successors[index]) < n_signals:
            trade_counts[index], last_indices[index] = (
                trade_counts[successor] + 1,
                last_indices[successor],
            )

    paths = signals.select([*_SLICE_KEYS, "position"]).append_column(
        "trades", [trade_counts]
    )
    return paths.append_column("free_from", [exit_positions[last_indices]]).slice(
        0, successors[0] + 1
    )


def _resolve_slice_entries(ways: pa.Table) -> pa.Table:
    """Scan one series' candidate paths in order to find each slice's first unblocked signal."""
    ways = ways.sort_by("position")
    selected_indices, trades_before = [], [0]
    exit_position = 0
    for index, path in enumerate(
        ways.select(["position", "trades", "free_from"]).to_pylist()
    ):
        if path["position"] >= exit_position:
            selected_indices.append(index)
            trades_before.append(trades_before[-1] + path["trades"])
            exit_position = path["free_from"]
    entries = ways.take(selected_indices).select([*_SLICE_KEYS, "position"])
    return entries.append_column("trades_before", [trades_before[:-1]])


def _select_executed_trades(signals: pa.Table) -> pa.Table:
    signals = signals.sort_by("position")
    _, successors = _find_successors(signals)
    selected_indices = []
    index = signals["position"].index(signals["entry"][0]).as_py()
    while index < len(successors):
        selected_indices.append(index)
        index = successors[index]
    trade_no = signals["trades_before"][0].as_py() + np.arange(
        1, len(selected_indices) + 1
    )
    trades = signals.take(selected_indices).select(
        ["decision_id", *RUN_AND_SYMBOL, "bar_time", "trade_pnl"]
    )
    return trades.append_column("trade_no", [trade_no])
