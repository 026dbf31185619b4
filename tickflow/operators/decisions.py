"""Convert logged predictions to trading decisions and summarize their performance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.numbers import is_finite
from tickflow.functions.statistics import share
from tickflow.functions.trading import trade_columns
from tickflow.operators.overlap import PRESENT, sum_pairwise_products
from tickflow.operators.series import Series

RUN_AND_SYMBOL = ("run_id", "symbol")
DECISION_ORDER = ("bar_time", "decision_id")


def _is_valid() -> Column:
    in_range = (
        F.col("proba_up").between(0, 1)
        & F.col("y_true").isin(0, 1)
        & is_finite("ret_fwd")
    )
    return F.col("bar_time").isNotNull() & F.col("symbol").isNotNull() & in_range


def filter_valid_decisions(logs: DataFrame) -> DataFrame:
    """Keep complete rows with a probability in [0, 1], a binary label and a finite return."""
    return logs.where(_is_valid())


def count_log_errors(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Count invalid rows, duplicate predictions and label/return mismatches per logged run."""
    label_mismatch = (F.col("ret_fwd") > 0) != (F.col("y_true") == 1)
    n_usable = F.col("n_usable")
    per_run = (
        logs.groupBy("bar_time", *RUN_AND_SYMBOL)
        .agg(
            F.count("*").alias("n_logged"),
            F.count_if(_is_valid()).alias("n_usable"),
            F.count_if(_is_valid() & label_mismatch).alias("n_contradictory"),
        )
        .groupBy("run_id")
        .agg(
            F.sum("n_logged").alias("n_logged"),
            F.sum(F.col("n_logged") - n_usable).alias("n_unusable"),
            F.sum(F.greatest(n_usable - 1, F.lit(0))).alias("n_repeated"),
            F.sum("n_contradictory").alias("n_contradictory"),
        )
    )
    known_runs = runs.select("run_id", F.lit(True).alias("is_known"))
    return per_run.join(known_runs, "run_id", "left").fillna({"is_known": False})


def enrich_decisions(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Inner join valid decisions to their run's settings and add `signal` and `trade_pnl`."""
    decisions = filter_valid_decisions(logs).join(runs, "run_id")
    return decisions.withColumns(trade_columns(F.col("threshold"), F.col("fee_bps")))


def to_decision_series(decisions: DataFrame, *columns: Column | str) -> Series:
    """Build an ordered series of decisions per run and symbol with the given columns."""
    df = decisions.select(*RUN_AND_SYMBOL, *DECISION_ORDER, *columns)
    return Series.by_range(df, RUN_AND_SYMBOL, DECISION_ORDER)


def result_aggregates() -> list[Column]:
    """Return aggregate expressions for row count, signal accuracy, trade count and total PnL."""
    return [
        F.count("*").alias("n"),
        share(F.col("signal") == F.col("y_true")).alias("accuracy"),
        F.count_if(F.col("signal") == 1).alias("trades"),
        F.zeroifnull(F.sum("trade_pnl")).alias("pnl"),
    ]


def summarize_results(decisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `result_aggregates` grouped by `keys`."""
    return decisions.groupBy(*keys).agg(*result_aggregates())


def build_leaderboard(decisions: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize all runs, including those with no decisions, and rank them by PnL."""
    summaries = runs.select("run_id").join(
        summarize_results(decisions, ["run_id"]), "run_id", "left"
    )
    # An unpartitioned window is safe here because there is only one row per run.
    rank_window = Window.orderBy(F.round("pnl", 9).desc(), "run_id")
    return summaries.fillna(0, ["n", "trades", "pnl"]).withColumn(
        "place", F.row_number().over(rank_window)
    )


def compare_runs(decisions: DataFrame) -> DataFrame:
    """Compute signal agreement and per-run PnL for each pair of runs over the bars both scored."""
    latest = decisions.groupBy("bar_time", *RUN_AND_SYMBOL).agg(
        (2.0 * F.max_by("signal", "decision_id") - 1).alias("vote"),
        F.max_by("trade_pnl", "decision_id").alias("pnl"),
    )
    products = {
        "votes": ("vote", "vote"),
        "pnl_a": ("pnl", PRESENT),
        "pnl_b": (PRESENT, "pnl"),
    }
    by_day = latest.withColumn("day", F.to_date("bar_time"))
    sums = sum_pairwise_products(
        by_day, "run_id", ["symbol", "day"], "bar_time", products
    )
    # Votes are 1 or -1, so their products sum to agreements minus disagreements.
    agreements = (F.col("n_common") + F.col("votes")) / 2
    return sums.select(
        F.col("a").alias("run_a"),
        F.col("b").alias("run_b"),
        "n_common",
        (agreements / F.col("n_common")).alias("agreement"),
        "pnl_a",
        "pnl_b",
    )
