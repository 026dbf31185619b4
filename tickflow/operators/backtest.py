"""Backtest logged trading decisions and compute PnL and risk metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.columns import alias_columns
from tickflow.functions.statistics import share
from tickflow.functions.times import DAY_S, month_start
from tickflow.functions.trading import BASIS_POINTS
from tickflow.operators.decisions import RUN_AND_SYMBOL, to_decision_series
from tickflow.operators.series import Series

# Number of distinct values a uniform draw can take.
_DRAWS = 2**40


def _with_slice_equity(series: Series) -> Series:
    """Add `gain`, the cumulative PnL within the slice, and `best_gain`, its running maximum."""
    with_gain = series.with_columns(gain=F.sum("trade_pnl").over(series.so_far))
    return with_gain.with_columns(best_gain=F.max("gain").over(series.so_far))


def _compute_opening_equity(series: Series, **aggregates: Column) -> DataFrame:
    """Compute each slice's PnL (`result`), `opening` equity and prior high-water mark (`peak`)."""
    slices = series.summaries(
        result=F.sum("trade_pnl"), best_gain=F.max("gain"), **aggregates
    )
    prior_window = series.earlier_slices
    peak = F.max(F.col("opening") + F.col("best_gain")).over(prior_window)
    with_opening = slices.withColumn(
        "opening", F.zeroifnull(F.sum("result").over(prior_window))
    )
    return with_opening.withColumn("peak", F.greatest(peak, F.lit(0.0)))


def compute_equity_curve(decisions: DataFrame) -> DataFrame:
    """Compute cumulative PnL and drawdown for each run and symbol."""
    series = _with_slice_equity(to_decision_series(decisions, "trade_pnl"))
    opening = F.col("opening")
    equity = series.with_carry(
        _compute_opening_equity(series), opening=opening, peak=F.col("peak")
    )
    cum_pnl = opening + F.col("gain")
    drawdown = F.greatest("peak", opening + F.col("best_gain")) - cum_pnl
    return equity.own_rows().select(
        "decision_id",
        "run_id",
        "symbol",
        "trade_pnl",
        *alias_columns(cum_pnl=cum_pnl, drawdown=drawdown),
    )


def compute_run_risk(decisions: DataFrame) -> DataFrame:
    """Compute each run's daily PnL statistics and maximum drawdown across all its symbols."""
    bar_pnl = decisions.groupBy("run_id", "bar_time").agg(
        F.sum("trade_pnl").alias("trade_pnl")
    )
    daily_equity = _compute_opening_equity(
        _with_slice_equity(Series.by_day(bar_pnl, ["run_id"])),
        worst_gain=F.min("gain"),
        fall_within=F.max(F.col("best_gain") - F.col("gain")),
    )
    drawdown_from_prior_peak = F.col("peak") - F.col("opening") - F.col("worst_gain")
    return daily_equity.groupBy("run_id").agg(
        F.count("*").alias("n_days"),
        F.avg("result").alias("mean_daily"),
        F.stddev_samp("result").alias("std_daily"),
        F.min("result").alias("worst_day"),
        F.max(F.greatest("fall_within", drawdown_from_prior_peak)).alias(
            "max_drawdown"
        ),
    )


def bootstrap_daily_pnl_intervals(
    decisions: DataFrame, n_resamples: int = 400, confidence: float = 0.9
) -> DataFrame:
    """Estimate a credible interval for each run's mean daily PnL.

    Uses the Bayesian bootstrap (Rubin, 1981). Overlapping trades are not independent, so whole
    days are reweighted. Hash-based weights are deterministic across reruns and task retries.
    """
    daily_pnl = decisions.groupBy("run_id", F.to_date("bar_time").alias("day")).agg(
        F.sum("trade_pnl").alias("result")
    )
    uniform = (F.pmod(F.xxhash64("run_id", "day", "resample"), _DRAWS) + 0.5) / _DRAWS
    weighted_mean = F.sum(F.col("weight") * F.col("result")) / F.sum("weight")
    tail_probability = (1 - confidence) / 2
    return (
        daily_pnl.withColumn(
            "resample", F.explode(F.sequence(F.lit(1), F.lit(n_resamples)))
        )
        .withColumn("weight", -F.ln(uniform))
        .groupBy("run_id", "resample")
        .agg(
            *alias_columns(
                n_days=F.count("*"), mean_daily=F.avg("result"), drawn=weighted_mean
            )
        )
        .groupBy("run_id", "n_days")
        .agg(
            F.avg("mean_daily").alias("mean_daily"),
            F.percentile("drawn", tail_probability).alias("low"),
            F.percentile("drawn", 1 - tail_probability).alias("high"),
            share(F.col("drawn") > 0).alias("chance_of_gain"),
        )
    )


def sweep_entry_delays(
    decisions: DataFrame,
    delays_s: Sequence[int] = (0, 10, 30, 60, 180),
    tolerance_s: int = 60,
) -> DataFrame:
    """Compute each run's PnL for each delay between the signal's bar time and trade entry.

    A bar closes 180 seconds after its timestamp, so shorter delays are not achievable live. A
    trade earns the return of the first scored bar at or after its entry time, using that bar's
    latest decision, and is skipped if there is no such bar within `tolerance_s`.
    """
    net_return = F.col("ret_fwd") - F.col("fee_bps") / BASIS_POINTS
    aggregates = alias_columns(
        signals=F.sum("signal"), net=F.max_by(net_return, "decision_id")
    )
    epoch_seconds = F.unix_seconds("bar_time").alias("second")
    bars = decisions.groupBy(*RUN_AND_SYMBOL, epoch_seconds).agg(*aggregates)
    series = Series.overlapping(
        bars,
        RUN_AND_SYMBOL,
        ["second"],
        F.col("second"),
        DAY_S,
        0,
        max(delays_s) + tolerance_s,
    )
    delayed_returns = {
        f"net_{delay}": F.first("net").over(
            series.window.rangeBetween(delay, delay + tolerance_s)
        )
        for delay in delays_s
    }

    def summarize_delay(delay: int, delayed_return: Column) -> Column:
        n_trades = F.sum(
            F.when(delayed_return.isNotNull(), F.col("signals")).otherwise(0)
        )
        pnl = F.zeroifnull(F.sum(F.col("signals") * delayed_return))
        return F.struct(*alias_columns(delay_s=F.lit(delay), trades=n_trades, pnl=pnl))

    results = F.array(
        *map(summarize_delay, delays_s, map(F.col, delayed_returns))
    ).alias("results")
    runs = (
        series.with_columns(**delayed_returns).own_rows().groupBy("run_id").agg(results)
    )
    return runs.select("run_id", F.inline("results"))


def _backtest_thresholds(
    decisions: DataFrame, keys: Sequence[str], thresholds_pct: Sequence[int]
) -> DataFrame:
    """Compute `trades`, `gross` return and signal `accuracy` per key and `threshold_pct`.

    Decisions are pre-aggregated by probability, rounded down to a whole percent, so exploding the
    thresholds replicates about a hundred rows per key instead of every decision.
    """
    proba = F.col("proba_up")
    nearest_pct = F.rint(proba * 100)
    floor_pct = (
        F.when(proba >= nearest_pct / 100, nearest_pct)
        .otherwise(nearest_pct - 1)
        .cast("int")
    )
    buckets = decisions.groupBy(*keys, floor_pct.alias("reached")).agg(
        *alias_columns(n=F.count("*"), rises=F.sum("y_true"), gross=F.sum("ret_fwd"))
    )
    meets_threshold = F.col("reached") >= F.col("threshold_pct")
    n_correct = F.when(meets_threshold, F.col("rises")).otherwise(
        F.col("n") - F.col("rises")
    )
    return (
        buckets.withColumn("threshold_pct", F.explode(F.lit(list(thresholds_pct))))
        .groupBy(*keys, "threshold_pct")
        .agg(
            F.sum(F.when(meets_threshold, F.col("n")).otherwise(0)).alias("trades"),
            F.sum(F.when(meets_threshold, F.col("gross")).otherwise(0.0)).alias(
                "gross"
            ),
            (F.sum(n_correct) / F.sum("n")).alias("accuracy"),
        )
    )


def _net_return() -> Column:
    return F.col("gross") - F.col("trades") * (F.col("fee_bps") / BASIS_POINTS)


def sweep_thresholds_and_fees(
    decisions: DataFrame,
    thresholds_pct: Sequence[int] = range(50, 91),
    fees_bps: Sequence[int] = (0, 1, 2, 5, 10),
) -> DataFrame:
    """Backtest each run for every threshold and fee combination, ignoring its own settings."""
    return (
        _backtest_thresholds(decisions, ["run_id"], thresholds_pct)
        .withColumn("fee_bps", F.explode(F.lit(list(fees_bps))))
        .withColumn("pnl", _net_return())
        .select("run_id", "threshold_pct", "fee_bps", "trades", "pnl", "accuracy")
    )


def walk_forward_threshold(
    decisions: DataFrame,
    percents: Sequence[int] = range(50, 91, 5),
    first_percent: int = 60,
) -> DataFrame:
    """Backtest each month using the threshold with the highest PnL over the run's prior months."""
    if first_percent not in percents:
        raise ValueError("first_percent must be one of the percents")
    monthly = decisions.withColumn("month_start", month_start("bar_time"))
    results = _backtest_thresholds(
        monthly, ["run_id", "fee_bps", "month_start"], percents
    )

    month_window = Window.partitionBy("run_id", "threshold_pct").orderBy("month_start")
    prior_pnl = F.round(
        F.sum("pnl").over(month_window.rowsBetween(Window.unboundedPreceding, -1)), 9
    )
    rank_window = Window.partitionBy("run_id", "month_start").orderBy(
        F.desc("earned_before"), F.desc("threshold_pct")
    )
    return (
        results.withColumn("pnl", _net_return())
        .repartition("run_id")
        .withColumn("earned_before", prior_pnl)
        .where(
            F.col("earned_before").isNotNull()
            | (F.col("threshold_pct") == first_percent)
        )
        .withColumn("choice", F.row_number().over(rank_window))
        .where(F.col("choice") == 1)
        .select("run_id", "month_start", "threshold_pct", "trades", "pnl")
    )
