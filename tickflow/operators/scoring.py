"""Evaluation metrics for predicted probabilities, independent of trading thresholds and fees."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.columns import alias_columns
from tickflow.functions.statistics import share
from tickflow.functions.trading import is_correct_prediction
from tickflow.operators.decisions import RUN_AND_SYMBOL, to_decision_series
from tickflow.operators.series import IS_OVERLAP, Series

_MIN_PROBABILITY = 1e-15
_WINDOWS_PER_SLICE = 20


def compute_running_accuracy(series: Series, window_size: int) -> DataFrame:
    """Add the row number `n` and cumulative and rolling accuracy, given an integer `hit` column."""
    n = F.col("n")
    slice_totals = series.summaries(n=F.count("*"), hits=F.sum("hit"))
    cumulative = series.with_carry(
        slice_totals,
        n=F.zeroifnull(F.sum(n).over(series.earlier_slices)),
        hits=F.zeroifnull(F.sum("hits").over(series.earlier_slices)),
    ).with_columns(
        n=n + F.count("*").over(series.so_far),
        hits=F.col("hits") + F.sum("hit").over(series.so_far),
    )
    sliced = _slice_by_row_number(cumulative.own_rows(), series.keys, window_size)
    accuracy = {
        "acc_global": F.col("hits") / n,
        "acc_rolling": _rolling_hit_rate(sliced, window_size),
    }
    return sliced.with_columns(**accuracy).own_rows()


def build_accuracy_log(hits: DataFrame, window_size: int, log_every: int) -> DataFrame:
    """Return each symbol's accuracy every `log_every` rows (numbered by `n`) and at its last row.

    Only the logged rows and the last row of each slice are shuffled into the per-symbol window.
    """
    sliced = _slice_by_row_number(hits, ["symbol"], window_size)
    is_log_step = F.col("n") % log_every == 0
    is_slice_end = F.col("ends_slice")
    log_rows = (
        sliced.with_columns(
            hits=F.sum("hit").over(sliced.so_far),
            own_hits=F.sum(F.when(~F.col(IS_OVERLAP), F.col("hit"))).over(
                sliced.so_far
            ),
            ends_slice=F.lead("n").over(sliced.window).isNull(),
        )
        .with_columns(acc_rolling=_rolling_hit_rate(sliced, window_size))
        .own_rows()
        .where(is_log_step | is_slice_end)
    )
    symbol_window = Window.partitionBy("symbol").orderBy("n")
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_hits = F.zeroifnull(
        F.sum(F.when(is_slice_end, F.col("own_hits"))).over(preceding_window)
    )
    metrics = alias_columns(
        acc_global=(prior_hits + F.col("own_hits")) / F.col("n"),
        acc_rolling=F.col("acc_rolling"),
        is_final=F.lead("n").over(symbol_window).isNull(),
    )
    return log_rows.select("symbol", "n", *metrics).where(
        is_log_step | F.col("is_final")
    )


def summarize_accuracy(hits: DataFrame, window_size: int) -> DataFrame:
    """Return one row for all symbols: `n`, and accuracy overall and in the last `window_size` rows."""
    accuracy = F.zeroifnull(F.avg("hit"))
    recent = (
        hits.orderBy(F.desc("bar_time"), F.desc("symbol"))
        .limit(window_size)
        .select(accuracy)
    )
    totals = hits.agg(*alias_columns(n=F.count("*"), acc_global=accuracy))
    return totals.withColumn("acc_rolling", recent.scalar())


def _slice_by_row_number(
    df: DataFrame, keys: Sequence[str], window_size: int
) -> Series:
    return Series.overlapping(
        df, keys, ["n"], F.col("n"), _WINDOWS_PER_SLICE * window_size, window_size
    )


def _rolling_hit_rate(series: Series, window_size: int) -> Column:
    """Compute the rolling hit rate from cumulative `hits`, at a cost independent of window size."""
    recent_hits = F.col("hits") - F.lag("hits", window_size, 0).over(series.window)
    return recent_hits / F.least("n", F.lit(window_size))


def compute_decision_accuracy(
    decisions: DataFrame, window_size: int = 500
) -> DataFrame:
    """Compute cumulative and rolling accuracy at every decision, per run and symbol."""
    series = to_decision_series(
        decisions, is_correct_prediction("proba_up", "y_true").cast("int").alias("hit")
    )
    return compute_running_accuracy(series, window_size).select(
        "decision_id", *RUN_AND_SYMBOL, "n", "acc_global", "acc_rolling"
    )


def compute_auc(
    df: DataFrame, keys: Sequence[str], score: str = "proba_up", outcome: str = "y_true"
) -> DataFrame:
    """Compute the exact ROC AUC per key, counting ties as half; null unless both classes occur."""
    positives = F.col("rises")
    negatives = F.col("falls")
    score_counts = df.groupBy(*keys, score).agg(
        *alias_columns(
            rises=F.sum(outcome).cast("double"),
            falls=F.sum(1 - F.col(outcome)).cast("double"),
        )
    )
    series = Series.by_range(score_counts, keys, [score])
    ranked = series.with_columns(
        beaten=F.sum(negatives).over(series.so_far) - negatives / 2
    )
    slice_totals = ranked.summaries(
        wins=F.sum(positives * F.col("beaten")),
        rises=F.sum(positives),
        falls=F.sum(negatives),
    )
    concordant_pairs = F.col("wins") + positives * F.zeroifnull(
        F.sum(negatives).over(series.earlier_slices)
    )
    auc = F.try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives))
    return (
        slice_totals.withColumn("wins", concordant_pairs)
        .groupBy(*keys)
        .agg(auc.alias("auc"))
    )


def compute_probability_metrics(decisions: DataFrame) -> DataFrame:
    """Compute ROC AUC, log loss, Brier score and confusion matrix counts for each run."""
    proba = F.col("proba_up")
    actual_up = F.col("y_true") == 1
    predicted_up = proba > 0.5
    likelihood = F.when(actual_up, proba).otherwise(1 - proba)
    metrics = {
        "log_loss": F.avg(-F.ln(F.greatest(likelihood, F.lit(_MIN_PROBABILITY)))),
        "brier": F.avg(F.pow(proba - F.col("y_true"), 2)),
        "tp": F.count_if(predicted_up & actual_up),
        "fp": F.count_if(predicted_up & ~actual_up),
        "tn": F.count_if(~predicted_up & ~actual_up),
        "fn": F.count_if(~predicted_up & actual_up),
    }
    run_metrics = decisions.groupBy("run_id").agg(*alias_columns(**metrics))
    return compute_auc(decisions, ["run_id"]).join(run_metrics, "run_id")


def compute_ensemble_scores(decisions: DataFrame) -> DataFrame:
    """Compare each run with the mean-probability ensemble of all runs with the same horizon.

    Both are scored on the bars that the run shares with other runs and whose labels all agree,
    using each run's latest decision per bar. `is_best` marks the run with the lowest `brier_gain`
    per horizon; a negative gain there means that this run outperforms the ensemble.
    """
    latest_values = [
        F.max_by(name, "decision_id").alias(name) for name in ("proba_up", "y_true")
    ]
    bar_keys = ["horizon", "symbol", "bar_time"]
    bar_window = Window.partitionBy(*bar_keys)
    ensemble_cols = {
        # Round so that floating-point summation order cannot flip a prediction at 0.5.
        "mean": F.round(F.avg("proba_up").over(bar_window), 12),
        "is_shared": (F.count("*").over(bar_window) > 1)
        & F.avg("y_true").over(bar_window).isin(0, 1),
    }
    metrics = alias_columns(
        n_bars=F.count("*"),
        accuracy=share(is_correct_prediction("mean", "y_true")),
        brier=F.avg(F.pow(F.col("mean") - F.col("y_true"), 2)),
        member_accuracy=share(is_correct_prediction("proba_up", "y_true")),
        member_brier=F.avg(F.pow(F.col("proba_up") - F.col("y_true"), 2)),
    )
    gain_window = Window.partitionBy("horizon").orderBy(
        F.round("brier_gain", 12), "run_id"
    )
    return (
        decisions.groupBy(*bar_keys, "run_id")
        .agg(*latest_values)
        .withColumns(ensemble_cols)
        .where("is_shared")
        .groupBy("horizon", "run_id")
        .agg(*metrics)
        .withColumn("brier_gain", F.col("member_brier") - F.col("brier"))
        .withColumn("is_best", F.row_number().over(gain_window) == 1)
    )


def build_calibration_table(decisions: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compare predicted probability with the observed up rate and return, in equal-width bands."""
    band = F.least(F.floor(n_bands * F.col("proba_up")), F.lit(n_bands - 1)).cast("int")
    return decisions.groupBy("run_id", band.alias("band")).agg(
        F.count("*").alias("n"),
        F.avg("proba_up").alias("mean_proba"),
        F.avg("y_true").alias("up_share"),
        F.avg("ret_fwd").alias("mean_return"),
    )


def fit_isotonic_calibration(decisions: DataFrame, buckets: int = 1000) -> DataFrame:
    """Fit an isotonic regression of the observed up rate on probability buckets for each run."""
    bucket = F.floor(buckets * F.col("proba_up")).cast("int").alias("bucket")
    observed = decisions.groupBy("run_id", bucket).agg(
        F.count("*").alias("n"), F.avg("y_true").alias("up_share")
    )
    schema = "run_id bigint, bucket int, n bigint, up_share double, calibrated double"
    return observed.groupBy("run_id").applyInArrow(_pool_adjacent_violators, schema)


def _pool_adjacent_violators(buckets: pa.Table) -> pa.Table:
    buckets = buckets.sort_by("bucket")
    pools: list[tuple[float, int, int]] = []
    for mean, weight in zip(buckets["up_share"].to_pylist(), buckets["n"].to_pylist()):
        width = 1
        while pools and pools[-1][0] > mean:
            left_mean, left_weight, left_width = pools.pop()
            mean = (mean * weight + left_mean * left_weight) / (weight + left_weight)
            weight = weight + left_weight
            width = width + left_width
        pools.append((mean, weight, width))
    means, _, widths = zip(*pools)
    return buckets.append_column("calibrated", [np.repeat(means, widths)])
