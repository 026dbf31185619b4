"""Return analytics on bar series: volatility, autocorrelation and cross-symbol correlation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.columns import alias_columns
from tickflow.functions.statistics import correlation, share
from tickflow.functions.times import (
    MINUTE_S,
    month_start,
    period_start,
    seconds_between,
)
from tickflow.operators.archive import slice_with_lookback
from tickflow.operators.components import find_component_roots
from tickflow.operators.overlap import PRESENT, sum_pairwise_products
from tickflow.operators.series import Series
from tickflow.settings import BarSettings
from tickflow.sources.workspace import materialize

_STEP_S = BarSettings().slide_s

# Relative tolerance below which a variance is treated as floating-point rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-13


def _with_returns(series: DataFrame, step_s: int, lookback_s: int) -> Series:
    """Add `ret`, the log return since a bar exactly `step_s` earlier; null if there is none."""
    sliced = slice_with_lookback(series, lookback_s)
    ma1 = F.col("ma1")
    prev_ma1 = F.lag("ma1").over(sliced.window)
    is_adjacent = (
        seconds_between(F.lag("bar_time").over(sliced.window), "bar_time") == step_s
    )
    ret = F.when(is_adjacent & (ma1 > 0) & (prev_ma1 > 0), F.ln(ma1 / prev_ma1))
    return sliced.with_columns(ret=ret)


def compute_log_returns(series: DataFrame, step_s: int = _STEP_S) -> DataFrame:
    """Compute the log return `ret` of each bar that follows the previous bar without a gap."""
    bars = _with_returns(series, step_s, step_s).own_rows()
    return bars.where(F.col("ret").isNotNull()).select("symbol", "bar_time", "ret")


def compute_daily_volatility(series: DataFrame) -> DataFrame:
    """Compute realised volatility and net return per symbol and day."""
    ret = F.col("ret")
    return (
        compute_log_returns(series)
        .groupBy("symbol", F.to_date("bar_time").alias("bar_date"))
        .agg(
            F.count("*").alias("n_returns"),
            F.sqrt(F.sum(ret * ret)).alias("realised_vol"),
            F.avg(F.abs(ret)).alias("mean_abs_return"),
            F.sum(ret).alias("net_return"),
        )
    )


def compute_block_activity(
    series: DataFrame, block_s: int = 600, min_returns: int = 20
) -> DataFrame:
    """Compute return magnitude (`activity`) and trend strength (`trend`) per symbol and time block."""
    return (
        compute_log_returns(series)
        .groupBy("symbol", period_start("bar_time", block_s).alias("block_start"))
        .agg(
            *alias_columns(n=F.count("*"), net=F.sum("ret"), gross=F.sum(F.abs("ret")))
        )
        .where((F.col("n") >= min_returns) & (F.col("gross") > 0))
        .select(
            "symbol",
            "block_start",
            F.ln(F.col("gross") / F.col("n")).alias("activity"),
            (F.abs("net") / F.col("gross")).alias("trend"),
        )
    )


def compute_autocorrelation(
    series: DataFrame, max_lag: int = 12, min_pairs: int = 30
) -> DataFrame:
    """Compute the autocorrelation of each symbol's returns at lags of 1 to `max_lag` steps."""
    bars = _with_returns(series, _STEP_S, (max_lag + 1) * _STEP_S)
    # Returns are at least one step apart, so the previous `max_lag` rows cover every lag.
    timestamped_ret = F.struct(
        F.col("bar_time").alias("earlier_time"), F.col("ret").alias("earlier")
    )
    lagged = F.array(
        *[
            F.lag("stamped", offset).over(bars.window)
            for offset in range(1, max_lag + 1)
        ]
    )
    lag_steps = seconds_between("earlier_time", "bar_time") / _STEP_S
    pairs = (
        bars.where(F.col("ret").isNotNull())
        .with_columns(stamped=timestamped_ret)
        .with_columns(candidates=lagged)
        .own_rows()
        .select("symbol", "bar_time", "ret", F.inline("candidates"))
        .where((lag_steps <= max_lag) & (lag_steps == F.floor(lag_steps)))
    )
    return (
        pairs.groupBy("symbol", lag_steps.cast("int").alias("lag_steps"))
        .agg(
            F.count("*").alias("n_pairs"),
            correlation("ret", "earlier").alias("autocorr"),
            share(F.signum("ret") * F.signum("earlier") > 0).alias("same_sign_share"),
        )
        .where(F.col("n_pairs") >= min_pairs)
    )


def compute_symbol_correlation(series: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Compute the correlation of one-minute returns for each symbol pair with overlapping data."""
    minute_bars = series.where(F.col("bar_time") == period_start("bar_time", MINUTE_S))
    derived = alias_columns(
        month=month_start("bar_time"), day=F.to_date("bar_time"), square=F.pow("ret", 2)
    )
    returns = compute_log_returns(minute_bars, MINUTE_S).select("*", *derived)
    products = {
        "sum_a": ("ret", PRESENT),
        "sum_b": (PRESENT, "ret"),
        "sum_aa": ("square", PRESENT),
        "sum_bb": (PRESENT, "square"),
        "sum_ab": ("ret", "ret"),
    }
    sums = sum_pairwise_products(
        returns, "symbol", ["month"], "bar_time", products, steps=["day"]
    )

    def co_moment(x: str, y: str) -> Column:
        return F.col(f"sum_{x}{y}") - F.col(f"sum_{x}") * F.col(f"sum_{y}") / F.col(
            "n_common"
        )

    def centered_norm(side: str) -> Column:
        sum_sq = co_moment(side, side)
        return F.when(
            sum_sq > _ZERO_VARIANCE_TOLERANCE * F.col(f"sum_{side}{side}"),
            F.sqrt(sum_sq),
        )

    return sums.where(F.col("n_common") >= min_minutes).select(
        F.col("a").alias("symbol_a"),
        F.col("b").alias("symbol_b"),
        F.col("n_common").alias("n_minutes"),
        F.try_divide(
            co_moment("a", "b"), centered_norm("a") * centered_norm("b")
        ).alias("correlation"),
    )


def find_correlated_groups(
    series: DataFrame, min_minutes: int = 30, min_correlation: float = 0.5
) -> DataFrame:
    """Assign each symbol to its connected component in the graph of strongly correlated pairs."""
    correlations = compute_symbol_correlation(series, min_minutes)
    edges = correlations.where(F.col("correlation") >= min_correlation)
    roots = find_component_roots(edges.select("symbol_a", "symbol_b")).toDF(
        "symbol", "group_symbol"
    )
    non_root_counts = roots.groupBy("group_symbol").agg(F.count("*").alias("followers"))
    return (
        series.select("symbol")
        .distinct()
        .join(roots, "symbol", "left")
        .withColumn("group_symbol", F.coalesce("group_symbol", "symbol"))
        .join(non_root_counts, "group_symbol", "left")
        .select(
            "symbol",
            "group_symbol",
            (F.zeroifnull("followers") + 1).alias("group_size"),
        )
    )


def compute_market_betas(series: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute each symbol's beta and correlation against the mean return of the other symbols."""
    returns = materialize(compute_log_returns(series))
    totals = returns.groupBy("bar_time").agg(
        *alias_columns(n=F.count("*"), total=F.sum("ret"))
    )
    market_return = F.try_divide(F.col("total") - F.col("ret"), F.col("n") - 1)
    # The leave-one-out mean contains rounding error even when all other symbols are flat.
    has_market_variance = F.var_pop("others") > _ZERO_VARIANCE_TOLERANCE * F.var_pop(
        "ret"
    )
    beta = F.try_divide(F.covar_pop("ret", "others"), F.var_pop("others"))
    return (
        returns.join(materialize(totals.where(F.col("n") > 1)), "bar_time")
        .withColumn("others", market_return)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_returns"),
            F.when(has_market_variance, beta).alias("beta"),
            F.when(has_market_variance, correlation("ret", "others")).alias(
                "correlation"
            ),
        )
        .where(F.col("n_returns") >= min_returns)
    )


def build_market_index(
    series: DataFrame, horizon: int = 6, base_level: float = 100.0
) -> DataFrame:
    """Build one equal-weight index of all symbols, labelled by its `horizon`-point forward return."""
    points = compute_log_returns(series).groupBy("bar_time")
    points = materialize(
        points.agg(F.count("*").alias("n_symbols"), F.avg("ret").alias("ret"))
    )
    sliced = Series.by_day(points, keys=[]).with_neighbours(after=horizon)
    daily_returns = Series.by_day(points, keys=[]).summaries(net=F.sum("ret"))

    forward_window = sliced.window.rowsBetween(1, horizon)
    ret_fwd = F.col("ret_fwd")
    return (
        sliced.with_carry(
            daily_returns,
            opening=F.zeroifnull(F.sum("net").over(sliced.earlier_slices)),
        )
        .with_columns(
            index_level=base_level
            * F.exp(F.col("opening") + F.sum("ret").over(sliced.so_far)),
            ret_fwd=F.expm1(F.sum("ret").over(forward_window)),
            n_coming=F.count("*").over(forward_window),
        )
        .own_rows()
        .where(F.col("n_coming") == horizon)
        .withColumn("label", (ret_fwd > 1e-10).cast("int"))
        .select("bar_time", "n_symbols", "index_level", "ret_fwd", "label")
    )
