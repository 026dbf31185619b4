"""Column expressions for the long-only trading rule and prediction evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASIS_POINTS = 10_000


def relative_change(start_price: Column, end_price: Column) -> Column:
    """Compute the simple return between two prices, or null if `start_price` is not positive."""
    return F.when(start_price > 0, end_price / start_price - 1)


def is_above(short_ma: Column, long_ma: Column, rel_tol: float = 1e-12) -> Column:
    """Check whether the short moving average exceeds the long one beyond floating-point noise."""
    return short_ma - long_ma > rel_tol * F.abs(long_ma)


def trade_columns(
    threshold: Column | float, fee_bps: Column | float
) -> dict[str, Column]:
    """Build the `signal` and `trade_pnl` columns from `proba_up` and `ret_fwd`.

    Every signal opens its own position, so positions may overlap and returns do not compound.
    """
    trade_signal = signal(threshold)
    net_return = F.col("ret_fwd") - fee_bps / BASIS_POINTS
    return {
        "signal": trade_signal,
        "trade_pnl": F.when(trade_signal == 1, net_return).otherwise(0.0),
    }


def signal(threshold: Column | float) -> Column:
    """Return 1 when `proba_up` is at or above the threshold, otherwise 0."""
    return (F.col("proba_up") >= threshold).cast("int")


def is_correct_prediction(proba_col: str, label_col: str) -> Column:
    """Check whether the predicted class matches the label. A probability of 0.5 maps to class 0."""
    return (F.col(proba_col) > 0.5).cast("int") == F.col(label_col)
