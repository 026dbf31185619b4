"""Build the feature table: price changes, rolling statistics, crossover and forward label per bar.

Rolling sums are computed from lagged columns, as differences from the current bar. This is three
times faster than sliding window aggregates, preserves precision for small moves at high prices,
and gives a standard deviation of exactly 0 when the price is constant over the window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.columns import are_defined, computed_apart, alias_sql_exprs
from tickflow.functions.trading import is_above, relative_change
from tickflow.operators.series import Series, lag_exprs
from tickflow.schemas import FEATURE_COLUMNS, FEATURE_VALUES

# Window lengths include the current bar. The column suffixes 10 and 20 count only preceding bars.
NEAR_BARS = 6
SHORT_BARS = 11
LONG_BARS = 21

# Range of bars a feature row depends on. The oldest change in the long window needs one extra bar.
LOOKBACK_BARS = LONG_BARS
LOOKAHEAD_BARS = 3


def build_feature_table(series: DataFrame) -> DataFrame:
    """Build the feature table. Input bars must be unique per symbol and time."""
    return filter_complete_rows(build_feature_rows(series))


def filter_complete_rows(feature_rows: DataFrame) -> DataFrame:
    """Keep rows with no missing feature values."""
    return feature_rows.selectExpr(*FEATURE_COLUMNS).where(are_defined(FEATURE_VALUES))


def build_feature_rows(series: DataFrame) -> DataFrame:
    """Build one feature row per bar, preserving any other columns of `series`.

    Undefined features are null. Windows are row-based and ignore time gaps.
    """
    return _compute_features(
        _with_window_columns(Series.by_day(series), series.columns), series.columns
    )


def build_feature_series(bars: Series) -> Series:
    """Like `build_feature_rows`, but keep the slices of `bars` to avoid a downstream shuffle."""
    columns, keys = bars.rows.columns, bars.slice_keys
    return replace(
        bars,
        rows=_compute_features(
            _with_window_columns(bars, columns, keys), columns, keys
        ),
    )


def _compute_features(
    windowed: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    ma1, ma1_prev = F.col("ma1"), F.col("ma1_prev")
    features = {
        "ma1_diff": ma1 - ma1_prev,
        "ma1_pct": relative_change(ma1_prev, ma1),
        "ma1_mean_6": ma1 - F.col("above_mean_6"),
        "zscore_6": F.try_divide("above_mean_6", "ma1_std_6"),
        "ma_long_20": F.col("ma1_mean_20"),
        "ma_cross": is_above(F.col("ma_short_10"), F.col("ma1_mean_20")).cast("int"),
        "label_up3": (F.col("ma1_fwd3") > ma1).cast("int"),
    }
    extra_columns = [name for name in columns if name not in FEATURE_COLUMNS]
    return computed_apart(
        windowed.withColumns(features).selectExpr(*FEATURE_COLUMNS, *extra_columns),
        keys,
    )


def _with_window_columns(
    bars: Series, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Select `columns` along with the lag, lead and rolling statistic columns."""
    lagged = (
        bars.with_neighbours(LOOKBACK_BARS, LOOKAHEAD_BARS)
        .with_functions(
            bar_no="row_number()",
            ma1_fwd3=f"lead(ma1, {LOOKAHEAD_BARS})",
            **lag_exprs("ma1", LOOKBACK_BARS),
        )
        .without_neighbours()
        .rows
    )
    statistics = alias_sql_exprs(
        ma1_prev="_lag1",
        above_mean_6=_diff_from_mean_expr(NEAR_BARS),
        ma1_std_6=_sample_stddev_expr(NEAR_BARS),
        ma_short_10=f"ma1 - {_diff_from_mean_expr(SHORT_BARS)}",
        ma1_mean_20=f"ma1 - {_diff_from_mean_expr(LONG_BARS)}",
        ma1_std_20=_sample_stddev_expr(LONG_BARS),
    )
    return (
        lagged.selectExpr(
            "*", *alias_sql_exprs(vol_20=_mean_absolute_change_expr(LONG_BARS))
        )
        .transform(computed_apart, keys)
        .selectExpr(*columns, "ma1_fwd3", "vol_20", *statistics)
    )


def _lag_diff_exprs(n_bars: int) -> list[str]:
    """Build SQL expressions for `ma1` minus each lag in the window, or 0 if the lag is null."""
    return [f"coalesce(ma1 - _lag{offset}, 0D)" for offset in range(1, n_bars)]


def _diff_from_mean_expr(n_bars: int) -> str:
    return f"({' + '.join(_lag_diff_exprs(n_bars))}) / least(bar_no, {n_bars})"


def _sample_stddev_expr(n_bars: int) -> str:
    count = f"least(bar_no, {n_bars})"
    total = f"({' + '.join(_lag_diff_exprs(n_bars))})"
    sum_squares = " + ".join(f"{diff} * {diff}" for diff in _lag_diff_exprs(n_bars))
    return f"sqrt(try_divide({sum_squares} - {total} * {total} / {count}, {count} - 1))"


def _mean_absolute_change_expr(n_bars: int) -> str:
    price_columns = ["ma1", *lag_exprs("ma1", n_bars)]
    pairs = list(zip(price_columns, price_columns[1:]))
    total = " + ".join(
        f"if({prev} > 0D, abs({curr} / {prev} - 1D), 0D)" for curr, prev in pairs
    )
    count = " + ".join(f"if({prev} > 0D, 1D, 0D)" for _, prev in pairs)
    return f"try_divide({total}, {count})"
