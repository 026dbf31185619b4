"""Moving average crossover detection and backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.columns import alias_columns
from tickflow.functions.trading import BASIS_POINTS, is_above
from tickflow.operators.features import LONG_BARS, SHORT_BARS
from tickflow.operators.series import Series
from tickflow.sources.workspace import materialize

_BLOCK_BARS = 10
_STRATEGY_KEYS = ["symbol", "short_bars", "long_bars"]


def _with_moving_averages(series: DataFrame, lengths: Sequence[int]) -> Series:
    """Add a `mean_<length>` column per length, valid for each bar and its preceding bar.

    Spark recomputes a sliding window sum for every row, so long windows are built from
    the lagged sums of short blocks.
    """
    bars = Series.by_day(series).with_neighbours(max(lengths))
    window = bars.window
    block_lengths = {_BLOCK_BARS, *(length % _BLOCK_BARS for length in lengths)} - {0}
    block_sums = {
        f"sum_{length}": F.sum("ma1").over(window.rowsBetween(1 - length, 0))
        for length in sorted(block_lengths)
    }

    def moving_average(length: int) -> Column:
        blocks = [
            F.lag(f"sum_{min(_BLOCK_BARS, length - offset)}", offset, 0.0).over(window)
            for offset in range(0, length, _BLOCK_BARS)
        ]
        return sum(blocks) / F.least("bar_no", F.lit(length))

    summed = bars.with_columns(bar_no=F.row_number().over(window), **block_sums)
    return summed.with_columns(
        **{f"mean_{length}": moving_average(length) for length in lengths}
    )


def crossings(
    series: DataFrame,
    length_pairs: Sequence[tuple[int, int]] = ((SHORT_BARS, LONG_BARS),),
) -> DataFrame:
    """Return bars where the short moving average crosses the long one, either `up` or `down`.

    `length_pairs` lists (short, long) window lengths in bars; all are evaluated in one pass.
    """
    bars = _with_moving_averages(
        series, sorted({length for pair in length_pairs for length in pair})
    )

    def detect_crossover(short_bars: int, long_bars: int) -> Column:
        short_ma = F.col(f"mean_{short_bars}")
        long_ma = F.col(f"mean_{long_bars}")
        above = is_above(short_ma, long_ma)
        fields = alias_columns(
            short_bars=F.lit(short_bars),
            long_bars=F.lit(long_bars),
            direction=F.when(above, "up").otherwise("down"),
            ma_short=short_ma,
            ma_long=long_ma,
        )
        return F.when(above != F.lag(above).over(bars.window), F.struct(*fields))

    detected = bars.with_columns(
        crossings=F.array(*[detect_crossover(*pair) for pair in length_pairs])
    ).own_rows()
    events = detected.select(*series.columns, F.inline("crossings"))
    return events.where(F.col("direction").isNotNull())


def find_crossover_events(series: DataFrame) -> DataFrame:
    """Return crossovers of the two moving averages used in the feature table."""
    return crossings(series).select(
        "symbol", "bar_time", "direction", "ma1", "ma_short", "ma_long"
    )


def run_grid_backtest(
    series: DataFrame,
    short_bars: Sequence[int] = (6, 11),
    long_bars: Sequence[int] = (21, 61, 181),
    fee_bps: float = 1.0,
) -> DataFrame:
    """Backtest each length pair, buying on upward crossovers and selling on downward ones."""
    length_pairs = list(product(short_bars, long_bars))
    events = crossings(series, length_pairs).select(
        *_STRATEGY_KEYS, "bar_time", "direction", "ma1"
    )
    event_series = Series.by_day(materialize(events), _STRATEGY_KEYS).with_neighbours(
        after=1
    )
    entry_price = F.col("ma1")
    exit_price = F.col("exit_price")
    trades = (
        event_series.with_columns(exit_price=F.lead("ma1").over(event_series.window))
        .own_rows()
        .where(
            (F.col("direction") == "up") & (entry_price > 0) & exit_price.isNotNull()
        )
    )

    # A placeholder row per symbol and strategy keeps strategies with no trades in the result.
    grid = [
        F.struct(*alias_columns(short_bars=F.lit(a), long_bars=F.lit(b)))
        for a, b in length_pairs
    ]
    placeholders = (
        series.select("symbol").distinct().select("symbol", F.inline(F.array(*grid)))
    )
    return (
        trades.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*_STRATEGY_KEYS)
        .agg(
            F.count(exit_price).alias("trades"),
            F.count_if(exit_price > entry_price).alias("wins"),
            F.zeroifnull(
                F.sum(exit_price / entry_price - 1 - fee_bps / BASIS_POINTS)
            ).alias("pnl"),
        )
    )
