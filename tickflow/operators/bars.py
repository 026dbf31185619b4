"""Batch aggregation of ticks into sliding-window mean bars and OHLC candles.

Ticks are pre-aggregated into panes, one per symbol and slide interval, and only the panes are
replicated across overlapping bars. After the first shuffle, a symbol has at most one row per slide
interval, regardless of its tick volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.columns import alias_columns
from tickflow.functions.times import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    period_number,
    period_start,
    add_seconds,
)
from tickflow.operators.series import Series
from tickflow.operators.ticks import TICK_ORDER, delay_s, is_on_time
from tickflow.settings import BarSettings
from tickflow.sources.workspace import materialize

MINUTE_BARS = BarSettings(width_s=MINUTE_S, slide_s=10)
HOUR_BARS = BarSettings(width_s=HOUR_S, slide_s=600)

REPAIRABLE_BARS_SCHEMA = (
    "symbol string, bar_time timestamp, "
    "on_time_ticks bigint, on_time_sum double, late_ticks bigint, late_sum double"
)

_BARS_PER_BLOCK = 360


def _aggregate_panes(
    ticks: DataFrame, settings: BarSettings, **aggregates: Column
) -> DataFrame:
    pane = period_number("ts", settings.slide_s).alias("pane")
    return ticks.groupBy(pane, "symbol").agg(*alias_columns(**aggregates))


def _merge_panes_into_bars(
    panes: DataFrame, settings: BarSettings, **aggregates: Column
) -> DataFrame:
    """Aggregate the panes of each bar.

    Panes are shuffled once into blocks of consecutive bars and only then exploded per bar.
    """
    panes_per_bar = settings.width_s // settings.slide_s
    pane = F.col("pane")
    blocks = F.sequence(
        F.floor((pane - panes_per_bar + 1) / _BARS_PER_BLOCK),
        F.floor(pane / _BARS_PER_BLOCK),
    )
    return (
        panes.withColumn("block", F.explode(blocks))
        .repartition("symbol", "block")
        .withColumn(
            "bar",
            F.explode(F.array(*[pane - offset for offset in range(panes_per_bar)])),
        )
        .where(F.floor(F.col("bar") / _BARS_PER_BLOCK) == F.col("block"))
        .withColumn("bar_time", F.timestamp_seconds(F.col("bar") * settings.slide_s))
        .groupBy("symbol", "block", "bar_time")
        .agg(*alias_columns(**aggregates))
        .drop("block")
    )


def _tick_totals() -> dict[str, Column]:
    return {"n_ticks": F.count("price"), "price_sum": F.sum("price")}


def _merged_totals() -> dict[str, Column]:
    return {"n_ticks": F.sum("n_ticks"), "price_sum": F.sum("price_sum")}


def mean_price() -> Column:
    """Compute `ma1` from a bar's price sum and tick count."""
    return F.try_divide("price_sum", "n_ticks").alias("ma1")


def compute_bar_totals(
    ticks: DataFrame, settings: BarSettings = MINUTE_BARS
) -> DataFrame:
    """Compute the tick count and price sum of each non-empty bar, for incremental updates."""
    panes = _aggregate_panes(
        ticks, settings, **_tick_totals(), updated_at=F.max("arrived_at")
    )
    return _merge_panes_into_bars(
        panes, settings, **_merged_totals(), updated_at=F.max("updated_at")
    )


def add_bar_totals(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Merge two sets of bar totals by symbol and bar time."""
    aggregates = alias_columns(**_merged_totals(), updated_at=F.max("updated_at"))
    return stored.unionByName(more).groupBy("symbol", "bar_time").agg(*aggregates)


def build_multi_width_bars(
    ticks: DataFrame, bar_settings: Sequence[BarSettings] = (MINUTE_BARS, HOUR_BARS)
) -> DataFrame:
    """Build bars of several widths in one pass. Each slide must be a multiple of the first."""
    finest = bar_settings[0]
    if any(settings.slide_s % finest.slide_s for settings in bar_settings):
        raise ValueError("every slide must be a multiple of the first")
    base_panes = _aggregate_panes(ticks, finest, **_tick_totals())

    def build_bars(settings: BarSettings) -> DataFrame:
        panes = base_panes
        if settings.slide_s > finest.slide_s:
            pane = F.floor(F.col("pane") / (settings.slide_s // finest.slide_s)).alias(
                "pane"
            )
            panes = base_panes.groupBy(pane, "symbol").agg(
                *alias_columns(**_merged_totals())
            )
        return _merge_panes_into_bars(panes, settings, **_merged_totals()).select(
            F.lit(settings.width_s).alias("width_s"),
            "symbol",
            "bar_time",
            add_seconds("bar_time", settings.width_s).alias("bar_end"),
            "n_ticks",
            mean_price(),
        )

    return reduce(DataFrame.unionByName, map(build_bars, bar_settings))


def exact_price() -> Column:
    """Cast the price to eight decimal places so that `exact_sum` has no floating-point error."""
    return F.col("price").try_cast("decimal(38,8)")


def exact_mean_price() -> Column:
    """Compute `ma1` from `exact_sum` to eight decimal places, so that equal means compare equal.

    Means too large for a decimal fall back to floating point, as they have no fraction to preserve.
    """
    exact_mean = (
        F.try_divide("exact_sum", "n_ticks").cast("decimal(38,8)").cast("double")
    )
    float_mean = F.try_divide("price_sum", "n_ticks")
    return F.coalesce(F.when(F.abs(float_mean) < 1e16, exact_mean), float_mean).alias(
        "ma1"
    )


def build_closed_bars(
    ticks: DataFrame, settings: BarSettings = MINUTE_BARS
) -> DataFrame:
    """Build the bars the streaming job would have emitted after these ticks, with exact means."""
    on_time_ticks = ticks.where(is_on_time(settings))
    aggregates = {
        **_tick_totals(),
        "exact_sum": F.try_sum(exact_price()),
        "last_ts": F.max("ts"),
    }
    panes = materialize(_aggregate_panes(on_time_ticks, settings, **aggregates))
    max_event_time = panes.select(F.max("last_ts")).scalar()
    bars = _merge_panes_into_bars(
        panes, settings, **_merged_totals(), exact_sum=F.try_sum("exact_sum")
    )
    closed_bars = bars.where(
        add_seconds("bar_time", settings.closes_after_s) <= max_event_time
    )
    return closed_bars.select("bar_time", "symbol", exact_mean_price())


def aggregate_on_time_ticks(
    ticks: DataFrame, settings: BarSettings = MINUTE_BARS
) -> DataFrame:
    """Compute the on-time totals for `REPAIRABLE_BARS_SCHEMA`."""
    totals = compute_bar_totals(ticks.where(is_on_time(settings)), settings).drop(
        "updated_at"
    )
    return totals.withColumnsRenamed(
        {"n_ticks": "on_time_ticks", "price_sum": "on_time_sum"}
    )


def aggregate_late_ticks(
    ticks: DataFrame, settings: BarSettings = MINUTE_BARS
) -> DataFrame:
    """Compute late-tick totals, kept in separate columns so that merging them is idempotent."""
    totals = compute_bar_totals(
        ticks.where(delay_s() > settings.lateness_s), settings
    ).drop("updated_at")
    return totals.withColumnsRenamed({"n_ticks": "late_ticks", "price_sum": "late_sum"})


def repaired_bars(stored: DataFrame) -> DataFrame:
    """Compute the means of `REPAIRABLE_BARS_SCHEMA` rows before and after including late ticks."""
    outcome = (
        F.when(F.col("late_ticks").isNull(), "kept")
        .when(F.col("on_time_ticks").isNull(), "inserted")
        .otherwise("updated")
    )
    totals = {
        "n_ticks": F.zeroifnull("on_time_ticks") + F.zeroifnull("late_ticks"),
        "price_sum": F.zeroifnull("on_time_sum") + F.zeroifnull("late_sum"),
    }
    return stored.withColumns(totals).select(
        "symbol",
        "bar_time",
        "n_ticks",
        mean_price(),
        F.try_divide("on_time_sum", "on_time_ticks").alias("ma1_before"),
        outcome.alias("outcome"),
    )


def with_known_bar(ticks: DataFrame, settings: BarSettings = MINUTE_BARS) -> DataFrame:
    """As-of join each tick to its symbol's latest bar that had closed by the tick's time.

    All ticks in the slot between two closing times match the same bar. It is looked up once per
    slot by forward-filling a timeline of slots and bars, so the ticks need only an equi-join.
    """
    slot = period_start(add_seconds("ts", -settings.closes_after_s), settings.slide_s)
    slotted_ticks = materialize(
        ticks.select(
            "msg_id",
            "symbol",
            "ts",
            "price",
            *alias_columns(slot=slot, on_time=is_on_time(settings)),
        )
    )
    panes = _aggregate_panes(slotted_ticks.where("on_time"), settings, **_tick_totals())
    bars = _merge_panes_into_bars(panes, settings, **_merged_totals())
    timeline = materialize(
        bars.select("symbol", F.col("bar_time").alias("slot"), mean_price())
        .unionByName(slotted_ticks.select("symbol", "slot"), allowMissingColumns=True)
        .groupBy("symbol", "slot")
        .agg(F.max("ma1").alias("ma1"))
    )
    bar = F.when(
        F.col("ma1").isNotNull(), F.struct(F.col("slot").alias("bar_time"), "ma1")
    )
    latest_bars = (
        Series.by_day(timeline, order=["slot"]).with_last_known(bar=bar).own_rows()
    )
    return slotted_ticks.join(
        latest_bars.select("symbol", "slot", "bar"), ["symbol", "slot"], "left"
    ).select("msg_id", "symbol", "ts", "price", "bar.bar_time", "bar.ma1")


def _build_base_candles(ticks: DataFrame, width_s: int) -> DataFrame:
    sortable_tick = F.struct(*TICK_ORDER, "price")
    return ticks.groupBy(
        period_start("ts", width_s).alias("candle_time"), "symbol"
    ).agg(
        F.min(sortable_tick).alias("open"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(sortable_tick).alias("close"),
        F.count("*").alias("n_ticks"),
    )


def build_candles(
    ticks: DataFrame, widths_s: Sequence[int] = (MINUTE_S, HOUR_S, DAY_S)
) -> DataFrame:
    """Build OHLC candles. Each width rolls up the previous one and must be a multiple of it."""
    if any(next_width % width for width, next_width in zip(widths_s, widths_s[1:])):
        raise ValueError("every width must be a multiple of the one before")
    levels = [_build_base_candles(ticks, widths_s[0])]
    for width_s in widths_s[1:]:
        candle_time = period_start("candle_time", width_s).alias("candle_time")
        levels.append(
            levels[-1]
            .groupBy(candle_time, "symbol")
            .agg(
                F.min("open").alias("open"),
                F.max("high_price").alias("high_price"),
                F.min("low_price").alias("low_price"),
                F.max("close").alias("close"),
                F.sum("n_ticks").alias("n_ticks"),
            )
        )
    candle_dfs = [
        level.withColumn("width_s", F.lit(width))
        for level, width in zip(levels, widths_s)
    ]
    return reduce(DataFrame.unionByName, candle_dfs).select(
        "width_s",
        "symbol",
        "candle_time",
        F.col("open.price").alias("open_price"),
        "high_price",
        "low_price",
        F.col("close.price").alias("close_price"),
        "n_ticks",
    )


def find_top_movers(ticks: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` symbols by absolute percentage price change within each hour."""
    hourly_changes = _build_base_candles(
        ticks.where(F.col("price") > 0), HOUR_S
    ).select(
        F.col("candle_time").alias("hour_start"),
        "symbol",
        F.col("open.price").alias("first_price"),
        F.col("close.price").alias("last_price"),
        (F.col("close.price") / F.col("open.price") - 1).alias("pct_change"),
    )
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.abs("pct_change").desc(), "symbol"
    )
    return (
        hourly_changes.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(
            "hour_start", "place", "symbol", "first_price", "last_price", "pct_change"
        )
    )
