"""Feed quality checks: volume, delivery delay, gaps, outages and price anomalies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.columns import evaluate_once, alias_columns
from tickflow.functions.statistics import QUANTILE_ACCURACY
from tickflow.functions.times import DAY_S, HOUR_S, period_number, period_start
from tickflow.functions.trading import relative_change
from tickflow.operators.series import Series, lag_exprs
from tickflow.operators.streaks import find_streaks
from tickflow.operators.ticks import TICK_ORDER, decode_messages, delay_s
from tickflow.settings import BarSettings

_HTTP_OK = 200

# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8% on distinct counts.
_SKETCH_BITS = 14


def compute_health_metrics(
    messages: DataFrame, period_s: int = 300, settings: BarSettings = BarSettings()
) -> DataFrame:
    """Compute volume, maximum delay and invalid/resent/late/early counts per arrival period."""
    is_valid = F.col("reason").isNull()
    decoded = decode_messages(messages).withColumns(
        {
            "period_start": period_start("arrived_at", period_s),
            "payload": F.when(is_valid, F.col("payload")),
            "symbol": F.when(is_valid, F.col("symbol")),
            "ts": F.when(is_valid, F.timestamp_seconds(F.floor("epoch_s"))),
        }
    )
    counts = {
        "n_messages": F.count("*"),
        "n_invalid": F.count("reason"),
        "n_late": F.count_if(delay_s() > settings.lateness_s),
        "n_early": F.count_if(delay_s() < 0),
    }
    # Grouping sets compute both aggregations in one scan. Counting each payload's first
    # occurrence avoids a self-join to detect duplicates.
    groups = decoded.groupingSets(
        [["period_start", "symbol"], ["payload"]], "period_start", "symbol", "payload"
    ).agg(
        *alias_columns(
            **counts,
            delay_s=F.max(delay_s()),
            first_arrival=F.min_by("arrived_at", "msg_id"),
            is_traffic=F.grouping("payload") == 1,
        )
    )
    is_traffic = F.col("is_traffic")
    periods = groups.groupBy(
        period_start("first_arrival", period_s).alias("period_start")
    ).agg(
        *[F.sum(F.when(is_traffic, F.col(name))).alias(name) for name in counts],
        F.count("symbol").alias("n_symbols"),
        F.count("payload").alias("n_original"),
        F.max(F.when(is_traffic, F.col("delay_s"))).alias("max_delay_s"),
    )
    n_resent = F.col("n_messages") - F.col("n_invalid") - F.col("n_original")
    return periods.select(
        "period_start",
        "n_messages",
        "n_invalid",
        n_resent.alias("n_resent"),
        "n_late",
        "n_early",
        "n_symbols",
        "max_delay_s",
    )


def find_gaps(
    ticks: DataFrame, threshold_s: int = 30, poll_interval_s: int = 10
) -> DataFrame:
    """Find gaps longer than `threshold_s` between a symbol's consecutive ticks."""
    # No such gap fits within a `threshold_s` period, so only its first and last ticks matter.
    periods = ticks.groupBy(period_number("ts", threshold_s), "symbol").agg(
        F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts")
    )
    periods = periods.select("symbol", "gap_end", "last_ts")
    series = Series.by_day(periods, order=["gap_end"]).with_neighbours(before=1)
    gap_s = F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    return (
        series.with_columns(gap_start=F.lag("last_ts").over(series.window))
        .own_rows()
        .where(gap_s > threshold_s)
        .select(
            "symbol",
            "gap_start",
            "gap_end",
            *alias_columns(
                gap_s=gap_s, missed_polls=F.floor(gap_s / poll_interval_s) - 1
            ),
        )
    )


def find_outages(responses: DataFrame) -> DataFrame:
    """Find streaks of failed polls per symbol, with the time of the next successful poll."""
    status = F.col("http_status")
    polls = responses.select(
        "symbol",
        "polled_at",
        "poll_id",
        *alias_columns(
            failed=~status.eqNullSafe(_HTTP_OK), timed_out=status.isNull().cast("int")
        ),
    )
    series = Series.by_range(polls, ["symbol"], ["polled_at", "poll_id"])
    streaks = find_streaks(
        series,
        "failed",
        F.col("failed"),
        n_failed=F.lit(1),
        n_timeouts=F.col("timed_out"),
    )
    return streaks.select(
        F.col("first.poll_id").alias("first_poll_id"),
        "symbol",
        F.col("first.polled_at").alias("started_at"),
        F.col("last.polled_at").alias("last_failed_at"),
        "n_failed",
        "n_timeouts",
        F.col("following.polled_at").alias("recovered_at"),
    )


def _to_tick_series(ticks: DataFrame) -> Series:
    return Series.by_range(
        ticks.select("symbol", *TICK_ORDER, "price"), ["symbol"], TICK_ORDER
    )


def _floor_to_second(epoch_column: str) -> Column:
    return F.timestamp_seconds(F.floor(epoch_column))


def find_stale_prices(ticks: DataFrame, min_duration_s: int = 60) -> DataFrame:
    """Find streaks of ticks where a symbol's price is unchanged for at least `min_duration_s`."""
    is_stale = F.floor("last.epoch_s") - F.floor("first.epoch_s") >= min_duration_s
    return find_streaks(
        _to_tick_series(ticks), "price", is_stale, n_ticks=F.lit(1)
    ).select(
        F.col("first.msg_id").alias("first_msg_id"),
        "symbol",
        _floor_to_second("first.epoch_s").alias("first_ts"),
        _floor_to_second("last.epoch_s").alias("last_ts"),
        "price",
        "n_ticks",
    )


def find_spikes(
    ticks: DataFrame, lookback: int = 21, threshold: float = 0.05
) -> DataFrame:
    """Find ticks whose relative deviation from the rolling median price exceeds `threshold`.

    The median is taken over a history of the symbol's previous `lookback` ticks.
    """
    if lookback % 2 == 0:
        raise ValueError("history must be odd, so that the median is one of the prices")
    lags = lag_exprs("price", lookback)
    lagged = (
        _to_tick_series(ticks)
        .with_neighbours(lookback)
        .with_functions(**lags)
        .own_rows()
    )
    sorted_prices = F.sort_array(F.array(*lags))
    deviation = relative_change(F.col("median_price"), F.col("price"))
    return (
        lagged.where(F.col(f"_lag{lookback}").isNotNull())
        .select(
            "msg_id",
            "symbol",
            _floor_to_second("epoch_s").alias("ts"),
            "price",
            evaluate_once(median_price=sorted_prices[lookback // 2]),
        )
        .withColumn("deviation", deviation)
        .where(F.abs("deviation") > threshold)
    )


def estimate_delay_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 delivery delay per symbol."""
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        delay_s(), [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    percentile_columns = [
        F.col("estimates")[i].alias(f"p{p}_s") for i, p in enumerate(percentiles)
    ]
    per_symbol = ticks.groupBy("symbol").agg(
        *alias_columns(n=F.count("*"), estimates=estimates)
    )
    return per_symbol.select("symbol", "n", *percentile_columns)


def count_dropped_by_lateness(
    ticks: DataFrame, thresholds_s: Sequence[int] = (10, 30, 60, 120, 300, 900, HOUR_S)
) -> DataFrame:
    """Count the ticks per symbol that live bars would drop at each allowed lateness threshold.

    Ticks timestamped after their arrival are always dropped and are excluded from the counts.
    """
    dropped_counts = F.array(
        *[F.count_if(delay_s() > threshold) for threshold in thresholds_s]
    )
    return (
        ticks.where(delay_s() >= 0)
        .groupBy("symbol")
        .agg(
            *alias_columns(
                n_ticks=F.count("*"),
                lateness_s=F.lit(list(thresholds_s)),
                n_lost=dropped_counts,
            )
        )
        .select("symbol", "n_ticks", F.inline(F.arrays_zip("lateness_s", "n_lost")))
        .withColumn("lost_share", F.col("n_lost") / F.col("n_ticks"))
    )


def estimate_distinct_counts(ticks: DataFrame) -> DataFrame:
    """Estimate distinct tick and symbol counts per arrival hour, per day and overall.

    Ticks are scanned once into hourly HyperLogLog sketches, which are merged for coarser grains.
    """
    hourly_sketches = ticks.groupBy(
        period_start("arrived_at", HOUR_S).alias("hour")
    ).agg(
        F.count("*").alias("n_ticks"),
        F.hll_sketch_agg(F.xxhash64("epoch_s", "symbol", "price"), _SKETCH_BITS).alias(
            "ticks"
        ),
        F.hll_sketch_agg("symbol", _SKETCH_BITS).alias("symbols"),
    )
    starts = {
        "hour": F.col("hour"),
        "day": period_start("hour", DAY_S),
        "all": F.timestamp_seconds(F.lit(0)),
    }
    grains = [
        F.struct(*alias_columns(grain=F.lit(g), period_start=start))
        for g, start in starts.items()
    ]
    return (
        hourly_sketches.select("*", F.inline(F.array(*grains)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_ticks").alias("n_ticks"),
            F.hll_sketch_estimate(F.hll_union_agg("ticks")).alias("distinct_ticks"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("distinct_symbols"),
        )
    )


def find_busiest_symbols(ticks: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` symbols by tick count for each arrival hour.

    Counts are exact: partial aggregation and top-N pruning run before their shuffles, so this
    costs no more than a sketch would.
    """
    hour = period_start("arrived_at", HOUR_S).alias("hour_start")
    counts = ticks.groupBy(hour, "symbol").agg(F.count("*").alias("est_ticks"))
    totals = counts.groupBy("hour_start").agg(F.sum("est_ticks").alias("hour_ticks"))
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.desc("est_ticks"), "symbol"
    )
    return (
        counts.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(totals, "hour_start")
        .select("hour_start", "place", "hour_ticks", "symbol", "est_ticks")
    )
