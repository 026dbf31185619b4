"""Incremental feature updates that recompute only the rows affected by new bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.columns import are_defined
from tickflow.functions.times import DAY_S, period_start
from tickflow.operators.archive import deduplicate_bars
from tickflow.operators.features import (
    LOOKAHEAD_BARS,
    LOOKBACK_BARS,
    build_feature_rows,
)
from tickflow.schemas import FEATURE_COLUMNS, FEATURE_TABLE_SCHEMA, FEATURE_VALUES

# Every bar is stored with the source file of its mean, even if its features are incomplete, so
# updates never need to read older archive files. `added_by` is the ID of the load in which the
# bar's features first became complete.
STORED_FEATURES_SCHEMA = f"{FEATURE_TABLE_SCHEMA}, file_id bigint, added_by bigint"

# `n_bars` is a lower bound on the number of bars stored for a symbol on the day starting at `day`.
DAY_COUNTS_SCHEMA = "symbol string, day timestamp, n_bars bigint"

_BAR_KEYS = ["bar_time", "symbol"]
_SYMBOL_DAY_KEYS = ["symbol", "day"]


def build_stored_features(series: DataFrame, load_id: int) -> DataFrame:
    """Build `STORED_FEATURES_SCHEMA` rows; newly complete rows get `load_id` as `added_by`."""
    existing_added_by = ["added_by"] if "added_by" in series.columns else []
    added_by = F.coalesce(
        *existing_added_by,
        F.when(are_defined(FEATURE_VALUES), F.lit(load_id).cast("long")),
    )
    return build_feature_rows(series).select(
        *FEATURE_COLUMNS, "file_id", added_by.alias("added_by")
    )


def count_bars_per_day(series: DataFrame) -> DataFrame:
    """Count bars per symbol and day, returning `DAY_COUNTS_SCHEMA` rows."""
    return (
        _with_day(series).groupBy(*_SYMBOL_DAY_KEYS).agg(F.count("*").alias("n_bars"))
    )


def days_to_read(day_counts: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Return the days `affected` by new bars, plus the days their window frames depend on.

    `day_counts` must list every stored day. Undercounting only causes extra days to be read.
    """
    touched = _with_day(new_bars).select(*_SYMBOL_DAY_KEYS, F.lit(0).alias("n_bars"))
    days = (
        day_counts.withColumn("touched", F.lit(False))
        .unionByName(touched.withColumn("touched", F.lit(True)))
        .groupBy(*_SYMBOL_DAY_KEYS)
        .agg(F.max("n_bars").alias("n_bars"), F.bool_or("touched").alias("touched"))
    )
    window = Window.partitionBy("symbol").orderBy("day")
    return (
        days.withColumn("end", F.sum("n_bars").over(window))
        .withColumn("start", F.col("end") - F.col("n_bars"))
        .withColumn(
            "affected",
            _is_near_flagged_day("touched", behind=LOOKBACK_BARS, ahead=LOOKAHEAD_BARS),
        )
        .withColumn(
            "needed",
            _is_near_flagged_day(
                "affected", behind=LOOKAHEAD_BARS, ahead=LOOKBACK_BARS
            ),
        )
        .where("needed")
        .select(*_SYMBOL_DAY_KEYS, "affected")
    )


def recompute_affected_rows(
    stored: DataFrame, new_bars: DataFrame, days: DataFrame, load_id: int
) -> DataFrame:
    """Recompute features for all bars on the days that `days_to_read` marked as affected."""
    context = _with_day(stored).join(days, _SYMBOL_DAY_KEYS, "semi")
    series = deduplicate_bars(context.select(*new_bars.columns).unionByName(new_bars))
    # Force a sort-merge join: these columns are so small on disk that Spark would otherwise
    # broadcast millions of rows.
    load_ids = context.select(*_BAR_KEYS, "added_by").hint("merge")
    recomputed = _with_day(
        build_stored_features(series.join(load_ids, _BAR_KEYS, "left"), load_id)
    )
    return recomputed.join(days.where("affected"), _SYMBOL_DAY_KEYS, "semi").select(
        *stored.columns
    )


def filter_unaffected_rows(stored: DataFrame, days: DataFrame) -> DataFrame:
    """Return the stored rows that `recompute_affected_rows` does not replace."""
    unaffected = _with_day(stored).join(
        days.where("affected"), _SYMBOL_DAY_KEYS, "anti"
    )
    return unaffected.select(*stored.columns)


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", period_start("bar_time", DAY_S))


def _is_near_flagged_day(flag: str, behind: int, ahead: int) -> Column:
    """Check for a flagged day fewer than `behind` stored bars before or `ahead` after this day."""
    window = Window.partitionBy("symbol")
    last_end = F.max(F.when(F.col(flag), F.col("end"))).over(window.orderBy("day"))
    next_start = F.min(F.when(F.col(flag), F.col("start"))).over(
        window.orderBy(F.desc("day"))
    )
    is_near = (F.col("start") - last_end < behind) | (next_start - F.col("end") < ahead)
    return F.coalesce(is_near, F.lit(False))
