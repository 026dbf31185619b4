"""Cleaning, deduplication and file inspection for the bar archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.numbers import is_finite
from tickflow.functions.times import DAY_S, add_seconds, seconds_between
from tickflow.operators.series import SLICE, Series
from tickflow.schemas import require_columns

_BAR_TYPES = {"bar_time": "timestamp", "symbol": "string", "ma1": "double"}

# The size of a bar file that holds a schema and no rows.
EMPTY_FILE_BYTES = 466


def cast_bar_columns(raw_bars: DataFrame) -> DataFrame:
    """Cast the bar columns that are present to their expected types; invalid values become null."""
    column_types = {
        name: dtype for name, dtype in _BAR_TYPES.items() if name in raw_bars.columns
    }
    return raw_bars.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in column_types.items()}
    )


def clean(raw_bars: DataFrame) -> DataFrame:
    """Drop incomplete bars and exact duplicates; keep conflicting means for a symbol and time."""
    bar_columns = [name for name in _BAR_TYPES if name in raw_bars.columns]
    if not bar_columns:
        raise ValueError(
            f"cleaning needs at least one of the columns {', '.join(_BAR_TYPES)}"
        )
    return cast_bar_columns(raw_bars).select(*bar_columns).dropna().distinct()


def compute_cleaning_stats(raw_bars: DataFrame) -> DataFrame:
    """Return a one-row summary of the rows `clean` removes and the conflicting keys that remain."""
    is_complete = (
        F.col("bar_time").isNotNull()
        & F.col("symbol").isNotNull()
        & F.col("ma1").isNotNull()
        & ~F.isnan("ma1")
    )
    counts_per_key = (
        raw_bars.groupBy(*_BAR_TYPES)
        .agg(F.count("*").alias("copies"))
        .groupBy("bar_time", "symbol")
        .agg(
            F.sum("copies").alias("rows_before"),
            F.sum(F.when(~is_complete, F.col("copies"))).alias("rows_incomplete"),
            F.sum(F.when(is_complete, F.col("copies") - 1)).alias("rows_repeated"),
            F.count_if(is_complete).alias("rows_after"),
        )
    )
    count_columns = ["rows_before", "rows_incomplete", "rows_repeated", "rows_after"]
    return counts_per_key.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in count_columns],
        F.count_if(F.col("rows_after") > 1).alias("conflicting_keys"),
    )


def _is_valid() -> Column:
    return (
        F.col("bar_time").isNotNull() & F.col("symbol").isNotNull() & is_finite("ma1")
    )


def deduplicate_bars(raw_bars: DataFrame) -> DataFrame:
    """Deduplicate bars to one finite mean per symbol and time.

    Keep the bar from the latest file, breaking ties by the highest mean. Without a `file_id`
    column, all bars are treated as coming from one file.
    """
    require_columns(raw_bars, _BAR_TYPES, "a bar series")
    grouped = raw_bars.where(_is_valid()).groupBy("bar_time", "symbol")
    if "file_id" not in raw_bars.columns:
        return grouped.agg(F.max("ma1").alias("ma1"))
    latest_bars = grouped.agg(F.max(F.struct("file_id", "ma1")).alias("winner"))
    return latest_bars.select("bar_time", "symbol", "winner.ma1", "winner.file_id")


def deduplicate_bars_with_counts(raw_bars: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_bars`, also counting source rows and distinct means per bar."""
    return (
        raw_bars.where(_is_valid())
        .groupBy(*_BAR_TYPES)
        .agg(F.max("file_id").alias("file_id"), F.count("*").alias("copies"))
        .groupBy("bar_time", "symbol")
        .agg(
            F.max(F.struct("file_id", "ma1")).alias("winner"),
            F.sum("copies").alias("n_copies"),
            F.count("*").alias("n_values"),
        )
        .select(
            "symbol", "bar_time", "winner.ma1", "winner.file_id", "n_copies", "n_values"
        )
    )


def slice_with_lookback(bars: DataFrame, lookback_s: int) -> Series:
    """Split bars into daily slices that also include the preceding `lookback_s` seconds."""
    epoch_seconds = F.unix_seconds("bar_time")
    return Series.overlapping(
        bars, ["symbol"], ["bar_time"], epoch_seconds, DAY_S, lookback_s
    )


def fill_gaps(bars: DataFrame, step_s: int = 10, max_gap_s: int = 300) -> DataFrame:
    """Forward-fill means every `step_s` seconds, leaving gaps longer than `max_gap_s` unfilled."""
    series = slice_with_lookback(bars, max_gap_s)
    previous_bar = F.lag(F.struct("bar_time", "ma1")).over(series.window)
    gap_s = seconds_between("previous.bar_time", "bar_time")
    n_missing = F.when(gap_s <= max_gap_s, F.ceil(gap_s / step_s) - 1).otherwise(0)

    age_s = F.col("age_s")
    is_filled = age_s > 0
    filled_bar = F.struct(
        add_seconds("previous.bar_time", age_s).alias("bar_time"), "previous.ma1"
    )
    return (
        series.with_columns(previous=previous_bar)
        .own_rows()
        .withColumn(
            "age_s", F.explode(F.sequence(F.lit(0), n_missing * step_s, F.lit(step_s)))
        )
        .withColumn(
            "bar", F.when(is_filled, filled_bar).otherwise(F.struct("bar_time", "ma1"))
        )
        .select(
            "symbol",
            "bar.bar_time",
            "bar.ma1",
            is_filled.alias("is_filled"),
            age_s.cast("int"),
        )
    )


def compute_daily_coverage(bars: DataFrame, step_s: int = 10) -> DataFrame:
    """Compute the bar count, recorded time range and gaps within that range per symbol and day."""
    days = Series.by_day(bars).with_functions(previous="lag(bar_time)")
    gap_s = seconds_between("previous", "bar_time")
    is_gap = gap_s > step_s
    return days.summaries(
        bar_date=F.min(F.to_date("bar_time")),
        n_bars=F.count("*"),
        first_bar=F.min("bar_time"),
        last_bar=F.max("bar_time"),
        n_gaps=F.count_if(is_gap),
        n_missing=F.sum(F.when(is_gap, F.ceil(gap_s / step_s) - 1).otherwise(0)),
        longest_gap_s=F.max(F.when(is_gap, gap_s)),
    ).drop(SLICE)


def select_first_data_files(files: DataFrame, n_files: int = 5) -> DataFrame:
    """Select the first `n_files` non-empty Parquet files in a directory listing, by name."""
    has_rows = F.col("file_name").endswith(".parquet") & (
        F.col("size_bytes") != EMPTY_FILE_BYTES
    )
    return files.where(has_rows).orderBy("file_name", "file_id").limit(n_files)


def filter_to_first_files(
    files: DataFrame, raw_bars: DataFrame, n_files: int = 5
) -> DataFrame:
    """Return the raw bars from the files selected by `select_first_data_files`.

    The few file IDs are collected so that the filter is pushed down to the scan.
    """
    names_by_id = {
        file.file_id: file.file_name
        for file in select_first_data_files(files, n_files).collect()
    }
    file_id = F.col("file_id")
    name_cases = [
        F.when(file_id == selected_id, name)
        for selected_id, name in names_by_id.items()
    ]
    file_name = F.coalesce(*name_cases, F.lit("")).alias("file_name")
    return raw_bars.where(file_id.isin(list(names_by_id))).select(
        file_name, *_BAR_TYPES
    )
