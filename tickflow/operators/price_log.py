"""Formatting, parsing, lookups and reconciliation for the CSV price log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.columns import evaluate_once
from tickflow.functions.numbers import is_finite, parse_number, format_two_decimals
from tickflow.functions.times import HOUR_S, format_log_time, parse_log_time
from tickflow.operators.series import Series
from tickflow.schemas import PRICE_LOG_CSV_SCHEMA, column_names
from tickflow.sources.price_logs import HEADER

_FIELDS = column_names(PRICE_LOG_CSV_SCHEMA)

# Prices from two collectors match within half a cent (the log's rounding error) plus 0.5%.
_ABSOLUTE_TOLERANCE = 0.005
_RELATIVE_TOLERANCE = 0.005


def format_log_entries(prices: DataFrame, time_col: str) -> DataFrame:
    """Format prices as the log's three string fields."""
    return prices.select(
        format_log_time(time_col).alias("timestamp"),
        "symbol",
        format_two_decimals(F.col("price")).alias("price"),
    )


def _split_lines(lines: DataFrame) -> DataFrame:
    """Parse each line according to `PRICE_LOG_CSV_SCHEMA`.

    Quotes are treated as literal characters, so an unbalanced quote corrupts only its own line.
    If a dialect-aware reader has already populated a line's `fields`, those are used instead.
    """
    presplit_cols = ["given"] if "fields" in lines.columns else []
    fields = F.coalesce(*presplit_cols, F.split("line_text", ","))
    field_by_name = {name: F.get("fields", index) for index, name in enumerate(_FIELDS)}
    price = F.when(
        F.size("fields") == len(_FIELDS), parse_number(field_by_name["price"])
    )
    tokenized = lines.withColumnRenamed("fields", "given").select(
        "*", evaluate_once(fields=fields)
    )
    return tokenized.select(
        "line_id",
        "line_text",
        field_by_name["timestamp"].alias("logged_at"),
        field_by_name["symbol"].alias("symbol"),
        evaluate_once(ts=parse_log_time(field_by_name["timestamp"]), price=price),
    )


def _is_valid() -> Column:
    is_complete = F.col("ts").isNotNull() & (F.col("symbol") != "") & is_finite("price")
    return F.coalesce(is_complete, F.lit(False))


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Return typed rows for lines with a valid timestamp, a non-empty symbol and a finite price."""
    return (
        _split_lines(lines)
        .where(_is_valid())
        .select("line_id", "ts", "symbol", "price")
    )


def filter_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, excluding headers."""
    is_malformed = ~_is_valid() & (F.col("line_text") != HEADER)
    return _split_lines(lines).where(is_malformed).select("line_id", "line_text")


def flag_duplicates(entries: DataFrame) -> DataFrame:
    """Add `is_repeat`: whether an earlier line has the same timestamp, symbol and price.

    First occurrences are joined back on the unique `line_id`, so duplicates cannot skew the join.
    """
    first_occurrences = (
        entries.groupBy("ts", "symbol", "price")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id", F.lit(False).alias("is_repeat"))
    )
    return entries.join(first_occurrences, "line_id", "left").fillna(
        {"is_repeat": True}
    )


def get_last_entry(lines: DataFrame) -> DataFrame:
    """Return the last line in file order with a finite price; other fields are not validated."""
    priced_lines = _split_lines(lines).where(is_finite("price"))
    last_line = priced_lines.orderBy(F.desc("line_id")).limit(1)
    return last_line.select("line_id", "logged_at", "symbol", "price")


def get_latest_per_symbol(entries: DataFrame) -> DataFrame:
    """Return each symbol's latest entry by event time, and its age relative to the latest overall."""
    latest = (
        entries.groupBy("symbol")
        .agg(F.max(F.struct("ts", "line_id", "price")).alias("entry"))
        .select("symbol", "entry.line_id", "entry.ts", "entry.price")
    )
    max_ts = latest.select(F.max("ts")).scalar()
    return latest.withColumn("age_s", F.unix_seconds(max_ts) - F.unix_seconds("ts"))


def reconcile(entries: DataFrame, ticks: DataFrame, tolerance_s: int = 10) -> DataFrame:
    """Compare each entry with its symbol's nearest tick within `tolerance_s` seconds."""
    nearest_ticks = _find_nearest_ticks(
        entries.select("symbol", "ts"), ticks, tolerance_s
    )
    log_price = F.col("log_price")
    tick_price = F.col("tick_price")
    price_tolerance = _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * F.abs(tick_price)
    is_match = F.abs(log_price - tick_price) <= price_tolerance
    verdict = (
        F.when(tick_price.isNull(), "unmatched")
        .when(is_match, "agrees")
        .otherwise("differs")
    )
    return (
        entries.withColumnRenamed("price", "log_price")
        .join(nearest_ticks, ["symbol", "ts"], "left")
        .select(
            "line_id", "log_price", "msg_id", "tick_price", verdict.alias("verdict")
        )
    )


def _find_nearest_ticks(
    lookup_keys: DataFrame, ticks: DataFrame, tolerance_s: int
) -> DataFrame:
    """Find the nearest tick within `tolerance_s` of each (symbol, ts); ties go to the earlier tick.

    Only the first tick in each second can match, so ticks are reduced to one row per second.
    """
    per_second = (
        ticks.unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy("symbol", "ts")
        .agg(
            F.min("msg_id").alias("msg_id"),
            F.min_by("price", "msg_id").alias("tick_price"),
            F.bool_or(F.isnull("msg_id")).alias("is_asked"),
        )
        .withColumn("second", F.unix_seconds("ts"))
    )
    second = F.col("second")
    timeline = Series.overlapping(
        per_second,
        ["symbol"],
        ["second"],
        second,
        HOUR_S,
        before=tolerance_s,
        after=tolerance_s,
    )
    tick = F.when(F.isnotnull("msg_id"), F.struct("second", "msg_id", "tick_price"))
    forward_window = timeline.window.rangeBetween(1, tolerance_s)
    later_is_nearer = F.col("later.second") - second < second - F.col("earlier.second")
    nearest = F.when(later_is_nearer, F.col("later")).otherwise(
        F.coalesce("earlier", "later")
    )
    return (
        timeline.with_columns(
            earlier=F.last(tick, ignorenulls=True).over(timeline.so_far),
            later=F.first(tick, ignorenulls=True).over(forward_window),
        )
        .own_rows()
        .withColumn("tick", nearest)
        .where(
            F.col("is_asked") & (F.abs(F.col("tick.second") - second) <= tolerance_s)
        )
        .select("symbol", "ts", "tick.msg_id", "tick.tick_price")
    )
