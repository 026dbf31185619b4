"""Timestamp bucketing, parsing and formatting. Strings use the session time zone (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400
MICROS_PER_S = 1_000_000

_LOG_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def period_number(time: Column | str, period_s: Column | int) -> Column:
    """Return the index of the period containing `time`, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(time) / period_s)


def period_start(time: Column | str, period_s: Column | int) -> Column:
    """Truncate `time` to the start of its epoch-aligned period."""
    return F.timestamp_seconds(period_number(time, period_s) * period_s)


def month_start(time: Column | str) -> Column:
    """Return the first day of the month containing `time`, as a date."""
    return F.trunc(F.to_date(time), "month")


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add an integer number of seconds to `time`."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("long") * MICROS_PER_S
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_S


def format_epoch(time: Column | str) -> Column:
    """Format a timestamp as Unix epoch seconds in fixed-point notation with six decimals."""
    seconds = F.unix_micros(time).cast("decimal(20,0)") / MICROS_PER_S
    return seconds.cast("decimal(20,6)").cast("string")


def format_log_time(time: Column | str) -> Column:
    """Format a timestamp for the price log, e.g. `2025-03-11 00:00:07`."""
    return F.date_format(time, "yyyy-MM-dd HH:mm:ss")


def parse_log_time(text: Column) -> Column:
    """Parse `format_log_time` output, returning null for other formats and invalid timestamps."""
    return F.when(text.rlike(_LOG_TIME_PATTERN), text.try_cast("timestamp"))


def format_iso_time(time: Column) -> Column:
    """Format as ISO 8601, e.g. `2019-03-04T05:06:07`, with fractional seconds only if nonzero."""
    return F.replace(time.cast("string"), F.lit(" "), F.lit("T"))
