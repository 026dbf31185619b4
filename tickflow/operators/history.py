"""Consolidate prices from multiple origins into a history with one row per symbol and second.

Each origin is stored in separate columns. Merging an origin overwrites only its own columns,
so merges are idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import period_start

# In priority order, most trusted first.
ORIGINS = ("topic", "poll", "log")

STORED_HISTORY_SCHEMA = "symbol string, ts timestamp, " + ", ".join(
    f"{origin}_price double, {origin}_count bigint" for origin in ORIGINS
)


def aggregate_per_second(
    observations: DataFrame, origin: str, time_column: str, sequence_column: str
) -> DataFrame:
    """Aggregate an origin per symbol and second, keeping the latest price by `sequence_column`."""
    return observations.groupBy("symbol", period_start(time_column, 1).alias("ts")).agg(
        F.max_by("price", sequence_column).alias(f"{origin}_price"),
        F.count("*").alias(f"{origin}_count"),
    )


def select_preferred_prices(stored: DataFrame) -> DataFrame:
    """Select the price from the highest-priority available origin for each symbol and second."""
    prices = {origin: F.col(f"{origin}_price") for origin in ORIGINS}
    available_origins = [
        F.when(price.isNotNull(), origin) for origin, price in prices.items()
    ]
    return stored.select(
        "symbol",
        "ts",
        F.coalesce(*prices.values()).alias("price"),
        F.coalesce(*available_origins).alias("origin"),
        sum(F.zeroifnull(f"{origin}_count") for origin in ORIGINS).alias(
            "n_observations"
        ),
    )
