"""Market analysis queries over the bar archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.models.regimes import with_regimes
from tickflow.operators import crossovers, market
from tickflow.plans import inputs


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility and drift per symbol and day."""
    return market.compute_daily_volatility(inputs.load_bar_series(spark, data_dir))


def return_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of bar returns to guide the choice of label horizon."""
    return market.compute_autocorrelation(inputs.load_bar_series(spark, data_dir))


def symbol_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of one-minute returns for symbols with overlapping data."""
    return market.compute_symbol_correlation(inputs.load_bar_series(spark, data_dir))


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into the connected components of their correlation graph."""
    return market.find_correlated_groups(inputs.load_bar_series(spark, data_dir))


def market_index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all symbols into a market index and label it as a single time series."""
    return market.build_market_index(inputs.load_bar_series(spark, data_dir))


def crossover_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers between each symbol's short and long moving averages."""
    return crossovers.find_crossover_events(inputs.load_bar_series(spark, data_dir))


def crossover_grid_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the crossover strategy over a grid of window sizes, as a baseline for models."""
    return crossovers.run_grid_backtest(inputs.load_bar_series(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ten-minute blocks across all symbols by activity and trend."""
    return with_regimes(
        market.compute_block_activity(inputs.load_bar_series(spark, data_dir))
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's market beta, a measure of its non-diversifiable risk."""
    return market.compute_market_betas(inputs.load_bar_series(spark, data_dir))
