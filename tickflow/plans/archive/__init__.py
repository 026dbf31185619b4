"""Maintenance queries for the bar archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.jobs import bars as jobs
from tickflow.operators import archive
from tickflow.plans import inputs
from tickflow.sources.tables import read_table, table_path
from tickflow.sources.workspace import new_shared_path


def inspect_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the archive's first five non-empty data files."""
    files = read_table(spark, data_dir, "bar_files")
    return archive.filter_to_first_files(files, read_table(spark, data_dir, "raw_bars"))


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive with incomplete and duplicate rows removed."""
    source_path = table_path(data_dir, "raw_bars")
    return jobs.clean_bars(
        spark, source_path, new_shared_path(spark, "clean-bars")
    ).table


def clean_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by cleaning and the conflicts that remain."""
    return archive.compute_cleaning_stats(read_table(spark, data_dir, "raw_bars"))


def bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bars by symbol and time, keeping the latest write."""
    return archive.deduplicate_bars_with_counts(read_table(spark, data_dir, "raw_bars"))


def compact_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a few files per day and return the manifest."""
    source_path = table_path(data_dir, "raw_bars")
    return jobs.compact_bars(
        spark, source_path, new_shared_path(spark, "compacted-bars")
    ).table


def fill_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample bars to a ten-second grid, forward-filling the mean price across short gaps."""
    return archive.fill_gaps(inputs.load_bar_series(spark, data_dir))


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily coverage per symbol to identify what needs backfilling."""
    return archive.compute_daily_coverage(inputs.load_bar_series(spark, data_dir))
