"""Jobs that build and incrementally update the feature table."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.functions.columns import are_defined
from tickflow.functions.times import month_start
from tickflow.jobs import PREVIEW_ROWS, Report, preview_rows, report
from tickflow.operators import feature_updates
from tickflow.operators.archive import deduplicate_bars, cast_bar_columns
from tickflow.operators.features import filter_complete_rows, build_feature_table
from tickflow.settings import BarColumns
from tickflow.sources import folders
from tickflow.sources.merged_table import MergedTable, upsert_by
from tickflow.sources.tables import (
    read_bar_archive,
    read_month_partitions,
    read_parquet,
    read_stored_bars,
    rename_bar_columns,
    write_by_month,
)
from tickflow.sources.workspace import materialize, materialize_to_parquet


def build_features(
    spark: SparkSession, source: str, output: str, columns: BarColumns = BarColumns()
) -> Report:
    """Build the feature table from stored bars and overwrite `output`, partitioned by month.

    The time, symbol and price columns keep their source names.
    """
    folders.require_disjoint_paths(spark, source, output)
    bars_df = read_stored_bars(spark, source)
    column_mapping = columns.stored_names(bars_df.columns)
    derived_df = build_feature_table(
        deduplicate_bars(cast_bar_columns(rename_bar_columns(bars_df, columns)))
    )
    features_df = write_by_month(
        derived_df.withColumnsRenamed(column_mapping),
        column_mapping["bar_time"],
        output,
    )
    sort_columns = column_mapping["bar_time"], column_mapping["symbol"]
    month_dfs = read_month_partitions(spark, output, features_df.schema)
    earliest_rows = (
        row
        for month_df in month_dfs
        for row in preview_rows(month_df.orderBy(*sort_columns))
    )
    return report(
        "build_features",
        features_df,
        earliest=list(islice(earliest_rows, PREVIEW_ROWS)),
    )


def update_features(
    spark: SparkSession,
    source: str,
    output: str,
    listing: str | None = None,
    written_before: str | None = None,
) -> Report:
    """Incrementally merge unprocessed bar files into the feature table at `output`.

    Given a file `listing`, only files written before `written_before` are loaded.
    The reported `load` is the minimum id of the new files.
    """
    if (listing is None) != (written_before is None):
        raise ValueError("listing and written_before go together")
    loaded_files_path = folders.make_folder(spark, f"{output}/loaded_files")
    bars_df = cast_bar_columns(read_bar_archive(spark, source))
    loaded_files_df = read_parquet(spark, loaded_files_path, "file_id bigint")
    new_files_df = (
        bars_df.select("file_id").distinct().join(loaded_files_df, "file_id", "anti")
    )
    if listing:
        listing_df = read_parquet(spark, listing, schemas.BAR_FILES_SCHEMA)
        eligible_df = listing_df.where(
            F.col("written_at") < F.to_timestamp(F.lit(written_before))
        )
        new_files_df = new_files_df.join(eligible_df, "file_id", "semi")
    new_files_df = materialize(new_files_df)

    table = _feature_store(spark, output)
    table.recover()
    new_file_count, min_file_id = new_files_df.agg(
        F.count("*"), F.min("file_id")
    ).first()
    if new_file_count:
        # The lower bound on file_id lets the scan skip older files.
        recent_bars_df = bars_df.where(F.col("file_id") >= min_file_id)
        new_bars_df = deduplicate_bars(
            recent_bars_df.join(new_files_df, "file_id", "semi")
        )
        day_counts_path = folders.make_folder(spark, f"{output}/days")
        _merge_bars(table, materialize(new_bars_df), day_counts_path, min_file_id)
        # If the job fails before this write, the next run repeats the merge, which is idempotent.
        new_files_df.write.mode("append").parquet(loaded_files_path)
    features_df = filter_complete_rows(table.read())
    return report(
        "update_features", features_df, new_files=new_file_count, load=min_file_id
    )


def features_by_load(spark: SparkSession, output: str) -> DataFrame:
    """Read the `update_features` table; `added_by` is the load that first inserted each row."""
    complete_df = (
        _feature_store(spark, output).read().where(are_defined(schemas.FEATURE_VALUES))
    )
    return complete_df.select(*schemas.FEATURE_COLUMNS, "added_by")


def _feature_store(spark: SparkSession, output: str) -> MergedTable:
    return MergedTable(
        spark, output, feature_updates.STORED_FEATURES_SCHEMA, month_start("bar_time")
    )


def _merge_bars(
    table: MergedTable, new_bars_df: DataFrame, day_counts_path: str, load_id: int
) -> None:
    """Merge new bars into the table, using the small daily counts table to prune month partitions."""
    if table.exists():
        counts_df = read_parquet(
            new_bars_df.sparkSession, day_counts_path, feature_updates.DAY_COUNTS_SCHEMA
        )
        days_df = materialize_to_parquet(
            feature_updates.days_to_read(counts_df, new_bars_df), "days-to-read"
        )
        existing_df = table.read_periods_of(
            days_df.withColumnRenamed("day", "bar_time")
        )
        updates_df = feature_updates.recompute_affected_rows(
            existing_df, new_bars_df, days_df, load_id
        )
        table.replace(
            updates_df, lambda df: feature_updates.filter_unaffected_rows(df, days_df)
        )
    else:
        table.merge(
            feature_updates.build_stored_features(new_bars_df, load_id),
            upsert_by("symbol", "bar_time"),
        )
    feature_updates.count_bars_per_day(new_bars_df).write.mode("append").parquet(
        day_counts_path
    )
