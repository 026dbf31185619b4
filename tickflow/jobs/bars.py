"""Jobs that build and maintain the bar archive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.jobs import Report, preview_rows, report
from tickflow.operators import archive
from tickflow.operators import bars as bar_operators
from tickflow.operators.ticks import parse_ticks
from tickflow.session import configure_session
from tickflow.settings import BarColumns, BarSettings
from tickflow.sources import folders
from tickflow.sources.merged_table import MergedTable, partial_upsert_by
from tickflow.sources.tables import (
    create_empty_df,
    read_bar_folder,
    read_parquet,
    read_stored_bars,
    rename_bar_columns,
    write_by_month,
    write_table,
)
from tickflow.sources.topic import open_topic
from tickflow.sources.workspace import materialize


def backfill_bars(spark: SparkSession, topic: str, output: str) -> Report:
    """Rebuild minute and hour bars from the entire topic, overwriting any previous backfill."""
    bars_df = bar_operators.build_multi_width_bars(
        parse_ticks(open_topic(topic).read(spark))
    )
    return report("backfill_bars", write_table(bars_df, output))


def repair_bars(
    spark: SparkSession,
    topic: str,
    output: str,
    bars: BarSettings = BarSettings(),
    late_only: bool = False,
) -> Report:
    """Upsert bars aggregated from on-time ticks, then merge late ticks into them.

    With `late_only`, the existing on-time bars are reused instead of recomputed.
    """
    ticks_df = parse_ticks(open_topic(topic).read(spark))
    table = MergedTable(
        spark, output, bar_operators.REPAIRABLE_BARS_SCHEMA, F.to_date("bar_time")
    )
    upsert = partial_upsert_by("symbol", "bar_time")
    if not late_only:
        table.merge(bar_operators.aggregate_on_time_ticks(ticks_df, bars), upsert)
    table.merge(bar_operators.aggregate_late_ticks(ticks_df, bars), upsert)
    return report("repair_bars", bar_operators.repaired_bars(table.read()))


def clean_bars(
    spark: SparkSession, source: str, output: str, columns: BarColumns = BarColumns()
) -> Report:
    """Cast the bar columns, drop incomplete and duplicate rows, and overwrite the clean table.

    Source column names are preserved. The output is partitioned by month if it has a time column.
    """
    folders.require_disjoint_paths(spark, source, output)
    source_df = read_stored_bars(spark, source)
    column_mapping = columns.stored_names(source_df.columns)
    valid_df = archive.clean(rename_bar_columns(source_df, columns)).withColumnsRenamed(
        column_mapping
    )
    if column_mapping["bar_time"] in valid_df.columns:
        cleaned_df = write_by_month(valid_df, column_mapping["bar_time"], output)
    else:
        cleaned_df = write_table(valid_df, output)
    return report(
        "clean_bars",
        cleaned_df,
        schema=source_df.schema.simpleString(),
        sample=preview_rows(source_df),
        rows_before=source_df.count(),
        rows_after=cleaned_df.count(),
    )


def inspect_bar_folder(spark: SparkSession, source: str, files: int = 5) -> Report:
    """Preview the first data files in a bar directory without opening the remaining files."""
    reader = (
        configure_session(spark)
        .read.format("binaryFile")
        .option("recursiveFileLookup", "true")
    )
    listing_df = reader.load(source).select(
        F.col("path").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
    )
    selected_files = archive.select_first_data_files(listing_df, files).collect()
    result_df = create_empty_df(spark, f"file_name string, {schemas.BARS_SCHEMA}")
    for file in selected_files:
        bars_df = archive.cast_bar_columns(read_bar_folder(spark, file.file_id))
        tagged_df = bars_df.withColumn("file_name", F.lit(file.file_name))
        result_df = result_df.unionByName(tagged_df, allowMissingColumns=True)
    return report(
        "inspect_bar_folder",
        result_df,
        files=[file.file_name for file in selected_files],
    )


def compact_bars(
    spark: SparkSession, source: str, output: str, rows_per_file: int = 4_000_000
) -> Report:
    """Compact small bar files into daily partitions, verify row counts and return a manifest.

    The file count scales with each partition's size, so large days are written by multiple tasks.
    """
    folders.require_disjoint_paths(spark, source, output)
    source_df = read_bar_folder(spark, source)
    source_file = F.col(
        "file_id" if "file_id" in source_df.columns else "_metadata.file_path"
    )
    row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    dated_df = source_df.select(
        "*",
        F.to_date("bar_time").alias("bar_date"),
        source_file.alias("_file"),
        row_hash.alias("_row"),
    )
    source_stats_df = materialize(
        dated_df.groupBy(F.col("bar_date").alias("_day")).agg(
            F.count("*").alias("_rows"),
            F.count_distinct("_file").alias("n_files_before"),
        )
    )
    join_condition = F.col("bar_date").eqNullSafe(F.col("_day"))
    n_files = F.least("n_files_before", F.ceil(F.col("_rows") / rows_per_file))
    # Safe to broadcast: the stats have only one row per day.
    compacted_df = (
        dated_df.join(F.broadcast(source_stats_df), join_condition)
        .repartition("bar_date", F.pmod("_row", n_files))
        .select(*source_df.columns, "bar_date")
    )
    options = {"partitionOverwriteMode": "static", "maxRecordsPerFile": "0"}
    compacted_df.write.mode("overwrite").options(**options).partitionBy(
        "bar_date"
    ).parquet(output)

    output_stats_df = (
        read_parquet(spark, output, compacted_df.schema)
        .groupBy("bar_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("symbol").alias("n_symbols"),
            F.count_distinct("_metadata.file_name").alias("n_files_after"),
        )
    )
    manifest_df = materialize(
        output_stats_df.join(source_stats_df, join_condition, "full")
    )
    mismatch = manifest_df.where(~F.col("n_rows").eqNullSafe(F.col("_rows"))).first()
    if mismatch is not None:
        raise RuntimeError(f"compaction changed the number of rows: {mismatch}")
    columns = ["bar_date", "n_rows", "n_symbols", "n_files_before", "n_files_after"]
    return report("compact_bars", manifest_df.select(*columns))
