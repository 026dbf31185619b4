"""Price log storage: appending entries and reading them back in order.

A log is a folder of numbered append partitions, `append=<number>-<id>-<dialect>`. Each append is
committed atomically, and its rows are ordered across its part files, so any number of tasks can
write it. The native `csv` dialect allows quoted fields. In the `text` dialect and in external
files, quotes are literal characters. External files sort before the appends, oldest first.

The readers also accept a Parquet table with `schemas.PRICE_LOG_SCHEMA`.
"""

from __future__ import annotations

import math
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.session import configure_session
from tickflow.sources import folders
from tickflow.sources.csv_logs import csv_reader, csv_writer
from tickflow.sources.tables import read_parquet
from tickflow.sources.workspace import materialize_to_parquet

HEADER = ",".join(schemas.column_names(schemas.PRICE_LOG_CSV_SCHEMA))

_APPEND_PATTERN = r"/append=([^/]+)/[^/]+$"
_CSV_FILE_PATTERN = r"/append=[^/]+-csv/[^/]+$"
_IMPORTED_APPEND_NAME = f"{0:012}-0-text"
_SPLIT_KEYS = ["append", "modified", "part", "file", "start"]
_LINES_PER_TASK = 250_000


def sort_for_write(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition and sort rows so that the output files, listed by name, follow `order`."""
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def append_entries(entries: DataFrame, log: str, receipt: str | None = None) -> None:
    """Append entries sorted by `sort_for_write`. Idempotent for a given `receipt` marker file."""
    spark = entries.sparkSession
    staging_dir = folders.read_json(spark, receipt) if receipt else None
    if staging_dir is None:
        staging_dir = f"_draft-{uuid4().hex}"
        csv_writer(entries).option("emptyValue", "").save(f"{log}/{staging_dir}")
        if receipt:
            folders.write_json_atomic(spark, receipt, staging_dir)
    if folders.exists(spark, f"{log}/{staging_dir}"):
        seq = int(get_latest_append(spark, log).partition("-")[0]) + 1
        folders.commit_path(
            spark,
            f"{log}/{staging_dir}",
            f"{log}/append={seq:012}-{staging_dir[-8:]}-csv",
        )


def import_lines(lines: DataFrame, log: str) -> None:
    """Create a new log from the unmodified text of `lines`, ordered by `line_id`."""
    sort_for_write(lines, "line_id").select("line_text").write.text(
        f"{log}/append={_IMPORTED_APPEND_NAME}"
    )


def get_latest_append(spark: SparkSession, log: str) -> str:
    """Return the name of the log's latest append. Names sort in commit order."""
    names = (
        path.rpartition("=")[2] for path in folders.glob_paths(spark, f"{log}/append=*")
    )
    return max(names, default=_IMPORTED_APPEND_NAME)


def write_appends(lines: DataFrame, log: str, whole: bool) -> None:
    """Overwrite the `whole` log, or only the affected appends, with rows from `placed_lines`.

    Files in the `csv` dialect are never split, because a quoted field may span several lines.
    """
    # Positions compress so well that sizing by shuffle bytes would give a task far too many rows.
    num_partitions = max(1, math.ceil(lines.count() / _LINES_PER_TASK))
    append_name = F.coalesce(
        F.nullif("line_id.append", F.lit("")), F.lit(_IMPORTED_APPEND_NAME)
    )
    range_key = F.when(
        ~append_name.endswith("-csv"), F.struct("line_id.start", "line_id.row")
    ).alias("cut")
    rows = lines.select("line_text", append_name.alias("name"), "line_id.*", range_key)
    file_keys = ["name", "modified", "part", "file"]
    partitioned = rows.repartitionByRange(num_partitions, *file_keys, "cut")
    ordered = partitioned.sortWithinPartitions(*file_keys, "start", "row")
    writer = ordered.select(
        "line_text", F.col("name").alias("append")
    ).write.partitionBy("append")
    overwrite_mode = "static" if whole else "dynamic"
    writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode).text(log)


def placed_lines(spark: SparkSession, log: str) -> DataFrame:
    """Read the log's raw lines as `line_text`, with a `line_id` that sorts in log order.

    In the `csv` dialect a carriage return is part of a field; elsewhere it ends a line.
    """
    if folders.contains_parquet(spark, log):
        return read_parquet(spark, log, schemas.PRICE_LOG_SCHEMA)
    return _read_lines(spark, log, ~_is_native_log_file()).unionByName(
        _read_lines(spark, log, _is_native_log_file(), "\n")
    )


def read_text_with_positions(spark: SparkSession, log: str) -> DataFrame:
    """Read lines like `placed_lines`, but split on every line break regardless of dialect."""
    return _read_lines(spark, log, F.lit(True))


def read_records_with_positions(spark: SparkSession, log: str) -> DataFrame:
    """Read lines like `placed_lines`, but parse each `csv` record into one row with its `fields`."""
    if folders.contains_parquet(spark, log):
        return placed_lines(spark, log)
    columns = schemas.column_names(schemas.PRICE_LOG_CSV_SCHEMA)
    csv_df = csv_reader(spark, schemas.PRICE_LOG_CSV_SCHEMA).csv(
        log, recursiveFileLookup=True
    )
    fields = F.array(*(F.coalesce(name, F.lit("")) for name in columns))
    entries = csv_df.where(_is_native_log_file()).select(
        _line_position(),
        F.array_join(fields, ",").alias("line_text"),
        fields.alias("fields"),
    )
    return entries.unionByName(
        _read_lines(spark, log, ~_is_native_log_file()), allowMissingColumns=True
    )


def assign_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert a `line_id` position struct to a 1-based line number, keeping its `file` as a column.

    `lines` may be filtered, but must still be in read order. Its rows are neither shuffled nor
    sorted: each is numbered by its offset within its file split. Only the list of splits is sorted
    and broadcast, and the driver already holds such a list for any scan.
    """
    if lines.schema["line_id"].dataType.typeName() != "struct":
        return lines
    flattened = lines.select("*", "line_id.*").drop("line_id")
    # Regenerate the row ids, since filtering leaves gaps.
    rows = materialize_to_parquet(
        flattened.withColumn("row", F.monotonically_increasing_id()), "placed-lines"
    )
    split_stats = rows.groupBy(*_SPLIT_KEYS).agg(
        F.count("*").alias("count"), F.max("row").alias("last_row")
    )
    last_line_number = F.sum("count").over(Window.orderBy(*_SPLIT_KEYS))
    offsets = split_stats.select(
        *_SPLIT_KEYS, (last_line_number - F.col("last_row")).alias("shift")
    )
    joined = rows.join(F.broadcast(offsets), _SPLIT_KEYS, "left")
    numbered = joined.withColumn("line_id", F.col("row") + F.col("shift"))
    return numbered.select(*lines.columns, "file")


def read_lines(spark: SparkSession, log: str) -> DataFrame:
    """Read the log's raw lines as rows of `schemas.PRICE_LOG_SCHEMA`."""
    return assign_line_numbers(placed_lines(spark, log)).drop("file")


def read_log_records(spark: SparkSession, log: str) -> DataFrame:
    """Read the log with `read_records_with_positions` and number the records."""
    return assign_line_numbers(read_records_with_positions(spark, log))


def _read_lines(
    spark: SparkSession, log: str, files: Column, line_end: str | None = None
) -> DataFrame:
    text_df = configure_session(spark).read.text(
        log, lineSep=line_end, recursiveFileLookup=True
    )
    return text_df.where(files).select(
        _line_position(), F.col("value").alias("line_text")
    )


def _is_native_log_file() -> Column:
    """Match `csv` dialect files. Spark pushes this down to file listing, so no file is read twice."""
    return F.col("_metadata.file_path").rlike(_CSV_FILE_PATTERN)


def _line_position() -> Column:
    append_name = F.regexp_extract("_metadata.file_path", _APPEND_PATTERN, 1)
    return F.struct(
        append_name.alias("append"),
        F.when(append_name == "", F.unix_micros("_metadata.file_modification_time"))
        .otherwise(0)
        .alias("modified"),
        F.lpad(
            F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1), 10, "0"
        ).alias("part"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"),
    ).alias("line_id")
