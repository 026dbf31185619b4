"""Parquet readers and writers for named tables and folders of bars."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickflow import schemas
from tickflow.session import configure_session
from tickflow.settings import BarColumns, StreamSettings
from tickflow.sources import folders

TABLE_SCHEMAS = {
    "tick_messages": schemas.TICK_MESSAGES_SCHEMA,
    "ticker_responses": schemas.TICKER_RESPONSES_SCHEMA,
    "price_log": schemas.PRICE_LOG_SCHEMA,
    "smoke_probes": schemas.SMOKE_PROBES_SCHEMA,
    "raw_bars": schemas.RAW_BARS_SCHEMA,
    "bar_files": schemas.BAR_FILES_SCHEMA,
    "decision_logs": schemas.DECISION_LOGS_SCHEMA,
    "experiment_runs": schemas.EXPERIMENT_RUNS_SCHEMA,
}

# The partition column under which streaming jobs store each micro-batch.
BATCH_COLUMN = "batch"

_MONTH_COLUMN = "bar_month"
_BAR_COLUMNS = schemas.column_names(schemas.BARS_SCHEMA)
_INPUT_BYTES_PER_CORE = 16 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema, treating naive timestamps as UTC."""
    return configure_session(spark).read.schema(schema).parquet(path).drop(BATCH_COLUMN)


def intake_bytes(spark: SparkSession, stream: StreamSettings) -> int:
    """Return the maximum number of bytes a file source may read per trigger."""
    return (
        stream.intake_bytes
        or _INPUT_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, stream: StreamSettings
) -> DataFrame:
    """Stream a Parquet file, or a folder and its subfolders, oldest files first."""
    if folders.is_file(spark, path):
        # The file source accepts only folders and glob patterns.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = configure_session(spark).readStream.option(
        "maxBytesPerTrigger", intake_bytes(spark, stream)
    )
    return reader.schema(schema).parquet(path, recursiveFileLookup=True)


def stream_bar_folder(
    spark: SparkSession, path: str, stream: StreamSettings
) -> DataFrame:
    """Stream a folder of bars whose time column is named `bar_time` or `time`.

    Any existing files determine the column types, and must have a time column, `symbol` and `ma1`.
    """
    default_schema = StructType.fromDDL(f"{schemas.RAW_BARS_SCHEMA}, time timestamp")
    fields = {field.name: field for field in default_schema}
    if folders.is_file(spark, path) or any(
        folders.glob_paths(spark, f"{path}/{pattern}.parquet")
        for pattern in ("*", "*/*")
    ):
        existing_bars = read_stored_bars(spark, path)
        schemas.require_columns(
            rename_bar_columns(existing_bars), _BAR_COLUMNS, "following an archive"
        )
        fields |= {
            field.name: field for field in existing_bars.schema if field.name in fields
        }
    bars = stream_parquet(spark, path, StructType(list(fields.values())), stream)
    bar_time = F.coalesce(
        *(F.col(name).try_cast("timestamp") for name in ("bar_time", "time"))
    )
    return bars.withColumn("bar_time", bar_time).drop("time")


def read_stored_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.parquet` files in a folder of bars or features, inferring the schema."""
    return _read_with_batches(spark, path).drop(BATCH_COLUMN, _MONTH_COLUMN)


def rename_bar_columns(
    bars: DataFrame, columns: BarColumns = BarColumns()
) -> DataFrame:
    """Rename the time, symbol and price columns to `bar_time`, `symbol` and `ma1`."""
    mapping = columns.stored_names(bars.columns)
    return bars.withColumnsRenamed(
        {stored: canonical for canonical, stored in mapping.items()}
    )


def read_bar_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read bars with `read_stored_bars`, accepting `time` as an alias for `bar_time`."""
    return rename_bar_columns(read_stored_bars(spark, path))


def read_bar_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read bars like `read_bar_folder`, including each row's `file_id`.

    For streaming output, only committed micro-batches are read, and the batch id is the `file_id`.
    """
    # List the markers before the data, so a batch committed in between is left for the next read.
    success_markers = folders.glob_paths(spark, f"{path}/{BATCH_COLUMN}=*/_SUCCESS")
    bars = rename_bar_columns(_read_with_batches(spark, path))
    if "file_id" not in bars.columns:
        schemas.require_columns(
            bars.withColumnRenamed(BATCH_COLUMN, "file_id"), ["file_id"], "an archive"
        )
        committed_ids = [
            marker.split("/")[-2].removeprefix(f"{BATCH_COLUMN}=")
            for marker in success_markers
        ]
        bars = bars.where(f"{BATCH_COLUMN} IN ({', '.join(committed_ids) or 'NULL'})")
        bars = bars.withColumnRenamed(BATCH_COLUMN, "file_id")
    return bars.withColumn("file_id", bars["file_id"].cast("long"))


def _read_with_batches(spark: SparkSession, path: str) -> DataFrame:
    return configure_session(spark).read.parquet(path, pathGlobFilter="*.parquet")


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, such as model weights."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.table(dict(zip(struct_type.names, map(list, zip(*rows)))))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    return spark.createDataFrame([], schema).limit(0)


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding disabled for double columns.

    Their values rarely repeat, and attempting to encode them makes writes take twice as long.
    """
    double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in double_columns
    }
    return rows.write.format("parquet").options(**encoding_options)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads from it."""
    parquet_writer(rows).mode("overwrite").save(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def write_by_month(rows: DataFrame, time_column: str, path: str) -> DataFrame:
    """Write like `write_table`, partitioned by `bar_month=yyyy-MM` to allow partition pruning."""
    spark = rows.sparkSession
    with_month = rows.withColumn(_MONTH_COLUMN, F.date_format(time_column, "yyyy-MM"))
    writer = parquet_writer(with_month.hint("rebalance", _MONTH_COLUMN)).partitionBy(
        _MONTH_COLUMN
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").save(path)
    if not folders.glob_paths(spark, f"{path}/{_MONTH_COLUMN}=*"):
        # An empty partitioned write leaves no file for readers to infer the schema from.
        return write_table(create_empty_df(spark, rows.schema), path)
    return read_parquet(spark, path, rows.schema).drop(_MONTH_COLUMN)


def read_month_partitions(
    spark: SparkSession, path: str, schema: StructType
) -> Iterator[DataFrame]:
    """Lazily yield each partition written by `write_by_month`, oldest first."""
    for partition_path in sorted(
        folders.glob_paths(spark, f"{path}/{_MONTH_COLUMN}=*")
    ):
        yield read_parquet(spark, partition_path, schema)
