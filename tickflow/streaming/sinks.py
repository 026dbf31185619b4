"""`foreachBatch` helpers that keep writes idempotent when a batch is replayed after a restart."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickflow.settings import StreamSettings
from tickflow.sources import folders
from tickflow.sources.tables import BATCH_COLUMN, create_empty_df, parquet_writer
from tickflow.sources.workspace import cached

BatchHandler = Callable[[DataFrame, int], None]

_log = logging.getLogger("tickflow")


def _start(writer: DataStreamWriter, stream: StreamSettings) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{stream.progress}/query")
    if stream.live:
        return writer.trigger(processingTime=f"{stream.trigger_s} seconds").start()
    return writer.trigger(availableNow=True).start()


def for_every_batch(
    rows: DataFrame, handle: BatchHandler, stream: StreamSettings, output_mode: str
) -> StreamingQuery:
    """Call `handle` on every batch, including empty ones, without materializing it first."""
    # Adaptive query execution is disabled in a stateful stream's own session. The union rebinds
    # each batch to the caller's session, where AQE can split skewed joins and writes.
    empty_df = create_empty_df(rows.sparkSession, rows.schema)
    writer = rows.writeStream.outputMode(output_mode)
    return _start(
        writer.foreachBatch(lambda df, batch_id: handle(empty_df.union(df), batch_id)),
        stream,
    )


def for_each_batch(
    rows: DataFrame,
    handle: BatchHandler,
    stream: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handle` on each non-empty batch, caching the batch to avoid recomputation."""

    def handle_non_empty(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                handle(batch_df, batch_id)

    return for_every_batch(rows, handle_non_empty, stream, output_mode)


def drop_late_rows(
    rows: DataFrame, is_late: Column, stream: StreamSettings, batch_id: int
) -> DataFrame:
    """Drop rows matching `is_late`, quarantine them in `stream.set_aside` and log their count."""
    is_late = F.coalesce(is_late, F.lit(False))
    if late_count := rows.where(is_late).count():
        write_batch(rows.where(is_late), stream.set_aside, batch_id)
        _log.warning(
            "batch %d: %d rows out of order, see %s",
            batch_id,
            late_count,
            stream.set_aside,
        )
    return rows.where(~is_late)


def write_batch(
    rows: DataFrame,
    output: str,
    batch_id: int,
    writer: Callable[[DataFrame], DataFrameWriter] = parquet_writer,
) -> None:
    """Write a batch idempotently to its own partition under `output`.

    A replayed batch overwrites an incomplete partition and skips a committed one, so downstream
    streams reading `output` do not see duplicate rows under new file names.
    """
    partition_path = f"{output}/{BATCH_COLUMN}={batch_id}"
    if not folders.exists(rows.sparkSession, f"{partition_path}/_SUCCESS"):
        writer(rows).mode("overwrite").save(partition_path)


def make_append_handler(output: str) -> BatchHandler:
    """Return a handler that appends each batch to `output` unchanged."""
    return lambda rows, batch_id: write_batch(rows, output, batch_id)


def read_batches(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Read the output of `write_batch`, including the `batch` partition column."""
    return spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(output)
