"""Watermarked tick aggregation without silent data loss.

When read in arrival order, on-time ticks never fall behind the watermark. If a topic partition or
file lags, some do, and Spark drops them. Those ticks are counted and quarantined in each batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.times import add_seconds
from tickflow.operators.ticks import on_time_ticks
from tickflow.settings import BarSettings, StreamSettings
from tickflow.sources import folders
from tickflow.sources.tables import create_empty_df, parquet_writer, read_parquet
from tickflow.streaming import sinks

_IS_RESULT_COLUMN = "is_result"


@dataclass(frozen=True)
class WatermarkedTicks:
    """A topic's on-time ticks. Spark drops a tick once the watermark reaches `expires_at`."""

    messages: DataFrame
    bars: BarSettings
    expires_at: Column
    grace_s: int = 0

    def ticks(self) -> DataFrame:
        """Return the watermarked tick stream to aggregate."""
        delay = f"{self.bars.lateness_s + self.grace_s} seconds"
        return on_time_ticks(self.messages, self.bars).withWatermark("ts", delay)

    def for_each_result(
        self,
        results_df: DataFrame,
        handle: sinks.BatchHandler,
        stream: StreamSettings,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `handle` on each non-empty batch of `results_df`, an aggregation of `ticks()`."""
        return self._start(
            results_df,
            lambda df, _, batch_id: handle(df, batch_id),
            stream,
            output_mode,
            False,
        )

    def for_each_result_with_ticks(
        self,
        results_df: DataFrame,
        handle: Callable[[DataFrame, DataFrame, int], None],
        stream: StreamSettings,
    ) -> StreamingQuery:
        """Call `handle` with the results and accepted ticks of every batch, even if it is empty."""
        return self._start(results_df, handle, stream, "append", True)

    def _start(
        self,
        results_df: DataFrame,
        handle: Callable[[DataFrame, DataFrame, int], None],
        stream: StreamSettings,
        output_mode: str,
        with_ticks: bool,
    ) -> StreamingQuery:
        # Unless ticks are requested, only the few potentially late messages are parsed again.
        raw_df = self.messages.select("msg_id", "arrived_at", "payload")
        inputs_df = on_time_ticks(raw_df, self.bars) if with_ticks else raw_df

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            # Spark filters late rows using the previous batch's watermark.
            prev_watermark = read_batch_watermark(spark, stream, batch_id - 1)
            if not with_ticks:
                may_be_late = F.col("arrived_at") <= add_seconds(
                    prev_watermark, self.bars.lateness_s
                )
                batch_df = batch_df.where(F.col(_IS_RESULT_COLUMN) | may_be_late)
            # Stage to Parquet, where the number of read tasks depends on file size. Each pass over
            # a cached batch would run one task per state partition, and each task would report
            # the whole stream's metrics to the driver.
            with folders.temporary_folder(
                spark, stream.progress, "batch"
            ) as staging_path:
                parquet_writer(batch_df).mode("append").partitionBy(
                    _IS_RESULT_COLUMN
                ).save(staging_path)
                batch_results_df, has_results = _read_batch_part(
                    spark, f"{staging_path}/{_IS_RESULT_COLUMN}=true", results_df
                )
                batch_inputs_df, has_inputs = _read_batch_part(
                    spark, f"{staging_path}/{_IS_RESULT_COLUMN}=false", inputs_df
                )
                ticks_df = (
                    batch_inputs_df
                    if with_ticks
                    else on_time_ticks(batch_inputs_df, self.bars)
                )
                if has_inputs:
                    ticks_df = sinks.drop_late_rows(
                        ticks_df, self.expires_at <= prev_watermark, stream, batch_id
                    )
                if has_results or with_ticks:
                    handle(batch_results_df, ticks_df, batch_id)

        combined_df = results_df.withColumn(_IS_RESULT_COLUMN, F.lit(True)).unionByName(
            inputs_df.withColumn(_IS_RESULT_COLUMN, F.lit(False)),
            allowMissingColumns=True,
        )
        return sinks.for_every_batch(combined_df, process_batch, stream, output_mode)


def _read_batch_part(
    spark: SparkSession, path: str, template_df: DataFrame
) -> tuple[DataFrame, bool]:
    """Read one partition of a staged batch and return `(df, has_rows)`."""
    if not folders.exists(spark, path):
        return create_empty_df(spark, template_df.schema), False
    return read_parquet(spark, path, template_df.schema), True


def read_batch_watermark(
    spark: SparkSession, stream: StreamSettings, batch_id: int
) -> Column:
    """Return a batch's starting watermark from the query's offset log, or null if it had none."""
    entry = folders.read_text(spark, f"{stream.progress}/query/offsets/{batch_id}")
    watermark_ms = json.loads(entry.splitlines()[1])["batchWatermarkMs"] if entry else 0
    return F.timestamp_millis(F.lit(watermark_ms or None).cast("long"))
