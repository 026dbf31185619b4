"""Replaying a stored table as a stream, in a given order.

Spark's file source reads files oldest first, up to the per-trigger rate limit. The rows are
therefore copied once into small files whose modification times follow the sort order, so that a
single streaming query can consume them in sequence.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickflow.settings import StreamSettings
from tickflow.sources import folders
from tickflow.sources.tables import intake_bytes, read_parquet, stream_parquet
from tickflow.sources.workspace import scratch_folder

# Smaller files would be mostly Parquet footer, which counts against the per-trigger byte limit.
_MIN_FILE_BYTES = 2**18


class Replay:
    """Replays a Parquet table into `stream`, either all at once or incrementally."""

    def __init__(
        self,
        table: DataFrame,
        order: Sequence[str],
        files: int,
        input_dir: str,
        stream: StreamSettings,
    ) -> None:
        self._table = table
        self._order = order
        self._files = files
        self._inbox = input_dir
        self._clock_s = int(time.time())
        self.stream = stream_parquet(
            table.sparkSession, input_dir, table.schema, stream
        )

    def release(self, condition: str = "true") -> DataFrame:
        """Add the rows matching a SQL condition and return the stream. No query may be running.

        Rows with the same sort key always arrive in the same micro-batch.
        """
        spark = self._table.sparkSession
        folder = f"{self._inbox}/{self._clock_s}"
        rows = self._table.where(condition)
        rows.repartitionByRange(self._files, *self._order).write.parquet(
            folder, compression="zstd"
        )
        for file in sorted(
            folders.glob_paths(spark, f"{folder}/part-*"), key=lambda f: (len(f), f)
        ):
            self._clock_s += 1
            folders.set_modification_time(spark, file, self._clock_s)
        return self.stream


@contextmanager
def replay(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    order: Sequence[str],
    stream: StreamSettings,
) -> Iterator[Replay]:
    """Yield a `Replay` with up to one file per core per trigger. Delete its files on exit."""
    bytes_per_trigger = intake_bytes(spark, stream)
    num_triggers = max(
        1, math.ceil(folders.size_bytes(spark, path) / bytes_per_trigger)
    )
    num_files = num_triggers * min(
        spark.sparkContext.defaultParallelism,
        math.ceil(bytes_per_trigger / _MIN_FILE_BYTES),
    )
    with scratch_folder(spark, "replay") as input_dir:
        yield Replay(
            read_parquet(spark, path, schema), order, num_files, input_dir, stream
        )
