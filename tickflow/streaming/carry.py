"""Table-backed state persisted between micro-batches, such as each symbol's latest bars.

Keyed state would route all of a symbol's new rows through one task. Storing state in a table lets
each micro-batch reuse the batch jobs' sliced operators and produce identical results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.settings import StreamSettings
from tickflow.sources import folders
from tickflow.sources.tables import create_empty_df, read_parquet, write_table
from tickflow.streaming import sinks


class DoubleBufferedState:
    """State that alternates between two folders, so a replayed batch reads its original state."""

    def __init__(
        self,
        spark: SparkSession,
        stream: StreamSettings,
        schema: str,
        name: str = "carried",
        at_first: DataFrame | None = None,
    ) -> None:
        self._spark = spark
        self._at_first = (
            create_empty_df(spark, schema) if at_first is None else at_first
        )
        self._schema = schema
        self._slots = [f"{stream.progress}/{name}/{slot}" for slot in ("a", "b")]

    def load(self, batch_id: int) -> DataFrame:
        """Load the latest state saved before `batch_id`, or else `at_first` (empty by default)."""
        slot = self._slot_before(batch_id)
        return read_parquet(self._spark, slot, self._schema) if slot else self._at_first

    def save(self, df: DataFrame, batch_id: int) -> None:
        """Save `df` for the next batch, keeping only the columns in the state schema."""
        active_slot = self._slot_before(batch_id)
        slot = next(slot for slot in self._slots if slot != active_slot)
        write_table(df.select(*self._at_first.columns), slot)
        folders.write_json_atomic(self._spark, f"{slot}/_batch", batch_id)

    def _slot_before(self, batch_id: int) -> str | None:
        batch_ids = {
            slot: folders.read_json(self._spark, f"{slot}/_batch")
            for slot in self._slots
        }
        earlier = {
            slot: saved_id
            for slot, saved_id in batch_ids.items()
            if saved_id is not None and saved_id < batch_id
        }
        return max(earlier, key=earlier.get, default=None)


class RecentBars:
    """Lookback state holding the latest `depth` bars per symbol."""

    def __init__(self, spark: SparkSession, stream: StreamSettings, depth: int) -> None:
        self._carried = DoubleBufferedState(
            spark, stream, f"{schemas.BARS_SCHEMA}, age int"
        )
        self._stream = stream
        self._depth = depth

    def extend(self, bars_df: DataFrame, batch_id: int) -> DataFrame:
        """Update the state and return the new bars (`age` 0) plus prior bars (`age` 1, 2, ...).

        Bars at or before their symbol's latest stored bar are quarantined, because output for
        that time has already been emitted.
        """
        history_df = self._carried.load(batch_id)
        latest_df = history_df.where("age = 1").selectExpr(
            "symbol", "bar_time AS latest"
        )
        bars_df = bars_df.select("bar_time", "symbol", "ma1").join(
            latest_df, "symbol", "left"
        )
        new_df = sinks.drop_late_rows(
            bars_df, F.col("bar_time") <= F.col("latest"), self._stream, batch_id
        )
        bars_df = history_df.unionByName(
            new_df.drop("latest").withColumn("age", F.lit(0))
        )

        # Spark applies the top-N limit within each task before the shuffle.
        age = F.row_number().over(
            Window.partitionBy("symbol").orderBy(F.desc("bar_time"))
        )
        self._carried.save(
            bars_df.withColumn("age", age).where(F.col("age") <= self._depth), batch_id
        )
        return bars_df
