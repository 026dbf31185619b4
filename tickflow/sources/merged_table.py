"""Upserts into a plain Parquet table by overwriting the affected partitions."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources import folders
from tickflow.sources.tables import create_empty_df, parquet_writer, read_parquet
from tickflow.sources.workspace import cached

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


def upsert_by(*keys: str) -> MergeFn:
    """Return a merge function that upserts whole rows by `keys`."""
    return lambda target, changes: target.join(changes, list(keys), "anti").unionByName(
        changes
    )


def partial_upsert_by(*keys: str) -> MergeFn:
    """Return an upsert function that keeps existing values where the update is null or absent."""

    def upsert(target: DataFrame, changes: DataFrame) -> DataFrame:
        renames = {name: f"_new_{name}" for name in changes.columns if name not in keys}
        joined = target.join(changes.withColumnsRenamed(renames), list(keys), "full")
        updated_columns = {
            name: F.coalesce(new_name, name) for name, new_name in renames.items()
        }
        return joined.withColumns(updated_columns).select(*target.columns)

    return upsert


def hash_bucket(*keys: str, num_buckets: int = 32) -> Column:
    """Hash-partition a table with no time column, so a merge rewrites only affected buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


class MergedTable:
    """A Parquet table under `path`/data, partitioned by the calendar `period` of its rows.

    Overwriting a partition is not atomic, so merged partitions are written to `path`/staging first.
    After an interruption they are published from there, so no change is lost or applied twice.
    Assumes a single writer at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, period: Column | None = None
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._period = F.lit("all") if period is None else period.cast("string")
        self._data = f"{path}/data"
        self._staging = f"{path}/staging"
        self._staged_change = f"{path}/staging/_change"
        self._applied = f"{path}/applied"
        self._first_change = f"{path}/first_change"

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame before the first merge."""
        if not self.exists():
            return create_empty_df(self._spark, self._schema)
        return self._read(self._data).drop("period")

    def read_periods_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that `rows` fall into, pruning all others."""
        periods = [row[0] for row in rows.select(self._period).distinct().collect()]
        return (
            self._read(self._data).where(F.col("period").isin(periods)).drop("period")
        )

    def exists(self) -> bool:
        """Return whether the first merge has completed."""
        return folders.exists(self._spark, self._first_change)

    def merge(
        self, changes: DataFrame, merge_fn: MergeFn, change_id: str | None = None
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(existing rows, changes)`.

        Passing a `change_id` makes the merge idempotent: each id is applied only once.
        """
        self._apply(
            changes, lambda target: self._divided(merge_fn(target, changes)), change_id
        )

    def replace(
        self, changes: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the affected partitions with `filter_fn(existing rows)` plus `changes`.

        Unlike `merge`, this does not shuffle retained rows, as they are already partitioned by period.
        """

        def apply_changes(target: DataFrame) -> DataFrame:
            retained = filter_fn(target).withColumn("period", self._period)
            return self._divided(changes).unionByName(retained)

        self._apply(changes, apply_changes, None)

    def _apply(
        self,
        changes: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        change_id: str | None,
    ) -> None:
        change_id = change_id or uuid4().hex
        self.recover()
        if not self.exists():
            self._write(transform(self.read()), self._data, overwrite="static")
            folders.write_json_atomic(self._spark, self._first_change, change_id)
        elif not self._has(change_id):
            with cached(changes):
                affected_rows = self.read_periods_of(changes)
                self._write(transform(affected_rows), self._staging, overwrite="static")
            folders.write_json_atomic(self._spark, self._staged_change, change_id)
            self._publish(change_id)

    def recover(self) -> None:
        """Finish publishing a staged merge that was interrupted."""
        change_id = folders.read_json(self._spark, self._staged_change)
        if change_id is not None and not self._has(change_id):
            self._publish(change_id)

    def _has(self, change_id: str) -> bool:
        is_first = change_id == folders.read_json(self._spark, self._first_change)
        return is_first or folders.exists(self._spark, f"{self._applied}/{change_id}")

    def _publish(self, change_id: str) -> None:
        self._write(self._read(self._staging), self._data, overwrite="dynamic")
        folders.write_json_atomic(
            self._spark, f"{self._applied}/{change_id}", change_id
        )

    def _read(self, path: str) -> DataFrame:
        return read_parquet(self._spark, path, f"{self._schema}, period string")

    def _divided(self, rows: DataFrame) -> DataFrame:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        return rows.withColumn("period", self._period).hint("rebalance", "period")

    @staticmethod
    def _write(rows: DataFrame, path: str, overwrite: str) -> None:
        writer = (
            parquet_writer(rows)
            .mode("overwrite")
            .option("partitionOverwriteMode", overwrite)
        )
        writer.partitionBy("period").save(path)
