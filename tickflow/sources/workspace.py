"""Intermediate data, kept in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickflow.session import is_local
from tickflow.sources import folders


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, which Spark creates under the configured one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir and folders.is_within(spark, current_dir, configured_dir)):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickflow-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is accessible to all executors."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager that creates a shared temporary folder and deletes it on exit."""
    return folders.temporary_folder(spark, _get_checkpoint_dir(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to reliable storage, so the result survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows` as Parquet, for column pruning and accurate size estimates in joins."""
    path = new_shared_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
