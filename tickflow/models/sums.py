"""Distributed summation of small per-partition arrays, such as gradients."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Summands = Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[int, np.ndarray]]]


def sum_arrays(df: DataFrame, partition_fn: Summands) -> dict[int, np.ndarray]:
    """Apply `partition_fn` to each partition and return the flattened sum of its arrays per key.

    Arrays are pre-aggregated within each task and then merged in a shuffle, so the data collected
    to the driver does not grow with the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for key, array in partition_fn(batches):
            totals[key] += array.ravel().astype(float)
        for key, total in totals.items():
            indices = np.arange(len(total))
            yield pa.record_batch(
                {"key": np.full_like(indices, key), "cell": indices, "value": total}
            )

    partial_sums = df.mapInArrow(sum_partition, "key bigint, cell bigint, value double")
    sums = defaultdict(list)
    for key, _, value in sorted(
        partial_sums.groupBy("key", "cell").sum("value").collect()
    ):
        sums[key].append(value)
    return {key: np.array(values) for key, values in sums.items()}


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch of numeric columns to a float array of shape (rows, columns)."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns], float
    ).T
