"""Helpers for running NumPy and Arrow code on size-bounded slices inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Maximum text bytes or list elements a task processes at once. A larger row gets its own slice.
SLICE_SIZE = 2 * 2**20


def map_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply `func` to slices of a string, binary or array column, which must not contain nulls."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield func(batch[row_slice])

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()(column)


def to_arrow_data_type(spark_type: str) -> pa.DataType:
    """Return the Arrow type that Spark expects for a DDL type string."""
    return to_arrow_type(DataType.fromDDL(spark_type))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices, each with at most `SLICE_SIZE` elements or a single row."""
    offsets, start = get_offsets(values), 0
    while start < len(values):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_SIZE, "right")) - 1
        )
        stop = max(max_stop, start + 1)
        yield slice(start, stop)
        start = stop


def _raw_offsets(values: pa.Array) -> np.ndarray:
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64 if is_large_type else np.int32
    )
    return offsets[values.offset : values.offset + len(values) + 1]


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the zero-based start offset of each string or list, plus the final end offset."""
    if not len(values):
        return np.zeros(1, np.int64)
    offsets = _raw_offsets(values).astype(np.int64)
    return offsets - offsets[0]


def get_data_bytes(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all strings."""
    if not len(values) or values.buffers()[2] is None:
        return np.zeros(0, np.uint8)
    offsets = _raw_offsets(values)
    return np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array backed by `data` and split at `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each (start, size) pair."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


class _DeferredCall:
    """Wrapper that unpickles to the result of `func(*args)`."""

    def __init__(self, func: Callable, *args: Any) -> None:
        self._call = func, args

    def __reduce__(self) -> tuple:
        return self._call


def broadcast_per_worker(
    spark: SparkSession, factory: Callable, *args: Any
) -> Broadcast:
    """Create a broadcast whose value is `factory(*args)`. The caller must bound the size of `args`.

    Each Python worker builds the value once and caches it across tasks. `factory` is pickled by
    value, so executors do not need this package installed.
    """
    pickled_call = cloudpickle.dumps(_DeferredCall(factory, *args))
    return spark.sparkContext.broadcast(_DeferredCall(pickle.loads, pickled_call))
