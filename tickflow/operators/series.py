"""Window functions over ordered series of any length.

A window partitioned by symbol processes a symbol's entire history in one task. This module splits
each series into slices of consecutive rows and partitions windows by slice. A slice needs little
outside data: a few overlap rows for lags and rolling frames, or one aggregate of all preceding
slices for running totals. Results match those of a single window over the whole series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickflow.functions.columns import alias_columns, alias_sql_exprs
from tickflow.functions.times import DAY_S, period_number
from tickflow.sources.workspace import materialize

SLICE = "_slice"
IS_OVERLAP = "_borrowed"


def lag_exprs(column: str, n_lags: int) -> dict[str, str]:
    """Build `n_lags` SQL lag expressions (`_lag1`, `_lag2`, ...) for `Series.with_functions`."""
    return {
        f"_lag{offset}": f"lag({column}, {offset})" for offset in range(1, n_lags + 1)
    }


@dataclass(frozen=True)
class Series:
    """One series per value of `keys`, sorted by `order` and split by the increasing ID in `SLICE`.

    Keys must not be null, and `order` must uniquely identify each row within a series.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by_day(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("symbol",),
        order: Sequence[str] = ("bar_time",),
    ) -> Self:
        """Slice by the day of `order[0]`; for data with a bounded number of rows per day."""
        return cls(df.withColumn(SLICE, period_number(order[0], DAY_S)), keys, order)

    @classmethod
    def by_range(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Range-partition into evenly sized slices; for raw events, where many may share a timestamp.

        Range boundaries vary between evaluations, so the sliced rows are materialized.
        """
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            SLICE, F.spark_partition_id()
        )
        return cls(materialize(partitioned), keys, order)

    @classmethod
    def overlapping(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        position: Column,
        span: int,
        before: int,
        after: int = 0,
    ) -> Self:
        """Slice every `span` units of `position`, with `before` and `after` units of overlap.

        For frames measured in seconds or row numbers, a row's target slices follow directly from
        its position, which avoids the neighbour search in `with_neighbours`.
        """
        primary_slice = F.floor(position / span)
        first_slice = F.floor((position - after) / span)
        last_slice = F.floor((position + before) / span)
        slice_ids = F.explode(F.sequence(first_slice, last_slice))
        replicated = df.withColumn(SLICE, slice_ids).withColumn(
            IS_OVERLAP, F.col(SLICE) != primary_slice
        )
        return cls(replicated, keys, order)

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.keys, SLICE]

    @cached_property
    def window(self) -> WindowSpec:
        """Window partitioned by slice and sorted by `order`."""
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    @cached_property
    def so_far(self) -> WindowSpec:
        """Cumulative window from the start of the slice through the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, 0)

    @cached_property
    def all_slices(self) -> WindowSpec:
        """Window over all slices of a series, for a table with one row per slice."""
        series_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        return series_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @cached_property
    def earlier_slices(self) -> WindowSpec:
        """Window over the preceding slices of a series, for a table with one row per slice."""
        return self.all_slices.rowsBetween(Window.unboundedPreceding, -1)

    def select(self, *expressions: str) -> Self:
        """Select SQL expressions, retaining the internal (underscore-prefixed) columns."""
        internal_cols = [name for name in self.rows.columns if name.startswith("_")]
        return replace(self, rows=self.rows.selectExpr(*expressions, *internal_cols))

    def where(self, condition: Column) -> Self:
        """Filter rows, including overlap rows, by `condition`."""
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: Column) -> Self:
        """Add columns, typically functions over `window`."""
        return replace(self, rows=self.rows.withColumns(columns))

    def with_functions(self, **functions: str) -> Self:
        """Add window functions given as SQL, such as `lag(ma1, 3)`, each over `window`."""
        keys, order = ("`, `".join(names) for names in (self.slice_keys, self.order))
        over_clause = f"OVER (PARTITION BY `{keys}` ORDER BY `{order}`)"
        exprs = alias_sql_exprs(
            **{name: f"{call} {over_clause}" for name, call in functions.items()}
        )
        return replace(self, rows=self.rows.selectExpr("*", *exprs))

    def map_slices(self, func: Callable[[pa.Table], pa.Table], schema: str) -> Self:
        """Transform each slice with `func`, which receives it as an unsorted Arrow table."""
        slices = self.rows.groupBy(*self.slice_keys)
        return replace(self, rows=slices.applyInArrow(func, schema))

    def materialized(self) -> Self:
        """Materialize the series so it can be reused without recomputation."""
        return replace(self, rows=materialize(self.rows))

    def without_neighbours(self) -> Self:
        """Drop the overlap rows copied from other slices."""
        if IS_OVERLAP not in self.rows.columns:
            return self
        return replace(self, rows=self.rows.where(f"NOT {IS_OVERLAP}").drop(IS_OVERLAP))

    def own_rows(self) -> DataFrame:
        """Return the underlying DataFrame without overlap rows or slicing columns."""
        return self.without_neighbours().rows.drop(SLICE)

    def with_neighbours(self, before: int = 0, after: int = 0) -> Self:
        """Extend each slice with `before` preceding and `after` following rows as overlap.

        Only rows near slice boundaries go through the per-key window. A slice shorter than the
        overlap consists entirely of boundary rows, so the overlap can span any number of slices.
        """
        # Both branches reuse this shuffle, and their union preserves its partitioning.
        df = self.rows.repartition(*self.slice_keys)
        near_start = F.row_number().over(self.window) <= after
        near_end = F.lead(SLICE, before).over(self.window).isNull()
        boundary_rows = (
            self.lenders(df)
            .withColumn(IS_OVERLAP, near_start | near_end)
            .where(IS_OVERLAP)
        )

        overlap_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*self.order)
            .rowsBetween(-after, before)
        )
        overlap_rows = (
            boundary_rows.withColumn(
                "_borrowers", F.collect_set(SLICE).over(overlap_window)
            )
            .withColumn(SLICE, F.explode(F.array_remove("_borrowers", F.col(SLICE))))
            .drop("_borrowers")
            .repartition(*self.slice_keys)
        )
        # Spark retains redundant aliases in a union's first branch, so the plans would differ below
        # the shuffle and prevent its reuse. `toDF` moves the retained aliases above the shuffle.
        original_rows = df.toDF(*df.columns).withColumn(IS_OVERLAP, F.lit(False))
        return replace(self, rows=original_rows.unionByName(overlap_rows))

    def lenders(self, df: DataFrame) -> DataFrame:
        """Return the rows of slices that may supply overlap to another slice; by default, all."""
        return df

    def summaries(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per slice."""
        return self.rows.groupBy(*self.slice_keys).agg(*alias_columns(**aggregates))

    def with_carry(self, summaries: DataFrame, **carry_cols: Column) -> Self:
        """Join values computed from `summaries`, typically over `earlier_slices`, onto each row."""
        carry = summaries.select(*self.slice_keys, *alias_columns(**carry_cols))
        # An outer join keeps Spark from broadcasting the rows when it underestimates their size.
        return replace(self, rows=self.rows.join(carry, self.slice_keys, "left"))

    def with_running_sums(self, **values: Column) -> Self:
        """Add cumulative sums from the start of the series through each row."""
        return self._running(
            F.sum, lambda carry, slice_sum: F.zeroifnull(carry) + slice_sum, values
        )

    def with_last_known(self, **values: Column) -> Self:
        """Add forward-filled columns holding the latest non-null value, with unbounded lookback."""
        sort_key = F.struct(*self.order)
        keyed_values = {
            name: F.when(value.isNotNull(), F.struct(sort_key, value.alias("value")))
            for name, value in values.items()
        }
        latest = self._running(F.max, F.greatest, keyed_values)
        return latest.with_columns(**{name: F.col(name)["value"] for name in values})

    def _running(
        self,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        values: dict[str, Column],
    ) -> Self:
        slice_totals = self.summaries(
            **{name: aggregate(value) for name, value in values.items()}
        )
        carry_cols = {
            f"_carry_{name}": aggregate(name).over(self.earlier_slices)
            for name in values
        }
        running_cols = {
            name: combine(F.col(f"_carry_{name}"), aggregate(value).over(self.so_far))
            for name, value in values.items()
        }
        df = self.with_carry(slice_totals, **carry_cols).rows
        return replace(self, rows=df.withColumns(running_cols).drop(*carry_cols))
