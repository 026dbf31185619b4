"""Split each symbol's rows into stretches, the largest chunks that a task trains on at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tickflow.operators.series import IS_OVERLAP, SLICE, Series
from tickflow.sources.workspace import materialize_to_parquet

STRETCH_ROWS_SETTING = "spark.tickflow.online.stretchRows"
_DEFAULT_STRETCH_ROWS = 200_000

IS_LAST = "_is_last"


@dataclass(frozen=True)
class Stretches(Series):
    """A per-symbol series split on day boundaries into slices of similar size, numbered from 0.

    `IS_LAST` flags the rows of a symbol's last stretch. `calendar` maps each day to its stretch
    for symbols with multiple stretches; all other symbols have only stretch 0. `last` is the
    highest stretch index across all symbols.
    """

    calendar: DataFrame
    last: int

    @classmethod
    def of(cls, df: DataFrame, order: Sequence[str] = ("bar_time",)) -> Stretches:
        """Split `df` into stretches. Rows are counted first, so it should be cheap to rescan."""
        target_rows = int(
            df.sparkSession.conf.get(STRETCH_ROWS_SETTING, str(_DEFAULT_STRETCH_ROWS))
        )
        days = Series.by_day(df)
        observation = Observation()
        observed = _build_calendar(days, target_rows).observe(
            observation, F.zeroifnull(F.max(SLICE)).alias("last")
        )
        # Parquet gives Spark size statistics, so it broadcasts the calendar only if it is small.
        calendar = materialize_to_parquet(
            observed.where("is_cut").drop("is_cut"), "stretches"
        )
        joined = days.rows.withColumnRenamed(SLICE, "_day").join(
            calendar, ["symbol", "_day"], "left"
        )
        assigned = joined.drop("_day").fillna({SLICE: 0, IS_LAST: True})
        return cls(assigned, ["symbol"], order, calendar, observation.get["last"])

    def preceded_by(self, history: DataFrame) -> Stretches:
        """Prepend a few rows to each symbol's first stretch without reshuffling existing rows."""
        first_stretches = (
            self.calendar.where(F.col(SLICE) == 0)
            .select("symbol", SLICE, IS_LAST)
            .distinct()
        )
        assigned = history.join(first_stretches, "symbol", "left").fillna(
            {SLICE: 0, IS_LAST: True}
        )
        partitioned = assigned.repartition(*self.slice_keys)
        return replace(
            self, rows=self.rows.unionByName(partitioned, allowMissingColumns=True)
        )

    def of_long_symbols(self) -> DataFrame:
        """Return the rows of symbols that span multiple stretches.

        Each such symbol fills at least one stretch, so there are few to collect. Unlike a join,
        an `isin` filter drops the other symbols before the shuffle.
        """
        symbols = [
            row.symbol for row in self.calendar.select("symbol").distinct().collect()
        ]
        return self.rows.where(F.col("symbol").isin(symbols))

    def with_neighbours(self, before: int = 0, after: int = 0) -> Stretches:
        """Add overlap rows from adjacent stretches; skip the extra scan if no symbol was split."""
        if self.last:
            return super().with_neighbours(before, after)
        return self.with_columns(**{IS_OVERLAP: F.lit(False)})

    def lenders(self, df: DataFrame) -> DataFrame:
        """Drop single-stretch symbols, which need no overlap rows, to avoid sorting them again."""
        return df.where((F.col(SLICE) > 0) | ~F.col(IS_LAST))


def _build_calendar(days: Series, target_rows: int) -> DataFrame:
    rows_before = F.zeroifnull(F.sum("n").over(days.earlier_slices))
    stretch_index = (
        F.dense_rank().over(Window.partitionBy("symbol").orderBy("filled")).cast("long")
        - 1
    )
    return (
        days.summaries(n=F.count("*"))
        .withColumn("filled", F.floor(rows_before / target_rows))
        .withColumn("stretch", stretch_index)
        .withColumn("last", F.max("stretch").over(days.all_slices))
        .selectExpr("symbol", SLICE, "stretch", "stretch = last", "last > 0")
        .toDF("symbol", "_day", SLICE, IS_LAST, "is_cut")
    )
