"""Gaps-and-islands detection of streaks: maximal runs of consecutive rows with the same value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.series import SLICE, Series


def find_streaks(
    series: Series, value_col: str, condition: Column, **sum_exprs: Column
) -> DataFrame:
    """Return one row per streak of equal, non-null `value_col` that satisfies `condition`.

    Each row has the keys, the value, the sum of each of `sum_exprs`, and structs with the order
    columns of the streak's `first` and `last` rows and of the row `following` it. Interior streaks
    are resolved within their slice; only the two boundary streaks of each slice are sorted per
    key and merged across slices.
    """
    is_boundary = F.col("opens_slice") | F.col("following").isNull()
    slice_streaks = _find_streaks_per_slice(series, value_col, sum_exprs).where(
        is_boundary | condition
    )
    slice_streaks = slice_streaks.withColumn(
        "inside", F.when(~is_boundary, F.col(SLICE))
    )

    merge_window = Window.partitionBy(*series.keys, "inside").orderBy("first")
    is_continuation = F.col("opens_slice") & F.lag(value_col).over(
        merge_window
    ).eqNullSafe(F.col(value_col))
    return (
        slice_streaks.withColumns(
            {
                "begins": ~is_continuation,
                "following": F.coalesce(
                    "following", F.lead("first").over(merge_window)
                ),
            }
        )
        .withColumn("streak_no", F.count_if("begins").over(merge_window))
        .groupBy(*series.keys, "inside", "streak_no", value_col)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("following", "last").alias("following"),
            *[F.sum(name).alias(name) for name in sum_exprs],
        )
        .drop("inside", "streak_no")
        .where(condition)
    )


def _find_streaks_per_slice(
    series: Series, value_col: str, sum_exprs: dict[str, Column]
) -> DataFrame:
    """Find the streaks within each slice, summarizing each from only its first and last rows."""
    window = series.window
    order_key = F.struct(*series.order)
    flagged_df = series.with_columns(
        last=order_key,
        following=F.lead(order_key).over(window),
        value_before=F.lag(value_col).over(window),
        ends=~F.lead(value_col).over(window).eqNullSafe(F.col(value_col)),
        **{name: F.sum(expr).over(series.so_far) for name, expr in sum_exprs.items()},
    ).rows

    is_start = ~F.col("value_before").eqNullSafe(F.col(value_col))
    start_struct = F.struct(
        F.col("last").alias("first"),
        F.col("value_before").isNull().alias("opens_slice"),
        *[(F.col(name) - expr).alias(name) for name, expr in sum_exprs.items()],
    )
    return (
        flagged_df.where(is_start | F.col("ends"))
        .withColumn(
            "start",
            F.when(is_start, start_struct).otherwise(F.lag(start_struct).over(window)),
        )
        .where("ends")
        .select(
            *series.slice_keys,
            value_col,
            "start.first",
            "start.opens_slice",
            "last",
            "following",
            *[(F.col(name) - F.col("start")[name]).alias(name) for name in sum_exprs],
        )
    )
