"""Helpers for aliasing and evaluating column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def alias_sql_exprs(**expressions: str) -> list[str]:
    """Like `alias_columns`, but for SQL strings, which build wide projections much faster."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def are_defined(numeric_columns: Iterable[str]) -> Column:
    """Return a predicate that is true when none of the numeric columns is null or NaN.

    `dropna` would create a single constraint over all the columns, and the optimizer doubles the
    constraints for each column aliased later. With the feature columns, that exhausts the heap.
    """
    predicates = (
        f"`{name}` IS NOT NULL AND NOT isnan(`{name}`)" for name in numeric_columns
    )
    return F.expr(" AND ".join(predicates))


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive `select` expressions in a generator so each is evaluated once per row.

    The optimizer inlines a projected expression into every filter that references it. A generator
    prevents this, which makes parsing about four times faster.
    """
    return F.inline(F.array(F.struct(*alias_columns(**columns))))


def computed_apart(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a barrier that stops the last projection from being fused with downstream operators.

    Spark fuses adjacent projections into one generated method. The JVM does not JIT-compile
    methods over 8,000 bytes, so they run about ten times slower. The `keys` are selected first
    and passed through unchanged, so that Spark retains the output partitioning on them.
    """
    value_columns = (
        ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
        if keys
        else "*"
    )
    return rows.selectExpr(*keys, f"inline(array(struct({value_columns})))")
