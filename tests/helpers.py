"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickflow.plans.catalog import build_duckdb_sql
from tickflow.sources.tables import TABLE_SCHEMAS, table_path

START = datetime(2025, 3, 10, 23, 50)


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parametrize_query(name: str) -> pytest.MarkDecorator:
    """Parametrize a test so that its `result` fixture holds the named query's output."""
    return pytest.mark.parametrize("query", [name])


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def epoch(seconds: float) -> float:
    return (at(seconds) - datetime(1970, 1, 1)).total_seconds()


def make_message(
    msg_id: int, seconds: float, symbol: str, price: object, delay: float = 1
) -> tuple:
    return (
        msg_id,
        at(seconds + delay),
        symbol,
        f"{epoch(seconds)},{symbol},{price}".encode(),
    )


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema), timestamp_utc=False)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all tables to `folder` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)


@cache
def from_sql(name: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(folder, table)}'"
            )
        return connection.sql(build_duckdb_sql(name)).to_arrow_table()


def to_naive_arrow(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive timestamps."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_pandas(data: DataFrame | pa.Table, *order_by: str) -> pd.DataFrame:
    return (
        to_naive_arrow(data)
        .to_pandas()
        .sort_values(list(order_by))
        .reset_index(drop=True)
    )


def collect_tuples(df: DataFrame, *order_by: str) -> list[tuple]:
    table = to_naive_arrow(df.orderBy(*order_by) if order_by else df)
    return [tuple(row.values()) for row in table.to_pylist()]


def get_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def capture_plans(monkeypatch, target: object, function_name: str) -> list[str]:
    """Patch a function to record the query plan of its first argument in the returned list."""
    plans = []
    original = getattr(target, function_name)

    def wrapper(df, *args, **kwargs):
        plans.append(get_plan(df))
        return original(df, *args, **kwargs)

    monkeypatch.setattr(target, function_name, wrapper)
    return plans


def assert_same_rows(actual, expected, atol: float | dict[str, float] = 1e-12) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats within a tolerance."""
    actual, expected = to_naive_arrow(actual), to_naive_arrow(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        mismatches = (
            pair for pair in zip(actual[name], expected[name]) if pair[0] != pair[1]
        )
        assert (
            actual[name] == expected[name]
        ), f"{name} differs, first in {next(mismatches)}"
    for name in float_columns:
        assert (
            actual[name].is_null() == expected[name].is_null()
        ), f"nulls of {name} differ"
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=atol.get(name, 1e-12) if isinstance(atol, dict) else atol,
            err_msg=name,
        )


def assert_same_values(
    actual, expected: pd.DataFrame, atol: float | dict = 1e-12
) -> None:
    """Run `assert_same_rows` against a pandas DataFrame, allowing extra columns and wider types."""
    actual = to_naive_arrow(actual)
    expected_table = pa.Table.from_pandas(
        expected[actual.column_names], preserve_index=False
    )
    assert_same_rows(actual, expected_table.cast(actual.schema), atol)
