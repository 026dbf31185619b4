"""Test that every named query with a `.sql` file matches DuckDB's result for that file."""

import pytest

from tests.helpers import assert_same_rows, from_sql
from tickflow.plans.catalog import discover_queries, load_sql_files

QUERIES_WITH_SQL = sorted(discover_queries().keys() & load_sql_files().keys())
SPLIT_INPUT_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if name.startswith(("stream_", "train_", "ticks_to_price"))
]
CASES = [
    *[(name, "odd_in_pieces") for name in SPLIT_INPUT_QUERIES],
    *[
        (name, tables)
        for name in QUERIES_WITH_SQL
        for tables in ("sample", "odd", "empty")
    ],
]

# Columns where long sums or subtracting near-equal values amplify floating-point error.
COLUMN_TOLERANCES = {
    **dict.fromkeys(["zscore_6", "z", "proba_up"], 1e-6),
    **dict.fromkeys(
        ["autocorr", "correlation", "label_corr", "slope_6", "mean_value"], 1e-9
    ),
}


@pytest.mark.parametrize(("query", "tables"), CASES)
def test_query_matches_reference_sql(query, folder, result):
    assert_same_rows(result, from_sql(query, folder), COLUMN_TOLERANCES)


@pytest.mark.parametrize(
    ("query", "tables"), [(name, "odd") for name in QUERIES_WITH_SQL]
)
def test_query_returns_rows_for_edge_case_tables(result):
    assert len(result)


QUERIES_WITHOUT_SQL = sorted(discover_queries().keys() - load_sql_files().keys())


@pytest.mark.parametrize(
    ("query", "tables"), [(name, "empty") for name in QUERIES_WITHOUT_SQL]
)
def test_query_without_sql_returns_no_rows_for_empty_tables(result):
    assert not len(result)
