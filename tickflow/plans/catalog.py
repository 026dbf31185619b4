"""Discover and run named queries, and load their reference SQL."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from tickflow import plans
from tickflow.jobs import Report, report

Query = Callable[[SparkSession, str], DataFrame]

_USES_PREFIX = "-- uses:"


def _list_plan_packages() -> list[str]:
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return [module.name for module in modules if module.ispkg]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the `tickflow.plans` subpackages, keyed by name."""
    return {
        name: function
        for package in _list_plan_packages()
        for name, function in inspect.getmembers(
            import_module(package), inspect.isfunction
        )
        if function.__module__ == package and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> Report:
    """Run a named query against a data directory."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    return report(name, queries[name](spark, data_dir), query=name)


def load_sql_files() -> dict[str, str]:
    """Return the contents of every `.sql` file, keyed by file stem."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _list_plan_packages()
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    }


def build_duckdb_sql(name: str) -> str:
    """Build one statement from a `.sql` file, with its first-line `-- uses:` dependencies as CTEs."""
    sql_by_name = load_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        first_line = sql_by_name[cte_name].partition("\n")[0]
        if first_line.startswith(_USES_PREFIX):
            for dependency in first_line.removeprefix(_USES_PREFIX).split():
                add_cte(dependency)
        ctes.setdefault(
            cte_name, f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
        )

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
