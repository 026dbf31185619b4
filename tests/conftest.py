"""Shared fixtures for Spark sessions, data directories and named query results."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import odd_tables
from tests.helpers import data_dir, to_naive_arrow, write_tables
from tickflow.models.stretches import STRETCH_ROWS_SETTING
from tickflow.plans.catalog import discover_queries
from tickflow.plans.live import INTAKE_SETTING
from tickflow.session import build_session
from tickflow.sources.tables import table_path

# The tests run thousands of tiny jobs, for which the default settings add too much overhead.
_SMALL_JOB_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "50",
    "spark.ui.retainedStages": "50",
}


@pytest.fixture(scope="session")
def first_session(tmp_path_factory):
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("tickflow tests", "local[*]", conf | _SMALL_JOB_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark(first_session):
    return first_session


@pytest.fixture(scope="session")
def session_with(first_session):
    """Return a factory for isolated sessions, so config overrides do not leak into other tests."""

    def new_session(conf):
        session = first_session.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return session

    return new_session


@pytest.fixture(scope="session")
def data_dirs(first_session, tmp_path_factory):
    """Map each value of the `tables` parameter to its data directory."""
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.build_tables()
    )
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": data_dir("sf0.01"),
        "odd": edge_case_dir,
        "odd_in_pieces": edge_case_dir,
        "empty": empty_dir,
    }


@pytest.fixture
def folder(data_dirs, tables):
    return data_dirs[tables]


@pytest.fixture(scope="session")
def sessions(first_session, session_with, data_dirs):
    """Map each `tables` value to a session. Edge-case tables are partitioned as if they were large."""
    topic_bytes = os.path.getsize(table_path(data_dirs["odd"], "tick_messages"))
    partitions_key = "spark.sql.shuffle.partitions"
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    chunking_conf = {STRETCH_ROWS_SETTING: 150, INTAKE_SETTING: int(0.4 * topic_bytes)}
    return {
        "sample": first_session,
        "odd": session_with({partitions_key: 4, coalesce_key: False}),
        "odd_in_pieces": session_with({partitions_key: 2, **chunking_conf}),
        "empty": session_with({partitions_key: 2}),
    }


@pytest.fixture(scope="module")
def running_queries(request, sessions, data_dirs):
    """Run the queries for a module's selected tests concurrently, as one query leaves cores idle."""
    queries = discover_queries()

    def run_query(query, tables):
        return to_naive_arrow(queries[query](sessions[tables], data_dirs[tables]))

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    callspecs = [
        item.callspec for item in module_items if "result" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (spec.params["query"], spec.params["tables"]) for spec in callspecs
    )
    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query, tables):
    """Return the result of `query` on the `tables` dataset as an Arrow table."""
    return running_queries[query, tables].result()
