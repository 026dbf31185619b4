"""Spark session fixture for the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def spark(session_with):
    """Disable automatic broadcast joins and use small Arrow batches to simulate large tables."""
    return session_with(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
        }
    )
