"""Batch jobs. Each reads from its input paths, writes its outputs and returns a `Report`."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

PREVIEW_ROWS = 10

_log = logging.getLogger("tickflow")


@dataclass(frozen=True)
class Report:
    """A job's result table (read back from storage if it was written) and run metrics."""

    table: DataFrame
    figures: dict[str, Any] = field(default_factory=dict)
    succeeded: bool = True


def report(
    job_name: str, table: DataFrame, succeeded: bool = True, **metrics: Any
) -> Report:
    """Log a job's metrics and return them in a `Report` with its result table."""
    _log.log(
        logging.INFO if succeeded else logging.WARNING, "%s: %s", job_name, metrics
    )
    return Report(table, metrics, succeeded)


def preview_rows(df: DataFrame, limit: int = PREVIEW_ROWS) -> list[dict[str, Any]]:
    """Return up to `limit` rows as dicts for display in a report."""
    return [row.asDict() for row in df.take(limit)]
