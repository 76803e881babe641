"""Run statuses and their three categories: done, open and failed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

STARTED = "STARTED"
SUCCESS = "SUCCESS"
NO_CONTENT = "NO_CONTENT"
EMPTY = "EMPTY"
SKIPPED_SAME_DATA = "SKIPPED_SAME_DATA"
FAILED = "FAILED"
API_ERROR = "API_ERROR"
TABLE_NOT_FOUND = "TABLE_NOT_FOUND"
SKIPPED_CIRCUIT_BREAKER = "SKIPPED_CIRCUIT_BREAKER"

DONE_STATUSES = (SUCCESS, NO_CONTENT, EMPTY, SKIPPED_SAME_DATA)


def has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def is_done(status_col: str = "status") -> Column:
    """Check whether the run completed and needs no retry."""
    return col(status_col).isin(*DONE_STATUSES)


def is_failed(status_col: str = "status") -> Column:
    """Check whether the run ended without a done status. Unknown statuses count as failures."""
    return ~col(status_col).isin(*DONE_STATUSES, STARTED)


def is_finished_attempt() -> Column:
    """Check whether the run was actually attempted and has finished, so it counts toward feed health."""
    return ~has_status(STARTED, SKIPPED_CIRCUIT_BREAKER)
