"""Build alert rows that record what went wrong, when, and for which run, queue entry or job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from feedweir.functions import status
from feedweir.functions.binding import single_row_df
from feedweir.functions.dates import timestamp_ntz_lit
from feedweir.functions.status import has_status
from feedweir.operators.ledger import MAX_ERROR_LENGTH
from feedweir.operators.quarantine import (
    IS_UNRESOLVED,
    is_exhausted,
    is_newly_exhausted,
)
from feedweir.settings import MAX_RETRIES

# Titles for the eight alert types.
API_ERROR = "API Error"
VALIDATION_FAILED = "Validation Failed"
FEED_FAILURE = "Feed Failure"
ROWS_REJECTED = "Rows Rejected"
RETRIES_EXHAUSTED = "Max Retries Exceeded"
REPLAY_FAILED = "Rejected Row Retry Failed"
BACKFILL_FAILURE = "Backfill Failure"
CLEANUP_FAILURE = "Cleanup Failure"


def _build_alerts(
    df: DataFrame,
    origin: str,
    id_column: str,
    title: Column,
    detail: Column,
    raised_at: Column,
) -> DataFrame:
    return df.select(
        lit(origin).alias("origin"),
        col(id_column).alias("origin_id"),
        "feed_name",
        title.alias("title"),
        detail.alias("detail"),
        raised_at.alias("raised_at"),
    ).filter("title IS NOT NULL")


def build_run_alerts(
    runs: DataFrame, origin: str = "run", id_column: str = "run_id"
) -> DataFrame:
    """Build alerts for recorded runs. Among failed runs, only validation failures have a payload hash."""
    is_api_error = has_status(status.API_ERROR)
    is_failed = has_status(status.FAILED)
    title = (
        when(is_api_error, API_ERROR)
        .when(is_failed & isnotnull("payload_hash"), VALIDATION_FAILED)
        .when(is_failed, FEED_FAILURE)
        .when(has_status(status.SUCCESS) & expr("rows_rejected > 0"), ROWS_REJECTED)
    )
    detail = (
        when(is_api_error, expr("CAST(http_status AS string)"))
        .when(is_failed, col("error_message"))
        .otherwise(expr("CAST(rows_rejected AS string)"))
    )
    return _build_alerts(runs, origin, id_column, title, detail, col("finished_at"))


def build_retries_exhausted_alerts(
    queue: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Build alerts for all unresolved entries that have exhausted their retries."""
    exhausted_df = queue.filter(IS_UNRESOLVED).filter(is_exhausted(max_retries))
    return _build_alerts(
        exhausted_df,
        "queue",
        "reject_id",
        lit(RETRIES_EXHAUSTED),
        col("reason"),
        col("last_retry_at"),
    )


def build_replay_alerts(
    attempts: DataFrame, now: datetime, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Build alerts for replayed entries that used their last retry, or failed to merge although their owner exists."""
    if "tried_before" in attempts.columns:
        attempts = attempts.filter("tried_before IS NOT TRUE")
    merge_failed = expr("outcome = 'failed' AND owner.parent_key IS NOT NULL")
    title = when(is_newly_exhausted(max_retries), RETRIES_EXHAUSTED).when(
        merge_failed, REPLAY_FAILED
    )
    failure_reason = """
        CASE WHEN size(violations) > 0 THEN 'Constraints violated: ' || array_join(violations, ', ')
             WHEN fits THEN concat_ws(' ', 'Unknown parent:', absent_parent.parent_table, absent_parent.parent_key)
             ELSE 'No stored child table for feed ' || feed_name END"""
    detail = when(merge_failed, expr(failure_reason)).otherwise(col("reason"))
    return _build_alerts(
        attempts, "queue", "reject_id", title, detail, timestamp_ntz_lit(now)
    )


def build_job_alert(
    spark: SparkSession, title: str, detail: str, now: datetime
) -> DataFrame:
    """Build the alert for a failed job."""
    job_df = single_row_df(spark).selectExpr(
        "CAST(NULL AS bigint) AS id", "CAST(NULL AS string) AS feed_name"
    )
    return _build_alerts(
        job_df,
        "job",
        "id",
        lit(title),
        lit(detail[:MAX_ERROR_LENGTH]),
        timestamp_ntz_lit(now),
    )
