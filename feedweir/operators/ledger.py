"""The run ledger, which records the latest attempt for each scope to make reruns idempotent."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from feedweir.functions import status
from feedweir.functions.binding import complex_lit, single_row_df
from feedweir.functions.dates import date_array, timestamp_ntz_lit, format_request_date
from feedweir.functions.status import has_status, is_done
from feedweir.operators.joins import (
    broadcast_if_small,
    estimate_size_bytes,
    get_latest_per_key,
    lookup,
    upsert,
    with_match_flag,
)
from feedweir.registry import Registry
from feedweir.schemas import DELIVERY_COLUMNS, ROW_COUNT_COLUMNS, SCOPE_COLUMNS

MAX_ERROR_LENGTH = 1_000

# The scope of backfill runs.
BACKFILL_CONTEXT = "backfill"
DAILY_WINDOW = "daily"


def get_expected_feeds(spark: SparkSession, registry: Registry) -> DataFrame:
    """Return the `feed_name` and `load_rank` of every feed in the registry."""
    feeds = [
        {"feed_name": spec.feed_name, "load_rank": spec.load_rank}
        for spec in registry.feeds
    ]
    return single_row_df(spark).select(
        inline(complex_lit(feeds, "array<struct<feed_name: string, load_rank: int>>"))
    )


def exclude_recorded_deliveries(
    deliveries: DataFrame, recorded: DataFrame
) -> DataFrame:
    """Return the deliveries that have no matching row in `recorded`."""
    recorded_keys = recorded.select(struct(*DELIVERY_COLUMNS).alias("known"))
    return deliveries.join(
        broadcast_if_small(recorded_keys),
        struct(*DELIVERY_COLUMNS) == col("known"),
        "left_anti",
    )


def deduplicate_by_scope(ledger: DataFrame) -> DataFrame:
    """Keep only the latest run per scope. An imported ledger may contain several."""
    return get_latest_per_key(ledger, SCOPE_COLUMNS, "run_id").select(*ledger.columns)


def with_prior_status(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `prior_status`: the status of the latest run with the request's exact scope, or null."""
    return _with_prior_status(
        requests, ledger, estimate_size_bytes(ledger.select(*SCOPE_COLUMNS, "status"))
    )


def _with_prior_status(
    requests: DataFrame, ledger: DataFrame, scope_bytes: int
) -> DataFrame:
    prior_statuses = ledger.groupBy(*SCOPE_COLUMNS).agg(
        max_by("status", "run_id").alias("prior_status")
    )
    return lookup(requests, prior_statuses, SCOPE_COLUMNS, table_bytes=scope_bytes)


def with_run_eligibility(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `prior_status`, `proceed` (forced, or not yet done) and `done_in_any_scope` to each request."""
    scope_bytes = estimate_size_bytes(ledger.select(*SCOPE_COLUMNS, "status"))
    completed_dates = (
        ledger.filter(is_done()).select("feed_name", "requested_date").distinct()
    )
    enriched = _with_prior_status(requests, ledger, scope_bytes)
    enriched = with_match_flag(
        enriched, completed_dates, "done_in_any_scope", table_bytes=scope_bytes
    )
    return enriched.withColumn(
        "proceed", col("forced") | ~is_done("prior_status").eqNullSafe(True)
    )


def claim(ledger: DataFrame, scopes: DataFrame, now: datetime) -> DataFrame:
    """Mark distinct `scopes` as STARTED unless already done, and add `claimed`. New runs use the scope's `run_id`.

    A rerun keeps the previous attempt's counts and error until it finishes.
    """
    metric_columns = (*ROW_COUNT_COLUMNS, "duration_seconds")
    started = scopes.select("run_id", *SCOPE_COLUMNS).withColumns(
        {
            "status": lit(status.STARTED),
            "started_at": timestamp_ntz_lit(now),
            "finished_at": lit(None).cast("timestamp_ntz"),
            **{name: expr("0L") for name in metric_columns},
        }
    )
    return upsert(
        deduplicate_by_scope(ledger),
        started,
        SCOPE_COLUMNS,
        ("run_id", *metric_columns),
        protected=is_done(),
        marker="claimed",
    )


def to_ledger_records(runs: DataFrame) -> DataFrame:
    """Normalize run outcomes for storage in the ledger.

    The HTTP status is kept only for completed runs and API errors. The hash is kept if the payload was used,
    was empty or failed validation. Error messages are truncated and missing counts default to 0.
    """
    keep_hash = is_done() | expr("failed_step = 'validation'")
    return runs.withColumns(
        {
            "http_status": when(
                is_done() | has_status(status.API_ERROR), col("http_status")
            ),
            "payload_hash": when(keep_hash, col("payload_hash")),
            "error_message": expr(
                f"nullif(substring(error_message, 1, {MAX_ERROR_LENGTH}), '')"
            ),
            **{
                name: expr(f"coalesce({name}, 0L)" if name in runs.columns else "0L")
                for name in ROW_COUNT_COLUMNS
            },
        }
    )


def finish(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Upsert `outcomes` into the ledger and add `recorded`. Both inputs must have one row per scope.

    Outcomes must have all ledger columns; their `run_id` and `started_at` are used only for new runs.
    """
    return upsert(
        ledger,
        outcomes.select(*ledger.columns),
        SCOPE_COLUMNS,
        ("run_id", "started_at"),
        marker="recorded",
    )


def get_last_good_hashes(ledger: DataFrame) -> DataFrame:
    """Return each feed's latest run whose payload was merged or skipped as unchanged, across all dates and callers."""
    good_runs = ledger.filter(
        has_status(status.SUCCESS, status.SKIPPED_SAME_DATA) & isnotnull("payload_hash")
    )
    good_runs = good_runs.select(
        "feed_name", "run_id", "payload_hash", "requested_date", "finished_at"
    )
    return get_latest_per_key(
        good_runs, ["feed_name"], isnull("finished_at"), "finished_at", "run_id"
    )


def build_backfill_requests(
    ledger: DataFrame, registry: Registry, dates: Sequence[date]
) -> DataFrame:
    """Return the feed and date pairs that the backfill has not completed, numbered in execution order."""
    is_backfill = expr(
        f"execution_context = '{BACKFILL_CONTEXT}' AND execution_window = '{DAILY_WINDOW}'"
    )
    prior_runs = (
        ledger.filter(col("requested_date").isin(list(dates)))
        .groupBy("feed_name", "requested_date")
        .agg(
            max_by("status", when(is_backfill, col("run_id"))).alias("prior_status"),
            count_if(is_done() & ~is_backfill).alias("done_elsewhere"),
        )
    )
    feed_dates = get_expected_feeds(ledger.sparkSession, registry).withColumn(
        "requested_date", explode(date_array(dates))
    )
    not_done = ~is_done("prior_status").eqNullSafe(True)
    pending = feed_dates.join(
        prior_runs, ["feed_name", "requested_date"], "left"
    ).filter(not_done)
    # There is at most one row per feed and date, so an unpartitioned window is safe.
    return pending.select(
        "feed_name",
        "requested_date",
        expr("row_number() OVER (ORDER BY requested_date, load_rank) AS position"),
        format_request_date("requested_date").alias("date_text"),
        "prior_status",
        expr("coalesce(done_elsewhere, 0) AS done_elsewhere"),
    )
