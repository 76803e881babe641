"""Operational reports over the run ledger and the quarantine queue."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    expr,
    lit,
    row_number,
)

from feedweir.functions import status
from feedweir.functions.binding import single_row_df
from feedweir.functions.dates import date_array
from feedweir.functions.status import has_status, is_done, is_failed
from feedweir.functions.text import default_if_empty
from feedweir.operators.joins import union_all, upsert
from feedweir.operators.ledger import get_expected_feeds
from feedweir.operators.ordered import with_row_number
from feedweir.operators.quarantine import IS_UNRESOLVED, is_exhausted
from feedweir.operators.validation import is_mass_delete
from feedweir.registry import Registry
from feedweir.schemas import ROW_COUNT_COLUMNS
from feedweir.settings import MAX_RETRIES

SUMMARY_TOTALS = (
    "feeds_success",
    "feeds_failed",
    *ROW_COUNT_COLUMNS,
    "total_duration_seconds",
)


def summarize_days(ledger: DataFrame, include_dates: Sequence[date] = ()) -> DataFrame:
    """Aggregate run counts and row totals per requested date, zero-filling any `include_dates` with no runs.

    The ledger may be a streaming DataFrame if `include_dates` is empty.
    """
    runs_df = ledger.select(
        "requested_date", "status", *ROW_COUNT_COLUMNS, "duration_seconds"
    )
    if include_dates:
        dates_df = single_row_df(ledger.sparkSession).select(
            explode(date_array(include_dates)).alias("requested_date")
        )
        runs_df = runs_df.unionByName(dates_df, allowMissingColumns=True)
    return runs_df.groupBy(expr("requested_date AS summary_date")).agg(
        count_if(is_done()).alias("feeds_success"),
        count_if(is_failed()).alias("feeds_failed"),
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in ROW_COUNT_COLUMNS),
        expr("coalesce(sum(duration_seconds), 0) AS total_duration_seconds"),
    )


def refresh_summary(
    summary_df: DataFrame, ledger: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Recompute and upsert the summary rows for `days`, leaving other dates unchanged."""
    updates_df = summarize_days(
        ledger.filter(col("requested_date").isin(list(days))), days
    )
    return upsert(summary_df, updates_df, ["summary_date"])


def rank_by_date_desc(summary_df: DataFrame) -> DataFrame:
    """Rank summary rows by date, newest first. With one row per day, the data fits in a single partition."""
    position_expr = "row_number() OVER (ORDER BY summary_date DESC) AS position"
    return summary_df.selectExpr("summary_date", position_expr, *SUMMARY_TOTALS)


def queue_health(queue: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Return one row with the queue status, the number of unresolved entries and how many of those are out of retries."""
    return queue.filter(IS_UNRESOLVED).agg(
        expr("if(count(*) > 0, 'warning', 'healthy') AS queue_status"),
        count("*").alias("unresolved_rows"),
        count_if(is_exhausted(max_retries)).alias("exhausted_rows"),
    )


def ingestion_health(ledger: DataFrame, today: date) -> DataFrame:
    """Return one row with today's totals, or status `no_data` and null totals if there are no runs for today."""
    return summarize_days(ledger.filter(col("requested_date") == today)).selectExpr(
        "if(count(*) > 0, 'healthy', 'no_data') AS ingestion_status",
        *(f"max({name}) AS {name}" for name in SUMMARY_TOTALS),
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def count_runs_by_status(ledger: DataFrame) -> DataFrame:
    """Count runs per status, ranked by descending count."""
    counts_df = ledger.groupBy("status").agg(count("*").alias("runs"))
    return counts_df.selectExpr(
        "row_number() OVER (ORDER BY runs DESC, status) AS position", "status", "runs"
    )


def get_latest_runs(runs_df: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` runs with their `position`. Unfinished runs sort first."""
    sort_cols = (desc_nulls_first("finished_at"), desc("run_id"))
    return (
        runs_df.orderBy(*sort_cols)
        .limit(limit)
        .withColumn("position", row_number().over(Window.orderBy(*sort_cols)))
    )


def recent_failures(ledger: DataFrame, limit: int = 10) -> DataFrame:
    detail = expr(default_if_empty("error_message", "No error message")).alias("detail")
    failures_df = get_latest_runs(ledger.filter(is_failed()), limit)
    return failures_df.select(
        "position", "run_id", "feed_name", "requested_date", "status", detail
    )


def get_integrity_warnings(ledger: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest runs that quarantined rows or performed a mass delete."""
    warning_condition = (
        f"rows_rejected > 0 OR {is_mass_delete('rows_deleted', 'rows_received')}"
    )
    return get_latest_runs(ledger.filter(warning_condition), limit).select(
        "position",
        "run_id",
        "feed_name",
        "requested_date",
        "rows_received",
        "rows_deleted",
        "rows_rejected",
    )


def missing_feeds(
    ledger: DataFrame, registry: Registry, days: Sequence[date]
) -> DataFrame:
    """Return the expected feeds with no run for each date in `days`, with their previous attempt and success dates."""
    feed_names = [spec.feed_name for spec in registry.feeds]
    runs_df = ledger.filter(
        col("feed_name").isin(feed_names) & (col("requested_date") <= max(days))
    )
    expected_df = get_expected_feeds(ledger.sparkSession, registry).withColumn(
        "requested_date", explode(date_array(days))
    )
    daily_df = (
        runs_df.select("feed_name", "requested_date", "status")
        .unionByName(expected_df, allowMissingColumns=True)
        .groupBy("feed_name", "requested_date")
        .agg(
            F.max("load_rank").alias("load_rank"),
            expr("count(status) > 0 AS tried"),
            bool_or(is_done()).alias("done"),
        )
    )
    running_window = "OVER (PARTITION BY feed_name ORDER BY requested_date)"
    history_df = daily_df.selectExpr(
        "*",
        f"max(if(tried, requested_date, NULL)) {running_window} AS last_attempt_date",
        f"max(if(done, requested_date, NULL)) {running_window} AS last_done_date",
    )
    return history_df.filter("NOT tried").drop("tried", "done")


def diagnostics(ledger: DataFrame, registry: Registry, today: date) -> DataFrame:
    """Report status counts, recent failures, integrity warnings and today's missing feeds as sections of numbered rows."""
    missing_feeds_df = missing_feeds(
        ledger.filter(col("requested_date") == today), registry, [today]
    )
    sections = {
        "failures": recent_failures(ledger),
        "statuses": count_runs_by_status(ledger),
        "integrity": get_integrity_warnings(ledger),
        "gaps": missing_feeds_df.selectExpr(
            "row_number() OVER (ORDER BY load_rank) AS position", "feed_name"
        ),
    }
    return union_all(
        df.select(lit(name).alias("section"), "*") for name, df in sections.items()
    )


def get_non_success_runs(ledger: DataFrame, requested_date: date) -> DataFrame:
    """Return all runs for `requested_date` that did not end in a merge, not just the failed ones."""
    return ledger.filter(
        (col("requested_date") == requested_date) & ~has_status(status.SUCCESS)
    )


def run_history(
    ledger: DataFrame, limit: int = 10, max_error_length: int = 50
) -> DataFrame:
    """Return the latest runs with error messages truncated for display."""
    truncated_error = f"concat(substring(error_message, 1, {max_error_length}), '...')"
    short_error = f"if(error_message <> '', {truncated_error}, '-') AS short_error"
    return get_latest_runs(ledger, limit).selectExpr(
        "position",
        "run_id",
        "feed_name",
        "requested_date",
        "status",
        "rows_received",
        "rows_rejected",
        short_error,
    )


def filter_runs_by_feed_pattern(ledger: DataFrame, pattern: str) -> DataFrame:
    """Return the runs whose feed name matches a LIKE pattern, numbered in feed name order."""
    observation = expr(default_if_empty("error_message", "Handled Gracefully")).alias(
        "observation"
    )
    runs_df = ledger.filter(col("feed_name").like(pattern)).select(
        "run_id", "feed_name", "status", observation
    )
    return with_row_number(runs_df, "position", "feed_name", "run_id").select(
        "run_id", "position", *runs_df.columns[1:]
    )
