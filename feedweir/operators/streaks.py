"""Track consecutive failures per feed: streaks, outages and circuit breaker state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, isnotnull, isnull

from feedweir.functions.status import is_finished_attempt, is_failed
from feedweir.operators.joins import lookup
from feedweir.operators.ordered import OrderedGroups, max_before, sum_before
from feedweir.settings import CIRCUIT_BREAKER_THRESHOLD
from feedweir.sources.scratch import pin


def compute_failure_streaks(
    ledger: DataFrame, threshold: int = CIRCUIT_BREAKER_THRESHOLD
) -> DataFrame:
    """Return the failure `streak` ending at each attempt, and whether the circuit breaker was already open."""
    attempts = ledger.filter(is_finished_attempt()).select(
        "run_id",
        "feed_name",
        isnull("finished_at").alias("unfinished"),
        "finished_at",
        is_failed().alias("failed"),
    )
    by_feed = OrderedGroups(["feed_name"], ["unfinished", "finished_at", "run_id"])
    with_failure_count = by_feed.scan(
        by_feed.split(attempts), failures=sum_before("CAST(failed AS int)")
    )
    with_baseline = by_feed.scan(
        with_failure_count,
        failures_at_last_done=max_before("if(failed, NULL, failures)"),
    )
    previous_streak = "failures - coalesce(failures_at_last_done, 0)"
    return with_baseline.selectExpr(
        "run_id",
        "feed_name",
        f"if(failed, {previous_streak} + 1, 0) AS streak",
        f"{previous_streak} >= {threshold} AS breaker_open",
    )


def get_finished_attempts(ledger: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `feed_name`, `finished_at`, `run_id`, `failed` and `extra_columns` for attempts with a finish time."""
    finished = ledger.filter(is_finished_attempt() & isnotnull("finished_at"))
    return finished.select(
        "feed_name",
        "finished_at",
        "run_id",
        is_failed().alias("failed"),
        *extra_columns,
    )


def find_outages(
    ledger: DataFrame, threshold: int = CIRCUIT_BREAKER_THRESHOLD
) -> DataFrame:
    """Find each feed's streaks of at least `threshold` consecutive failures, with their time to recovery.

    Uses gaps and islands: a streak's failures and the done run that ends it share the same count of prior done runs.
    """
    by_feed = OrderedGroups(["feed_name"], ["finished_at", "run_id"])
    attempts = get_finished_attempts(ledger, "execution_context")
    streaks = (
        by_feed.split_and_scan(attempts, stretch=sum_before("CAST(NOT failed AS int)"))
        .groupBy("feed_name", "stretch")
        .agg(
            expr("min_by(run_id, struct(finished_at, run_id)) AS first_run_id"),
            count_if("failed").alias("failed_runs"),
            expr("count(DISTINCT if(failed, execution_context, NULL)) AS callers"),
            F.min("finished_at").alias("first_failed_at"),
            expr("max(if(failed, finished_at, NULL)) AS last_failed_at"),
            expr("max(if(failed, NULL, finished_at)) AS recovered_at"),
        )
    )
    return streaks.filter(f"failed_runs >= {threshold}").selectExpr(
        "first_run_id",
        "feed_name",
        "failed_runs",
        "callers",
        "first_failed_at",
        "last_failed_at",
        "recovered_at",
        "CAST(recovered_at - first_failed_at AS bigint) AS recovery_seconds",
    )


def get_attempts_since_last_done(attempts: DataFrame) -> DataFrame:
    """Filter `get_finished_attempts` output to what the circuit breaker needs: each feed's last done run and later failures."""
    done_attempts = attempts.filter("NOT failed")
    last_done = done_attempts.groupBy("feed_name").agg(
        expr("max(struct(finished_at, run_id)) AS done")
    )
    joined = lookup(attempts, pin(last_done), ["feed_name"])
    return joined.filter("done IS NULL OR struct(finished_at, run_id) >= done").drop(
        "done"
    )


def compute_circuit_breaker_states(
    recent_attempts: DataFrame, threshold: int = CIRCUIT_BREAKER_THRESHOLD
) -> DataFrame:
    """Compute each feed's current failure streak and circuit breaker state from `get_attempts_since_last_done` output."""
    return recent_attempts.groupBy("feed_name").agg(
        expr("max_by(run_id, struct(finished_at, run_id)) AS last_run_id"),
        expr("max(if(failed, NULL, finished_at)) AS last_done_at"),
        count_if("failed").alias("streak"),
        expr(f"count_if(failed) >= {threshold} AS breaker_open"),
    )
