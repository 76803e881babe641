"""Streaming jobs over the run ledger. Each writes its output to the table named after the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedweir.operators import reports, streaks
from feedweir.operators.joins import upsert
from feedweir.settings import CIRCUIT_BREAKER_THRESHOLD
from feedweir.sources.warehouse import Release
from feedweir.streaming.runner import StreamJob


def upsert_daily_summary(job: StreamJob, runs_df: DataFrame) -> StreamingQuery:
    """Upsert the daily summary for every date with new runs.

    There is no watermark, because a backfill may report on any date; the state is one row per day.
    """

    def write_batch(updates_df: DataFrame, release: Release) -> None:
        existing_df = job.stored_like(job.name, updates_df)
        release.replace(job.name, upsert(existing_df, updates_df, ["summary_date"]))

    return job.start(reports.summarize_days(runs_df), write_batch, "update")


def track_circuit_breakers(
    job: StreamJob, runs_df: DataFrame, threshold: int = CIRCUIT_BREAKER_THRESHOLD
) -> StreamingQuery:
    """Track each feed's consecutive failures and circuit breaker state by run finish time, not processing time.

    A late-arriving successful run can split a failure streak, so a counter is not enough. The failures since
    each feed's last successful run are stored in a table, so a long outage cannot overflow the state.
    """
    recent_table = f"{job.name}_recent"

    def write_batch(attempts_df: DataFrame, release: Release) -> None:
        recent_df = streaks.get_attempts_since_last_done(
            attempts_df.unionByName(job.stored_like(recent_table, attempts_df))
        ).distinct()
        release.replace(
            job.name,
            streaks.compute_circuit_breaker_states(
                release.replace(recent_table, recent_df), threshold
            ),
        )

    return job.start(streaks.get_finished_attempts(runs_df), write_batch)
