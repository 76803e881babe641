"""Run ledger queries: run eligibility, status tracking and operational reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedweir.functions.dates import trailing_dates
from feedweir.operators import audit, capacity, ledger, reports, streaks, timetable
from feedweir.plans import bookkeeping, monitoring
from feedweir.queries import NOW, TODAY
from feedweir.schemas import ARCHIVE, DELIVERIES, LEDGER, QUEUE
from feedweir.settings import BACKFILL_DAYS, DEFAULTS
from feedweir.sources.warehouse import Warehouse


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.copy_of(spark, data_dir).read(LEDGER)


def _month_to_date_days(end_date: date) -> list[date]:
    return trailing_dates(end_date, end_date.day)


def idempotency_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each delivery must run or its scope is already marked complete in the ledger."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    eligibility_df = ledger.with_run_eligibility(
        warehouse.read(DELIVERIES), warehouse.read(LEDGER)
    )
    return eligibility_df.select(
        "delivery_id", "prior_status", "proceed", "done_in_any_scope"
    )


def ledger_start(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Claim every requested scope that is not yet complete and return the updated ledger."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    return bookkeeping.claim_runs(warehouse, warehouse.read(DELIVERIES), now).drop(
        "run_id"
    )


def ledger_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every request that finished without a payload and return the updated ledger."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    return bookkeeping.finish_without_payload(
        warehouse, warehouse.read(DELIVERIES)
    ).drop("run_id")


def last_good_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's last known good payload hash, used to detect changes in its next payload."""
    return ledger.get_last_good_hashes(_read_ledger(spark, data_dir))


def backfill_plan(
    spark: SparkSession, data_dir: str, last_day: date = TODAY
) -> DataFrame:
    """Return the outstanding requests for a seven-day backfill, in execution order."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    return ledger.build_backfill_requests(
        warehouse.read(LEDGER),
        warehouse.registry,
        trailing_dates(last_day, BACKFILL_DAYS),
    )


def daily_summary(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Rebuild the summary for all dates with runs and every day of the month to date, and return it newest first."""
    summary_df = monitoring.rebuild_summary(
        Warehouse.copy_of(spark, data_dir), _month_to_date_days(now.date())
    )
    return reports.rank_by_date_desc(summary_df)


def health_report(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return a single-row summary of the quarantine queue, today's loads and the archive size."""
    return monitoring.check_health(Warehouse.copy_of(spark, data_dir), today)


def diagnostics_report(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report status counts, the latest failures, integrity warnings and today's missing feeds."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    return reports.diagnostics(warehouse.read(LEDGER), warehouse.registry, today)


def alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the alerts triggered by run outcomes and by queue entries that exhausted their retries."""
    return monitoring.derive_alerts(Warehouse.copy_of(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's consecutive failure count at each run and whether the circuit breaker would have been open."""
    return streaks.compute_failure_streaks(_read_ledger(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's outages (three or more consecutive failures) and their time to recovery."""
    return streaks.find_outages(_read_ledger(spark, data_dir))


def missing_feeds(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """List the expected feeds that were never attempted, for each day of the month to date."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    return reports.missing_feeds(
        warehouse.read(LEDGER), warehouse.registry, _month_to_date_days(today)
    ).drop("load_rank")


def missed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completed, failed, unfinished and missed schedule slots per scheduler and day."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    return timetable.compute_slot_coverage(
        warehouse.read(LEDGER), warehouse.registry, DEFAULTS.timetable
    )


def non_success_runs(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return today's runs that did not result in a merge."""
    return reports.get_non_success_runs(_read_ledger(spark, data_dir), today)


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest runs with truncated error messages."""
    return reports.run_history(_read_ledger(spark, data_dir))


def runs_by_feed_pattern(
    spark: SparkSession, data_dir: str, pattern: str = "Finance_%"
) -> DataFrame:
    """Return run outcomes for feeds whose names match a LIKE pattern, ordered by feed name."""
    return reports.filter_runs_by_feed_pattern(_read_ledger(spark, data_dir), pattern)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table, the ledger, the queue and the archive."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    control_tables = {name: warehouse.read(name) for name in (LEDGER, QUEUE, ARCHIVE)}
    return reports.count_table_rows(warehouse.stored_tables() | control_tables)


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows violating each primary key, length and foreign key constraint. Recommended after an import."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    return audit.audit_tables(warehouse.stored_tables(), warehouse.registry)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful loads whose volume deviates sharply from the same feed's loads in the preceding week."""
    return capacity.volume_anomalies(_read_ledger(spark, data_dir))


def approx_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's median and tail run durations, for comparison with the schedule intervals."""
    return capacity.duration_quantiles(_read_ledger(spark, data_dir))


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-feed regression of load duration on payload size and predict the duration for 50,000 rows."""
    return capacity.fit_duration_regression(_read_ledger(spark, data_dir))


def run_failure_risk(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Predict the failure probability at start time for each run in the last week, training on earlier dates."""
    return capacity.predict_failure_risk(
        _read_ledger(spark, data_dir),
        train_before=trailing_dates(today, BACKFILL_DAYS)[0],
    )
