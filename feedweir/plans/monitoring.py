"""Load monitoring jobs: the daily summary, alerts and the health check."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit

from feedweir.functions.binding import complex_lit, single_row_df
from feedweir.operators import alerts, reports
from feedweir.operators.joins import union_all
from feedweir.schemas import ALERTS, ARCHIVE, LEDGER, QUEUE, SUMMARY
from feedweir.session import run_concurrently
from feedweir.settings import DEFAULTS, Settings
from feedweir.sources.scratch import pin
from feedweir.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def rebuild_summary(warehouse: Warehouse, extra_days: Sequence[date] = ()) -> DataFrame:
    """Rebuild and return the summary for every date in the ledger and in `extra_days`."""
    with warehouse.release() as release:
        return release.replace(
            SUMMARY, reports.summarize_days(warehouse.read(LEDGER), extra_days)
        )


def refresh_summary(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    """Recompute the summary rows for `days` only, and return the full summary."""
    with warehouse.release() as release:
        return release.replace(
            SUMMARY,
            reports.refresh_summary(
                warehouse.read(SUMMARY), warehouse.read(LEDGER), days
            ),
        )


def derive_alerts(warehouse: Warehouse, settings: Settings = DEFAULTS) -> DataFrame:
    """Derive alerts from the ledger and the queue, append those not yet recorded, and return all alerts."""
    if settings.alerts:
        derived_alerts = alerts.build_run_alerts(warehouse.read(LEDGER))
        derived_alerts = derived_alerts.unionByName(
            alerts.build_retries_exhausted_alerts(
                warehouse.read(QUEUE), settings.max_retries
            )
        )
        with warehouse.release() as release:
            release.append(
                ALERTS,
                (
                    derived_alerts.subtract(warehouse.read(ALERTS))
                    if warehouse.exists(ALERTS)
                    else derived_alerts
                ),
            )
    return warehouse.read(ALERTS)


def raise_job_alert(
    warehouse: Warehouse, title: str, detail: str, now: datetime, settings: Settings
) -> None:
    if settings.alerts:
        with warehouse.release() as release:
            release.append(
                ALERTS, alerts.build_job_alert(warehouse.spark, title, detail, now)
            )


def get_table_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the `table_name` and current `row_count` of each stored table. Unreadable tables get a null count."""

    def count_rows(table: str) -> dict:
        try:
            return {"table_name": table, "row_count": warehouse.read(table).count()}
        except Exception:
            log.exception("The rows of %s could not be counted", table)
            return {"table_name": table}

    row_counts = run_concurrently(
        warehouse.spark,
        *(partial(count_rows, table) for table in warehouse.registry.tables),
    )
    rows = complex_lit(
        row_counts, "array<struct<table_name: string, row_count: bigint>>"
    )
    return single_row_df(warehouse.spark).select(inline(rows))


def _run_check(
    warehouse: Warehouse, table: str, check: Callable[[DataFrame], DataFrame]
) -> DataFrame | None:
    try:
        if not warehouse.exists(table):
            raise FileNotFoundError(f"the table {table} does not exist")
        return pin(check(warehouse.read(table)))
    except Exception:
        log.exception("The health check of %s could not run", table)
        return None


def check_health(
    warehouse: Warehouse, today: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single-row health report covering the queue, today's ingestion and the archive size.

    Checks run independently. The overall status is unhealthy only if a check cannot run; its metrics are then null.
    """
    checks = {
        QUEUE: partial(reports.queue_health, max_retries=settings.max_retries),
        LEDGER: partial(reports.ingestion_health, today=today),
        ARCHIVE: lambda archive: archive.selectExpr("count(*) AS archive_rows"),
    }
    results = run_concurrently(
        warehouse.spark,
        *(partial(_run_check, warehouse, *item) for item in checks.items()),
    )
    combined_results = union_all(
        check(warehouse.empty(table)).limit(0) if result is None else result
        for (table, check), result in zip(checks.items(), results, strict=True)
    )
    overall_status = (
        "unhealthy" if any(result is None for result in results) else "healthy"
    )
    metrics = (
        expr(
            f"coalesce(max({name}), 'unhealthy')"
            if name.endswith("_status")
            else f"max({name})"
        ).alias(name)
        for name in combined_results.columns
    )
    return combined_results.select(
        lit(today).alias("summary_date"),
        lit(overall_status).alias("overall_status"),
        *metrics,
    )
