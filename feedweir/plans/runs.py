"""Load entry points: a single day, a backfill, a scheduled cycle, or a retry of unfinished runs."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit

from feedweir.functions.dates import (
    date_array,
    trailing_dates,
    resolve_request_date,
    today_in,
    utc_now,
)
from feedweir.functions.status import is_done, is_failed
from feedweir.operators import ledger
from feedweir.operators.alerts import BACKFILL_FAILURE
from feedweir.operators.joins import broadcast_if_small, get_latest_per_key, union_all
from feedweir.operators.payloads import matches_tables
from feedweir.plans.load import load_deliveries
from feedweir.plans.monitoring import raise_job_alert, get_table_row_counts
from feedweir.schemas import (
    DELIVERIES,
    LEDGER,
    DELIVERY_OUTCOMES,
    LATEST_REPLAY,
    ROW_COUNT_COLUMNS,
    SCOPE_COLUMNS,
)
from feedweir.settings import BACKFILL_DAYS, DEFAULTS, Settings
from feedweir.sources.scratch import pin
from feedweir.sources.warehouse import Warehouse, partitions_for

log = logging.getLogger(__name__)

_LAST_CYCLE = "last_cycle"


def requested_day(request_date: str | None, settings: Settings = DEFAULTS) -> date:
    """Parse a ddMMyyyy date, defaulting to the configured date and then to today in the market's time zone."""
    return resolve_request_date(
        request_date, settings.request_date, today_in(settings.timetable.zone)
    )


def _read_deliveries_to_load(
    warehouse: Warehouse, days: Sequence[date], wanted: Column, force: bool = False
) -> DataFrame:
    """Read the unprocessed deliveries for `days` matching `wanted`. With `force`, read all matches and mark them as forced."""
    partitions = partitions_for(days)
    date_filter = col("requested_date").isin(list(days))
    deliveries = warehouse.read(DELIVERIES, partitions=partitions).filter(
        date_filter & wanted
    )
    if force:
        return deliveries.withColumn("forced", lit(True))
    if not warehouse.exists(DELIVERY_OUTCOMES):
        return deliveries
    return ledger.exclude_recorded_deliveries(
        deliveries,
        warehouse.read(DELIVERY_OUTCOMES, partitions=partitions).filter(date_filter),
    )


def load_day(
    warehouse: Warehouse,
    request_date: str | None = None,
    *,
    feeds: Collection[str] | None = None,
    force: bool = False,
    now: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load one day's new deliveries for `feeds` (all feeds by default) and return the outcomes of those processed.

    `force` reloads the day's deliveries even if their scope is already done.
    """
    day = requested_day(request_date, settings)
    feed_filter = (
        lit(True) if feeds is None else matches_tables(*warehouse.registry.named(feeds))
    )
    deliveries = _read_deliveries_to_load(warehouse, [day], feed_filter, force)
    return load_deliveries(
        warehouse, deliveries, days=[day], now=now, settings=settings
    ).filter("status IS NOT NULL")


def backfill(
    warehouse: Warehouse,
    last_day: date,
    *,
    day_count: int = BACKFILL_DAYS,
    now: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the `day_count` days ending on `last_day`, oldest first, and return a report per day and stored table.

    All days are loaded in one pass, so each partition is rewritten once. If that fails, they are loaded
    individually, so a failing day raises an alert without blocking the others. The job itself fails
    only if every day fails.
    """
    days = trailing_dates(last_day, day_count)
    initial_row_counts = get_table_row_counts(warehouse)

    def load_days(batch_days: list[date]) -> DataFrame:
        deliveries = _read_deliveries_to_load(warehouse, batch_days, lit(True))
        return load_deliveries(
            warehouse, deliveries, days=batch_days, now=now, settings=settings
        )

    try:
        outcomes = [load_days(days)]
    except Exception:
        log.exception("The backfill broke; loading it day by day")
        outcomes = []
        for day in days:
            try:
                outcomes.append(load_days([day]))
            except Exception as error:
                log.exception("The backfill of %s broke", day)
                raise_job_alert(
                    warehouse,
                    BACKFILL_FAILURE,
                    f"{day}: {error}",
                    now or utc_now(),
                    settings,
                )
        if not outcomes:
            raise
    return _build_daily_table_report(union_all(outcomes), initial_row_counts, days)


def _build_daily_table_report(
    outcomes: DataFrame, initial_row_counts: DataFrame, days: Sequence[date]
) -> DataFrame:
    totals = outcomes.groupBy("requested_date", "table_name").agg(
        count_if(is_done()).alias("runs_done"),
        count_if(is_failed()).alias("runs_failed"),
        *(F.sum(name).alias(name) for name in (*ROW_COUNT_COLUMNS, "table_growth")),
    )
    date_spine = initial_row_counts.withColumn(
        "requested_date", explode(date_array(days))
    )
    running_row_count = "row_count + sum(table_growth) OVER (PARTITION BY table_name ORDER BY requested_date) AS table_rows"
    report = date_spine.join(totals, ["requested_date", "table_name"], "left").fillna(
        0, totals.columns
    )
    return report.selectExpr(
        "requested_date",
        "table_name",
        "runs_done",
        "runs_failed",
        *ROW_COUNT_COLUMNS,
        running_row_count,
    )


def run_cycle(
    warehouse: Warehouse,
    request_date: str | None = None,
    *,
    feed_group: str | None = None,
    context: str | None = None,
    window: str | None = None,
    now: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the day's deliveries for a feed group, context and window, then replay the whole queue.

    Returns the replay counts per feed. Rerunning a cycle at any time loads new deliveries and releases eligible
    entries without consuming another retry. Rerunning the latest cycle with no new deliveries is a no-op.
    """
    day = requested_day(request_date, settings)
    delivery_filter = lit(True)
    if feed_group is not None:
        delivery_filter &= matches_tables(*warehouse.registry.group(feed_group))
    for column, value in (("execution_context", context), ("execution_window", window)):
        if value is not None:
            delivery_filter &= col(column) == value

    cycle_id = json.dumps([day.isoformat(), feed_group, context, window])
    pending_deliveries = _read_deliveries_to_load(warehouse, [day], delivery_filter)
    if warehouse.mark(_LAST_CYCLE) != cycle_id or not pending_deliveries.isEmpty():
        replay_options = {
            "cycle_key": lit(0),
            "replay_as": cycle_id,
            "marks": {_LAST_CYCLE: cycle_id},
        }
        load_deliveries(
            warehouse,
            pending_deliveries,
            days=[day],
            now=now,
            settings=settings,
            **replay_options,
        )
    return warehouse.read(LATEST_REPLAY)


def resume_unfinished(
    warehouse: Warehouse, *, now: datetime | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Retry each incomplete or failed run using the latest delivery for its scope, and report on all such runs."""
    unfinished = (
        warehouse.read(LEDGER)
        .filter(~is_done())
        .selectExpr("run_id", *SCOPE_COLUMNS, "status AS old_status")
    )
    deliveries = warehouse.read(DELIVERIES)
    latest_deliveries = get_latest_per_key(
        deliveries.select(*SCOPE_COLUMNS, "received_at", "delivery_id"),
        SCOPE_COLUMNS,
        "received_at",
        "delivery_id",
    )
    candidate_runs = pin(
        unfinished.join(latest_deliveries, list(SCOPE_COLUMNS), "left").select(
            "run_id", "old_status", "delivery_id"
        )
    )
    retryable_runs = candidate_runs.filter("delivery_id IS NOT NULL")
    retry_deliveries = deliveries.join(
        broadcast_if_small(retryable_runs.select("delivery_id")),
        "delivery_id",
        "left_semi",
    )

    outcomes = load_deliveries(
        warehouse, retry_deliveries, now=now, settings=settings
    ).select("delivery_id", "status", *ROW_COUNT_COLUMNS)
    report = retryable_runs.join(outcomes, "delivery_id").unionByName(
        candidate_runs.filter("delivery_id IS NULL"), True
    )
    count_exprs = (f"coalesce({name}, 0) AS {name}" for name in ROW_COUNT_COLUMNS)
    return report.selectExpr(
        "run_id",
        "old_status",
        "delivery_id",
        "coalesce(status, old_status) AS status",
        *count_exprs,
    )
