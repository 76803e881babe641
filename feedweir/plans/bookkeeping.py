"""Ledger updates, used by the load job and by callers that fetch and load in separate jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from feedweir.functions.dates import collect_requested_dates
from feedweir.operators import ledger
from feedweir.operators.joins import get_latest_per_key, union_all
from feedweir.operators.ordered import with_row_number
from feedweir.operators.payloads import with_table_name
from feedweir.operators.screening import request_result_expr
from feedweir.schemas import LEDGER, SCOPE_COLUMNS
from feedweir.settings import DEFAULTS, Settings
from feedweir.sources.scratch import pin
from feedweir.sources.warehouse import Release, Warehouse, partitions_for


def update_ledger(
    warehouse: Warehouse,
    release: Release,
    days: Collection[date],
    update_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `update_fn` to the runs requested for `days`, overwrite them, and return those runs as written.

    Other dates are neither read nor rewritten, except when an imported ledger is first partitioned by date.
    """
    partitions = partitions_for(days)
    date_filter = col("requested_date").isin(list(days))
    runs = warehouse.read(LEDGER, partitions=partitions)
    updated = union_all(
        [
            update_fn(runs.filter(date_filter)),
            ledger.deduplicate_by_scope(runs.filter(~date_filter)),
        ]
    )
    return release.replace(
        LEDGER, updated.hint("rebalance", "requested_date"), partitions
    ).filter(date_filter)


def _with_run_ids(warehouse: Warehouse, scopes: DataFrame) -> DataFrame:
    return with_row_number(
        scopes, "run_id", *SCOPE_COLUMNS, after=warehouse.last_id(LEDGER)
    )


def _commit_ledger_update(
    warehouse: Warehouse, scopes: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Update the dates in `scopes`. Return the full ledger with the flag that `update_fn` adds as its last column."""
    days = collect_requested_dates(scopes)
    runs = warehouse.read(LEDGER)
    date_filter = col("requested_date").isin(days)
    updated = pin(update_fn(runs.filter(date_filter)))
    with warehouse.release() as release:
        update_ledger(warehouse, release, days, lambda _: updated)
    return updated.unionByName(
        ledger.deduplicate_by_scope(runs.filter(~date_filter)).withColumn(
            updated.columns[-1], lit(False)
        )
    )


def claim_runs(warehouse: Warehouse, requests: DataFrame, now: datetime) -> DataFrame:
    """Mark the scopes in `requests` as STARTED unless already complete. Return the ledger with a `claimed` flag."""
    scopes = _with_run_ids(warehouse, requests.select(*SCOPE_COLUMNS).distinct())
    return _commit_ledger_update(
        warehouse, scopes, lambda runs: ledger.claim(runs, scopes, now)
    )


def finish_without_payload(
    warehouse: Warehouse, deliveries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Record each scope whose latest delivery has no payload. Return the ledger with a `recorded` flag."""
    request_results = with_table_name(deliveries, warehouse.registry).selectExpr(
        *SCOPE_COLUMNS,
        "received_at",
        "delivery_id",
        "http_status",
        f"{request_result_expr(settings)} AS verdict",
    )
    without_payload = get_latest_per_key(
        request_results, SCOPE_COLUMNS, "received_at", "delivery_id"
    ).filter("verdict IS NOT NULL")
    outcomes = without_payload.select(
        *SCOPE_COLUMNS, "http_status", "verdict.*", "received_at"
    ).withColumns(
        {
            "payload_hash": lit(None).cast("string"),
            "duration_seconds": expr("0L"),
            "started_at": col("received_at"),
            "finished_at": col("received_at"),
        }
    )
    outcomes = _with_run_ids(warehouse, ledger.to_ledger_records(outcomes))
    return _commit_ledger_update(
        warehouse,
        outcomes,
        lambda runs: ledger.finish(ledger.deduplicate_by_scope(runs), outcomes),
    )
