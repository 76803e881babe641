"""Orchestrate the steps of a load: validate, resolve statuses, route, merge and record."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, unix_date

from feedweir.functions import status
from feedweir.operators import quarantine
from feedweir.operators.joins import broadcast_if_small, ensure_parallelism
from feedweir.operators.parents import with_foreign_key_links
from feedweir.operators.screening import (
    IS_SUCCESS,
    RESULT_COLUMNS,
    override_result,
    screen_deliveries,
    result_expr,
)
from feedweir.operators.settlement import (
    ForeignKeyCheck,
    QueueState,
    Settled,
    resolve_run_statuses,
)
from feedweir.operators.staging import count_rows_per_table, explode_staged_rows
from feedweir.operators.timeline import park_orphans
from feedweir.plans.archive import archive_changed
from feedweir.plans.load.context import LoadContext
from feedweir.plans.load.failures import (
    blaming,
    validate_with_failed_tables,
    find_failed_tables,
)
from feedweir.plans.load.parking import build_new_entries, read_queue, replay_entries
from feedweir.plans.load.records import RunRecords
from feedweir.plans.merging import StoredMerge
from feedweir.plans.queue import record_replay
from feedweir.schemas import QUEUE
from feedweir.session import in_background, run_concurrently
from feedweir.settings import DEFAULTS, Settings
from feedweir.sources.scratch import Scratch, pin
from feedweir.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_STAGED_COLUMNS = ("table_name", "cells", "supplied", "flag", "batch", "row_seq")


def load_deliveries(
    warehouse: Warehouse,
    deliveries: DataFrame,
    *,
    cycle_key: Column | None = None,
    days: Sequence[date] = (),
    replay_as: str | None = None,
    now: datetime | None = None,
    settings: Settings = DEFAULTS,
    marks: Mapping[str, object] | None = None,
) -> DataFrame:
    """Load `deliveries` and return their outcomes. A null status means the delivery was skipped.

    Deliveries with the same numeric `cycle_key` form a cycle; the default is one cycle per requested date.
    The summary is refreshed for the deliveries' dates and for `days`. `now` overrides the current time.

    If `replay_as` is set, the queue is replayed after each cycle. That name and the cycle key identify a retry
    window. Each window counts as one retry per entry, even if it spans several loads.

    Runs are first committed as STARTED and the payloads are archived. Everything else, including `marks`, is
    committed atomically at the end, so an interrupted load is safe to rerun.

    If reading, validating or writing a table fails, its deliveries fail without blocking other feeds.
    Any other error aborts the load.
    """
    cycle_key = unix_date("requested_date") if cycle_key is None else cycle_key
    failed_tables = {}
    while True:
        try:
            with Scratch(warehouse.spark) as scratch:
                load = LoadContext(
                    warehouse,
                    scratch,
                    deliveries,
                    cycle_key,
                    days,
                    replay_as,
                    now,
                    settings,
                    failed_tables,
                )
                return _execute_load(load, marks or {})
        except Exception as error:
            detected_failures = find_failed_tables(
                error, warehouse, deliveries, settings
            )
            if detected_failures.keys() <= failed_tables.keys():
                raise
            log.exception(
                "The load broke; running it again without %s",
                ", ".join(detected_failures),
            )
            failed_tables = detected_failures | failed_tables


def _execute_load(load: LoadContext, marks: Mapping[str, object]) -> DataFrame:
    warehouse = load.warehouse
    settings = load.settings
    with in_background(load.spark) as submit:
        records_future = submit(RunRecords, load)
        submit(lambda: records_future.result().claim())
        validated, queue = run_concurrently(
            load.spark, partial(_validate_load, load), partial(read_queue, load)
        )
        records = records_future.result()
        resolved = _resolve_load_statuses(
            load, validated, records.requests, queue if load.windows else None
        )

    with warehouse.release() as release, in_background(load.spark) as submit:
        release.marks.update(marks)
        submit(archive_changed, warehouse, load.deliveries, resolved.runs, settings)
        submit(records.remember_last_good, release, resolved.runs)

        routed = _route(load, validated, resolved)
        changes = routed.filter("NOT parked").select(*_STAGED_COLUMNS)
        if load.windows:
            replay_passes = replay_entries(
                load, build_new_entries(load, routed, queue), queue, resolved.presence
            )
            replay_args = (
                replay_passes,
                load.is_loadable,
                load.started_at,
                settings,
                load.windows[0],
            )
            submit(record_replay, warehouse, release, *replay_args)
            changes = changes.unionByName(
                quarantine.get_released_changes(replay_passes).select(*_STAGED_COLUMNS)
            )
        else:
            submit(
                lambda: release.append(QUEUE, build_new_entries(load, routed, queue))
            )

        traced_merges = _trace_merges(load, changes)
        for merge, effects in traced_merges:
            submit(blaming(merge.spec.name)(merge.write), release, effects)
        return records.finish(
            release,
            resolved.runs,
            routed,
            [_summarize_delivery_effects(effects) for _, effects in traced_merges],
        )


def _validate_load(load: LoadContext) -> DataFrame:
    """Validate each delivery independently and return it with its result and, if valid, its converted values."""
    validate = partial(
        screen_deliveries, registry=load.registry, settings=load.settings
    )
    return load.scratch.keep(
        validate_with_failed_tables(
            load.broken, ensure_parallelism(load.deliveries), load.registry, validate
        ),
        "table_name",
    )


def _resolve_load_statuses(
    load: LoadContext,
    validated: DataFrame,
    requests: DataFrame,
    replay_queue: QueueState | None,
) -> Settled:
    """Resolve the final run statuses, which depend on the ledger, the target tables and earlier deliveries."""
    validation_results = validated.select(
        "delivery_id",
        "table_name",
        *RESULT_COLUMNS,
        "http_status",
        "warning",
        "payload_hash",
    )
    circuit_breaker_result = result_expr(
        status.SKIPPED_CIRCUIT_BREAKER, None, "Too many consecutive failures"
    )
    runs = override_result(
        requests.join(validation_results, "delivery_id"),
        "blocked",
        circuit_breaker_result,
    )
    runs, foreign_key_check = run_concurrently(
        load.spark,
        partial(
            pin,
            runs.withColumn("payload_hash", expr("if(blocked, NULL, payload_hash)")),
        ),
        partial(
            ForeignKeyCheck,
            validated,
            load.tables,
            load.registry,
            load.cycles,
            replay_queue,
        ),
    )
    return resolve_run_statuses(runs, load.run_count, foreign_key_check)


def _route(load: LoadContext, validated: DataFrame, resolved: Settled) -> DataFrame:
    """Return the staged rows of successful deliveries, flagged as `parked` if their owner was missing at that step."""
    successful_runs = resolved.runs.filter(IS_SUCCESS).select("delivery_id", "step")
    payloads = validated.join(
        broadcast_if_small(successful_runs, load.run_count), "delivery_id"
    )
    staged_rows = explode_staged_rows(
        payloads, load.registry, "feed_name", "requested_date", "cycle", "step"
    )
    routed = park_orphans(
        with_foreign_key_links(staged_rows, load.registry), resolved.presence
    ).select(*staged_rows.columns, "parked")
    return load.scratch.keep(routed, "table_name").withColumn(
        "batch", quarantine.delivery_batch()
    )


def _trace_merges(
    load: LoadContext, changes: DataFrame
) -> list[tuple[StoredMerge, DataFrame]]:
    """Return a (merge, effects) pair for each table that has changes."""

    def trace_table(name: str, change_count: int) -> tuple[StoredMerge, DataFrame]:
        with blaming(name):
            merge = StoredMerge(
                load.warehouse, changes, load.registry.tables[name], change_count
            )
            return merge, load.scratch.keep(merge.effects())

    return run_concurrently(
        load.spark,
        *(
            partial(trace_table, *name_and_count)
            for name_and_count in count_rows_per_table(changes).items()
        ),
    )


def _summarize_delivery_effects(effects: DataFrame) -> DataFrame:
    """Return the merge effects of each delivery, identified by `step`, excluding replayed queue entries."""
    return effects.filter("batch.reject_id IS NULL").select(
        "batch.step", "upserted", "growth"
    )
