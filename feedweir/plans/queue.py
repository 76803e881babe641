"""Quarantine queue jobs: enqueue rows, replay them and forecast replay outcomes."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
)

from feedweir.functions.dates import collect_requested_dates
from feedweir.operators import alerts, quarantine
from feedweir.operators.joins import lookup, ensure_parallelism
from feedweir.operators.merge import IS_UPSERT
from feedweir.operators.ordered import with_row_number
from feedweir.operators.parents import (
    LINK_COLUMNS,
    get_stored_parent_links,
    with_foreign_key_links,
)
from feedweir.operators.payloads import matches_tables
from feedweir.operators.staging import count_rows_per_table, explode_staged_rows
from feedweir.operators.timeline import Timeline
from feedweir.plans.merging import StoredMerge
from feedweir.plans.verdicts import get_accepted_payloads, evaluate_table_deliveries
from feedweir.registry import TableSpec
from feedweir.schemas import ALERTS, QUEUE, RELEASED_ROWS, LATEST_REPLAY
from feedweir.session import run_concurrently
from feedweir.settings import DEFAULTS, Settings
from feedweir.sources.scratch import Scratch, pin
from feedweir.sources.warehouse import Release, Warehouse


def _get_candidate_identities(
    warehouse: Warehouse, orphan_rows: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the identities of queue entries that could duplicate `orphan_rows`: same table and date, with a missing owner."""
    registry = warehouse.registry.only(spec.name)
    candidates = warehouse.read(QUEUE).filter(
        matches_tables(spec.name)
        & col("requested_date").isin(collect_requested_dates(orphan_rows))
    )
    keyed_entries = quarantine.with_payload_key(
        ensure_parallelism(candidates), registry.owner
    )
    unmatched_entries = lookup(
        keyed_entries, warehouse.owner_keys(), [registry.owner_key], "left_anti"
    )
    staged = quarantine.stage_entries(
        unmatched_entries.select(*quarantine.IDENTITY_COLUMNS, "row_payload"), registry
    )
    return quarantine.get_queued_identities(staged, registry)


def quarantine_rows(
    warehouse: Warehouse,
    release: Release,
    orphan_rows: DataFrame,
    spec: TableSpec,
    now: datetime,
    max_rows: int,
) -> DataFrame:
    """Add one table's staged `orphan_rows` to the quarantine queue and return the new entries.

    The rows must include `feed_name` and `requested_date`; `max_rows` is an upper bound on their count.
    Rows already queued for the same feed and date are skipped, whether or not they have been resolved.
    """
    registry = warehouse.registry.only(spec.name)
    if registry.owner_link(spec) is None:
        return warehouse.empty(QUEUE)
    rows = quarantine.with_row_payload(orphan_rows, registry).select(
        *quarantine.IDENTITY_COLUMNS, "row_payload", "batch", "row_seq"
    )
    new_rows = quarantine.deduplicate_by_identity(rows, "batch", "row_seq")
    if warehouse.exists(QUEUE):
        new_rows = quarantine.exclude_already_queued(
            new_rows, _get_candidate_identities(warehouse, orphan_rows, spec)
        )
    last_id = warehouse.last_id(QUEUE)
    new_rows = with_row_number(
        new_rows, "reject_id", "batch", "row_seq", after=last_id, at_most=max_rows
    )
    return release.append(QUEUE, quarantine.to_queue_entries(new_rows, registry, now))


def _is_unresolved_partition(partition: str) -> bool:
    return partition != "true"


def record_replay(
    warehouse: Warehouse,
    release: Release,
    passes: DataFrame,
    replayed: Column,
    now: datetime,
    settings: Settings,
    window: str | None = None,
) -> None:
    """Apply `passes` to the entries matching `replayed`, then write the queue, per-feed counts and alerts.

    `window` is the execution window of the first pass. Previously resolved entries are neither read nor rewritten.
    """
    queue = warehouse.read(QUEUE, partitions=_is_unresolved_partition)
    if window:
        queue = quarantine.reset_window_retries(queue, window)
    queue = quarantine.apply_replay_passes(
        queue, passes, replayed, now, settings.max_retries
    )
    writes = [
        partial(release.replace, QUEUE, queue, _is_unresolved_partition),
        partial(
            release.replace, LATEST_REPLAY, quarantine.summarize_replay(passes, now)
        ),
    ]
    if settings.alerts:
        writes.append(
            partial(
                release.append,
                ALERTS,
                alerts.build_replay_alerts(passes, now, settings.max_retries),
            )
        )
    run_concurrently(warehouse.spark, *writes)


def merge_released(warehouse: Warehouse, release: Release, released: DataFrame) -> None:
    """Merge the rows released from quarantine into their target tables."""

    def merge_table(spec: TableSpec, change_count: int) -> None:
        StoredMerge(warehouse, released, spec, change_count).write(release)

    row_counts = count_rows_per_table(released).items()
    run_concurrently(
        warehouse.spark,
        *(
            partial(merge_table, warehouse.registry.tables[name], count)
            for name, count in row_counts
        ),
    )


def hand_over_released(
    warehouse: Warehouse, release: Release, released: DataFrame
) -> None:
    """Append the released entries to `RELEASED_ROWS` for a consumer that maintains the target tables externally."""
    release.append(
        RELEASED_ROWS,
        released.select(
            "reject_id", "table_name", "requested_date", "created_at", "row_payload"
        ),
    )


def replay_queue(
    warehouse: Warehouse,
    now: datetime,
    *,
    tables: Collection[str] | None = None,
    on_release: Callable[[Warehouse, Release, DataFrame], None] = merge_released,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retry each eligible entry once, optionally only for `tables`, and release those whose owner row now exists.

    `on_release` writes the released rows in the same commit as the queue. Returns the queue with an `outcome` column.
    """
    queue = warehouse.read(QUEUE)
    registry = warehouse.registry
    if not settings.replay:
        return queue.withColumn("outcome", lit("skipped"))

    replay_filter = lit(True) if tables is None else matches_tables(*tables)
    candidates = queue.filter(
        replay_filter & quarantine.is_candidate(settings.max_retries)
    )
    staged = quarantine.stage_entries(
        ensure_parallelism(candidates), registry
    ).withColumn("first_pass", lit(1))
    parent_timeline = Timeline.always(
        get_stored_parent_links(warehouse.stored_tables(), registry)
    )
    passes = pin(
        quarantine.compute_replay_passes(
            staged, parent_timeline, registry, max_retries=settings.max_retries
        )
    )
    with warehouse.release() as release:
        run_concurrently(
            warehouse.spark,
            partial(
                on_release, warehouse, release, quarantine.get_released_changes(passes)
            ),
            partial(
                record_replay, warehouse, release, passes, replay_filter, now, settings
            ),
        )
    return quarantine.apply_replay_passes(
        queue, passes, replay_filter, now, settings.max_retries
    )


def forecast_replays(
    warehouse: Warehouse,
    deliveries: DataFrame,
    days: Sequence[date],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast each unresolved entry's final state, assuming one replay on each of the consecutive `days`.

    An owner row is considered present from the date of the first accepted delivery that upserts it. No tables are modified.
    """
    registry = warehouse.registry
    stored_tables = warehouse.stored_tables()
    cycle = greatest(datediff("requested_date", lit(days[0])) + 1, lit(1))
    with Scratch(warehouse.spark) as scratch:
        accepted, _ = get_accepted_payloads(
            *evaluate_table_deliveries(
                warehouse, registry.owner.name, deliveries, scratch, settings
            )
        )
        owner_rows = with_foreign_key_links(
            explode_staged_rows(accepted, registry, "requested_date"), registry
        )
        upserted_keys = owner_rows.filter(IS_UPSERT).select(
            "itself.*", cycle.alias("cycle")
        )
        parent_keys = upserted_keys.unionByName(
            get_stored_parent_links(stored_tables, registry).withColumn("cycle", lit(0))
        )
        first_seen_cycles = pin(
            parent_keys.groupBy(*LINK_COLUMNS).agg(expr("array(min(cycle)) AS flips"))
        )

    unresolved = ensure_parallelism(
        warehouse.read(QUEUE).filter(quarantine.IS_UNRESOLVED)
    )
    staged = quarantine.stage_entries(unresolved, registry).withColumn(
        "first_pass", cycle
    )
    passes = quarantine.compute_replay_passes(
        staged,
        Timeline.of(first_seen_cycles),
        registry,
        len(days),
        settings.max_retries,
    )
    terminal_state = when(expr("outcome = 'resolved'"), "resolved")
    terminal_state = terminal_state.when(
        quarantine.is_exhausted(settings.max_retries), "exhausted"
    )
    last_pass_date = date_add(lit(days[0]), expr("settled_in - 1"))
    return passes.select(
        "reject_id",
        terminal_state.otherwise("waiting").alias("final_state"),
        "retry_count",
        "passes",
        when(isnotnull(terminal_state) & expr("passes > 0"), last_pass_date).alias(
            "settled_on"
        ),
    )
