"""Quarantine a load's orphan rows and optionally replay the queue after each cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from feedweir.operators import quarantine
from feedweir.operators.joins import broadcast_if_small, ensure_parallelism, union_all
from feedweir.operators.ordered import with_row_number
from feedweir.operators.parents import with_foreign_key_links
from feedweir.operators.settlement import QueueState
from feedweir.operators.timeline import Timeline
from feedweir.plans.load.context import LoadContext
from feedweir.schemas import QUEUE

_PROCESSING_ORDER = ["step", "row_seq"]


def read_queue(load: LoadContext) -> QueueState:
    """Read the queue entries that the load needs for deduplication or replay."""
    queue = load.warehouse.read(QUEUE)
    is_candidate = lit(False)
    if load.windows:
        # Retry windows are sequential, so only the first could have been started by an earlier load.
        queue = quarantine.reset_window_retries(queue, load.windows[0])
        is_candidate = (
            quarantine.is_candidate(load.settings.max_retries) & load.is_loadable
        )
    entries = quarantine.stage_entries(
        ensure_parallelism(queue.filter(is_candidate | load.on_days)), load.registry
    )
    if load.windows:
        entries = load.scratch.keep(entries)
    candidates = entries.filter(is_candidate)
    identities = quarantine.get_queued_identities(
        entries.filter(load.on_days), load.registry
    )
    return QueueState(candidates, identities, load.settings.max_retries)


def build_new_entries(
    load: LoadContext, routed: DataFrame, queue: QueueState
) -> DataFrame:
    """Build queue entries for orphan rows that are not already queued, assigning IDs in processing order."""
    orphans = routed.filter("parked").drop("batch")
    deduplicated = quarantine.deduplicate_by_identity(
        quarantine.with_row_payload(orphans, load.registry), *_PROCESSING_ORDER
    )
    new_rows = quarantine.exclude_already_queued(deduplicated, queue.identities)
    last_id = load.warehouse.last_id(QUEUE)
    orphan_count = orphans.count()
    # Rows can be very wide, so assign IDs using only the ordering columns. Dropped duplicates leave gaps in the IDs.
    reject_ids = with_row_number(
        orphans.select(*_PROCESSING_ORDER),
        "reject_id",
        *_PROCESSING_ORDER,
        after=last_id,
        at_most=orphan_count,
    )
    return quarantine.to_queue_entries(
        new_rows.join(broadcast_if_small(reject_ids, orphan_count), _PROCESSING_ORDER),
        load.registry,
        load.started_at,
    )


def replay_entries(
    load: LoadContext, new_entries: DataFrame, queue: QueueState, presence: Timeline
) -> DataFrame:
    """Compute the replay passes for the queued candidates and `new_entries` across the load's cycles."""
    # A quarantined row is queued with all of its table's columns, so replaying it writes every column.
    new_candidates = with_foreign_key_links(new_entries, load.registry).withColumns(
        {
            "supplied": expr("array_repeat(true, size(cells))"),
            "fits": lit(True),
            "first_pass": col("cycle"),
        }
    )
    candidates = union_all(
        [queue.candidates.withColumn("first_pass", lit(1)), new_candidates]
    )
    replay_passes = quarantine.compute_replay_passes(
        candidates, presence, load.registry, load.cycles, queue.max_retries
    )
    return load.scratch.keep(
        quarantine.with_retry_windows(replay_passes, load.windows), "table_name"
    )
