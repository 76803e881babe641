"""Streaming jobs over deliveries: scheduled loads, single-table ingestion and late-arriving owner records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from feedweir.functions.dates import utc_now
from feedweir.operators import merge, quarantine
from feedweir.operators.joins import (
    get_earliest_per_key,
    lookup,
    ensure_parallelism,
    union_all,
)
from feedweir.operators.payloads import matches_tables
from feedweir.operators.screening import count_converted_rows, screen_deliveries
from feedweir.operators.staging import typed_rows
from feedweir.operators.timetable import window_start
from feedweir.plans.archive import purge_archive
from feedweir.plans.load import load_deliveries
from feedweir.plans.queue import quarantine_rows
from feedweir.plans.tables import stage_payload_changes, with_quarantine_flag
from feedweir.plans.verdicts import record_rejected_payloads
from feedweir.session import run_concurrently
from feedweir.settings import DEFAULTS, Settings
from feedweir.sources.scratch import pin
from feedweir.sources.warehouse import Release
from feedweir.streaming.runner import CommitMetadata, StreamJob


def run_scheduler(
    job: StreamJob,
    deliveries_df: DataFrame,
    now: datetime | None = None,
    settings: Settings = DEFAULTS,
    purge: bool = False,
) -> StreamingQuery:
    """Load deliveries into all tables by timetable window of arrival, replaying quarantined rows after each window.

    Each partition is rewritten only once per micro-batch, even for a backlog of many windows. A quarantined
    row uses only one retry per window, even if the window spans many micro-batches. A delivery read after a
    later window has started is assigned to that window.

    Cleanup must not run concurrently with the stream. Set `purge` to run it in each day's first micro-batch.
    """
    window_mark_key = f"window {job.name}"
    purge_mark_key = f"purged {job.name}"

    def publish_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        current_time = now or utc_now()
        if purge and job.warehouse.mark(purge_mark_key) != str(current_time.date()):
            purge_archive(job.warehouse, current_time, settings)
            metadata = metadata | {purge_mark_key: str(current_time.date())}
        previous_window = job.warehouse.mark(window_mark_key)
        window_col = greatest(window_start(settings.timetable), lit(previous_window))
        (latest_window,) = batch_df.agg(F.max(window_col)).first()
        if latest_window is not None:
            replay_options = {
                "cycle_key": window_col,
                "replay_as": job.name,
                "marks": metadata | {window_mark_key: latest_window},
            }
            load_deliveries(
                job.warehouse, batch_df, now=now, settings=settings, **replay_options
            )

    return job.start_publishing(deliveries_df, publish_batch)


def _screen_table_deliveries(
    job: StreamJob, deliveries_df: DataFrame, table: str, settings: Settings
) -> DataFrame:
    registry = job.warehouse.registry.only(table)
    return screen_deliveries(
        ensure_parallelism(deliveries_df.filter(matches_tables(table))),
        registry,
        settings,
        hashed=False,
    )


def ingest_table(
    job: StreamJob,
    deliveries_df: DataFrame,
    table: str,
    now: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Merge valid deliveries into one table, with the same result as applying them in arrival order.

    Deliveries can be read out of order, so the job tracks the latest write to each column of each key.
    A late delivery updates only the columns that no newer delivery has written.
    """
    warehouse = job.warehouse
    spec = warehouse.registry.table(table)
    writes_table = f"{job.name}_writes"

    def merge_changes(
        changes_df: DataFrame, change_count: int, release: Release
    ) -> None:
        writes_df = merge.to_column_writes(
            typed_rows(changes_df, spec, "batch", "row_seq", "supplied"), spec
        )
        split_table = partial(
            merge.SplitTable, changes=changes_df, spec=spec, change_rows=change_count
        )

        def merge_writes(existing_df: DataFrame) -> DataFrame:
            writes_split = split_table(existing_df)
            return writes_split.rejoin(
                merge.get_latest_writes(
                    writes_df.unionByName(writes_split.touched), spec
                )
            )

        latest_writes_df = split_table(
            job.update(release, writes_table, spec, writes_df, merge_writes)
        ).touched
        partitions = warehouse.touched(spec, changes_df)
        target_split = split_table(warehouse.read(table, partitions=partitions))
        release.replace_keyed(
            spec,
            target_split.rejoin(
                merge.apply_writes(target_split.touched, latest_writes_df, spec)
            ),
            partitions,
        )

    def write_batch(screened_df: DataFrame, release: Release) -> None:
        change_count = count_converted_rows(screened_df)
        changes_df = with_quarantine_flag(
            warehouse,
            stage_payload_changes(screened_df, warehouse.registry, spec, "delivery_id"),
            spec,
        )
        run_concurrently(
            warehouse.spark,
            lambda: merge_changes(
                changes_df.filter("NOT parked"), change_count, release
            ),
            lambda: quarantine_rows(
                warehouse,
                release,
                changes_df.filter("parked"),
                spec,
                now or utc_now(),
                change_count,
            ),
            lambda: record_rejected_payloads(
                release, screened_df, "delivery", "delivery_id"
            ),
        )

    return job.start(
        _screen_table_deliveries(job, deliveries_df, table, settings), write_batch
    )


def release_on_arrival(
    job: StreamJob,
    queue_df: DataFrame,
    deliveries_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Match each pending quarantine entry to its owner's first delivery and store it in the job's output table.

    Either side can arrive first, with unbounded delay, which rules out a watermarked stream-stream join.
    Pending entries and each owner's first arrival are stored in state tables, and each micro-batch recomputes
    matches only for the owner keys it contains.
    """
    # Disable bucketing: many entries can share one owner key, which would skew a bucket.
    warehouse = job.warehouse
    owner_spec = replace(job.warehouse.registry.owner, buckets=None)
    (key,) = owner_spec.key
    pending_table = f"{job.name}_waiting"
    arrivals_table = f"{job.name}_arrivals"

    candidates_df = ensure_parallelism(
        queue_df.filter(quarantine.is_candidate(settings.max_retries))
    )
    entries_df = quarantine.with_payload_key(candidates_df, owner_spec).select(
        key, "reject_id", "created_at"
    )
    screened_df = _screen_table_deliveries(
        job, deliveries_df, owner_spec.name, settings
    )
    changes_df = stage_payload_changes(
        screened_df, warehouse.registry, owner_spec, "delivery_id"
    )
    combined_df = union_all(
        [
            entries_df.filter(isnotnull(key)),
            changes_df.filter(merge.IS_UPSERT).select(key, "batch"),
        ]
    )

    def write_batch(batch_df: DataFrame, release: Release) -> None:
        def update_table(
            table: str, new_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
        ) -> DataFrame:
            return job.update(
                release, table, owner_spec, new_df, merge_fn, concerned=batch_df
            )

        new_arrivals_df = batch_df.filter("reject_id IS NULL").select(key, "batch")
        unmatched_df = lookup(
            batch_df.filter("reject_id IS NOT NULL").drop("batch"),
            warehouse.owner_keys(),
            [key],
            "left_anti",
        )
        first_arrivals_df, pending_df = run_concurrently(
            warehouse.spark,
            partial(
                update_table,
                arrivals_table,
                new_arrivals_df,
                lambda df: get_earliest_per_key(
                    df.union(new_arrivals_df), [key], "batch"
                ),
            ),
            partial(
                update_table, pending_table, unmatched_df, unmatched_df.unionByName
            ),
        )
        arrivals_df = pin(
            first_arrivals_df.join(batch_df.select(key).distinct(), key, "left_semi")
        )
        owner_count = arrivals_df.count()
        released_at = greatest("batch.received_at", "created_at").alias("released_at")
        released_df = lookup(pending_df, arrivals_df, [key], "inner", owner_count)
        released_df = released_df.select(
            "reject_id", key, "batch.delivery_id", released_at
        )
        get_unaffected = partial(
            lookup,
            table=arrivals_df.select(key),
            keys=[key],
            how="left_anti",
            table_rows=owner_count,
        )
        update_table(
            job.name,
            released_df,
            lambda existing_df: released_df.unionByName(get_unaffected(existing_df)),
        )

    return job.start(combined_df, write_batch)
