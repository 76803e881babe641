"""Resolve delivery statuses in bulk, with the same result as sequential processing.

A delivery depends on earlier ones in three ways: it is ignored if its scope is already complete, it is
skipped if its payload matches the last successful one, and its foreign keys are checked against tables
that earlier deliveries changed. These dependencies are resolved by fixed-point iteration: all deliveries
are evaluated against an assumed set of merged deliveries, then re-evaluated until the results match the
assumption. Each result depends only on earlier deliveries, so this converges to the sequential result.
A single cycle takes one iteration and multiple cycles take a few. Iterations process only keys and
results, never the tables' other columns.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from feedweir.functions import status
from feedweir.functions.text import DELETE_FLAG, UPSERT_FLAGS
from feedweir.operators import quarantine
from feedweir.operators.joins import lookup, union_all, with_match_flag
from feedweir.operators.ordered import OrderedGroups, last_before
from feedweir.operators.parents import (
    LINK_COLUMNS,
    StoredTables,
    get_stored_child_links,
    get_stored_parent_links,
    with_foreign_key_links,
)
from feedweir.operators.screening import (
    IS_SUCCESS,
    RESULT_COLUMNS,
    reject_foreign_key_violations,
    skip_unchanged_payloads,
)
from feedweir.operators.staging import explode_staged_rows
from feedweir.operators.timeline import (
    Timeline,
    missing_strict_parents_expr,
    build_child_timeline,
    is_true_at_cycle,
    build_parent_timeline,
    park_orphans,
    with_strict_parent_transitions,
)
from feedweir.registry import Registry
from feedweir.schemas import SCOPE_COLUMNS
from feedweir.session import run_concurrently
from feedweir.sources.scratch import pin

log = logging.getLogger(__name__)

_KEY_CHECK_COLUMNS = (
    "table_name",
    "row_key",
    "itself",
    "owner",
    "strict",
    "flag",
    "sent_flag",
)
_IS_PARENT_DELETE = f"sent_flag = '{DELETE_FLAG}' AND itself IS NOT NULL"
_BY_SCOPE = OrderedGroups(SCOPE_COLUMNS, ["step"], "scope_slice")
_BY_FEED = OrderedGroups(["feed_name"], ["step"], "feed_slice")


@dataclass(frozen=True)
class QueueState:
    """Quarantine queue state before a load: staged replay `candidates` and the `identities` already queued."""

    candidates: DataFrame
    identities: DataFrame
    max_retries: int


@dataclass(frozen=True)
class Settled:
    """Final results for `runs` and the parent existence timeline. A null status means the run was ignored."""

    runs: DataFrame
    presence: Timeline


class ForeignKeyCheck:
    """Find screened deliveries that violate a foreign key, given which other deliveries are merged.

    Materializes only the data the check needs: the keys of parent rows, rows with strict foreign keys,
    and children of `threatened` parents (those that any delivery deletes). If `replay_queue` is given,
    the queue is replayed after each cycle, and the released rows also count as children.
    """

    def __init__(
        self,
        screened_df: DataFrame,
        tables: StoredTables,
        registry: Registry,
        cycles: int,
        replay_queue: QueueState | None,
    ):
        self.registry = registry
        self.cycles = cycles
        self._replayed = replay_queue if cycles > 1 else None
        self._stored_parents = get_stored_parent_links(tables, registry)

        if cycles == 1:
            screened_df = screened_df.filter(
                col("table_name").isin([spec.name for spec in registry.key_checked])
            )
        staged_df = explode_staged_rows(
            screened_df, registry, "delivery_id", "feed_name", "requested_date", "cycle"
        )
        linked_df = with_foreign_key_links(staged_df, registry)
        parents_df = linked_df.filter(
            col("table_name").isin([spec.name for spec in registry.parents])
        )
        self._threatened = pin(
            parents_df.filter(_IS_PARENT_DELETE).select("itself.*").distinct()
        )
        self._threatened_count = self._threatened.count()
        self._rows, self._stored_children, self._replayed = run_concurrently(
            screened_df.sparkSession,
            lambda: self._deciding_rows(linked_df),
            lambda: self._deciding_children(tables),
            self._deciding_queue,
        )
        if self._replayed:
            # Only rows relevant to the check are looked up in the queue, so prune the other identities.
            lookup_keys_df = self._rows.select(*quarantine.IDENTITY_COLUMNS).distinct()
            queued_identities_df = self._replayed.identities.join(
                lookup_keys_df, lookup_keys_df.columns, "left_semi"
            )
            self._replayed = replace(
                self._replayed, identities=pin(queued_identities_df)
            )

    def first_guess(self) -> DataFrame:
        """Return the `delivery_id` and link columns of likely violations: deletes of parents with stored children."""
        deletes_df = self._rows.filter(_IS_PARENT_DELETE).select(
            "delivery_id", "itself.*"
        )
        referenced_parents_df = self._stored_children.select(*LINK_COLUMNS).distinct()
        return lookup(
            deletes_df,
            referenced_parents_df,
            LINK_COLUMNS,
            "left_semi",
            self._threatened_count,
        )

    def run(self, runs_df: DataFrame, run_count: int) -> tuple[DataFrame, Timeline]:
        """Return foreign key violations and the parent timeline, assuming the runs flagged `merged` are merged."""
        rows_df = lookup(
            self._rows,
            runs_df.select("delivery_id", "step", "merged"),
            ["delivery_id"],
            "inner",
            run_count,
        )
        rows_df = rows_df.withColumn("batch", quarantine.delivery_batch())
        parent_timeline = build_parent_timeline(
            self._stored_parents, rows_df.filter("merged AND itself IS NOT NULL")
        )

        routed_df = park_orphans(rows_df.filter("itself IS NULL"), parent_timeline)
        strict_upserts_df = routed_df.filter(
            f"NOT parked AND size(strict) > 0 AND sent_flag IN {UPSERT_FLAGS}"
        )
        transitions_df = with_strict_parent_transitions(
            strict_upserts_df, parent_timeline, self.registry
        )

        deletes_df = self._children(routed_df, parent_timeline).attach(
            self._rows.filter(_IS_PARENT_DELETE), "itself", "flips"
        )
        blocked_deletes_df = deletes_df.filter(is_true_at_cycle("flips", "cycle - 1"))
        missing_parents_df = transitions_df.selectExpr(
            "delivery_id", f"inline({missing_strict_parents_expr('cycle')})"
        )
        return (
            missing_parents_df.unionByName(
                blocked_deletes_df.select("delivery_id", "itself.*")
            ),
            parent_timeline,
        )

    def _with_threatened(self, linked_df: DataFrame) -> DataFrame:
        keyed_df = linked_df.select("*", "owner.*")
        return with_match_flag(
            keyed_df, self._threatened, "threatened", self._threatened_count
        ).drop(*LINK_COLUMNS)

    def _deciding_rows(self, linked_df: DataFrame) -> DataFrame:
        may_block_delete = f"threatened AND cycle < {self.cycles}"
        relevant_df = self._with_threatened(linked_df).filter(
            f"itself IS NOT NULL OR size(strict) > 0 OR {may_block_delete}"
        )
        columns = ["delivery_id", "cycle", "row_seq", *_KEY_CHECK_COLUMNS]
        if self._replayed:
            relevant_df = quarantine.with_row_payload(relevant_df, self.registry)
            columns += quarantine.IDENTITY_COLUMNS
        return pin(relevant_df.select(*columns))

    def _deciding_children(self, tables: StoredTables) -> DataFrame:
        """Return stored children of parents marked for deletion. For a single cycle, only their existence matters."""
        children_df = get_stored_child_links(tables, self.registry).withColumn(
            "child_id", xxhash64("row_key")
        )
        if self.cycles == 1:
            children_df = children_df.select(*LINK_COLUMNS).distinct()
        if not self._threatened_count:
            return children_df.limit(0)
        return pin(
            lookup(
                children_df,
                self._threatened,
                LINK_COLUMNS,
                "left_semi",
                self._threatened_count,
            )
        )

    def _deciding_queue(self) -> QueueState | None:
        if not self._replayed:
            return None
        relevant_df = self._with_threatened(self._replayed.candidates).filter(
            "threatened OR size(strict) > 0"
        )
        relevant_df = relevant_df.select(
            "reject_id",
            "requested_date",
            "created_at",
            "retry_count",
            "fits",
            *_KEY_CHECK_COLUMNS,
        )
        return replace(self._replayed, candidates=pin(relevant_df))

    def _children(self, routed_df: DataFrame, parent_timeline: Timeline) -> Timeline:
        """Return when each parent marked for deletion has children. Parents load first, so only earlier cycles matter."""
        if self.cycles == 1:
            return Timeline.always(self._stored_children)
        change_dfs = [routed_df.filter("merged AND NOT parked")]
        if self._replayed:
            change_dfs.append(
                self._released(routed_df.filter("merged AND parked"), parent_timeline)
            )
        prior_changes_df = union_all(change_dfs).filter(f"cycle < {self.cycles}")
        return build_child_timeline(
            self._stored_children,
            prior_changes_df,
            self._threatened,
            self._threatened_count,
        )

    def _released(
        self, quarantined_df: DataFrame, parent_timeline: Timeline
    ) -> DataFrame:
        """Return the relevant rows merged by a replay, whether already queued or quarantined in this load."""
        queue = self._replayed
        deduplicated_df = quarantine.deduplicate_by_identity(
            quarantined_df, "step", "row_seq"
        )
        new_candidates_df = quarantine.exclude_already_queued(
            deduplicated_df, queue.identities
        ).selectExpr(
            "row_seq AS reject_id",
            "requested_date",
            "step",
            "true AS fits",
            "cycle AS first_pass",
            *_KEY_CHECK_COLUMNS,
        )
        candidates_df = union_all(
            [
                new_candidates_df,
                queue.candidates.selectExpr(
                    "*", "1 AS first_pass", "false AS resolved"
                ),
            ]
        )
        passes_df = quarantine.compute_replay_passes(
            candidates_df,
            parent_timeline,
            self.registry,
            self.cycles,
            queue.max_retries,
        )
        return pin(
            quarantine.get_released_changes(passes_df).select(
                "cycle", "batch", *_KEY_CHECK_COLUMNS
            )
        )


def resolve_run_statuses(
    runs_df: DataFrame, run_count: int, keys: ForeignKeyCheck
) -> Settled:
    """Resolve the final status of each run.

    `runs_df` must be materialized, with one row per delivery holding its screening result, `payload_hash` and:

    * `step` and `cycle`: its position in processing order and the cycle it belongs to.
    * `forced` and `was_done`: whether it is forced and whether its scope was complete before this load.
    * `first_hash`: its feed's last successful payload hash before this load.
    """
    is_parent = col("table_name").isin([spec.name for spec in keys.registry.parents])
    initial_columns = {
        "own": struct(*RESULT_COLUMNS),
        "seen_later": is_parent | expr(f"cycle < {keys.cycles}"),
        "merged": lit(False),
        "rescued": lit(False),
    }
    initial_df = _BY_FEED.split(
        _BY_SCOPE.split(
            _with_shared_scope_flag(runs_df).withColumns(initial_columns), run_count
        ),
        run_count,
    )
    evaluated_df = pin(_evaluate_runs(initial_df, keys.first_guess()))
    for iteration in count(1):
        violations_df, parent_timeline = keys.run(evaluated_df, run_count)
        evaluated_df = pin(_evaluate_runs(evaluated_df, violations_df))
        if evaluated_df.filter("surprising").isEmpty():
            log.info(
                "Settled %d deliveries of %d cycles in %d sweeps",
                run_count,
                keys.cycles,
                iteration,
            )
            return Settled(evaluated_df.select(*runs_df.columns), parent_timeline)


def _with_shared_scope_flag(runs_df: DataFrame) -> DataFrame:
    """Add `shares_scope`, true if another run may have the same scope. The rest skip the per-iteration scope sort."""
    hashed_df = runs_df.withColumn("scope_hash", xxhash64(*SCOPE_COLUMNS))
    duplicate_hashes_df = pin(
        hashed_df.groupBy("scope_hash").count().filter("count > 1").drop("count")
    )
    return with_match_flag(hashed_df, duplicate_hashes_df, "shares_scope").drop(
        "scope_hash"
    )


def _evaluate_runs(previous_df: DataFrame, violations_df: DataFrame) -> DataFrame:
    """Re-evaluate all runs, setting `surprising` on those that invalidate an assumption later runs depend on."""
    runs_df = reject_foreign_key_violations(
        previous_df.drop(*RESULT_COLUMNS).select("*", "own.*"), violations_df
    )
    runs_df = runs_df.withColumn(
        "would_fail", expr(f"status NOT IN {status.DONE_STATUSES}")
    )

    # A forced run overwrites its scope's state. An unforced run can complete a scope but never reopen it.
    completes_scope = "(rescued OR NOT would_fail)"
    done_earlier = last_before(
        f"if(forced OR {completes_scope}, {completes_scope}, NULL)"
    )
    shared_scope_df = _BY_SCOPE.scan(
        runs_df.filter("shares_scope"), done_earlier=done_earlier
    )
    scope_checked_df = union_all([shared_scope_df, runs_df.filter("NOT shares_scope")])
    should_process = "forced OR NOT coalesce(done_earlier, was_done)"
    scope_checked_df = scope_checked_df.withColumns(
        {name: expr(f"if({should_process}, {name}, NULL)") for name in RESULT_COLUMNS}
    )
    evaluated_df = skip_unchanged_payloads(
        scope_checked_df.drop("done_earlier"), _BY_FEED, "first_hash"
    )

    is_merged = f"(({IS_SUCCESS}) IS TRUE)"
    # A run that would otherwise fail counts as complete if its payload matches the last successful one.
    is_failure_skipped = (
        f"((would_fail AND status = '{status.SKIPPED_SAME_DATA}') IS TRUE)"
    )
    assumption_changed = (
        f"(merged <> {is_merged} AND seen_later) OR rescued <> {is_failure_skipped}"
    )
    updated_flags = {
        "surprising": expr(assumption_changed),
        "merged": expr(is_merged),
        "rescued": expr(is_failure_skipped),
    }
    return evaluated_df.withColumns(updated_flags).drop("would_fail")
