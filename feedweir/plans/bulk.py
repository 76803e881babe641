"""Jobs that merge bulk change batches and report on their effects."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from feedweir.functions import status
from feedweir.functions.dates import timestamp_ntz_lit
from feedweir.operators import batches, history, joins
from feedweir.operators.merge import (
    SplitTable,
    changed_rows,
    merge_changes,
    deduplicate_upserts,
)
from feedweir.operators.screening import result_expr
from feedweir.operators.staging import pack_cells
from feedweir.plans.queue import quarantine_rows
from feedweir.plans.tables import with_quarantine_flag
from feedweir.plans.verdicts import record_rejected_payloads
from feedweir.schemas import ROW_COUNT_COLUMNS
from feedweir.session import run_concurrently
from feedweir.sources.scratch import pin
from feedweir.sources.warehouse import Partitions, Release, Warehouse


def write_routed_changes(warehouse: Warehouse, bulk: DataFrame) -> DataFrame:
    """Write the raw bulk rows to `routed_changes`, partitioned by route, and return that table."""
    with warehouse.release() as release:
        return release.replace(
            "routed_changes",
            batches.with_route(bulk, warehouse.owner_keys()),
            partition_by="route",
        )


class BulkChanges:
    """A sequence of bulk batches for one target table. A null in any key column rejects the entire batch."""

    def __init__(self, warehouse: Warehouse, table: str, bulk: DataFrame):
        self._warehouse = warehouse
        self._bulk = bulk
        self.spec = warehouse.registry.table(table)
        self.batches = pin(batches.describe_batches(bulk, self.spec))
        sizes = self.batches.selectExpr(
            "coalesce(sum(total_rows), 0)", joins.total_size_expr(self.batches)
        )
        self._row_count, self._batch_bytes = sizes.first()

    def _route(self, selected_batches: DataFrame) -> DataFrame:
        """Return the rows of `selected_batches` as changes, flagged as `parked` if their owner is missing.

        With broadcast joins, routing is as cheap as a scan and is recomputed on each use. If it needs a shuffle,
        the result is materialized.
        """
        owner_bytes = joins.estimate_size_bytes(self._warehouse.owner_keys())
        flagged = with_quarantine_flag(
            self._warehouse, self._bulk, self.spec, owner_bytes
        )
        routed = batches.get_batch_changes(flagged, selected_batches, self._batch_bytes)
        return (
            routed
            if max(owner_bytes, self._batch_bytes) <= joins.BROADCAST_BYTES
            else pin(routed)
        )

    @cached_property
    def _routed(self) -> DataFrame:
        return self._route(self.batches.filter("NOT refused"))

    @cached_property
    def _partitions(self) -> Partitions:
        return self._warehouse.touched(self.spec, self._mergeable)

    @cached_property
    def _table(self) -> SplitTable:
        target = self._warehouse.read(self.spec.name, partitions=self._partitions)
        return SplitTable(target, self._mergeable, self.spec, self._row_count)

    @property
    def _mergeable(self) -> DataFrame:
        return self._routed.filter("NOT parked")

    def apply(self, now: datetime) -> DataFrame:
        """Merge all batches in order, quarantine orphan rows, record rejected batches, and return the updated table."""
        merged = self._table.rejoin(
            merge_changes(self._table.touched, self._mergeable, self.spec)
        )
        with self._warehouse.release() as release:
            run_concurrently(
                self._warehouse.spark,
                lambda: release.replace_keyed(self.spec, merged, self._partitions),
                lambda: self._park(release, now),
                lambda: self._report_refused(release),
            )
        return self._warehouse.read(self.spec.name)

    def park_orphans(self, now: datetime) -> DataFrame:
        """Quarantine orphan rows without merging anything, and return the new queue entries."""
        with self._warehouse.release() as release:
            return self._park(release, now)

    def counts(self) -> DataFrame:
        """Return each batch's `refused` flag and its received, actually upserted, deleted and quarantined row counts."""
        trace = history.trace_changes(
            self._table.touched, self._mergeable, self.spec, change_rows=self._row_count
        )
        batch_counts = (
            self.batches.selectExpr("batch_id AS batch", "refused")
            .join(history.count_received_per_batch(self._routed), "batch", "left")
            .join(
                history.count_upserts_per_batch(history.effects(trace, self.spec)),
                "batch",
                "left",
            )
        )
        return batch_counts.selectExpr(
            "batch AS batch_id",
            "refused",
            *(f"coalesce({name}, 0) AS {name}" for name in ROW_COUNT_COLUMNS),
        )

    def changed_rows(self) -> DataFrame:
        """Return each batch's deduplicated upserts that differ from the current table. Includes rejected batches."""
        changes = self._route(self.batches).filter("NOT parked")
        upserts = deduplicate_upserts(
            changes.select("batch", "row_seq", "supplied", *self.spec.column_names),
            self.spec,
        )
        changed = changed_rows(self._warehouse.read(self.spec.name), upserts, self.spec)
        return changed.withColumnRenamed("batch", "batch_id").select(
            "batch_id", *self.spec.key, "row_seq", "change_type", "changed_columns"
        )

    def write_history(self) -> DataFrame:
        """Write every version of every changed row to `<table>_history`, and return that table."""
        versions = history.build_row_versions(
            self._table.touched, self._mergeable, self.spec, self._row_count
        )
        versions = versions.withColumnsRenamed(
            {"batch": "batch_id", "next_batch": "next_batch_id"}
        )
        with self._warehouse.release() as release:
            return release.replace(f"{self.spec.name}_history", versions)

    def difference(self, start: datetime, end: datetime) -> DataFrame:
        """Return the net changes between two timestamps. A batch takes effect once its last row is received."""
        is_before_start = col("completed_at") < timestamp_ntz_lit(start)
        changes = self._mergeable.filter(col("completed_at") < timestamp_ntz_lit(end))
        return history.compute_net_changes(
            self._table.touched,
            changes.filter(is_before_start),
            changes.filter(~is_before_start),
            self.spec,
        )

    def stale_overwrites(self) -> DataFrame:
        """Return the keys that a batch modifies with data for an older date than an earlier batch did."""
        stale = history.stale_overwrites(self._mergeable, self.spec, self._row_count)
        return stale.withColumnRenamed("batch", "batch_id")

    def _park(self, release: Release, now: datetime) -> DataFrame:
        spec = self.spec
        staging_columns = {
            "feed_name": lit(spec.feed_name),
            "table_name": lit(spec.name),
            "cells": pack_cells(spec),
        }
        orphans = joins.ensure_parallelism(self._routed.filter("parked")).withColumns(
            staging_columns
        )
        return quarantine_rows(
            self._warehouse, release, orphans, self.spec, now, self._row_count
        )

    def _report_refused(self, release: Release) -> None:
        failure = expr(
            result_expr(status.FAILED, "constraint", "A key column is null")
        ).alias("why")
        rejected = self.batches.filter("refused").select(
            "*", lit(self.spec.feed_name).alias("feed_name"), failure
        )
        record_rejected_payloads(
            release, rejected.select("*", "why.*"), "batch", "batch_id"
        )
