"""Jobs that ingest or rebuild a single stored table from payloads, leaving the other stored tables unchanged."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from feedweir.operators.batches import mark_parked
from feedweir.operators.joins import ensure_parallelism
from feedweir.operators.payloads import matches_tables
from feedweir.operators.screening import count_converted_rows, validate_payloads
from feedweir.operators.staged_merge import StagedMerge
from feedweir.operators.staging import keyed_rows, explode_staged_rows
from feedweir.plans.merging import StoredMerge
from feedweir.plans.queue import quarantine_rows
from feedweir.plans.verdicts import (
    get_accepted_payloads,
    evaluate_table_deliveries,
    record_rejected_payloads,
)
from feedweir.registry import Registry, TableSpec
from feedweir.schemas import ARCHIVE
from feedweir.session import run_concurrently
from feedweir.settings import DEFAULTS, Settings
from feedweir.sources.scratch import Scratch
from feedweir.sources.warehouse import Warehouse


def stage_payload_changes(
    payloads: DataFrame, registry: Registry, spec: TableSpec, id_column: str
) -> DataFrame:
    """Explode validated payloads into staged rows with typed keys. Each payload is one batch, ordered by arrival."""
    batched = payloads.withColumn("batch", struct("received_at", id_column))
    metadata_columns = ("feed_name", "requested_date", "batch")
    return keyed_rows(
        explode_staged_rows(batched, registry, *metadata_columns),
        spec,
        *metadata_columns,
        "table_name",
        "row_seq",
        "supplied",
    )


def with_quarantine_flag(
    warehouse: Warehouse,
    changes: DataFrame,
    spec: TableSpec,
    key_bytes: int | None = None,
) -> DataFrame:
    """Add the `parked` quarantine flag by checking `changes` against the stored owner keys. Requires typed keys."""
    owner_link = warehouse.registry.owner_link(spec)
    if owner_link is None:
        return changes.withColumn("parked", lit(False))
    return mark_parked(changes, warehouse.owner_keys(owner_link.column), key_bytes)


def ingest_table(
    warehouse: Warehouse,
    table: str,
    deliveries: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge a table's accepted deliveries in arrival order, regardless of ledger status, and return the table.

    Orphan rows are quarantined. Failed deliveries are not applied and are recorded with their errors.
    """
    registry = warehouse.registry
    spec = registry.table(table)
    with Scratch(warehouse.spark) as scratch, warehouse.release() as release:
        validated, runs = evaluate_table_deliveries(
            warehouse, table, deliveries, scratch, settings
        )
        accepted, change_count = get_accepted_payloads(validated, runs)
        changes = with_quarantine_flag(
            warehouse,
            stage_payload_changes(accepted, registry, spec, "delivery_id"),
            spec,
        )
        run_concurrently(
            warehouse.spark,
            lambda: StoredMerge(
                warehouse, changes.filter("NOT parked"), spec, change_count
            ).write(release),
            lambda: quarantine_rows(
                warehouse, release, changes.filter("parked"), spec, now, change_count
            ),
            lambda: record_rejected_payloads(release, runs, "delivery", "delivery_id"),
        )
    return warehouse.read(table)


def rebuild_table(
    warehouse: Warehouse, table: str, now: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild a lost table from its archived payloads and return it.

    Payloads that fail validation are skipped entirely and recorded with their errors. Orphan rows are
    quarantined unless already queued. Rows from purged payloads are not recovered.
    """
    spec = warehouse.registry.table(table)
    archived = (
        warehouse.read(ARCHIVE)
        .filter(matches_tables(table))
        .withColumnRenamed("payload", "body")
    )
    with Scratch(warehouse.spark) as scratch, warehouse.release() as release:
        validated = scratch.keep(
            validate_payloads(
                ensure_parallelism(archived), warehouse.registry, settings
            )
        )
        changes = with_quarantine_flag(
            warehouse,
            stage_payload_changes(validated, warehouse.registry, spec, "payload_id"),
            spec,
        )
        change_count = count_converted_rows(validated)
        merge = StagedMerge(
            warehouse.empty(table), changes.filter("NOT parked"), spec, change_count
        )
        run_concurrently(
            warehouse.spark,
            lambda: release.replace_keyed(spec, merge.table()),
            lambda: quarantine_rows(
                warehouse, release, changes.filter("parked"), spec, now, change_count
            ),
            lambda: record_rejected_payloads(
                release, validated, "archive", "payload_id"
            ),
        )
    return warehouse.read(table)
