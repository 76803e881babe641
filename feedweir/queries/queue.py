"""Queries for the quarantine queue and the raw payload archive."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, from_json

from feedweir.functions.dates import trailing_dates
from feedweir.operators import batches, quarantine
from feedweir.operators.joins import lookup, ensure_parallelism, with_match_flag
from feedweir.operators.payloads import matches_tables
from feedweir.plans import archive, maintenance, queue
from feedweir.queries import NOW, PRICES, TODAY
from feedweir.queries.inputs import read_price_batches, price_changes
from feedweir.schemas import ARCHIVE, DELIVERIES, QUEUE, LATEST_REPLAY
from feedweir.settings import BACKFILL_DAYS, DEFAULTS, MAX_RETRIES, Settings
from feedweir.sources.scratch import pin
from feedweir.sources.warehouse import Warehouse

_RETRY_STATE_COLUMNS = ("retry_count", "resolved", "resolved_at", "last_retry_at")


def _with_owner_key(warehouse: Warehouse, entries_df: DataFrame) -> DataFrame:
    return quarantine.with_payload_key(
        ensure_parallelism(entries_df), warehouse.registry.owner
    )


def quarantine_append(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Quarantine orphaned bulk price changes and return the new entries with their JSON payloads parsed."""
    changes = read_price_batches(Warehouse.copy_of(spark, data_dir))
    entries_df = changes.park_orphans(now).withColumn(
        "row", from_json("row_payload", changes.spec.schema)
    )
    return entries_df.select(
        "feed_name",
        "requested_date",
        "row.*",
        "reason",
        "retry_count",
        "resolved",
        "row_payload",
        "payload_hash",
    )


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retryable entry with its parent company key, whether that company exists and its retries left."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    candidates_df = _with_owner_key(
        warehouse, warehouse.read(QUEUE).filter(quarantine.is_candidate())
    )
    return with_match_flag(
        candidates_df, warehouse.owner_keys(), "parent_present"
    ).select(
        "reject_id",
        "feed_name",
        warehouse.registry.owner_key,
        "parent_present",
        expr(f"{MAX_RETRIES} - coalesce(retry_count, 0) AS tries_left"),
    )


def advance_retry_state(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Replay the queue once, handing off released rows unmerged, and return each entry's outcome and retry state."""
    replayed_df = queue.replay_queue(
        Warehouse.copy_of(spark, data_dir), now, on_release=queue.hand_over_released
    )
    return replayed_df.select(
        "reject_id",
        "outcome",
        *_RETRY_STATE_COLUMNS,
        quarantine.is_newly_exhausted().alias("exhausted_alert"),
    )


def retry_summary(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Replay the queue into all child tables and count retried, resolved, pending and failed entries per feed."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    queue.replay_queue(warehouse, now)
    return warehouse.read(LATEST_REPLAY).drop("replayed_at")


def replay_quarantine(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Merge quarantined price rows whose parent company now exists and return the updated prices."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    queue.replay_queue(warehouse, now, tables=[PRICES])
    return warehouse.read(PRICES)


def replay_until_settled(
    spark: SparkSession, data_dir: str, last_day: date = TODAY
) -> DataFrame:
    """Forecast each unresolved entry's outcome after a week of daily replays as parent companies arrive."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    return queue.forecast_replays(
        warehouse, warehouse.read(DELIVERIES), trailing_dates(last_day, BACKFILL_DAYS)
    )


def pending_rejects(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each unresolved entry with its retry count, reason and age."""
    return quarantine.get_pending_entries(
        Warehouse.copy_of(spark, data_dir).read(QUEUE), today
    )


def missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank missing companies by the number of quarantined rows that reference them."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    unresolved_df = _with_owner_key(
        warehouse, warehouse.read(QUEUE).filter(quarantine.IS_UNRESOLVED)
    )
    return quarantine.rank_missing_owners(unresolved_df, warehouse.owner_keys())


def replay_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarantined price rows whose replay would overwrite changes with a later requested date."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    spec = warehouse.registry.tables[PRICES]
    bulk_df = price_changes(warehouse)
    candidates_df = ensure_parallelism(
        warehouse.read(QUEUE).filter(quarantine.is_candidate() & matches_tables(PRICES))
    )
    keyed_df = pin(
        quarantine.with_payload_key(candidates_df, spec).select(
            "reject_id", "requested_date", *spec.key
        )
    )
    releasable_df = lookup(
        keyed_df, warehouse.owner_keys(), [warehouse.registry.owner_key], "left_semi"
    )
    return quarantine.newer_changes(releasable_df, batches.as_changes(bulk_df), spec)


def migrate_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy queue entries and return all stored entries, flagging any that are now duplicates."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    maintenance.migrate(warehouse)
    migrated_df = quarantine.with_duplicate_flag(warehouse.read(QUEUE))
    return migrated_df.select(
        "reject_id",
        "feed_name",
        "requested_date",
        *_RETRY_STATE_COLUMNS,
        "payload_hash",
        "clashes",
    )


def archive_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every changed payload to an empty archive and return its contents."""
    warehouse = Warehouse.copy_of(spark, data_dir, start_empty=[ARCHIVE])
    archive.archive_deliveries(warehouse, warehouse.read(DELIVERIES))
    return warehouse.read(ARCHIVE).select(
        "delivery_id",
        "feed_name",
        "requested_date",
        "received_at",
        "received_date",
        "payload",
    )


def archive_cleanup(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    retention_days: int = DEFAULTS.retention_days,
) -> DataFrame:
    """Purge expired payloads and return each feed's purged count, retained count and oldest retained timestamp."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    before_df = warehouse.read(ARCHIVE).selectExpr("feed_name", "false AS kept")
    archive.purge_archive(warehouse, now, Settings(retention_days=retention_days))
    after_df = warehouse.read(ARCHIVE).selectExpr(
        "feed_name", "true AS kept", "received_at"
    )
    return (
        after_df.unionByName(before_df, allowMissingColumns=True)
        .groupBy("feed_name")
        .agg(
            expr("count_if(NOT kept) - count_if(kept) AS purged_rows"),
            count_if("kept").alias("kept_rows"),
            F.min("received_at").alias("oldest_kept"),
        )
    )
