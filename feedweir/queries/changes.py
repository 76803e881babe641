"""Queries that validate, merge and audit bulk changes to the monthly prices table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from feedweir.operators import batches, capacity, merge
from feedweir.operators.joins import lookup
from feedweir.plans.bulk import BulkChanges, write_routed_changes
from feedweir.queries import NOW, PRICES
from feedweir.queries.inputs import read_price_batches, price_changes
from feedweir.registry import TableSpec
from feedweir.schemas import QUEUE
from feedweir.sources.warehouse import Warehouse


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, TableSpec, DataFrame]:
    warehouse = Warehouse.copy_of(spark, data_dir)
    return warehouse, warehouse.registry.tables[PRICES], price_changes(warehouse)


def _load_batches(spark: SparkSession, data_dir: str) -> BulkChanges:
    return read_price_batches(Warehouse.copy_of(spark, data_dir, start_empty=[QUEUE]))


def apply_changes(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the prices after applying all batches: quarantine orphans, delete, then upsert the supplied columns."""
    return _load_batches(spark, data_dir).apply(now)


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows received, actually upserted, deleted and quarantined in each batch."""
    return _load_batches(spark, data_dir).counts()


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each price row for auditing."""
    return _load_batches(spark, data_dir).write_history()


def snapshot_diff(
    spark: SparkSession, data_dir: str, now: datetime = NOW, days_back: int = 15
) -> DataFrame:
    """Return the net changes over the last `days_back` days, for syncing a downstream copy."""
    return _load_batches(spark, data_dir).difference(
        now - timedelta(days=days_back), now
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backfilled changes that were applied to a key after a change with a newer date."""
    return _load_batches(spark, data_dir).stale_overwrites()


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's upserts that are new or differ from the stored row, with the changed columns."""
    return _load_batches(spark, data_dir).changed_rows()


def mass_delete_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's delete ratio and whether it is blocked as a mass delete."""
    _, _, bulk_df = _load_inputs(spark, data_dir)
    return batches.check_mass_deletes(bulk_df)


def check_flags_and_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch for invalid flags, null key columns and duplicate keys."""
    _, spec, bulk_df = _load_inputs(spark, data_dir)
    return batches.check_flags_and_keys(bulk_df, spec)


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write upserts, deletes, orphans and no-op rows separately, and return counts per batch and route."""
    warehouse, _, bulk_df = _load_inputs(spark, data_dir)
    routed_df = write_routed_changes(warehouse, bulk_df)
    company_count = count_distinct(warehouse.registry.owner_key).alias("companies")
    return routed_df.groupBy("batch_id", "route").agg(
        count("*").alias("row_count"), company_count
    )


def _filter_by_parent(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    warehouse, spec, bulk_df = _load_inputs(spark, data_dir)
    filtered_df = lookup(
        bulk_df, warehouse.owner_keys(), [warehouse.registry.owner_key], how
    )
    return filtered_df.select(
        "batch_id", "row_seq", "requested_date", *spec.column_names
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change rows whose parent company is missing."""
    return _filter_by_parent(spark, data_dir, "left_anti")


def parented_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change rows that can be merged because their parent company exists."""
    return _filter_by_parent(spark, data_dir, "left_semi")


def dedupe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate upserts to one row per key in each batch."""
    _, spec, bulk_df = _load_inputs(spark, data_dir)
    rows_df = bulk_df.select("batch_id", "row_seq", *spec.column_names)
    deduplicated_df = merge.deduplicate_upserts(batches.as_changes(rows_df), spec)
    return deduplicated_df.select(
        col("batch").alias("batch_id"), "row_seq", *spec.column_names, "contenders"
    )


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored prices after removing rows whose key matches a delete."""
    warehouse, spec, bulk_df = _load_inputs(spark, data_dir)
    return merge.delete_by_key(
        warehouse.read(PRICES), batches.as_changes(bulk_df), spec
    )


def upsert_supplied_columns(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("close", "volume", "value"),
) -> DataFrame:
    """Return the prices after applying all upserts as a single large batch that supplies only `columns`."""
    warehouse, spec, bulk_df = _load_inputs(spark, data_dir)
    single_batch_columns = {"row_seq": struct("batch", "row_seq"), "batch": lit(0)}
    changes_df = batches.as_changes(bulk_df).withColumns(single_batch_columns)
    return merge.upsert_batch(warehouse.read(PRICES), changes_df, spec, columns)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored prices plus an empty row for each upsert key that does not exist yet."""
    warehouse, spec, bulk_df = _load_inputs(spark, data_dir)
    return merge.insert_if_absent(
        warehouse.read(PRICES), batches.as_changes(bulk_df), spec
    )


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct companies and keys changed per day and trailing week, for sizing merges."""
    warehouse, spec, bulk_df = _load_inputs(spark, data_dir)
    return capacity.estimate_changed_keys(bulk_df, spec, warehouse.registry.owner_key)


def approx_hot_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies that account for a large share of the change feed (heavy hitters)."""
    warehouse, _, bulk_df = _load_inputs(spark, data_dir)
    return capacity.heavy_hitters(bulk_df, warehouse.registry.owner_key)
