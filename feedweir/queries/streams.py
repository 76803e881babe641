"""Streaming jobs that process all available input and return the table they maintain."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedweir.queries import NOW, PRICES
from feedweir.queries.inputs import read_price_change_stream
from feedweir.schemas import (
    DELIVERIES,
    LEDGER,
    DELIVERY_OUTCOMES,
    QUEUE,
    ROW_COUNT_COLUMNS,
    SCOPE_COLUMNS,
    SUMMARY,
)
from feedweir.sources.warehouse import Warehouse
from feedweir.streaming import changes, deliveries, runs
from feedweir.streaming.runner import StreamJob


def scheduler_stream(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Update all tables, then replay the queue, for each schedule window. Return one row per processed delivery."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    deliveries.run_scheduler(
        StreamJob(warehouse, "scheduler"), warehouse.stream(DELIVERIES), now
    ).awaitTermination()
    processed_df = warehouse.read(DELIVERY_OUTCOMES).filter("status IS NOT NULL")
    return processed_df.select(
        "delivery_id",
        *SCOPE_COLUMNS,
        "table_name",
        "status",
        *ROW_COUNT_COLUMNS,
        "table_growth",
    )


def stream_ingest_feed(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Update the prices table from a stream of raw deliveries that may be read out of order."""
    warehouse = Warehouse.copy_of(spark, data_dir, start_empty=[QUEUE])
    deliveries.ingest_table(
        StreamJob(warehouse, PRICES), warehouse.stream(DELIVERIES), PRICES, now
    ).awaitTermination()
    return warehouse.read(PRICES)


def stream_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest change for each price key, including deletes."""
    job = StreamJob(Warehouse.copy_of(spark, data_dir), "latest_price_changes")
    spec = job.warehouse.registry.tables[PRICES]
    changes.upsert_latest_changes(
        job, read_price_change_stream(job.warehouse), spec
    ).awaitTermination()
    return job.result()


def stream_delete_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the hourly delete ratio to detect mass deletes spread across small batches."""
    job = StreamJob(Warehouse.copy_of(spark, data_dir), "hourly_deletes")
    changes.monitor_deletes(
        job, read_price_change_stream(job.warehouse)
    ).awaitTermination()
    return job.result()


def stream_late_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarantined rows that can be released because their parent company has arrived in the delivery stream."""
    job = StreamJob(Warehouse.copy_of(spark, data_dir), "releases")
    deliveries.release_on_arrival(
        job, job.warehouse.stream(QUEUE), job.warehouse.stream(DELIVERIES)
    ).awaitTermination()
    return job.result()


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily summary incrementally as runs arrive, including late backfills."""
    job = StreamJob(Warehouse.copy_of(spark, data_dir), SUMMARY)
    runs.upsert_daily_summary(job, job.warehouse.stream(LEDGER)).awaitTermination()
    return job.result()


def stream_circuit_breaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each feed's current failure streak and circuit breaker state."""
    job = StreamJob(Warehouse.copy_of(spark, data_dir), "circuit_breakers")
    runs.track_circuit_breakers(job, job.warehouse.stream(LEDGER)).awaitTermination()
    return job.result()
