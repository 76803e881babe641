"""End-to-end loads from deliveries or archived payloads into stored tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedweir.plans import monitoring, runs, tables
from feedweir.queries import NOW, PRICES, TODAY, TODAY_TEXT
from feedweir.schemas import DELIVERIES, QUEUE, ROW_COUNT_COLUMNS
from feedweir.sources.warehouse import Warehouse


def daily_load(
    spark: SparkSession,
    data_dir: str,
    request_date: str = TODAY_TEXT,
    now: datetime = NOW,
) -> DataFrame:
    """Load all feeds for one day, parents first, and return each processed delivery's status and row counts."""
    outcomes_df = runs.load_day(
        Warehouse.copy_of(spark, data_dir), request_date, now=now
    )
    return outcomes_df.select("delivery_id", "feed_name", "status", *ROW_COUNT_COLUMNS)


def backfill_week(
    spark: SparkSession, data_dir: str, last_day: date = TODAY, now: datetime = NOW
) -> DataFrame:
    """Backfill seven days incrementally and return each table's row count after each day."""
    return runs.backfill(Warehouse.copy_of(spark, data_dir), last_day, now=now)


def scheduled_cycle(
    spark: SparkSession,
    data_dir: str,
    request_date: str = TODAY_TEXT,
    now: datetime = NOW,
) -> DataFrame:
    """Load one day, replay the quarantine queue and return each retried feed's outcomes and final table row count."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    replay_df = runs.run_cycle(warehouse, request_date, now=now).drop("replayed_at")
    return replay_df.join(
        monitoring.get_table_row_counts(warehouse).toDF("feed_name", "table_rows"),
        "feed_name",
        "left",
    )


def resume_unfinished_runs(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Retry only the ledger's unfinished or failed runs and return the old and new status of each."""
    return runs.resume_unfinished(Warehouse.copy_of(spark, data_dir), now=now)


def _ingest(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    warehouse = Warehouse.copy_of(spark, data_dir, start_empty=[QUEUE])
    return tables.ingest_table(warehouse, table, warehouse.read(DELIVERIES), NOW)


def ingest_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid monthly price deliveries and return the updated table."""
    return _ingest(spark, data_dir, PRICES)


def ingest_company_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid company deliveries and return the updated table.

    A delivery is rejected if it deletes a company that still has child rows.
    """
    return _ingest(spark, data_dir, "company_master")


def ingest_board_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid board of directors deliveries and return the updated table."""
    return _ingest(spark, data_dir, "board")


def ingest_listings_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid listing deliveries and return the updated table.

    A row with an unknown company is quarantined; an unknown exchange fails the entire delivery.
    """
    return _ingest(spark, data_dir, "complistings")


def ingest_results_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid periodic results deliveries, resolving field aliases, and return the updated wide table."""
    return _ingest(spark, data_dir, "resultsf_ind_ex1")


def rebuild_from_archive(
    spark: SparkSession, data_dir: str, table: str = "board", now: datetime = NOW
) -> DataFrame:
    """Rebuild a lost table using only its archived payloads."""
    return tables.rebuild_table(Warehouse.copy_of(spark, data_dir), table, now)
