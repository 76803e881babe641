"""End-to-end load tests: outputs, dependencies between deliveries and failure recovery."""

from __future__ import annotations

from datetime import timedelta

import pytest

from feedweir import Settings, Warehouse
from feedweir.operators import reports, staged_merge
from feedweir.plans import load, runs
from feedweir.schemas import (
    ALERTS,
    ARCHIVE,
    DELIVERIES,
    LEDGER,
    DELIVERY_OUTCOMES,
    QUEUE,
    ROW_COUNT_COLUMNS,
    SCOPE_COLUMNS,
    SUMMARY,
)
from feedweir.streaming.deliveries import run_scheduler
from feedweir.streaming.runner import StreamJob
from tests.model import expected
from tests.model.store import DONE_STATUSES, QueueEntry, Store
from tests.support import assert_same_rows, collect_rows
from tests.worlds import (
    NOW,
    TODAY,
    make_company_rows,
    delivery,
    entry,
    sequence_deliveries,
    make_price_row,
    run,
)

DAY = "30032024"
YESTERDAY = TODAY - timedelta(days=1)


def assert_same_state(warehouse: Warehouse, store: Store) -> None:
    """Assert that the warehouse's tables, ledger, queue and archive match the sequential reference model."""
    for table in store.tables:
        assert_same_rows(warehouse.read(table), store.rows(table))

    ledger_df = warehouse.read(LEDGER)
    assert_same_rows(
        ledger_df.select(*SCOPE_COLUMNS, "status"),
        [(*scope, status) for scope, status in store.ledger.items()],
    )
    assert ledger_df.select("run_id").dropna().distinct().count() == len(store.ledger)

    queue_rows = [row.asDict() for row in warehouse.read(QUEUE).collect()]
    actual_entries = [QueueEntry(row, store.feed_of(row), None) for row in queue_rows]
    assert len({row["reject_id"] for row in queue_rows}) == len(queue_rows)
    assert_same_rows(
        *(
            [(e.identity, e.retry_count, e.resolved) for e in entries]
            for entries in (actual_entries, store.queue)
        )
    )

    archived_df = (
        warehouse.read(ARCHIVE)
        .filter("delivery_id IS NOT NULL")
        .select("delivery_id", "payload")
    )
    assert_same_rows(
        archived_df, [(row["delivery_id"], row["body"]) for row in store.archived]
    )


def collect_statuses(outcomes) -> list[str | None]:
    return [
        status
        for _, status in sorted(collect_rows(outcomes.select("delivery_id", "status")))
    ]


def test_interrupted_load_commits_only_claims_and_archive_and_restart_completes_once(
    spark, odd_dir, monkeypatch
):
    warehouse = Warehouse.copy_of(spark, odd_dir)
    store = Store(odd_dir)

    def simulate_failure(*args):
        raise ConnectionError("stopped after the tables were written")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(reports, "refresh_summary", simulate_failure)
        runs.load_day(warehouse, DAY, now=NOW)

    restarted = Warehouse(spark, warehouse.root, odd_dir)
    assert_same_rows(restarted.read("monthlyprice"), store.rows("monthlyprice"))
    assert (
        not restarted.read(LEDGER)
        .filter("status = 'STARTED' AND started_at IS NOT NULL")
        .isEmpty()
    )
    assert not restarted.read(ARCHIVE).filter("delivery_id IS NOT NULL").isEmpty()

    outcomes = runs.load_day(restarted, DAY, now=NOW)
    assert_same_rows(
        outcomes.select("delivery_id", "feed_name", "status", *ROW_COUNT_COLUMNS),
        expected.daily_load(store),
    )
    assert runs.load_day(restarted, DAY, now=NOW).isEmpty()
    assert_same_state(restarted, store)

    completed_count = sum(
        status in DONE_STATUSES
        for scope, status in store.ledger.items()
        if scope[1] == TODAY
    )
    assert collect_rows(
        restarted.read(SUMMARY).select("summary_date", "feeds_success")
    ) == [(TODAY, completed_count)]
    titles = {row.title for row in restarted.read(ALERTS).collect()}
    assert titles == {"API Error", "Validation Failed", "Feed Failure", "Rows Rejected"}


def test_backfill_with_large_input_plans_matches_daily_loads(
    spark, odd_dir, as_if_huge
):
    warehouse = Warehouse.copy_of(spark, odd_dir)
    store = Store(odd_dir)
    assert_same_rows(
        runs.backfill(warehouse, TODAY, now=NOW), expected.backfill_week(store)
    )
    assert_same_state(warehouse, store)
    assert warehouse.read(SUMMARY).count() == 7


def test_cycle_rerun_with_wide_table_plans_does_not_increment_retry_count(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(staged_merge, "WIDE_COLUMNS", 0)
    warehouse = Warehouse.copy_of(spark, odd_dir)
    store = Store(odd_dir)
    expected_rows = [row[:-1] for row in expected.scheduled_cycle(store)]
    for _ in range(2):
        assert_same_rows(
            runs.run_cycle(warehouse, DAY, now=NOW).drop("replayed_at"), expected_rows
        )
    assert_same_state(warehouse, store)
    processed_df = warehouse.read(DELIVERY_OUTCOMES).filter("status IS NOT NULL")
    counts_df = processed_df.select(
        "delivery_id", "feed_name", "status", *ROW_COUNT_COLUMNS
    )
    assert_same_rows(counts_df, expected.daily_load(Store(odd_dir)))
    titles = {row.title for row in warehouse.read(ALERTS).collect()}
    assert {"Rows Rejected", "Rejected Row Retry Failed"} <= titles


def test_scheduler_matches_per_window_load_and_replay(spark, odd_dir):
    warehouse = Warehouse.copy_of(spark, odd_dir)
    store = Store(odd_dir)
    run_scheduler(
        StreamJob(warehouse, "scheduler"), warehouse.stream(DELIVERIES), NOW
    ).awaitTermination()
    processed_df = warehouse.read(DELIVERY_OUTCOMES).filter("status IS NOT NULL")
    assert_same_rows(
        processed_df.select(
            "delivery_id", *SCOPE_COLUMNS, "table_name", "status", *ROW_COUNT_COLUMNS
        ),
        expected.scheduler_stream(store),
    )
    assert_same_state(warehouse, store)


def test_duplicate_payload_is_skipped_instead_of_failing_and_completes_its_scope(
    warehouse_of,
):
    delete_and_reinsert = ({"fincode": 1, "flag": "D"}, {"fincode": 1, "flag": "A"})
    deliveries = sequence_deliveries(
        delivery("Company_master", *delete_and_reinsert, requested_date=YESTERDAY),
        delivery("Monthlyprice", make_price_row(1), requested_date=YESTERDAY),
        delivery("Company_master", *delete_and_reinsert, execution_context="shared"),
        delivery(
            "Company_master", {"fincode": 2, "flag": "A"}, execution_context="shared"
        ),
        delivery("Company_master", {"fincode": 1, "flag": "D"}),
        delivery("Monthlyprice", make_price_row(2)),
    )
    warehouse = warehouse_of(feed_deliveries=deliveries)
    outcomes = load.load_deliveries(warehouse, warehouse.read(DELIVERIES), now=NOW)
    assert collect_statuses(outcomes) == [
        "SUCCESS",
        "SUCCESS",
        "SKIPPED_SAME_DATA",
        None,
        "FAILED",
        "SUCCESS",
    ]
    assert collect_rows(warehouse.read("monthlyprice").select("fincode")) == [(1,)]
    assert warehouse.read(QUEUE).count() == 1


def test_load_respects_feature_flags_circuit_breaker_and_force(warehouse_of):
    settings = Settings(
        request_date=DAY,
        archive=False,
        alerts=False,
        allow_mass_delete=True,
        circuit_breaker=True,
    )
    warehouse = warehouse_of(
        company_master=make_company_rows(1),
        monthlyprice=[make_price_row(1, month=month) for month in range(60)],
        ingestion_runs=[run(run_id, "FAILED") for run_id in range(3)],
        feed_deliveries=sequence_deliveries(
            delivery(
                "Monthlyprice", *(make_price_row(1, "D", month) for month in range(55))
            ),
            delivery("Board", {"fincode": 1, "serialno": 1, "flag": "A"}),
        ),
    )
    initial_outcomes = runs.load_day(warehouse, now=NOW, settings=settings)
    assert collect_statuses(initial_outcomes) == ["SUCCESS", "SKIPPED_CIRCUIT_BREAKER"]
    assert (
        initial_outcomes.filter("delivery_id = 1").first().warning
        == "Mass delete detected: 55/55 rows (100%)"
    )
    assert warehouse.read("monthlyprice").count() == 5

    forced_outcomes = runs.load_day(
        warehouse,
        feeds=["BOARD", "monthlyprice"],
        force=True,
        now=NOW,
        settings=settings,
    )
    assert collect_statuses(forced_outcomes) == ["SKIPPED_SAME_DATA", "SUCCESS"]
    assert warehouse.read(ARCHIVE).isEmpty() and warehouse.read(ALERTS).isEmpty()


def test_cycle_loads_only_its_group_and_window_but_replays_entire_queue(warehouse_of):
    scheduled_scope = {
        "execution_context": "scheduler",
        "execution_window": "company_master_10",
    }
    warehouse = warehouse_of(
        feed_deliveries=sequence_deliveries(
            delivery("Company_master", *make_company_rows(1), **scheduled_scope),
            delivery("Company_master", *make_company_rows(2)),
            delivery("Monthlyprice", make_price_row(1, month=9), **scheduled_scope),
        ),
        rejected_ingestion_rows=[
            entry(1, "Monthlyprice", make_price_row(1)),
            entry(2, "Monthlyprice", make_price_row(2), retry_count=4),
        ],
    )
    cycle_kwargs = {
        "feed_group": "company_master",
        "context": "scheduler",
        "window": "company_master_10",
    }
    assert collect_rows(runs.run_cycle(warehouse, DAY, now=NOW, **cycle_kwargs)) == [
        ("monthlyprice", 2, 1, 1, 0, NOW)
    ]
    assert collect_rows(warehouse.read("monthlyprice").select("fincode", "month")) == [
        (1, 1)
    ]
    assert collect_rows(warehouse.read(ALERTS).select("origin_id", "title")) == [
        (2, "Max Retries Exceeded")
    ]


def test_cycle_rerun_after_another_cycle_does_not_increment_retry_count(warehouse_of):
    warehouse = warehouse_of(
        rejected_ingestion_rows=[entry(1, "Monthlyprice", make_price_row(1))]
    )
    for window in ("eod_retry", "results_final_23", "eod_retry"):
        runs.run_cycle(warehouse, DAY, window=window, now=NOW)
    assert collect_rows(warehouse.read(QUEUE).select("retry_count")) == [(2,)]


def test_backfill_alerts_on_failed_day_and_continues(warehouse_of, monkeypatch):
    warehouse = warehouse_of(
        feed_deliveries=sequence_deliveries(
            delivery("Company_master", *make_company_rows(1), requested_date=YESTERDAY),
            delivery("Company_master", *make_company_rows(2)),
        )
    )

    def fail_for_yesterday(*args, days, **kwargs):
        if YESTERDAY in days:
            raise OSError("disk full")
        return load.load_deliveries(*args, days=days, **kwargs)

    monkeypatch.setattr(runs, "load_deliveries", fail_for_yesterday)
    report_df = runs.backfill(warehouse, TODAY, day_count=2, now=NOW).filter(
        "table_name = 'company_master'"
    )
    assert_same_rows(
        report_df.select("requested_date", "runs_done", "table_rows"),
        [(YESTERDAY, 0, 0), (TODAY, 1, 1)],
    )
    assert collect_rows(warehouse.read(ALERTS).select("title", "detail")) == [
        ("Backfill Failure", "2024-03-29: disk full")
    ]
    with pytest.raises(OSError):
        runs.backfill(warehouse, YESTERDAY, day_count=1, now=NOW)
