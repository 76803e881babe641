"""Tests for per-table failure isolation and ledger error reporting. Files are corrupted on purpose."""

from __future__ import annotations

import time
from datetime import timedelta

import pytest

from feedweir.plans import intake, queue, runs
from feedweir.plans.load import context
from feedweir.schemas import ALERTS, ARCHIVE, LEDGER, QUEUE, SUMMARY
from feedweir.sources.warehouse import Release
from tests.support import assert_same_rows, collect_rows
from tests.worlds import (
    NOW,
    TODAY,
    make_body,
    make_company_rows,
    delivery,
    entry,
    sequence_deliveries,
    make_price_row,
    run,
)

DAY = "30032024"
DIRECTOR = {"fincode": 1, "serialno": 1, "flag": "A"}


def collect_errors(warehouse) -> list[tuple]:
    return collect_rows(
        warehouse.read(LEDGER)
        .orderBy("execution_context")
        .select("status", "error_message")
    )


@pytest.mark.parametrize("deletes_a_company", [False, True])
def test_unreadable_table_fails_only_dependent_deliveries(
    warehouse_of, tmp_path, deletes_a_company
):
    warehouse = warehouse_of(
        company_master=make_company_rows(1, 2),
        feed_deliveries=sequence_deliveries(
            delivery("Board", DIRECTOR),
            delivery("Monthlyprice", make_price_row(1)),
            delivery(
                "Company_master",
                {"fincode": 2, "flag": "D" if deletes_a_company else "O"},
            ),
        ),
        rejected_ingestion_rows=[
            entry(1, "Board", DIRECTOR, retry_count=0),
            entry(2, "Monthlyprice", make_price_row(1, month=2)),
        ],
    )
    (tmp_path / "seed" / "board.parquet" / "part-9.parquet").write_text(
        "not Parquet at all"
    )
    runs.run_cycle(warehouse, DAY, now=NOW)

    board_run, price_run, company_run = collect_errors(warehouse)
    assert (
        board_run[0] == "FAILED"
        and board_run[1].startswith("board cannot be loaded")
        and "part-9.parquet" in board_run[1]
    )
    assert price_run == ("SUCCESS", None) and company_run == (
        board_run if deletes_a_company else price_run
    )
    assert (warehouse.read("monthlyprice").count(), warehouse.owner_keys().count()) == (
        2,
        2,
    )
    assert ("Board", "Feed Failure", board_run[1]) in collect_rows(
        warehouse.read(ALERTS).select("feed_name", "title", "detail")
    )
    assert sorted(collect_rows(warehouse.read(ARCHIVE).select("delivery_id"))) == [
        (1,),
        (2,),
        (3,),
    ]
    retries_df = warehouse.read(QUEUE).selectExpr(
        "reject_id", "retry_count", "resolved IS TRUE"
    )
    assert_same_rows(retries_df, [(1, 0, False), (2, 0, True)])


def test_backfill_reports_row_counts_for_readable_tables(warehouse_of, tmp_path):
    warehouse = warehouse_of(
        feed_deliveries=sequence_deliveries(
            delivery("Company_master", *make_company_rows(1))
        )
    )
    (tmp_path / "seed" / "board.parquet" / "part-9.parquet").write_text(
        "not Parquet at all"
    )
    row_counts = dict(
        collect_rows(
            runs.backfill(warehouse, TODAY, day_count=1, now=NOW).select(
                "table_name", "table_rows"
            )
        )
    )
    assert (
        row_counts["company_master"],
        row_counts["monthlyprice"],
        row_counts["board"],
    ) == (1, 0, None)


def test_parent_write_failure_fails_child_loads_until_resumed(
    warehouse_of, monkeypatch
):
    warehouse = warehouse_of(
        feed_deliveries=sequence_deliveries(
            delivery("Company_master", *make_company_rows(1)),
            delivery("Monthlyprice", make_price_row(1)),
            delivery("Stockexchangemaster", {"stk_id": 1, "flag": "A"}),
        )
    )
    original_replace_keyed = Release.replace_keyed

    def fail_company_write(release, spec, *args):
        if spec.name == "company_master":
            raise PermissionError("read-only folder")
        return original_replace_keyed(release, spec, *args)

    with monkeypatch.context() as patch:
        patch.setattr(Release, "replace_keyed", fail_company_write)
        runs.load_day(warehouse, DAY, now=NOW)
    expected_failure = ("FAILED", "company_master cannot be loaded: read-only folder")
    assert collect_errors(warehouse) == [
        expected_failure,
        expected_failure,
        ("SUCCESS", None),
    ]
    assert warehouse.read("monthlyprice").isEmpty() and warehouse.read(QUEUE).isEmpty()

    runs.resume_unfinished(warehouse, now=NOW)
    assert collect_errors(warehouse) == [("SUCCESS", None)] * 3
    assert (
        warehouse.read("monthlyprice").count(),
        warehouse.read(ARCHIVE).count(),
    ) == (1, 3)


def test_errors_include_key_and_durations_sum_to_load_time(warehouse_of, monkeypatch):
    warehouse = warehouse_of(
        company_master=make_company_rows(1),
        board=[DIRECTOR],
        feed_deliveries=sequence_deliveries(
            delivery("Complistings", {"fincode": 1, "stk_id": 7, "flag": "A"}),
            delivery("Company_master", {"fincode": 1, "flag": "D"}),
            delivery("Board", http_status=204, fetch_seconds=5.0),
            delivery("Board", DIRECTOR),
            delivery(
                "Monthlyprice", *(make_price_row(1, month=month) for month in range(3))
            ),
        ),
    )
    timestamps = iter([NOW])
    monkeypatch.setattr(
        context, "utc_now", lambda: next(timestamps, NOW + timedelta(seconds=40))
    )
    runs.load_day(warehouse, DAY)
    assert [message for _, message in collect_errors(warehouse)[:2]] == [
        "The payload names an unknown parent: stockexchangemaster 7",
        "The payload deletes a parent that has children: company_master 1",
    ]
    durations_df = (
        warehouse.read(LEDGER).orderBy("execution_context").select("duration_seconds")
    )
    assert [seconds for (seconds,) in durations_df.collect()] == [0, 0, 5, 10, 30]
    assert collect_rows(warehouse.read(SUMMARY).select("total_duration_seconds")) == [
        (45,)
    ]


def test_replay_alerts_include_merge_failure_reason(warehouse_of):
    warehouse = warehouse_of(
        company_master=make_company_rows(1),
        rejected_ingestion_rows=[
            entry(1, "Complistings", {"fincode": 1, "stk_id": 7, "flag": "A"}),
            entry(2, "Monthlyprice", make_price_row(1, month=None, scripcode=1.5)),
            entry(3, "Finance_bs", {"fincode": 1}),
        ],
    )
    queue.replay_queue(warehouse, NOW)
    assert [
        row.detail for row in warehouse.read(ALERTS).orderBy("origin_id").collect()
    ] == [
        "Unknown parent: stockexchangemaster 7",
        "Constraints violated: month null_key, scripcode fraction",
        "No stored child table for feed Finance_bs",
    ]


def test_resume_with_source_refetches_unfinished_scopes_and_preserves_completed_runs(
    warehouse_of,
):
    response_body = make_body(make_price_row(1), make_price_row(9))

    def fake_source(request, prior_attempts):
        if request["feed_name"] == "Complistings":
            raise KeyError("made up")
        time.sleep(1)
        return 200, response_body

    warehouse = warehouse_of(
        company_master=make_company_rows(1),
        ingestion_runs=[
            run(1, "FAILED", "Monthlyprice"),
            run(2, "STARTED", "Complistings"),
            run(3, "SUCCESS"),
        ],
        feed_deliveries=sequence_deliveries(
            delivery("Monthlyprice", execution_context="old_1", http_status=None)
        ),
        rejected_ingestion_rows=[entry(1, "Monthlyprice", make_price_row(9))],
    )
    completed_runs = collect_rows(warehouse.read(LEDGER).filter("run_id = 3"))
    assert (
        intake.fetch_deliveries(
            warehouse, intake.build_retry_requests(warehouse), fake_source, NOW
        ).count()
        == 2
    )
    runs.resume_unfinished(warehouse, now=NOW)

    assert collect_errors(warehouse) == [
        ("SUCCESS", None),
        ("FAILED", "The request failed: KeyError"),
        ("SUCCESS", None),
    ]
    assert collect_rows(warehouse.read(LEDGER).filter("run_id = 3")) == completed_runs
    assert (warehouse.read("monthlyprice").count(), warehouse.read(QUEUE).count()) == (
        1,
        1,
    )
    (summary,) = warehouse.read(SUMMARY).collect()
    assert summary[:3] == (TODAY, 2, 1) and summary.total_duration_seconds >= 1
